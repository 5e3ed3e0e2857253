"""Hashed word features of texts, and a bounded sample of labelled documents to fit on."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadgaze.llm.words import words_of
from roadgaze.session import broadcast_within, reliable_checkpoint

FEATURE_BITS = 18
#: Rows that a classifier is fitted on, about; further labelled rows are left out by a hash of their id.
SAMPLE_ROWS = 12_000


class Rows(NamedTuple):
    """Sparse rows: row ``i`` has ``values[k]`` at ``index[k]`` for ``k`` in ``first[i]:first[i + 1]``."""

    first: np.ndarray
    index: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.first))

    def take(self, rows: np.ndarray) -> Rows:
        lengths = np.diff(self.first)[rows]
        first = np.append(0, np.cumsum(lengths))
        at = np.repeat(self.first[rows] - first[:-1], lengths) + np.arange(first[-1])
        return Rows(first, self.index[at], self.values[at])


def word_counts(texts: pa.Array) -> Iterator[Rows]:
    """Counts of the hashed words of consecutive texts."""
    for words in words_of(texts):
        hashed = (words.hashes() >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        keys, counts = np.unique(hashed + (words.text_of_word() << FEATURE_BITS), return_counts=True)
        yield Rows(np.searchsorted(keys >> FEATURE_BITS, np.arange(len(words.counts) + 1)),
                   keys & ((1 << FEATURE_BITS) - 1), counts.astype(np.float32))


@F.arrow_udf(T.StructType().add("index", T.ArrayType(T.IntegerType())).add("counts", T.ArrayType(T.FloatType())))
def hashed_words(texts: pa.Array) -> pa.Array:
    """Hashed words of each text and their counts."""
    parts = list(word_counts(texts)) or [Rows(np.zeros(1, int), np.zeros(0, int), np.zeros(0, np.float32))]
    first = pa.array(np.append(0, np.cumsum(np.concatenate([np.diff(p.first) for p in parts]))), pa.int32())
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(first, pa.array(np.concatenate([p.index for p in parts]), pa.int32())),
         pa.ListArray.from_arrays(first, pa.array(np.concatenate([p.values for p in parts]), pa.float32()))], ["index", "counts"])


def labelled_sample(docs: DataFrame, labels: DataFrame, text: str, key: str, columns: dict[str, Column],
                    rows: int = SAMPLE_ROWS) -> tuple[pa.Table, Rows]:
    """About ``rows`` labelled documents at most: their ``columns``, and the hashed words of their texts.

    ``labels`` has the key and the label columns, which ``columns`` may use beside those of the
    documents. The choice depends on the ids alone. Rows without an id are left out.
    """
    labels = labels.where(F.col(key).isNotNull()).withColumnRenamed(key, "_labelled")
    share = min(1.0, rows / max(1, labels.count()))
    place = F.pmod(F.xxhash64("_labelled"), F.lit(1_000_000))
    chosen = reliable_checkpoint(labels.where(place < int(share * 1_000_000)).dropDuplicates(["_labelled"]))
    # Where documents have a column named like a label, the label counts.
    names = {c.lower() for c in chosen.columns}
    docs = docs.select(*(c for c in docs.columns if c.lower() not in names))
    found = docs.join(broadcast_within(chosen), F.col(key) == F.col("_labelled"))
    table = found.select(*(c.alias(n) for n, c in columns.items()), hashed_words(F.col(text).cast("string")).alias("_words"), "_labelled")
    # In the order of their ids, so that folds don't depend on how the rows were stored.
    table = table.orderBy("_labelled").drop("_labelled").toArrow()
    words = table["_words"].combine_chunks()
    if isinstance(words, pa.ChunkedArray):
        words = pa.concat_arrays(words.chunks) if words.num_chunks else pa.array([], table.schema.field("_words").type)
    index, counts = words.field("index"), words.field("counts")
    lengths = pc.list_value_length(index).to_numpy(zero_copy_only=False).astype(np.int64)
    return table.drop_columns(["_words"]), Rows(np.append(0, np.cumsum(lengths)), index.flatten().to_numpy().astype(np.int64),
                                                counts.flatten().to_numpy())


def label_relevance(rows: Rows, label: np.ndarray, size: int, least: float = 4.0) -> np.ndarray:
    """How far each feature's presence departs from chance among the positive rows, scaled to 0 to 1.

    Features seen in fewer than three rows, or within ``least`` standard deviations, get 0, so
    that a model does not learn the rare words of its few positive rows by heart.
    """
    of, n, positive = rows.of(), max(1, len(label)), label.sum()
    seen = np.bincount(rows.index, minlength=size)
    expected = seen * positive / n
    spread = np.sqrt(expected * (1 - positive / n) * (1 - seen / n) + 0.5)
    score = np.abs(np.bincount(rows.index, label[of], size) - expected) / spread
    score[(seen < 3) | (score <= least)] = 0
    return np.sqrt(score / max(score.max(), 1e-9))


class Adam:
    """Steps of the Adam method for one array of parameters."""

    def __init__(self, rate: float):
        self.rate, self.mean, self.square, self.time = rate, 0.0, 0.0, 0

    def step(self, gradient):
        self.time += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.square = 0.99 * self.square + 0.01 * gradient * gradient
        return self.rate * (self.mean / (1 - 0.9**self.time)) / (np.sqrt(self.square / (1 - 0.99**self.time)) + 1e-7)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
