"""Text quality from a factorisation machine over hashed words, structure statistics and metadata.

Every feature has a weight and a short vector; two features that occur together add the product of
their vectors. All pairs are summed in linear time, as half of the squared sum of the vectors less
the sum of their squares. The model is fitted on a bounded sample of labelled rows and scores every
text whole.

Defined cases: a null text counts as empty, which has statistics of its own. Unknown metadata is a
feature of its own. Without labelled rows every score is 0.5. Repeated rows get equal scores.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadgaze.llm.features import FEATURE_BITS, SAMPLE_ROWS, Adam, Rows, label_relevance, labelled_sample, sigmoid, word_counts
from roadgaze.llm.words import IS_WORD, words_of

RANK = 6
STEPS = 120
STEPS_OF_STATISTIC = 16
#: Score from which a text counts as good.
GOOD_FROM = 0.3

STATISTICS = ("capitals", "signs", "digits", "blanks", "lines", "non_ascii", "repeated_next", "signs_in_a_row", "word_length", "length")
_SIGN = np.zeros(256, bool)
_SIGN[33:127] = True
_SIGN &= ~IS_WORD


class Machine(NamedTuple):
    constant: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, rows: Rows) -> np.ndarray:
        of, n = rows.of(), len(rows)
        linear = np.bincount(of, self.weights[rows.index] * rows.values, n)
        pairs = np.zeros(n)
        for column in self.vectors.T:
            each = column[rows.index] * rows.values
            pairs += np.bincount(of, each, n) ** 2 - np.bincount(of, each * each, n)
        return sigmoid(self.constant + linear + pairs / 2)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Structure statistics of each text, each as a step from 0 to ``STEPS_OF_STATISTIC - 1``."""
    found = [np.zeros((0, len(STATISTICS)))]
    for words in words_of(texts):
        data, bounds = words.data, words.bounds
        size = np.maximum(np.diff(bounds), 1)
        sign = _SIGN[data]

        def share(marks: np.ndarray) -> np.ndarray:
            total = np.append(0, np.cumsum(marks))
            return (total[bounds[1:]] - total[bounds[:-1]]) / size

        n_words, hashed, text = np.maximum(words.counts, 1), words.hashes(), words.text_of_word()
        again = (hashed[1:] == hashed[:-1]) & (text[1:] == text[:-1])
        shares = [share((data >= 65) & (data <= 90)), share(sign), share((data >= 48) & (data <= 57)), share(data == 32),
                  share(data == 10) * 10, share(data >= 128), np.bincount(text[1:][again], minlength=len(size)) / n_words,
                  share(np.append(False, sign[1:] & sign[:-1])[: len(data)])]
        length = np.bincount(text, words.end - words.start, len(size)) / n_words
        steps = [np.sqrt(np.minimum(s, 1)) * (STEPS_OF_STATISTIC - 1) for s in shares]
        found.append(np.column_stack([*steps, np.minimum(length, STEPS_OF_STATISTIC - 1), np.log2(np.diff(bounds) + 1) * 0.7]))
    return np.clip(np.concatenate(found), 0, STEPS_OF_STATISTIC - 1).astype(np.int64)


def with_steps(words: Rows, steps: np.ndarray) -> Rows:
    """The words' features, each counted as present, followed by one feature for each column of ``steps``."""
    n, each = steps.shape
    extra = (1 << FEATURE_BITS) + np.arange(each) * STEPS_OF_STATISTIC + steps
    of = np.concatenate([words.of(), np.repeat(np.arange(n), each)])
    order = np.argsort(of, kind="stable")
    index = np.concatenate([words.index, extra.reshape(-1)])[order]
    return Rows(words.first + np.arange(n + 1) * each, index, np.ones(len(index), np.float32))


def metadata_steps(columns: list[pa.Array]) -> list[np.ndarray]:
    """Numbers by their order of magnitude; 0 for unknown ones."""
    numbers = [np.nan_to_num(c.cast(pa.float64()).to_numpy(zero_copy_only=False), nan=-1.0) for c in columns]
    return [np.clip(np.where(x < 0, 0, 1 + np.log2(np.maximum(x, 0) + 1) * 0.7), 0, STEPS_OF_STATISTIC - 1).astype(np.int64) for x in numbers]


def fit(rows: Rows, label: np.ndarray, statistics: int, rate: float = 0.05) -> Machine:
    """Fits the machine by full-batch steps on the logistic loss; both labels weigh the same in choosing words."""
    size = (1 << FEATURE_BITS) + statistics * STEPS_OF_STATISTIC
    n, positive = len(label), label.sum()
    if not n:
        return Machine(0.0, np.zeros(size), np.zeros((size, RANK)))
    scale = label_relevance(rows, label, size)
    scale[1 << FEATURE_BITS:] = 1
    kept = scale[rows.index] > 0
    used, index = np.unique(rows.index[kept], return_inverse=True)
    of, x = rows.of()[kept], scale[rows.index[kept]]
    weights, vectors = np.zeros(len(used)), np.random.default_rng(7).normal(0, 0.02, (len(used), RANK))
    constant = float(np.log((positive + 0.5) / (n - positive + 0.5)))
    for_constant, for_weights, for_vectors = Adam(rate), Adam(rate), Adam(rate)
    for _ in range(STEPS):
        each = [v[index] * x for v in vectors.T]
        sums = [np.bincount(of, e, n) for e in each]
        pairs = sum(s**2 - np.bincount(of, e * e, n) for s, e in zip(sums, each)) / 2
        miss = (sigmoid(constant + np.bincount(of, weights[index] * x, n) + pairs) - label) / n
        weighted = miss[of] * x
        slope = np.column_stack([np.bincount(index, weighted * (s[of] - e), len(used)) for s, e in zip(sums, each)])
        constant -= for_constant.step(miss.sum())
        weights -= for_weights.step(np.bincount(index, weighted, len(used)) + 1e-5 * weights)
        vectors -= for_vectors.step(slope + 1e-4 * vectors)
    all_weights, all_vectors = np.zeros(size), np.zeros((size, RANK))
    all_weights[used], all_vectors[used] = weights * scale[used], vectors * scale[used, None]
    return Machine(constant, all_weights, all_vectors)


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _steps(texts: pa.Array) -> pa.Array:
    steps = text_statistics(texts)
    return pa.array(list(steps.astype(np.int32)), pa.list_(pa.int32()))


def train(docs: DataFrame, labels: DataFrame, label: str, metadata: tuple[str, ...] = (), text: str = "text",
          key: str = "doc_id", sample_rows: int = SAMPLE_ROWS) -> Machine:
    """The machine for the 0/1 column ``label`` of ``labels``; ``metadata`` are numeric columns of the documents."""
    columns = {"_label": F.col(label).cast("double"), "_steps": _steps(F.coalesce(F.col(text).cast("string"), F.lit("")))}
    table, words = labelled_sample(docs, labels.where(F.col(label).isNotNull()), text, key, columns | {m: F.col(m) for m in metadata}, sample_rows)
    steps = np.array(table["_steps"].to_pylist(), np.int64).reshape(len(table), len(STATISTICS))
    steps = np.column_stack([steps, *metadata_steps([table[m].combine_chunks() for m in metadata])])
    return fit(with_steps(words, steps), table["_label"].to_numpy().astype(float), steps.shape[1])


def quality(docs: DataFrame, machine: Machine, metadata: tuple[str, ...] = (), text: str = "text") -> Column:
    """Probability that a text is good."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    @F.arrow_udf("double")
    def score(texts: pa.Array, *numbers: pa.Array) -> pa.Array:
        steps = np.column_stack([text_statistics(texts), *metadata_steps(list(numbers))])
        found, at = [np.zeros(0)], 0
        for words in word_counts(texts):
            found.append(shared.value.score(with_steps(words, steps[at : at + len(words)])))
            at += len(words)
        return pa.array(np.concatenate(found))

    return score(docs[text].cast("string"), *(docs[m] for m in metadata))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned without the fifth of the ids that is held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "quality").where(~held_out)
    machine = train(docs, labels, "quality", ("n_chars",))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality(docs, machine, ("n_chars",)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
