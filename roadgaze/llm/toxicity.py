"""Toxicity categories from a classifier chain over hashed words.

The categories are the kinds of toxicity, then toxicity itself. Where labels only flag texts as toxic, the
kinds are groups of flagged texts that share telling words. Categories are predicted one after another. Each has a linear model of the words and of the
probabilities of all earlier categories. In training, those probabilities come from models that
were fitted without the row's own fold, so that later models see them as good as they will be on
new texts. The chain is fitted on a bounded sample of labelled rows and scores every text whole.

Defined cases: a null or empty text is scored by the models' constants alone. Without labelled rows,
or without a positive one, a category has probability 0. Repeated rows get equal scores.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgaze.llm.features import FEATURE_BITS, SAMPLE_ROWS, Adam, Rows, label_relevance, labelled_sample, sigmoid, word_counts

FOLDS = 3
STEPS = 60
#: Probability of being toxic from which a document is rejected.
REJECT_FROM = 0.3

#: Kinds that flagged texts are grouped into, the most frequent one first.
KINDS = 2
CATEGORIES = (*(f"kind_{n + 1}" for n in range(KINDS)), "toxic")
GROUPING_ROUNDS = 10


class Link(NamedTuple):
    """One linear model: weights of the words, of the earlier categories, and a constant."""

    words: np.ndarray
    earlier: np.ndarray
    constant: float

    def probability(self, rows: Rows, earlier: np.ndarray) -> np.ndarray:
        if np.isneginf(self.constant):
            return np.zeros(len(rows))
        return sigmoid(np.bincount(rows.of(), self.words[rows.index], len(rows)) + earlier @ self.earlier + self.constant)


def fit_link(rows: Rows, earlier: np.ndarray, label: np.ndarray, rate: float = 0.3) -> Link:
    """Logistic regression on the presence of words and on earlier probabilities."""
    size, n, positive = 1 << FEATURE_BITS, len(label), label.sum()
    if not positive:
        return Link(np.zeros(size), np.zeros(earlier.shape[1]), -np.inf)
    scale = label_relevance(rows, label, size)
    kept = scale[rows.index] > 0
    used, index = np.unique(rows.index[kept], return_inverse=True)
    of, scale = rows.of()[kept], scale[used]
    words, chain, constant = np.zeros(len(used)), np.zeros(earlier.shape[1]), float(np.log((positive + 0.5) / (n - positive + 0.5)))
    for_words, for_chain, for_constant = Adam(rate), Adam(rate), Adam(rate)
    for _ in range(STEPS):
        miss = (sigmoid(np.bincount(of, (words * scale)[index], n) + earlier @ chain + constant) - label) / n
        words -= for_words.step(np.bincount(index, miss[of], len(used)) * scale + 1e-3 / positive * words)
        chain -= for_chain.step(earlier.T @ miss + 1e-3 / positive * chain)
        constant -= for_constant.step(miss.sum())
    weights = np.zeros(size)
    weights[used] = words * scale
    return Link(weights, chain, float(constant))


def kinds_of_flagged(rows: Rows, flagged: np.ndarray, kinds: int = KINDS) -> np.ndarray:
    """A 0/1 column for each kind: flagged texts, grouped by the words that are more frequent in them than elsewhere.

    A text belongs to the group whose mean direction is closest. One without such words has no kind.
    """
    found, size = np.zeros((len(rows), kinds)), 1 << FEATURE_BITS
    which = np.flatnonzero(flagged == 1)
    mine = rows.take(which)
    often = np.bincount(mine.index, minlength=size) * len(rows) > np.bincount(rows.index, minlength=size) * len(mine)
    weight = label_relevance(rows, flagged, size) * often
    kept = weight[mine.index] > 0
    if not kept.any():
        return found
    used, index = np.unique(mine.index[kept], return_inverse=True)
    of, value = mine.of()[kept], weight[used][index]
    norm = np.sqrt(np.bincount(of, value**2, len(mine)))
    value = value / norm[of]

    def direction(members: np.ndarray) -> np.ndarray:
        total = np.bincount(index, value * members[of], len(used))
        return total / max(np.sqrt((total**2).sum()), 1e-9)

    def closeness(to: np.ndarray) -> np.ndarray:
        return np.bincount(of, value * to[index], len(mine))

    # The first group starts at the text with most to tell, each further one at the text farthest from those before.
    near = closeness(direction(np.arange(len(mine)) == norm.argmax()))[:, None]
    while near.shape[1] < kinds:
        farthest = np.where(norm > 0, near.max(1), np.inf).argmin()
        near = np.column_stack([near, closeness(direction(np.arange(len(mine)) == farthest))])
    for _ in range(GROUPING_ROUNDS):
        group = near.argmax(1)
        near = np.column_stack([closeness(direction(group == k)) for k in range(kinds)])
    group = near.argmax(1)
    order = np.argsort(-np.bincount(group[norm > 0], minlength=kinds), kind="stable")
    found[which[norm > 0], np.argsort(order)[group[norm > 0]]] = 1
    return found


def fit_chain(rows: Rows, labels: np.ndarray) -> list[Link]:
    """One model for each column of ``labels``, in order."""
    chain, earlier = [], np.zeros((len(rows), 0))
    fold = np.arange(len(rows)) % FOLDS
    for label in labels.T:
        chain.append(fit_link(rows, earlier, label))
        held_out = np.zeros(len(rows))
        for f in range(FOLDS):
            fit, rest = np.flatnonzero(fold != f), np.flatnonzero(fold == f)
            held_out[rest] = fit_link(rows.take(fit), earlier[fit], label[fit]).probability(rows.take(rest), earlier[rest])
        earlier = np.column_stack([earlier, held_out])
    return chain


def chain_probabilities(chain: list[Link], rows: Rows) -> np.ndarray:
    """Probability of every category for every row, each from the words and the ones before it."""
    found = np.zeros((len(rows), 0))
    for link in chain:
        found = np.column_stack([found, link.probability(rows, found)])
    return found


def train(docs: DataFrame, labels: DataFrame, categories: dict[str, Column], text: str = "text", key: str = "doc_id",
          sample_rows: int = SAMPLE_ROWS, kinds: int = 0) -> list[Link]:
    """The chain for ``categories``: a name and a 0/1 expression over documents and labels for each, null for unknown.

    With ``kinds``, so many kinds of the last category come before all others.
    """
    table, rows = labelled_sample(docs, labels, text, key, {n: c.cast("double") for n, c in categories.items()}, sample_rows)
    targets = np.column_stack([table[n].to_numpy().astype(float) for n in categories]) if len(table) else np.zeros((0, len(categories)))
    known = np.flatnonzero(~np.isnan(targets).any(1))
    rows, targets = rows.take(known), targets[known]
    if kinds:
        targets = np.column_stack([kinds_of_flagged(rows, targets[:, -1], kinds), targets])
    return fit_chain(rows, targets)


def toxicity(docs: DataFrame, chain: list[Link], names: tuple[str, ...], text: str = "text") -> Column:
    """A struct column with the probability of every category."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    fields = ", ".join(f"`{n}`: double" for n in names)

    @F.arrow_udf(f"struct<{fields}>")
    def score(texts: pa.Array) -> pa.Array:
        found = [chain_probabilities(shared.value, rows) for rows in word_counts(texts)]
        found = np.concatenate(found) if found else np.zeros((0, len(names)))
        return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in found.T], list(names))

    return score(docs[text].cast("string"))


def train_on_flags(docs: DataFrame, labels: DataFrame) -> list[Link]:
    """The chain for ``CATEGORIES``, from labels that only say whether a text is ``toxic``."""
    return train(docs, labels.select("doc_id", "toxic"), {"toxic": F.col("toxic")}, kinds=KINDS)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of each category for every document, and whether it is to be rejected."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    chain = train_on_flags(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = docs.select("doc_id", toxicity(docs, chain, CATEGORIES).alias("p"))
    return scored.select("doc_id", *(F.col(f"p.{c}").alias(f"{c}_probability") for c in CATEGORIES),
                         (F.col("p.toxic") >= REJECT_FROM).alias("rejected"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not rejected, with their columns."""
    chain = train_on_flags(docs, labels)
    return docs.where(toxicity(docs, chain, CATEGORIES)["toxic"] < REJECT_FROM)
