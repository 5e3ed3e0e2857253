"""Hard negatives: for each anchor and each of its positives, the most similar rows of other labels that are not too similar.

Vectors are scaled to whole numbers, and a score is an exact inner product. It is computed in a residue number
system: both matrices are reduced modulo up to three primes, multiplied in float64 (where such sums are exact), and
the scores are put together from their residues. Only as many primes are used as the lengths of the vectors ask for.

Anchors and rows are dealt into cells, each a bounded number of anchors with a share of the rows. A task reads a
cell's anchors, then its rows one batch after the other, and keeps no more than the best few rows of each anchor. Positives are found
first; each one then sets the window of scores that its negatives have to lie in.

Defined cases: rows without id, label or vector, or with a component that is null or not finite, take no part, nor do
vectors whose inner product with themselves needs more than 62 bits. Of vectors of unequal length, the shorter one
counts as filled up with zeros. Repeated rows count once. Rows that only share an id are rows of their own, but never a partner of the anchor with that id;
of several anchors with one id, the one with the smallest label, then vector, is taken.
Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadgaze.functions.arrow_arrays import int_array
from roadgaze.session import reliable_checkpoint

#: With residues of at most half a prime, sums of 256 products stay below 2**50, where float64 is exact and so is the rounding of their quotients.
PRIMES = (4194301, 4194287, 4194277)
EXACT_PRODUCTS = 256
LONGEST = 2.0**62

ANCHORS_PER_CELL = 4_096
ROWS_PER_CELL = 4_096
#: Scores that are computed at once.
SCORES_AT_ONCE = 1 << 18
NONE = np.iinfo(np.int64).min


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Residues between minus and plus half of the prime."""
    rest = values / prime
    np.rint(rest, out=rest)
    rest *= -prime
    rest += values
    return rest


def exact_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All inner products of the rows of two matrices of whole numbers (as floats), as 64-bit integers."""
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width], right[:, :width]
    # No product exceeds that of the greatest lengths.
    bound = 2 * np.sqrt((left * left).sum(1).max(initial=0)) * np.sqrt((right * right).sum(1).max(initial=0)) * 1.001 + 1
    used, covered = 0, 1.0
    while covered <= bound:
        covered *= PRIMES[used]
        used += 1
    digits = []
    for prime in PRIMES[:used]:
        a, b = _centred(left, prime), _centred(right, prime)
        rest = np.zeros((len(left), len(right)))
        for start in range(0, width, EXACT_PRODUCTS):
            rest = _centred(rest + a[:, start : start + EXACT_PRODUCTS] @ b[:, start : start + EXACT_PRODUCTS].T, prime)
        # The next digit of the score in the mixed base of the primes, again centred, so signs need no care.
        for known, smaller in zip(digits, PRIMES):
            rest = _centred((rest - known) * pow(smaller, -1, prime), prime)
        digits.append(rest)
    score = digits[-1].astype(np.int64)
    for number in range(len(digits) - 2, -1, -1):
        score = score * PRIMES[number] + digits[number].astype(np.int64)
    return score


class Best:
    """The ``count`` best rows of each of several lists: highest score first, then smallest id. A pair of id and score counts once.

    ``least`` holds the smallest score that each list takes. It rises to the last score of a full list, so that most later rows are passed over.
    """

    def __init__(self, least: np.ndarray, count: int):
        self.least, self.count = least, count
        self.kept = tuple(np.zeros(0, np.int64) for _ in range(3))
        self.new, self.waiting = [], 0

    def add(self, scores: np.ndarray, ids: np.ndarray, lists: np.ndarray, allowed: np.ndarray) -> None:
        """``scores`` and ``allowed`` have a row for each of ``lists`` and a column for each of ``ids``."""
        good = allowed & (scores >= self.least[lists][:, None])
        many = np.flatnonzero(np.count_nonzero(good, axis=1) > self.count)
        if len(many):
            found = np.where(good[many], scores[many], NONE)
            good[many] = found >= np.partition(found, -self.count, axis=1)[:, -self.count, None]
        row, column = np.nonzero(good)
        self.new.append((lists[row], scores[row, column], ids[column]))
        self.waiting += len(row)
        # Sorting only once as many rows wait as are kept bounds both memory and time.
        if self.waiting > len(self.kept[0]):
            self.rows()

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, score and id of the best rows so far."""
        lists, scores, ids = (np.concatenate(x) for x in zip(self.kept, *self.new))
        order = np.lexsort((ids, -scores, lists))
        lists, scores, ids = lists[order], scores[order], ids[order]
        new = np.ones(len(lists), bool)
        new[1:] = (lists[1:] != lists[:-1]) | (scores[1:] != scores[:-1]) | (ids[1:] != ids[:-1])
        lists, scores, ids = lists[new], scores[new], ids[new]
        rank = np.arange(len(lists)) - np.searchsorted(lists, lists)
        last = rank == self.count - 1
        self.least[lists[last]] = scores[last]
        kept = rank < self.count
        self.kept = lists[kept], scores[kept], ids[kept]
        self.new, self.waiting = [], 0
        return self.kept


def _matrix(vectors: pa.Array, scale: int) -> np.ndarray:
    """Scaled whole numbers, one row for each vector, shorter ones filled up with zeros."""
    lengths = np.diff(np.from_dlpack(vectors.offsets))
    flat = vectors.flatten()
    # DLPack has no decimals; for other numbers it spares each Python worker from loading pandas, as to_numpy would.
    numbers = flat.to_numpy(zero_copy_only=False) if pa.types.is_decimal(flat.type) else np.from_dlpack(flat)
    values = np.floor(numbers.astype(np.float64) * scale)
    out = np.zeros((len(vectors), int(lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


class Part(NamedTuple):
    """Some anchors or rows. ``positives`` are those of each anchor, once they are known."""

    ids: np.ndarray
    labels: np.ndarray
    matrix: np.ndarray
    positives: list


def _read(batch: pa.RecordBatch, scale: int) -> Part:
    ids, labels, vectors, positives = (batch.column(batch.schema.get_field_index(c)) for c in ("id", "label", "vector", "positives"))
    matrix = _matrix(vectors, scale)
    short = (matrix * matrix).sum(1) < LONGEST
    return Part(np.from_dlpack(ids)[short], np.from_dlpack(labels)[short], matrix[short], [p for p, s in zip(positives.to_pylist(), short) if s])


def _joined(parts: list[Part]) -> Part:
    width = max(p.matrix.shape[1] for p in parts)
    padded = [np.pad(p.matrix, ((0, 0), (0, width - p.matrix.shape[1]))) for p in parts]
    return Part(np.concatenate([p.ids for p in parts]), np.concatenate([p.labels for p in parts]), np.concatenate(padded), [x for p in parts for x in p.positives])


def _cells(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[tuple[int, Part, Part]]:
    """Number and anchors of each cell with its rows, slice by slice. In a cell, anchors come before rows."""
    cell, anchors = None, []
    for batch in batches:
        kinds = np.stack([np.from_dlpack(batch.column(0)), np.from_dlpack(batch.column(1))])
        edges = np.flatnonzero((kinds[:, 1:] != kinds[:, :-1]).any(0)) + 1
        for start, end in zip([0, *edges.tolist()], [*edges.tolist(), len(batch)]):
            if start == end:
                continue
            here, is_row = kinds[:, start].tolist()
            if here != cell:
                cell, anchors = here, []
            if not is_row:
                anchors.append(_read(batch.slice(start, end - start), scale))
            elif anchors:
                anchors = [_joined(anchors)]
                step = SCORES_AT_ONCE // (len(anchors[0].ids) + 1) + 1
                for row in range(start, end, step):
                    yield cell, anchors[0], _read(batch.slice(row, min(step, end - row)), scale)


def _search(dealt: DataFrame, scale: int, count: int, window: tuple[int, int] | None) -> DataFrame:
    """The best rows of each anchor in each cell: of its own label, or of others within the window of each of its positives."""

    def windows(anchors: Part) -> tuple[np.ndarray, np.ndarray]:
        """The smallest and the greatest score for each place among the positives and each anchor. No score fits where there is no positive."""
        low, high = np.full((2, max(map(len, anchors.positives), default=0), len(anchors.ids)), NONE)
        for anchor, found in enumerate(anchors.positives):
            for place, positive in enumerate(found):
                low[place, anchor] = -(-window[0] * positive["score"] // 100)
                high[place, anchor] = window[1] * positive["score"] // 100
        return low, high

    def add_positives(best: Best, anchors: Part, rows: Part) -> None:
        for label in np.intersect1d(anchors.labels, rows.labels):
            a, r = np.flatnonzero(anchors.labels == label), np.flatnonzero(rows.labels == label)
            best.add(exact_scores(anchors.matrix[a], rows.matrix[r]), rows.ids[r], a, anchors.ids[a, None] != rows.ids[r])

    def add_negatives(best: Best, anchors: Part, rows: Part, high: np.ndarray) -> None:
        scores = exact_scores(anchors.matrix, rows.matrix)
        other = (anchors.ids[:, None] != rows.ids) & (anchors.labels[:, None] != rows.labels)
        for place, highest in enumerate(high):
            best.add(scores, rows.ids, np.arange(len(anchors.ids)) + place * len(anchors.ids), other & (scores <= highest[:, None]))

    def rows_of(anchors: Part, best: Best) -> pa.RecordBatch:
        lists, scores, ids = best.rows()
        place, anchor = np.divmod(lists, max(1, len(anchors.ids)))
        positives = [anchors.positives[a][p] if window else {"score": None, "id": None} for a, p in zip(anchor.tolist(), place.tolist())]
        columns = {"anchor_id": anchors.ids[anchor].tolist(), "positive_score": [p["score"] for p in positives], "positive_id": [p["id"] for p in positives],
                   "id": ids.tolist(), "score": scores.tolist()}
        return pa.RecordBatch.from_arrays([int_array(c, np.int64) for c in columns.values()], list(columns))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = anchors = best = None
        for cell, found, rows in _cells(batches, scale):
            if cell != at:
                if best:
                    yield rows_of(anchors, best)
                at, anchors = cell, found
                low, high = windows(anchors) if window else (np.full(len(anchors.ids), NONE), None)
                best = Best(low.ravel(), count)
            if window:
                add_negatives(best, anchors, rows, high)
            else:
                add_positives(best, anchors, rows)
        if best:
            yield rows_of(anchors, best)

    return dealt.mapInArrow(search, "anchor_id long, positive_score long, positive_id long, id long, score long")


def hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
                   scale: int = 256, vector: str = "embedding", label: str = "label", key: str = "vec_id") -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    For each row where ``is_anchor`` holds: its best ``positives`` rows of the same label, and for each of these the best ``negatives`` rows of
    other labels whose score lies within ``window``, in percent of the positive's. Ties go to the smaller id.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"), is_anchor.alias("is_anchor"))
    rows = reliable_checkpoint(rows.distinct())
    sizes = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_anchor").alias("anchors")).first()
    lanes, groups = -(-sizes["rows"] // ROWS_PER_CELL) or 1, -(-sizes["anchors"] // ANCHORS_PER_CELL) or 1
    one = F.min(F.struct("label", "vector")).alias("one")
    anchors = rows.where("is_anchor").groupBy("id").agg(one).select("id", "one.*")

    def dealt(anchors: DataFrame) -> DataFrame:
        """Every anchor meets every row in one cell."""
        lane = F.pmod(F.xxhash64("id", "vector"), F.lit(lanes))
        to_groups = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
        to_lanes = F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))
        none = F.lit(None).cast(anchors.schema["positives"].dataType)
        both = anchors.withColumn("lane", to_lanes).select(
            (F.col("lane") * groups + F.pmod(F.xxhash64("id"), F.lit(groups))).alias("cell"), F.lit(0).cast("long").alias("is_row"), "id", "label", "vector", "positives"
        ).unionByName(rows.withColumn("group", to_groups).select(
            (lane * groups + F.col("group")).alias("cell"), F.lit(1).cast("long").alias("is_row"), "id", "label", "vector", none.alias("positives")))
        return both.repartitionByRange(lanes * groups, "cell").sortWithinPartitions("cell", "is_row")

    def best(found: DataFrame, lists: list[str], count: int) -> DataFrame:
        order = Window.partitionBy(*lists).orderBy(F.desc("score"), "id")
        return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    unknown = F.lit(None).cast("array<struct<score: long, id: long>>").alias("positives")
    near = best(_search(dealt(anchors.select("*", unknown)), scale, positives, None), ["anchor_id"], positives)
    lists = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("score", "id")).alias("positives"))
    known = reliable_checkpoint(anchors.join(lists, "id"))
    found = best(_search(dealt(known), scale, negatives, window), ["anchor_id", "positive_score", "positive_id"], negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
