"""Naive Bayes on gray frames of any size, up to full camera frames, without a row or an array column for each pixel.

Frames stay packed as bytes and are brought to the wanted size inside the task that reads them. Each task adds up its
frames in NumPy arrays and passes on one sum for each label and range of positions.
The model is the one of ``naive_bayes``: smoothing 1, ties to the smaller label.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Positions whose sums travel together, so that a task adds up a bounded part of each label's frames.
POSITIONS_TOGETHER = 8_192
SUMS = "label double, part int, n long, sums binary, squares binary"


@lru_cache(maxsize=64)
def source_positions(width: int, height: int, size: tuple[int, int]) -> np.ndarray:
    """For each pixel of the wanted size, row by row, the position of the nearest one in the source frame."""
    x = (2 * np.arange(size[0]) + 1) * width // (2 * size[0])
    y = (2 * np.arange(size[1]) + 1) * height // (2 * size[1])
    return (y[:, None] * width + x).ravel()


class ClassSums(NamedTuple):
    """Frames of each label, and the sums and sums of squares of each pixel over them."""

    labels: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    squares: np.ndarray


def _frames(batch: pa.RecordBatch, size: tuple[int, int]) -> Iterator[tuple[float, np.ndarray]]:
    for label, width, height, gray in zip(*(batch.column(batch.schema.get_field_index(c)) for c in ("label", "width", "height", "gray"))):
        yield label.as_py(), np.frombuffer(gray.as_buffer(), np.uint8)[source_positions(width.as_py(), height.as_py(), size)]


def _add_parts(parts: pa.Table) -> pa.Table:
    sums, squares = (sum(np.frombuffer(v.as_buffer(), np.int64) for v in parts[c]) for c in ("sums", "squares"))
    return pa.table({"label": parts["label"][:1], "part": parts["part"][:1], "n": [sum(parts["n"].to_pylist())],
                     "sums": pa.array([sums.tobytes()], pa.binary()), "squares": pa.array([squares.tobytes()], pa.binary())})


def class_sums(frames: DataFrame, size: tuple[int, int]) -> ClassSums:
    """Sums over ``frames`` (``label, width, height, gray``). The result is as large as the model, whatever the number of frames."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for label, frame in _frames(batch, size):
                total = totals.setdefault(label, [0, np.zeros(len(frame), np.int64), np.zeros(len(frame), np.int64)])
                total[0] += 1
                total[1] += frame
                total[2] += frame.astype(np.int64) ** 2
        for label, (n, sums, squares) in totals.items():
            starts = range(0, len(sums), POSITIONS_TOGETHER)
            parts = [[pa.scalar(a[s : s + POSITIONS_TOGETHER].tobytes(), pa.binary()) for s in starts] for a in (sums, squares)]
            yield pa.RecordBatch.from_arrays([
                pa.array([label] * len(starts), pa.float64()), pa.array(range(len(starts)), pa.int32()), pa.array([n] * len(starts), pa.int64()),
                *(pa.array([p.as_py() for p in part], pa.binary()) for part in parts)], ["label", "part", "n", "sums", "squares"])

    parts = frames.select("label", "width", "height", "gray").mapInArrow(add, SUMS).groupBy("label", "part").applyInArrow(_add_parts, SUMS)
    rows = sorted(parts.collect(), key=lambda r: (r.label, r.part))
    labels = sorted({r.label for r in rows})
    sums, squares = (np.array([np.concatenate([np.frombuffer(r[c], np.int64) for r in rows if r.label == k]) for k in labels]) for c in ("sums", "squares"))
    return ClassSums(np.array(labels), np.array([next(r.n for r in rows if r.label == k) for k in labels]), sums, squares)


def telling_positions(found: ClassSums, size: tuple[int, int], cells: tuple[int, int]) -> np.ndarray:
    """One position for each of ``cells`` across and down: where the labels' means lie furthest apart, measured by the spread within labels."""
    means = found.sums / found.counts[:, None]
    overall = found.sums.sum(0) / found.counts.sum()
    between = (found.counts[:, None] * (means - overall) ** 2).sum(0)
    within = (found.squares - found.sums * means).sum(0)
    x, y = np.arange(size[0]) * cells[0] // size[0], np.arange(size[1]) * cells[1] // size[1]
    cell = (y[:, None] * cells[0] + x).ravel()
    order = np.lexsort((np.arange(len(cell)), -between / (within + 1), cell))
    return order[np.unique(cell[order], return_index=True)[1]]


def predict(frames: DataFrame, found: ClassSums, size: tuple[int, int]) -> DataFrame:
    """``label`` and ``prediction`` of each of ``frames``."""
    sums = found.sums + 1.0
    theta = np.log(sums / sums.sum(1, keepdims=True))
    prior = np.log((found.counts + 1.0) / (found.counts.sum() + len(found.counts)))
    model = frames.sparkSession.sparkContext.broadcast((found.labels, prior, theta))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, prior, theta = model.value
        for batch in batches:
            scored = [(label, labels[np.argmax(prior + theta @ frame.astype(float))]) for label, frame in _frames(batch, size)]
            yield pa.RecordBatch.from_arrays([pa.array([s[i] for s in scored], pa.float64()) for i in (0, 1)], ["label", "prediction"])

    return frames.select("label", "width", "height", "gray").mapInArrow(score, "label double, prediction double")


def pixels_at(positions: np.ndarray, size: tuple[int, int]) -> Column:
    """The pixels at ``positions`` of a frame brought to ``size``, as features; the frame itself isn't made."""

    @F.pandas_udf("array<double>")
    def pick(gray: pd.Series, width: pd.Series, height: pd.Series) -> pd.Series:
        return pd.Series([np.frombuffer(g, np.uint8)[source_positions(w, h, size)[positions]].astype(float) for g, w, h in zip(gray, width, height)], dtype=object)

    return pick("gray", "width", "height")
