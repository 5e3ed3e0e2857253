"""Context-triggered piecewise hashes: short fingerprints that stay alike when a text is edited in places.

A hash of the last seven bytes decides where a text is cut, so an edit moves only the cuts beside
it. Each piece gives one character. A fingerprint holds the block size, the pieces at that size, and
the pieces at twice the size: ``size:pieces:pieces``. Two fingerprints are compared by the edit
distance of pieces cut at the same size.

Defined cases: a null text counts as empty, whose fingerprint has no pieces. Equal texts have equal fingerprints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadgaze.llm.words import BASE, BYTE_VALUE, INVERSE, mix, power_table, text_chunks

WINDOW_BYTES = 7
SMALLEST_BLOCK = 3
PIECES = 64
_LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def block_sizes(lengths: np.ndarray) -> np.ndarray:
    """The smallest size, doubled until a text has about ``PIECES`` pieces at most."""
    doublings = np.ceil(np.log2(np.maximum(lengths / (SMALLEST_BLOCK * PIECES), 1)))
    return (SMALLEST_BLOCK * 2**doublings).astype(np.int64)


def fingerprint_texts(texts: pa.Array) -> list[str]:
    """The fingerprint of every text."""
    found = []
    for _, data, bounds in text_chunks(texts):
        n, lengths = len(data), np.diff(bounds)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(BYTE_VALUE[data] * power_table(BASE, n + 1)[:n], out=sums[1:])
        back = power_table(INVERSE, n + 1)
        begin = np.maximum(np.arange(1, n + 1) - WINDOW_BYTES, np.repeat(bounds[:-1], lengths))
        context = mix((sums[1:] - sums[begin]) * back[begin])
        sizes = block_sizes(lengths)
        pieces = []
        for size in (sizes, 2 * sizes):
            cut = context < np.repeat((2**64 // size.astype(object)).astype(np.uint64), lengths)
            cut[bounds[1:][lengths > 0] - 1] = True
            ends = np.flatnonzero(cut) + 1
            starts = np.append(0, ends[:-1]) if len(ends) else ends
            letters = _LETTERS[(mix((sums[ends] - sums[starts]) * back[starts]) >> np.uint64(58)).astype(np.int64)].tobytes().decode()
            edges = np.searchsorted(ends, bounds, "right").tolist()
            pieces.append([letters[a:b] for a, b in zip(edges, edges[1:])])
        found += [f"{size}:{a}:{b}" for size, a, b in zip(sizes.tolist(), *pieces)]
    return found


@F.arrow_udf(T.StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text of a string column."""
    return pa.array(fingerprint_texts(texts), pa.string())


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; 0 if no block size is common to them."""
    (size_a, one_a, two_a), (size_b, one_b, two_b) = ([F.split_part(x, F.lit(":"), F.lit(i)) for i in (1, 2, 3)] for x in (a, b))
    size_a, size_b = size_a.cast("long"), size_b.cast("long")

    def alike(x: Column, y: Column) -> Column:
        longest = F.greatest(F.length(x), F.length(y))
        return F.when(longest == 0, 1.0).otherwise(1 - F.levenshtein(x, y) / longest)

    return F.when(size_a == size_b, alike(one_a, one_b)).when(size_a == 2 * size_b, alike(one_a, two_b)).when(
        size_b == 2 * size_a, alike(two_a, one_b)).otherwise(0.0)
