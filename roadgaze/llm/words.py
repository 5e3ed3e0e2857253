"""Word and shingle hashes of many texts at once, computed with NumPy on Arrow's text buffers.

A word is a run of letters, digits and non-ASCII characters; A-Z are lower-cased. A span of
bytes is hashed as a polynomial over 2**64, so that one running sum gives the hash of every word
or word start. Work arrays hold about 40 bytes for each byte of text, so texts are taken in
chunks of ``CHUNK_BYTES``; only a single longer text makes a chunk larger.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Tasks share their executor's memory, so freed text buffers go back to the system at once.
pa.set_memory_pool(pa.system_memory_pool())

CHUNK_BYTES = 1 << 18
SHINGLE_WORDS = 5

_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
_NEXT_WORD = 0xD6E8FEB86659FD93

_ASCII_WORD = b"abcdefghijklmnopqrstuvwxyz0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"
IS_WORD = np.zeros(256, bool)
IS_WORD[list(_ASCII_WORD)] = True
IS_WORD[128:] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def give_back_memory() -> None:
    """Returns freed memory to the system, where the C library can; a worker else keeps it for its next task."""
    if _trim:
        _trim(0)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[int, np.ndarray] = {}


def power_table(base: int, length: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < length:
        table = np.full(max(length, CHUNK_BYTES + 1), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if length <= CHUNK_BYTES + 1:
            _powers[base] = table
    return table


class Words(NamedTuple):
    """Words of a chunk of texts. ``first[i]:first[i + 1]`` are the words of text ``i``."""

    rows: slice
    data: np.ndarray
    bounds: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    sums: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, first_bytes: int | None = None) -> np.ndarray:
        """Hash of each word, or of its first bytes."""
        end = self.end if first_bytes is None else np.minimum(self.end, self.start + first_bytes)
        return mix((self.sums[end] - self.sums[self.start]) * power_table(INVERSE, len(self.sums))[self.start])

    def shingles(self, size: int = SHINGLE_WORDS, short: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, text and first word of each run of ``size`` words.

        With ``short``, a text of fewer words, but not none, has one run of all its words.
        """
        words = self.hashes()
        total = np.zeros(len(words), np.uint64)
        text = self.text_of_word()
        left = self.first[1:][text] - np.arange(len(words)) if len(words) else np.zeros(0, np.int64)
        factor = 1
        for step in range(size):
            here = words[step:] * np.uint64(factor)
            if step:
                here[left[: len(here)] <= step] = 0
            total[: len(here)] += here
            factor = factor * _NEXT_WORD % (1 << 64)
        whole = left >= size
        if short:
            begins = self.first[:-1][(self.counts > 0) & (self.counts < size)]
            whole[begins] = True
        at = np.flatnonzero(whole)
        return mix(total[at]), text[at], at


def text_chunks(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Rows, bytes and text bounds of consecutive chunks of a string array; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, row + 1), len(texts))
        yield slice(row, last), data[bounds[row] : bounds[last]], bounds[row : last + 1] - bounds[row]
        row = last
    give_back_memory()


def words_of(texts: pa.Array) -> Iterator[Words]:
    """The words of ``texts``, chunk by chunk."""
    for rows, data, bounds in text_chunks(texts):
        inside = IS_WORD[data]
        if len(data):
            edge = np.empty(len(data) + 1, bool)
            edge[0], edge[-1] = inside[0], inside[-1]
            np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
            cuts = bounds[1:-1]
            cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
            # A word that ends where the next text starts with a word: both an end and a start.
            split = cuts[inside[cuts - 1] & inside[cuts]]
            edges = np.flatnonzero(edge)
            if len(split):
                edges = np.sort(np.concatenate([edges, split, split]))
        else:
            edges = np.zeros(0, np.int64)
        start, end = edges[0::2], edges[1::2]
        values = BYTE_VALUE[LOWER[data]]
        values *= power_table(BASE, len(data) + 1)[: len(data)]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values, out=sums[1:])
        yield Words(rows, data, bounds, np.searchsorted(start, bounds), start, end, sums)
