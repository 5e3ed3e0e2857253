"""Byte-level BPE encoding that merges each distinct word of the corpus once, and its decoding.

Texts are taken in blocks of about ``BLOCK_CHARS`` characters. In a block, every pre-token gets
the number of its distinct word, so a text is a list of word numbers by position. The distinct
words of all blocks are shuffled by word, merged once each, and their token ids are joined back to
the blocks, where each text is put together by position. The text itself is never shuffled.

A null text counts as empty and has no tokens. Repeated rows give repeated results. Ids are kept
as they are, nulls included.
"""

from __future__ import annotations

import base64
import os
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgaze.llm.words import BASE, INVERSE, give_back_memory, mix, power_table

#: How byte-level BPE vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BLOCK_CHARS = 6_000_000
CHUNK_CHARS = 250_000
WORD_BUCKETS_PER_PARTITION = 4

OTHER, LETTER, NUMBER, SPACE, BETWEEN = range(5)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other."""
    kinds = {"L": LETTER, "N": NUMBER}
    classes = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)], np.uint8)
    spaces = [c for c in range(0x3001) if chr(c).isspace() and not 0x1C <= c <= 0x1F]
    classes[spaces] = SPACE
    return classes


@lru_cache(maxsize=1)
def _character_values() -> np.ndarray:
    return mix(np.arange(1, sys.maxunicode + 2, dtype=np.uint64))


def pre_token_starts(points: np.ndarray, between: np.ndarray) -> np.ndarray:
    """Marks the characters at which ``SPLIT_PATTERN`` begins a match.

    ``points`` are the code points of several texts; ``between`` are the positions of the
    characters that part them, one behind each text.
    """
    classes = character_classes()[points]
    classes[between] = BETWEEN
    marks = np.empty(len(points), bool)
    marks[0] = True
    np.not_equal(classes[1:], classes[:-1], out=marks[1:])
    starts = np.flatnonzero(marks)
    ends = np.append(starts[1:], len(points))
    kinds = classes[starts]
    visible = kinds < SPACE
    # One blank belongs to the letters, numbers or signs behind it.
    before = points[np.maximum(starts - 1, 0)] == 32
    before &= (starts > 0) & (classes[np.maximum(starts - 1, 0)] == SPACE)
    marks[starts[visible & before]] = False
    # Of a run of white space before such characters, the last one stands alone.
    marks[ends[:-1][(kinds[:-1] == SPACE) & visible[1:]] - 1] = True
    # English endings behind an apostrophe.
    sign = np.flatnonzero((kinds[:-1] == OTHER) & (kinds[1:] == LETTER) & (ends - starts == 1)[:-1] & ~before[:-1])
    sign = sign[points[starts[sign]] == ord("'")]
    if len(sign):
        letters, length = ends[sign], (ends - starts)[sign + 1]
        one, two = points[letters], points[np.minimum(letters + 1, len(points) - 1)]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(sign), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        long &= length >= 2
        marks[letters[short | long]] = False
        marks[letters[short] + 1] = True
        marks[letters[long] + 2] = True
    marks[between] = True
    return marks


def number_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Pre-token counts of the texts, the word number of every pre-token in order, and the words."""
    counts, hashes, samples, chunk, size = [], [], [], [], 0

    def take() -> None:
        joined = "\0".join(chunk) + "\0"
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        between = np.cumsum([len(t) + 1 for t in chunk]) - 1
        starts = np.flatnonzero(pre_token_starts(points, between))
        ends = np.append(starts[1:], len(points))
        sums = np.zeros(len(points) + 1, np.uint64)
        np.cumsum(_character_values()[points] * power_table(BASE, len(points))[: len(points)], out=sums[1:])
        own = np.ones(len(starts), bool)
        last = np.searchsorted(starts, between)
        own[last] = False
        counts.append(np.diff(last, prepend=-1) - 1)
        starts, ends = starts[own], ends[own]
        values = mix((sums[ends] - sums[starts]) * power_table(INVERSE, len(points))[starts])
        # The words that the chunk has are kept as text, each once.
        codes, distinct = pd.factorize(values)
        first = np.empty(len(distinct), np.int64)
        first[codes[::-1]] = np.arange(len(codes))[::-1]
        hashes.append((codes.astype(np.int32), distinct))
        samples.append([joined[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())])

    for text in texts:
        chunk.append(text)
        size += len(text) + 1
        if size >= CHUNK_CHARS:
            take()
            chunk, size = [], 0
    if chunk:
        take()
    if not hashes:
        return np.zeros(0, np.int64), np.zeros(0, np.int32), []
    codes, distinct = pd.factorize(np.concatenate([d for _, d in hashes]))
    words: list[str] = [""] * len(distinct)
    numbers, at = [], 0
    for (own, d), sample in zip(hashes, samples):
        table = codes[at : at + len(d)]
        for number, word in zip(table.tolist(), sample):
            words[number] = word
        numbers.append(table[own].astype(np.int32))
        at += len(d)
    return np.concatenate(counts), np.concatenate(numbers), words


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a ``.tiktoken`` file: a token in base 64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def _lists(values: np.ndarray, lengths: np.ndarray, take: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Lists ``take`` of a ragged array, joined to one binary value for each of ``counts`` of them."""
    each = lengths[take]
    before = np.cumsum(each) - each
    joined = values[np.repeat((np.cumsum(lengths) - lengths)[take] - before, each) + np.arange(each.sum())]
    bounds = np.append(0, np.cumsum(each))[np.append(0, np.cumsum(counts))] * joined.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(joined)]).cast(pa.binary())


def packed(values, kind: type) -> bytes:
    """Numbers in little space: their first bytes together, then their second ones, and so on, compressed."""
    values = np.ascontiguousarray(values, kind)
    return zstandard.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes())


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).reshape(-1)


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", key: str = "doc_id",
           block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Token ids of every text: ``key`` and ``token_ids``, packed as little-endian unsigned 32-bit integers.

    ``ranks`` is a vocabulary of fixed size and is sent to every task. Smaller blocks take less
    memory in each task, but list common words more often and so shuffle more.
    """
    spark = docs.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    buckets = parts * WORD_BUCKETS_PER_PARTITION
    vocabulary = spark.sparkContext.broadcast(ranks)
    kind = docs.schema[key].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch.column(1)
            sizes = np.cumsum(pc.utf8_length(texts.fill_null("")).to_numpy(zero_copy_only=False).astype(np.int64))
            row = 0
            while row < len(texts):
                done = sizes[row - 1] if row else 0
                last = max(row + 1, int(np.searchsorted(sizes, done + block_chars, "right")))
                counts, numbers, words = number_words([t or "" for t in texts.slice(row, last - row).to_pylist()])
                block = (part << 32) + number
                number += 1
                hashed = pd.util.hash_array(np.array(words, object), categorize=False) if words else np.zeros(0, np.uint64)
                # Words are numbered by bucket and name, so a bucket needs no list of numbers.
                bucket = (hashed % np.uint64(buckets)).astype(np.int32)
                order = np.array(sorted(range(len(words)), key=words.__getitem__), np.int64)
                order = order[np.argsort(bucket[order], kind="stable")]
                place = np.empty(len(words), np.int32)
                place[order] = np.arange(len(words))
                used, first = np.unique(bucket[order], return_index=True)
                edges = [*first.tolist(), len(words)]
                named = [[words[i].encode() for i in order[a:b].tolist()] for a, b in zip(edges, edges[1:])]
                n = len(used)
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([block] * (n + 1), pa.int64()),
                    "bucket": pa.array([*used.tolist(), None], pa.int32()),
                    "first": pa.array([*first.tolist(), None], pa.int32()),
                    "lengths": pa.array([*(packed(list(map(len, w)), np.int32) for w in named), packed(counts, np.int32)], pa.binary()),
                    "content": pa.array([*(packed(np.frombuffer(b"".join(w), np.uint8), np.uint8) for w in named), packed(place[numbers], np.int32)], pa.binary()),
                    "keys": pa.array([*[None] * n, batch.column(0).slice(row, last - row).to_pylist()], pa.list_(batch.column(0).type)),
                })
                row = last
                del counts, numbers, words, hashed, bucket, order, place, named
                give_back_memory()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.value, special_tokens={})
        known: dict[bytes, list[int]] = {}
        for batch in batches:
            rows = {"block": [], "first": [], "lengths": [], "content": []}
            for block, first, lengths, content in zip(*(batch.column(c).to_pylist() for c in ("block", "first", "lengths", "content"))):
                ends = np.cumsum(unpacked(lengths, np.int32)).tolist()
                content = unpacked(content, np.uint8).tobytes()
                words = [content[a:b] for a, b in zip([0, *ends], ends)]
                for word in words:
                    if word not in known:
                        known[word] = encoding.encode_ordinary(word.decode())
                found = [known[word] for word in words]
                rows["block"].append(block)
                rows["first"].append(first)
                rows["lengths"].append(packed(list(map(len, found)), np.int32))
                rows["content"].append(packed([i for ids in found for i in ids], np.uint32))
            yield pa.RecordBatch.from_pydict(rows, pa.schema([("block", pa.int64()), ("first", pa.int32()), ("lengths", pa.binary()), ("content", pa.binary())]))
        known.clear()
        give_back_memory()

    def only_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(batch.column("bucket").is_valid()).select(["block", "bucket", "first", "lengths", "content"])

    def assemble(texts: pa.Table, merged: pa.Table) -> pa.Table:
        give_back_memory()
        texts = texts.filter(pc.is_null(texts["bucket"]))
        merged = merged.sort_by("first")
        lengths, ids = (np.concatenate([np.zeros(0, kind), *(unpacked(v, kind) for v in merged[c].to_pylist())])
                        for c, kind in (("lengths", np.int32), ("content", np.uint32)))
        counts, numbers = (unpacked(texts[c][0].as_py(), np.int32) for c in ("lengths", "content"))
        ends = np.append(0, np.cumsum(counts))
        found = [_lists(ids, lengths.astype(np.int64), numbers[ends[row] : ends[min(row + 256, len(counts))]], counts[row : row + 256])
                 for row in range(0, len(counts), 256)]
        return pa.table({key: texts["keys"].combine_chunks().flatten(), "token_ids": pa.chunked_array(found, pa.binary())})

    columns = "first int, lengths binary, content binary"
    by_block = docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(
        blocks, f"block long, bucket int, {columns}, keys array<{kind}>").repartition(parts, "block")
    words = by_block.mapInArrow(only_words, f"block long, bucket int, {columns}").repartition(parts, "bucket")
    merged = words.mapInArrow(merge, f"block long, {columns}")
    return by_block.groupBy("block").cogroup(merged.groupBy("block")).applyInArrow(assemble, f"`{key}` {kind}, token_ids binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int], token_ids: str = "token_ids") -> DataFrame:
    """Adds ``decoded``, the bytes of the tokens, by joining the fixed-size table of token bytes in each task."""
    tokens = sorted(ranks, key=ranks.get)
    table = np.full(max(ranks.values(), default=-1) + 1, -1, np.int64)
    table[[ranks[t] for t in tokens]] = np.arange(len(tokens))
    shared = encoded.sparkSession.sparkContext.broadcast((table, np.frombuffer(b"".join(tokens), np.uint8), np.array([len(t) for t in tokens], np.int64)))

    @F.arrow_udf("binary")
    def token_bytes(packed: pa.Array) -> pa.Array:
        place, data, lengths = shared.value
        out = []
        for row in range(0, len(packed), 256):
            values = packed.slice(row, 256).to_pylist()
            ids = np.frombuffer(b"".join(v or b"" for v in values), np.uint32)
            out.append(_lists(data, lengths, place[ids], np.array([len(v or b"") // 4 for v in values])))
        return pa.concat_arrays(out) if out else pa.array([], pa.binary())

    return encoded.withColumn("decoded", token_bytes(token_ids))


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of the token ids of every document and of the bytes that they decode to."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    ranks = read_ranks(vocabulary or default_vocabulary())
    return decode(encode(docs, ranks), ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def default_vocabulary() -> str:
    """The multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
