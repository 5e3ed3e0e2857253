"""Token files: the raw ids of whole documents, and an index that finds each document by its key.

``write_token_files`` stores, under one folder,

* ``files/part=ids``: the payload. Documents follow each other in ascending key order, each ending with the end id, as
  little-endian unsigned integers without header or padding. A part file is a shard; the number in its name
  counts the shards. A training job can map such a file as one flat array. Spark's text writer makes these files
  (with the end id as its "line end"), so they reach any file system that Spark can write, and a retried task leaves no half file.
* ``files/part=entries``: for each document of the shard with the same number, two hashes of its key and the number of its ids.
* ``shards``: how many ids lie in each shard, and in all shards before it.
* ``index``: a minimal perfect hash of the keys. Keys are dealt into buckets by their hash. In a bucket, each level of
  the hash gives a key a place in a bit array; a key that is alone there keeps it, the others go on to the
  next level. The set bits up to a key's place count its slot, so a bucket of n keys has exactly n slots. A slot holds a
  fingerprint of the key, which tells absent keys apart (but for one in four thousand million), and where its ids lie.

``read_documents`` looks keys up in constant time each and cuts their ids out of the shards.

Defined cases: a null or empty text has the end id only. A null key is a key like any other and comes first. Rows that
share a key lie one after the other, ordered by text, and are read as one document. An empty table gives files without ids.
Other columns are ignored.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadgaze.llm.words import give_back_memory, mix
from roadgaze.session import broadcast_within, new_run_dir, reliable_checkpoint

END_ID = 2
#: Bytes of text behind each shard, on average.
SHARD_TEXT_BYTES = 32 << 20
KEYS_PER_BUCKET = 20_000
#: Places in a level's bit array for each key that is still without one.
PLACES_PER_KEY = 2
#: Words whose ids a task remembers before it starts anew.
KNOWN_WORDS = 1_000_000


# -- the index ---------------------------------------------------------------------------

def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(hashes[0] ^ mix(hashes[1] + np.uint64(level + 1))) % np.uint64(size)).astype(np.int64)


def build_hash(hashes: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The bit array of each level, and the slot of each key. ``hashes`` holds two 64-bit hashes of n distinct keys."""
    levels, slots, used = [], np.zeros(hashes.shape[1], np.int64), 0
    left = np.arange(hashes.shape[1])
    while len(left):
        size = PLACES_PER_KEY * len(left) + 8
        at = _places(hashes[:, left], len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        placed = alone[at]
        slots[left[placed]] = used + np.cumsum(alone)[at[placed]] - 1
        used += int(placed.sum())
        levels.append(alone)
        left = left[~placed]
    return levels, slots


def find_slots(hashes: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """The slot of each key; -1, or any slot, for keys that were not there when the hash was built."""
    slots, used = np.full(hashes.shape[1], -1, np.int64), 0
    left = np.arange(hashes.shape[1])
    for number, alone in enumerate(levels):
        at = _places(hashes[:, left], number, len(alone))
        placed = alone[at]
        slots[left[placed]] = used + np.cumsum(alone)[at[placed]] - 1
        used += int(alone.sum())
        left = left[~placed]
    return slots


def _hashes(table: pa.Table) -> np.ndarray:
    return np.stack([table[c].to_numpy() for c in ("hash", "second")]).view(np.uint64).reshape(2, -1)


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return (hashes[1] >> np.uint64(32)).astype(np.uint32)


def _index_bucket(entries: pa.Table) -> pa.Table:
    hashes = _hashes(entries)
    levels, slots = build_hash(hashes)
    order = np.argsort(slots)
    columns = {c: entries[c].to_numpy().astype(np.int64)[order].tobytes() for c in ("shard", "offset", "n_tokens")}
    return pa.table({
        "bucket": pa.array([entries["bucket"][0].as_py()], pa.int64()),
        "level_sizes": pa.array([[len(level) for level in levels]], pa.list_(pa.int64())),
        "levels": pa.array([np.packbits(np.concatenate(levels)).tobytes()], pa.binary()),
        "fingerprints": pa.array([_fingerprints(hashes)[order].tobytes()], pa.binary()),
        **{name: pa.array([values], pa.binary()) for name, values in columns.items()},
    })


INDEX_SCHEMA = ("bucket long, level_sizes array<long>, levels binary, fingerprints binary, shard binary, offset binary, n_tokens binary")


def _keyed(rows: DataFrame, key: Column) -> DataFrame:
    # The second hash starts from another value, so keys that share the first one don't share both.
    return rows.withColumns({"hash": F.xxhash64(key), "second": F.xxhash64(F.lit(1), key)})


# -- writing -----------------------------------------------------------------------------

# A run of letters ends before such a sign, whatever follows.
_SIGN_AFTER_LETTER = re.compile(r"([!-@\[-`{-~])(?<=[A-Za-z].)")


class _WordEncoder:
    """Encodes texts word by word, and each word once as long as it is remembered."""

    def __init__(self, tokenizer: Tokenizer, kind: str):
        self.tokenizer, self.kind = tokenizer, kind
        self.known: dict[str, bytes] = {}
        self.whole = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        # Ids that can only stand at the end of a word, where the vocabulary marks them.
        mark = json.loads(tokenizer.to_str())["model"].get("end_of_word_suffix")
        vocabulary = tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.last[[i for word, i in vocabulary.items() if mark and word.endswith(mark)]] = True

    def encode_each(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.kind).tobytes() for e in found]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each of ``words``, all made of letters. They are encoded as one text, which is cut where words end."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, self.kind)
        ends = ((np.flatnonzero(self.last[ids]) + 1) * ids.itemsize).tolist()
        if len(ends) != len(words):
            return self.encode_each(words)
        packed = ids.tobytes()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def encode(self, texts: list[str]) -> list[bytes]:
        # Texts with a special token are not cut, so that it stays whole.
        split = [[t] if any(token in t for token in self.whole) else _SIGN_AFTER_LETTER.sub(r" \1", t.replace("\n", " ")).split(" ") for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = set().union(*split).difference(self.known)
        letters = [word for word in new if word.isalpha()]
        others = list(new.difference(letters))
        self.known.update(zip(letters, self.encode_words(letters)))
        self.known.update(zip(others, self.encode_each(others)))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def encode_in_order(docs: DataFrame, tokenizer: str, end_id: int = END_ID, text: str = "text", key: str = "doc_id",
                    words_apart: bool = False, shard_text_bytes: int = SHARD_TEXT_BYTES) -> tuple[DataFrame, int]:
    """``part``, ``number`` and ``value``: the packed ids of each document (without the end id), and one row of entries; and the bytes of an id.

    Each partition is a shard. ``tokenizer`` is the JSON text of a tokenizer. With ``words_apart``, each distinct word
    is encoded once in a task; this is right for tokenizers that drop white space and keep runs of letters apart from other signs.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(F.col(text).cast("string")))).first()[0] or 0
    ordered = _keyed(docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")), F.col("key"))
    ordered = ordered.repartitionByRange(max(1, -(-size // shard_text_bytes)), "key").sortWithinPartitions("key", "text")
    largest = max(Tokenizer.from_str(tokenizer).get_vocab().values(), default=0)
    kind = "<u2" if max(largest, end_id) < 1 << 16 else "<u4"
    shared = spark.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Tasks already use every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, entries, number = _WordEncoder(Tokenizer.from_str(shared.value), kind), [], 0
        for batch in batches:
            for row in range(0, len(batch), 256):
                texts, first, second = (c.slice(row, 256) for c in batch.columns)
                texts = texts.to_pylist()
                ids = encoder.encode(texts) if words_apart else encoder.encode_each(texts)
                counts = np.array([len(i) for i in ids], np.int64) // np.dtype(kind).itemsize + 1
                entries.append(np.stack([first.to_numpy(), second.to_numpy(), counts], 1))
                yield pa.RecordBatch.from_arrays([pa.array(["ids"] * len(ids)), pa.array(np.arange(number, number + len(ids))), pa.array(ids, pa.binary())], names)
                number += len(ids)
        if entries:
            yield pa.RecordBatch.from_arrays([pa.array(["entries"]), pa.array([0]), pa.array([np.concatenate(entries).tobytes()])], names)
        encoder.known.clear()
        give_back_memory()

    names = ["part", "number", "value"]
    return ordered.select("text", "hash", "second").mapInArrow(encode, "part string, number long, value binary"), np.dtype(kind).itemsize


def _read_entries(files: DataFrame, id_bytes: int) -> DataFrame:
    """``shard``, ``hash``, ``second``, ``offset`` in the shard and ``n_tokens`` of each document."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(*batch.columns):
                # The end id closes this file, too.
                rows = np.frombuffer(content.as_py()[:-id_bytes], np.int64).reshape(-1, 3)
                columns = [np.full(len(rows), shard.as_py()), rows[:, 0], rows[:, 1], np.cumsum(rows[:, 2]) - rows[:, 2], rows[:, 2]]
                yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], ["shard", "hash", "second", "offset", "n_tokens"])

    return files.mapInArrow(entries, "shard long, hash long, second long, offset long, n_tokens long")


def _shard_files(spark: SparkSession, path: str, part: str) -> DataFrame:
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{path}/files/part={part}")
    return files.select(F.regexp_extract("path", r"/part-(\d+)[^/]*$", 1).cast("long").alias("shard"), "content")


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID, text: str = "text", key: str = "doc_id",
                      words_apart: bool = False, shard_text_bytes: int = SHARD_TEXT_BYTES) -> None:
    """Encode every text and write payload, shard table and index to a new folder; see ``encode_in_order``."""
    spark = docs.sparkSession
    encoded, id_bytes = encode_in_order(docs, tokenizer, end_id, text, key, words_apart, shard_text_bytes)
    end = end_id.to_bytes(id_bytes, "little").decode("latin-1")
    encoded.sortWithinPartitions("part", "number").select("part", F.col("value").cast("string").alias("value")).write.mode("errorifexists").option(
        "encoding", "ISO-8859-1").option("lineSep", end).partitionBy("part").text(f"{path}/files")

    if docs.isEmpty():
        entries = spark.createDataFrame([], "shard long, hash long, second long, offset long, n_tokens long")
    else:
        entries = reliable_checkpoint(_read_entries(_shard_files(spark, path, "entries"), id_bytes))
    buckets = -(-entries.count() // KEYS_PER_BUCKET) or 1
    # One short row for each shard.
    before = F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    entries.groupBy("shard").agg(F.sum("n_tokens").alias("n_ids")).select(
        "shard", F.coalesce(before, F.lit(0)).alias("ids_before"), "n_ids", F.lit(id_bytes).alias("id_bytes"),
        F.lit(buckets).cast("long").alias("buckets")).write.mode("errorifexists").parquet(f"{path}/shards")
    # Rows that share a key lie in one shard, one after the other.
    one = entries.groupBy("hash", "second").agg(F.min("shard").alias("shard"), F.min("offset").alias("offset"), F.sum("n_tokens").alias("n_tokens"))
    one.withColumn("bucket", F.pmod("hash", F.lit(buckets))).groupBy("bucket").applyInArrow(_index_bucket, INDEX_SCHEMA).write.mode("errorifexists").parquet(f"{path}/index")


# -- reading -----------------------------------------------------------------------------

def _look_up(keys: pa.Table, index: pa.Table) -> pa.Table:
    """Keys of one bucket with the place of their ids; absent keys are left out."""
    if not len(index):
        return keys.select(["key"]).slice(0, 0).append_column("shard", pa.array([], pa.int64())).append_column(
            "offset", pa.array([], pa.int64())).append_column("n_tokens", pa.array([], pa.int64()))
    row = index.to_pylist()[0]
    bounds = np.append(0, np.cumsum(np.array(row["level_sizes"], np.int64)))
    bits = np.unpackbits(np.frombuffer(row["levels"], np.uint8)).astype(bool)
    hashes = _hashes(keys)
    slots = find_slots(hashes, [bits[a:b] for a, b in zip(bounds, bounds[1:])])
    there = (slots >= 0) & (np.frombuffer(row["fingerprints"], np.uint32)[slots] == _fingerprints(hashes))
    found = keys.select(["key"]).filter(pa.array(there))
    for name in ("shard", "offset", "n_tokens"):
        found = found.append_column(name, pa.array(np.frombuffer(row[name], np.int64)[slots[there]]))
    return found


def read_documents(spark: SparkSession, path: str, keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key``, ``start`` and ``token_ids`` of each of ``keys`` that was written to the token files under ``path``.

    ``start`` counts the ids of all documents before it. ``token_ids`` are packed as little-endian unsigned
    32-bit integers and end with the end id.
    """
    shards = spark.read.parquet(f"{path}/shards")
    about = shards.first()
    kind = keys.schema[key].dataType.simpleString()
    if about is None:
        return spark.createDataFrame([], f"`{key}` {kind}, start long, token_ids binary")
    id_bytes = about["id_bytes"]
    wanted = _keyed(keys.select(F.col(key).alias("key")).distinct(), F.col("key")).withColumn("bucket", F.pmod("hash", F.lit(about["buckets"])))
    found = wanted.groupBy("bucket").cogroup(spark.read.parquet(f"{path}/index").groupBy("bucket")).applyInArrow(
        _look_up, f"key {kind}, shard long, offset long, n_tokens long")
    # A shard's size bounds its list.
    lists = found.groupBy("shard").agg(F.collect_list(F.struct("key", "offset", "n_tokens")).alias("documents"))
    lists = reliable_checkpoint(lists.join(shards.select("shard", "ids_before"), "shard"))
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, documents, before in zip(*(batch.column(i) for i in range(3))):
                ids = np.frombuffer(content.as_buffer(), f"<u{id_bytes}")
                documents = documents.values
                for row in range(0, len(documents), 1000):
                    names, offsets, counts = documents.slice(row, 1000).flatten()
                    found = [ids[a : a + n].astype("<u4").tobytes() for a, n in zip(offsets.to_pylist(), counts.to_pylist())]
                    starts = offsets.to_numpy() + before.as_py()
                    yield pa.RecordBatch.from_arrays([names, pa.array(starts), pa.array(found, pa.binary())], [key, "start", "token_ids"])
        give_back_memory()

    return _shard_files(spark, path, "ids").join(broadcast_within(lists), "shard").select("content", "documents", "ids_before").mapInArrow(
        cut, f"`{key}` {kind}, start long, token_ids binary")


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write every document's ids to token files, read them back, and return where each document lies and a checksum."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as file:
        tokenizer = file.read()
    path = new_run_dir(spark, "token_files")
    write_token_files(docs, tokenizer, path, words_apart=True)
    return read_documents(spark, path, docs.select("doc_id")).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32"))


def default_tokenizer() -> str:
    """The tokenizer for lower-case words in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
