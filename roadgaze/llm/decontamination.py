"""Finds benchmark items in documents by a prefix-filtered containment join.

An item's windows are its runs of 13 consecutive words, or the whole item if it has fewer. A window is a
set of shingles of up to five words, of which a document must contain all, so it must contain the
rarest one. Only documents with that shingle are joined to the window; the shingle's place must leave room for the
whole window, and the words are then compared one by one.

Documents are read once. A filter of fixed size, made from the hashes of all benchmark shingles, picks
the passages in which a match may lie, so documents without such a passage are never shuffled.

Defined cases: null or wordless texts have no words and no windows. An item without an id is the
item ''. Repeated items count once, repeated documents each. Extra columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadgaze.llm.words import LOWER, SHINGLE_WORDS, Words, words_of
from roadgaze.session import broadcast_within, reliable_checkpoint

WINDOW_WORDS = 13
#: A document is contaminated from one hit word in so many.
ONE_WORD_IN = 20
FILTER_BITS = 23

_PASSAGES = T.ArrayType(T.StructType().add("size", T.IntegerType()).add("start", T.IntegerType())
                        .add("words", T.ArrayType(T.StringType())).add("shingles", T.ArrayType(T.LongType())))


def _passages(words: Words, sizes: list[int], bits: np.ndarray | None) -> list[list[dict]]:
    """For each text, the runs of words whose shingles all pass the filter."""
    found: list[list[dict]] = [[] for _ in words.counts]
    text_bytes = None
    for size in sizes:
        shingles, text, at = words.shingles(size, short=False)
        if bits is not None:
            place = shingles >> np.uint64(64 - FILTER_BITS)
            passed = (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
            shingles, text, at = shingles[passed], text[passed], at[passed]
        if not len(at):
            continue
        text_bytes = LOWER[words.data].tobytes() if text_bytes is None else text_bytes
        breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(text) != 0)) + 1
        for a, b in zip([0, *breaks.tolist()], [*breaks.tolist(), len(at)]):
            first, row = int(at[a]), int(text[a])
            spans = zip(words.start[first : first + b - a + size - 1].tolist(), words.end[first : first + b - a + size - 1].tolist())
            found[row].append({"size": size, "start": first - int(words.first[row]),
                               "words": [text_bytes[s:e].decode() for s, e in spans],
                               "shingles": shingles[a:b].view(np.int64)})
    return found


@F.arrow_udf(_PASSAGES)
def _item_words(texts: pa.Array) -> pa.Array:
    """The words of each item as one passage with its shingles."""
    rows = []
    for words in words_of(texts):
        whole = [_passages(words, [size], None) for size in range(1, SHINGLE_WORDS + 1)]
        rows += [whole[min(n, SHINGLE_WORDS) - 1][i] if n else [] for i, n in enumerate(words.counts.tolist())]
    return pa.array(rows, _arrow_passages())


def _arrow_passages() -> pa.DataType:
    return pa.list_(pa.struct([("size", pa.int32()), ("start", pa.int32()), ("words", pa.list_(pa.string())), ("shingles", pa.list_(pa.int64()))]))


def _filter_of(shingles: DataFrame) -> np.ndarray:
    """A bit for the hash of each shingle, in an array of fixed size."""
    place = F.shiftrightunsigned("shingle", 64 - FILTER_BITS)
    words = shingles.groupBy(F.shiftright(place, 6).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(shingle, {64 - FILTER_BITS}) & 63 AS INT))")).alias("bits")).toPandas()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[words["at"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return bits.view(np.uint64)


def contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id", item_text: str = "text",
                  item_key: str = "item_id", window_words: int = WINDOW_WORDS, one_word_in: int = ONE_WORD_IN) -> DataFrame:
    """One row for each document: its id, words, words hit, ids of the items found, and whether it is contaminated."""
    spark = docs.sparkSession
    items = reliable_checkpoint(benchmark.select(
        F.coalesce(F.col(item_key).cast("string"), F.lit("")).alias("item"),
        F.explode(_item_words(F.col(item_text).cast("string"))).alias("p")).select("item", "p.*"))
    sizes = sorted(r.size for r in items.select("size").distinct().collect())
    shared = spark.sparkContext.broadcast(_filter_of(items.select(F.explode("shingles").alias("shingle"))))

    @F.arrow_udf(T.StructType().add("n_words", T.LongType()).add("passages", _PASSAGES))
    def search(texts: pa.Array) -> pa.Array:
        counts, rows = [np.zeros(0, np.int64)], []
        for words in words_of(texts):
            counts.append(words.counts)
            rows += _passages(words, sizes, shared.value)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(counts), pa.int64()), pa.array(rows, _arrow_passages())], ["n_words", "passages"])

    # The row number tells documents apart that share an id; it holds because the rows are stored.
    searched = reliable_checkpoint(docs.select(F.col(key).alias("id"), search(F.col(text).cast("string")).alias("s"))
                                   .select(F.monotonically_increasing_id().alias("row"), "id", "s.*"))
    passages = searched.select("row", F.explode("passages").alias("p")).select("row", "p.*")

    length = F.least(F.size("words"), F.lit(window_words))
    windows = items.select("item", "size", "words", "shingles", length.alias("length"), F.explode(F.sequence(F.lit(0), F.size("words") - length)).alias("from"))
    windows = windows.select("item", F.slice("words", F.col("from") + 1, F.col("length")).alias("window"),
                             F.slice("shingles", F.col("from") + 1, F.col("length") - F.col("size") + 1).alias("shingles"))
    holders = reliable_checkpoint(windows.select("item", F.xxhash64("window").alias("window_id"), "window", "shingles").distinct())
    seen = passages.select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count(F.lit(1)).alias("times"))
    ranked = holders.select("window_id", "window", F.posexplode("shingles").alias("at", "shingle")).distinct().join(seen, "shingle", "left")
    # A window with a shingle that no document has can't occur at all.
    rarest = F.min(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "shingle", "at")).alias("rarest")
    prefix = reliable_checkpoint(ranked.groupBy("window_id", "window").agg(rarest).where("rarest.times > 0")
                                 .select("window_id", "window", "rarest.shingle", "rarest.at"))

    places = passages.select("row", "start", "words", F.posexplode("shingles").alias("place", "shingle"))
    begin = F.col("place") - F.col("at")
    hits = places.join(broadcast_within(prefix), "shingle").where(
        (begin >= 0) & (begin + F.size("window") <= F.size("words"))
    ).where(F.slice("words", F.greatest(begin, F.lit(0)) + 1, F.size("window")) == F.col("window"))
    hits = reliable_checkpoint(hits.select("row", "window_id", (F.col("start") + begin).alias("first"),
                                           (F.col("start") + begin + F.size("window")).alias("end")).distinct())

    spans = hits.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("first", "end"))).alias("spans"))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")), lambda s, x: F.struct(
        (s["n"] + F.greatest(x["end"] - F.greatest(x["first"], s["reach"]), F.lit(0))).alias("n"),
        F.greatest(s["reach"], x["end"]).alias("reach")), lambda s: s["n"].cast("long"))
    found = hits.select("row", "window_id").distinct().join(broadcast_within(holders.select("window_id", "item")), "window_id")
    found = found.groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (searched.select("row", "id", "n_words").join(spans.select("row", covered.alias("n_hit")), "row", "left").join(found, "row", "left")
            .select(F.col("id").alias(key), "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    ((n_hit > 0) & (n_hit * one_word_in >= F.col("n_words"))).alias("contaminated")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents that are not contaminated, with their columns. Rows that share id and text go together."""
    text_hash = F.xxhash64(F.coalesce(F.col(text).cast("string"), F.lit("")))
    named = docs.select(F.struct(F.col(key).alias("id"), text_hash.alias("text_hash")).alias("document"), F.col(text).alias("text"))
    bad = reliable_checkpoint(contamination(named, benchmark, "text", "document").where("contaminated").select("document").distinct())
    bad = broadcast_within(bad.select(F.col("document.id").alias("_id"), F.col("document.text_hash").alias("_text_hash")))
    return docs.join(bad, F.col(key).eqNullSafe(F.col("_id")) & (text_hash == F.col("_text_hash")), "left_anti")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words and items in every document."""
    found = contamination(*(spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
