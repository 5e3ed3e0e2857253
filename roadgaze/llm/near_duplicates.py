"""Near-duplicate documents: DartMinHash signatures, banded candidates, exact checks, classes.

Two texts are near-duplicates if the Jaccard similarity of their sets of five-word shingles is at
least 0.8; a class holds all documents that such links connect, directly or through others.

Defined cases: a null text counts as empty. A text of one to four words is one shingle. Texts
without words are in one class only if they are equal. Repeated rows, and rows with a null id,
are documents like any other. Other columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadgaze.llm.words import mix, words_of
from roadgaze.session import broadcast_within, reliable_checkpoint

SIMILARITY = 0.8
BANDS = 24
ROWS_PER_BAND = 4
#: Times that buckets are searched from one leading text before the rest is joined by rare shingles.
LEADER_ROUNDS = 2

# Chances of at most 0, 1, 2 ... darts in a region of size one (Poisson).
_DARTS = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(18)])
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _unit(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)).astype(np.float64) * 2.0**-53


def dart_signatures(elements: np.ndarray, sets: np.ndarray, weights: np.ndarray, n_sets: int, size: int) -> np.ndarray:
    """Signatures of weighted sets: equal coordinates are as likely as the sets' weighted Jaccard similarity.

    Every element owns a strip as wide as its weight, along an endless axis of ranks. Its hash
    throws the same darts into that strip in every set, one per unit of area on average; each dart
    has a coordinate. A coordinate of the signature is the dart of the lowest rank that hit it, so
    ranks are searched only as far as it takes to hit all of them. ``sets`` is the set of each
    element; an element may be listed twice, which counts once. A set without elements gets zeros.
    """
    signature = np.zeros(n_sets * size, np.uint64)
    total = np.bincount(sets, weights, n_sets)
    # One layer of width one or less for each unit of weight.
    layers = np.ceil(weights).astype(np.int64)
    if len(layers) and layers.max() > 1:
        own = np.repeat(np.arange(len(elements)), layers)
        layer = np.arange(len(own)) - np.repeat(np.cumsum(layers) - layers, layers)
        width = np.minimum(weights[own] - layer, 1.0)
        strips, sets = mix(elements[own] + layer.astype(np.uint64) * _STEP), sets[own]
    else:
        strips, width = elements, weights
    low = np.zeros(n_sets, np.int64)
    high = np.ceil(size * (math.log(size) + 2) / np.maximum(total, 1e-9)).astype(np.int64)
    high[total <= 0] = 0
    best = np.full(n_sets * size, np.inf)
    while len(strips):
        cells = (high - low)[sets]
        of = np.repeat(np.arange(len(strips)), cells)
        cell = np.arange(len(of)) - np.repeat(np.cumsum(cells) - cells, cells) + low[sets][of]
        region = mix(strips[of] ^ mix(cell.astype(np.uint64) + _STEP))
        darts = np.searchsorted(_DARTS, _unit(region), "right")
        thrown = np.repeat(np.arange(len(of)), darts)
        number = np.arange(len(thrown)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mix(region[thrown] + (number.astype(np.uint64) + np.uint64(1)) * _STEP)
        where = mix(dart)
        inside = _unit(mix(where)) < width[of[thrown]]
        place = sets[of[thrown]] * size + ((dart >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        rank = cell[thrown] + _unit(where)
        place, rank, dart = place[inside], rank[inside], dart[inside]
        np.minimum.at(best, place, rank)
        first = rank == best[place]
        signature[place[first]] = dart[first]
        # Sets with a coordinate that no dart has hit yet look at twice as many ranks.
        missed = np.isinf(best).reshape(n_sets, size).any(1)
        low, high = high, high * 2
        more = missed[sets]
        strips, width, sets = strips[more], width[more], sets[more]
    return signature.reshape(n_sets, size)


@F.arrow_udf(T.StructType().add("node", T.LongType()).add("bands", T.ArrayType(T.LongType())))
def _sketch(texts: pa.Array) -> pa.Array:
    """A hash of the shingles in their order (null without words) and the band keys of the signature."""
    nodes, bands, none = [], [], []
    factors = mix(np.arange(1, ROWS_PER_BAND + 1, dtype=np.uint64)) | np.uint64(1)
    for words in words_of(texts):
        n = len(words.counts)
        shingles, text, at = words.shingles()
        signature = dart_signatures(shingles, text, np.ones(len(shingles)), n, BANDS * ROWS_PER_BAND)
        keys = (signature.reshape(n, BANDS, ROWS_PER_BAND) * factors).sum(2, dtype=np.uint64)
        bands.append(mix(keys + np.arange(BANDS, dtype=np.uint64) * _STEP).view(np.int64))
        sums = np.zeros(len(at) + 1, np.uint64)
        np.cumsum(mix(shingles ^ mix((at - words.first[text]).astype(np.uint64))), out=sums[1:])
        bounds = np.searchsorted(text, np.arange(n + 1))
        nodes.append(mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64))
        none.append(words.counts == 0)
    if not nodes:
        return pa.array([], pa.struct([("node", pa.int64()), ("bands", pa.list_(pa.int64()))]))
    empty, keys = np.concatenate(none), np.concatenate(bands)
    lists = pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(np.where(empty, 0, BANDS))), pa.int32()), pa.array(keys[~empty].reshape(-1)))
    return pa.StructArray.from_arrays([pa.array(np.concatenate(nodes), mask=empty), lists], ["node", "bands"])


@F.arrow_udf(T.ArrayType(T.LongType()))
def _shingle_set(texts: pa.Array) -> pa.Array:
    """The distinct shingles of each text."""
    sets, sizes = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    for words in words_of(texts):
        shingles, text, _ = words.shingles()
        order = np.lexsort((shingles, text))
        shingles, text = shingles[order], text[order]
        new = np.ones(len(order), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
        sets.append(shingles[new].view(np.int64))
        sizes.append(np.bincount(text[new], minlength=len(words.counts)))
    bounds = np.cumsum(np.concatenate(sizes))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(sets)))


def _merge(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Classes (node, root) after joining those that links (a, b) between roots connect.

    Each root moves to its smallest neighbour, and the links move with it, until none is left.
    Roots are hashes, so chains of falling neighbours are short.
    """
    links = reliable_checkpoint(links)
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        moves = reliable_checkpoint(both.groupBy(F.col("a").alias("root")).agg(F.min("b").alias("to")).where("to < root"))
        to = broadcast_within(moves)
        classes = reliable_checkpoint(classes.join(to, "root", "left").select("node", F.coalesce("to", "root").alias("root")))
        for end in ("a", "b"):
            links = links.join(to.withColumnRenamed("root", end), end, "left").withColumn(end, F.coalesce("to", end)).drop("to")
        links = reliable_checkpoint(links.select("a", "b").where("a <> b").distinct())
    return classes


def _classes(docs: DataFrame, sketches: DataFrame, text: Column, similarity: float) -> DataFrame:
    """Node and root of every distinct text that shares a band with another one."""
    bands = sketches.select(F.explode("bands").alias("band"), "node")
    shared = reliable_checkpoint(bands.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high"))
                                 .where("low <> high").select("band"))
    members = reliable_checkpoint(bands.join(broadcast_within(shared), "band").distinct())
    nodes = members.select("node").distinct()
    wanted = reliable_checkpoint(sketches.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("text_hash").alias("text_hash")))
    # One text for each node; a further text of the same hash and other words is told apart by its shingles.
    sets = reliable_checkpoint(
        docs.select(text.alias("text"), F.xxhash64(text).alias("text_hash")).join(broadcast_within(wanted), "text_hash")
        .groupBy("node").agg(F.min("text").alias("text")).select("node", _shingle_set("text").alias("shingles")))
    classes = reliable_checkpoint(nodes.withColumn("root", F.col("node")))
    # A text that shares many buckets with many others is close to what they are all copies of, so it leads.
    crowd = members.groupBy("band").agg(F.count(F.lit(1)).alias("texts"))
    weights = reliable_checkpoint(members.join(crowd, "band").groupBy("node").agg((-F.sum("texts")).alias("rank")))
    for _ in range(LEADER_ROUNDS):
        members = _open(members, classes)
        leaders = reliable_checkpoint(members.join(broadcast_within(weights), "node").groupBy("band")
                                      .agg(F.min(F.struct("rank", "node", "root")).alias("leader")).select("band", "leader.node", "leader.root"))
        pairs = members.join(leaders.toDF("band", "leader", "leader_root"), "band").where("root <> leader_root").select(
            F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
        classes = _merge(classes, _links(pairs, sets, classes, similarity))
        members = members.drop("root").join(leaders.select("band", "node"), ["band", "node"], "left_anti")
    rest = reliable_checkpoint(_open(members, classes).select("node", "root").distinct())
    return _merge(classes, _links(_prefix_pairs(rest, sets, similarity), sets, classes, similarity))


def _open(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Band, node and root of the members of those buckets that hold several classes."""
    known = members.join(classes, "node")
    mixed = known.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("band")
    return reliable_checkpoint(known.join(mixed, "band"))


def _links(pairs: DataFrame, sets: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """The roots (a, b) of those pairs whose shingles are similar enough."""
    left, right = (sets.toDF(end, f"{end}_shingles") for end in "ab")
    common = F.size(F.array_intersect("a_shingles", "b_shingles"))
    links = pairs.join(left, "a").join(right, "b").where(
        common >= similarity * (F.size("a_shingles") + F.size("b_shingles") - common)).select("a", "b")
    roots = [classes.toDF(end, f"{end}_root") for end in "ab"]
    return links.join(roots[0], "a").join(roots[1], "b").select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct()


def _prefix_pairs(nodes: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """All pairs of different classes that may be similar enough, for what the leaders leave open.

    Of two similar texts, each has one of the other's rarest shingles among its own rarest: so many
    that the remaining ones alone couldn't make them similar. The first one that they share also has to
    leave enough shingles behind it in both. That depends on sizes and places alone, so texts are first
    grouped by these, and only groups that can match are compared text by text.
    """
    each = nodes.join(sets, "node").select("node", "root", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    counts = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts"), (F.min("root") != F.max("root")).alias("mixed"))
    ranked = each.join(counts, "shingle").groupBy("node", "root", "size").agg(
        F.array_sort(F.collect_list(F.struct("texts", "shingle", "mixed"))).alias("ranked"))
    length = F.col("size") - F.ceil(similarity * F.col("size") - 1e-9).cast("int") + 1
    prefix = reliable_checkpoint(ranked.select("node", "root", "size", F.posexplode(F.slice("ranked", F.lit(1), length)).alias("at", "r"))
                                 .where("r.mixed").select("r.shingle", "node", "root", "size", (F.col("size") - F.col("at")).alias("left")))
    groups = reliable_checkpoint(prefix.groupBy("shingle", "size", "left").agg(F.min("root").alias("low"), F.max("root").alias("high")))
    others = groups.toDF("shingle", "other_size", "other_left", "other_low", "other_high")
    alike = F.least("left", "other_left") >= similarity / (1 + similarity) * (F.col("size") + F.col("other_size")) - 1e-9
    matching = reliable_checkpoint(groups.join(others, "shingle").where(alike & (F.col("low") < F.col("other_high"))).select(
        "shingle", "size", "left", "other_size", "other_left"))
    other = prefix.toDF("shingle", "other", "other_root", "other_size", "other_left")
    return prefix.join(broadcast_within(matching), ["shingle", "size", "left"]).join(other, ["shingle", "other_size", "other_left"]).where(
        "root < other_root").select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _rooted(docs: DataFrame, text: str, key: str, similarity: float) -> DataFrame:
    """Id, text hash and class root of every row."""
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    sketches = reliable_checkpoint(
        docs.select(F.col(key).alias("id"), F.xxhash64(content).alias("text_hash"), _sketch(content).alias("sketch"))
        .select("id", "text_hash", F.coalesce("sketch.node", "text_hash").alias("node"), "sketch.bands"))
    # A class of copies may hold a large share of all rows, so rows stay where they are while the classes are small enough.
    classes = broadcast_within(_classes(docs, sketches, content, similarity))
    return sketches.select("id", "text_hash", "node").join(classes, "node", "left").select(
        "id", "text_hash", F.coalesce("root", "node").alias("root"))


def near_duplicate_classes(docs: DataFrame, text: str = "text", key: str = "doc_id", similarity: float = SIMILARITY) -> DataFrame:
    """One row for each document: its id, ``class_id`` (the smallest id of its class) and ``class_size``."""
    rows = reliable_checkpoint(_rooted(docs, text, key, similarity))
    groups = rows.groupBy("root").agg(F.min("id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    # Most texts are alone in their class and need no other row.
    several = broadcast_within(reliable_checkpoint(groups.where("class_size > 1")))
    return rows.join(several, "root", "left").select(
        F.col("id").alias(key), F.when(F.col("class_size").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"))


def text_versions(docs: DataFrame, text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``text_hash`` (``xxhash64``) of every distinct text, and ``version_of``, which is equal for the texts of one class."""
    texts = docs.select(F.lit(None).cast("long").alias("id"), F.col(text).alias("text"))
    return _rooted(texts, "text", "id", similarity).select("text_hash", F.col("root").alias("version_of")).distinct()


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", similarity: float = SIMILARITY) -> DataFrame:
    """The documents without near-duplicates: of each class, the one with the smallest id stays."""
    rows = reliable_checkpoint(_rooted(docs, text, key, similarity))
    one = F.struct("id", "text_hash")
    stays = broadcast_within(reliable_checkpoint(rows.groupBy("root").agg(F.min(one).alias("stays"), F.count(F.lit(1)).alias("n")).where("n > 1")))
    goes = reliable_checkpoint(rows.join(stays, "root").where(~one.eqNullSafe(F.col("stays"))).select("id", "text_hash").distinct())
    repeated = reliable_checkpoint(rows.groupBy("id", "text_hash").count().where("count > 1").select("id", "text_hash"))
    text_hash = F.xxhash64(F.coalesce(docs[text].cast("string"), F.lit("")))

    def among(other: DataFrame) -> Column:
        return docs[key].eqNullSafe(other["id"]) & (text_hash == other["text_hash"])

    goes = broadcast_within(goes)
    kept = docs.join(goes, among(goes), "left_anti")
    if repeated.isEmpty():
        return kept
    # Rows that repeat both id and text are one document listed again.
    repeated = broadcast_within(repeated)
    again = kept.join(repeated, among(repeated), "left_semi").dropDuplicates([key, text])
    return kept.join(repeated, among(repeated), "left_anti").unionByName(again)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
