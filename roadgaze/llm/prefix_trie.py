"""Prefix trie of conversations: which beginnings are shared, by how many, and how many words that would save.

A node stands for a distinct sequence of first turns. Turns are compared by their hashes, so texts leave the data early: a
conversation becomes a path, the list of hashes of its first 0, 1, 2 ... turns.

The trie is found by truncation peeling. From the greatest depth on upwards, conversations that end at a depth are merged with
the nodes that survive from below, the merged nodes get their totals, lose their last turn and are grouped again one
level higher. A task does this for a whole subtree at once, as soon as the subtree is small enough. So a round first
looks for the shallowest beginning of each path that few enough turns follow, and peels all such subtrees down to it.
What is left of the paths is grouped and goes into the next round, until the root is reached. A popular first turn is
therefore spread over many tasks, and equal conversations are one path from the start.

Defined cases: null roles and texts count as empty. Turns are ordered by number (null first), then role, then
text; repeated turns count each. Turns without a conversation id are left out. Without any conversation there is no node.
Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadgaze.session import broadcast_within, reliable_checkpoint

#: Turns of all paths in a subtree that one task peels at once.
SUBTREE_TURNS = 10_000
#: Range of conversation ids that are joined into one text before the texts are hashed in order.
IDS_PER_TEXT = 5_000

NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
_NO_ENDS = hashlib.sha256(b"").hexdigest()


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def _path(turns: pa.Array) -> pa.Array:
    """Hashes of the first 0, 1, 2 ... turns."""
    paths = []
    for hashes in turns.to_pylist():
        state = hashlib.blake2b(digest_size=16)
        path = [state.digest()]
        for turn in hashes:
            state.update(turn)
            path.append(state.digest())
        paths.append(path)
    return pa.array(paths, pa.list_(pa.binary()))


def conversation_paths(turns: DataFrame, silent: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` and ``words`` (of each turn's text) for every conversation.

    ``silent`` names conversations (``conv_id``) that count even if they have no turn.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = F.struct("turn", F.unhex(F.md5(F.concat(F.octet_length(role), F.lit(":"), role, text))).alias("hash"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), said.alias("said"))
    if silent is not None:
        rows = rows.unionByName(silent.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(rows.schema["said"].dataType).alias("said")))
    whole = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))
    return whole.select("conv_id", _path("said.hash").alias("path"), F.col("said.words").alias("words"))


def _digests_of_ends(paths: DataFrame) -> DataFrame:
    """``end`` and ``ends_sha256``: the digest of the comma-joined ids, in ascending order, of the conversations with that whole path.

    Many conversations may be equal. Their ids are sorted and joined in pieces, and one task only hashes the pieces one by one.
    """
    pieces = paths.groupBy("end", F.floor(F.col("conv_id") / IDS_PER_TEXT).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = state = None
        for batch in batches:
            done = []
            for end, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if end == last:
                    state.update(b"," + ids.encode())
                    continue
                if last is not None:
                    done.append((last, state.hexdigest()))
                last, state = end, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["end", "ends_sha256"])
        if last is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([state.hexdigest()])], ["end", "ends_sha256"])

    dealt = pieces.repartition("end").sortWithinPartitions("end", "piece")
    return dealt.select("end", "ids").mapInArrow(digest, "end binary, ends_sha256 string")


def peel(items: list[dict], top: int) -> Iterator[dict]:
    """The nodes from depth ``top`` on that ``items`` pass through; all items share their first ``top`` turns.

    An item is a path with what is known of the node at its end: how many conversations reach it (``n_convs``, the
    smallest is ``conv_id``), and the totals of the nodes below. The node at ``top`` keeps its ``path`` without the last turn.
    """
    levels = defaultdict(dict)

    def merge(depth: int, item: dict, below: list[dict]) -> None:
        node = levels[depth].get(item["path"][depth])
        if node is None:
            levels[depth][item["path"][depth]] = item | {"below": below}
            return
        for total in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
            node[total] += item[total]
        node["conv_id"] = min(node["conv_id"], item["conv_id"])
        node["ends_sha256"] = node["ends_sha256"] or item["ends_sha256"]
        node["below"] += below

    for item in items:
        merge(len(item["path"]) - 1, item, [])
    for depth in range(max(levels), top - 1, -1):
        for key, node in levels.pop(depth, {}).items():
            path, words, below = node["path"], node["words"], node.pop("below")
            for child in below:
                child["parent_conv_id"] = node["conv_id"]
                yield child
            node["n_leaves"] = node["n_leaves"] or 1
            node["saved_tokens"] += (node["n_convs"] - 1) * words[depth - 1] if depth else 0
            row = node | {"key": key, "depth": depth, "parent_conv_id": None, "path": None, "words": None}
            if depth > top:
                merge(depth - 1, node | {"n_children": 1, "ends_sha256": None}, [row])
            else:
                yield row | ({"path": path[:depth], "words": words[: depth - 1]} if depth else {})


_PEELED = pa.schema([
    *((c, pa.string() if c == "ends_sha256" else pa.int64()) for c in NODE_COLUMNS),
    ("key", pa.binary()), ("path", pa.list_(pa.binary())), ("words", pa.list_(pa.int32()))])
_PEELED_DDL = ", ".join(f"{c} {'string' if c == 'ends_sha256' else 'long'}" for c in NODE_COLUMNS) + ", key binary, path array<binary>, words array<int>"


def _peel_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Peels one subtree after the other; the rows of each lie together."""
    group, items, done = None, [], []
    for batch in batches:
        for start in range(0, len(batch), 1000):
            for item in batch.slice(start, 1000).to_pylist():
                here = item["path"][item["top"]]
                if here != group and items:
                    done += peel(items, items[0]["top"])
                    items = []
                group = here
                items.append(item)
            yield pa.RecordBatch.from_pylist(done, _PEELED)
            done = []
    if items:
        yield pa.RecordBatch.from_pylist(list(peel(items, items[0]["top"])), _PEELED)


def _merged(items: DataFrame) -> DataFrame:
    """One item for each path."""
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    return items.groupBy("end").agg(F.any_value("path").alias("path"), F.any_value("words").alias("words"), F.min("conv_id").alias("conv_id"),
                                    *sums, F.max("ends_sha256").alias("ends_sha256"))


def prefix_trie(turns: DataFrame, silent: DataFrame | None = None, subtree_turns: int = SUBTREE_TURNS) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``depth`` counts its turns. ``n_convs`` conversations begin with it, the smallest being ``conv_id``, which is also how its
    parent is named. ``n_leaves`` and ``saved_tokens`` are totals of its subtree: nodes without children, and the words that
    would be processed once instead of once for each conversation. ``ends_sha256`` is a digest of the ids that end there.
    ``silent`` names conversations that count even if they have no turn.
    """
    zero = F.lit(0).cast("long")
    paths = reliable_checkpoint(conversation_paths(turns, silent).withColumn("end", F.element_at("path", -1)))
    ended = paths.select("end", "path", "words", "conv_id", F.lit(1).cast("long").alias("n_convs"), zero.alias("n_children"),
                         zero.alias("n_leaves"), zero.alias("saved_tokens"), F.lit(None).cast("string").alias("ends_sha256"))
    items = reliable_checkpoint(_merged(ended).drop("ends_sha256").join(_digests_of_ends(paths), "end"))
    rounds = []
    while True:
        steps = items.select("end", F.size("path").alias("size"), F.posexplode("path").alias("depth", "key"))
        large = reliable_checkpoint(steps.groupBy("key").agg(F.sum(F.col("size") - F.col("depth")).alias("turns"))
                                    .where(F.col("turns") > subtree_turns).select("key"))
        last_round = large.isEmpty()
        if last_round:
            items = items.withColumn("top", F.lit(0))
        else:
            tops = steps.join(broadcast_within(large), "key").groupBy("end").agg((F.max("depth") + 1).alias("top"))
            items = reliable_checkpoint(items.join(tops, "end", "left").withColumn("top", F.coalesce("top", F.lit(0))))
        ready = items.where(F.col("top") < F.size("path")).withColumn("group", F.get("path", F.col("top")))
        dealt = ready.repartition("group").sortWithinPartitions("group").drop("group", "end")
        rounds.append(reliable_checkpoint(dealt.mapInArrow(_peel_subtrees, _PEELED_DDL)))
        if last_round:
            break
        survivors = rounds[-1].where("path IS NOT NULL").select(
            F.element_at("path", -1).alias("end"), "path", "words", "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"),
            "n_leaves", "saved_tokens", F.lit(None).cast("string").alias("ends_sha256"))
        stay = items.where(F.col("top") >= F.size("path")).select(survivors.columns)
        items = reliable_checkpoint(_merged(stay.unionByName(survivors)))

    nodes = reduce(DataFrame.unionByName, rounds).fillna({"ends_sha256": _NO_ENDS})
    if len(rounds) > 1:
        # Nodes at the top of a subtree met their parents in a later round.
        parents = reduce(DataFrame.unionByName, rounds[1:]).select(F.col("key").alias("above"), F.col("conv_id").alias("found"))
        nodes = nodes.withColumn("above", F.element_at("path", -1)).join(broadcast_within(parents), "above", "left").withColumn(
            "parent_conv_id", F.coalesce("parent_conv_id", "found"))
    return nodes.select(NODE_COLUMNS)
