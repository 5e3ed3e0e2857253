"""Groups of rows whose bit prints differ in few bits, directly or through others.

Prints are cut into more parts than bits may differ, so two alike prints have parts in common. Only prints that
share a pair of parts are compared.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgaze.session import broadcast_within, reliable_checkpoint

PART_BITS = 7


def alike_prints(prints: DataFrame, bits: int, most: int) -> DataFrame:
    """Pairs (``a``, ``b``) of different values of ``print`` (of ``bits`` bits) that differ in at most ``most`` bits."""
    parts = -(-bits // PART_BITS)
    if parts < most + 2:
        raise ValueError("too many bits may differ: alike prints need two parts in common")
    values = [F.shiftright("print", PART_BITS * i).bitwiseAND((1 << PART_BITS) - 1) for i in range(parts)]
    keys = [values[i] + values[j] * (1 << PART_BITS) + (number << 2 * PART_BITS) for number, (i, j) in enumerate(combinations(range(parts), 2))]
    keyed = reliable_checkpoint(prints.select("print").where("print IS NOT NULL").distinct()).select("print", F.explode(F.array(*keys)).alias("key"))
    left, right = keyed.toDF("a", "key"), keyed.toDF("b", "key")
    return left.join(right, "key").where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most)).select("a", "b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every end of ``links`` (``a``, ``b``, whole numbers); linked nodes have the same root.

    In each round every root joins its smallest neighbour, and the links move along. Nodes are ordered by a
    hash, so long chains shrink by a share of their length, not by one node.
    """
    open_links = reliable_checkpoint(links.select(*(F.xxhash64(F.col(end).cast("long")).alias(end) for end in "ab")))
    nodes = reliable_checkpoint(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.xxhash64(F.col("node").cast("long"))))
    while not open_links.isEmpty():
        around = open_links.unionByName(open_links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = broadcast_within(reliable_checkpoint(around.groupBy("a").agg(F.min("b").alias("to")).where("to < a")))

        def moved(rows: DataFrame, column: str) -> DataFrame:
            return rows.join(moves.withColumnRenamed("a", column), column, "left").withColumn(column, F.coalesce("to", column)).drop("to")

        nodes = reliable_checkpoint(moved(nodes, "root"))
        open_links = reliable_checkpoint(moved(moved(open_links, "a"), "b").where("a <> b").distinct())
    return nodes.select("node", "root")
