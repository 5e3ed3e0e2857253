"""Position of every row inside its group, by an order key, without putting a group in one task.

A plain ``row_number()`` window sends a whole group to one task, and a single record file may
hold a third of all lines. Instead the narrow ``(group, order)`` keys are range-partitioned,
so a large group spreads over many tasks and each task numbers its rows. Where a group starts in
a task and how many rows it has there (at most partitions + groups rows) give its offset, which is
added back. The numbered keys are checkpointed once, so the offsets and the numbers come from
the same range boundaries even if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadgaze.session import broadcast_within, reliable_checkpoint


def group_positions(df: DataFrame, group: str, order: str,
                    partitions: int | None = None) -> DataFrame:
    """Return ``group, order, position, group_size`` for every row of ``df``.

    ``order`` must be unique within a group. ``position`` counts from 1 in ``order`` order and
    ``group_size`` is the number of rows of the group.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = df.select(F.col(group).alias("g"), F.col(order).alias("o"))
    numbered = (
        keys.repartitionByRange(partitions, "g", "o")
        .sortWithinPartitions("g", "o")
        # The ids of a task's rows follow each other.
        .select("g", "o", F.spark_partition_id().alias("pid"), F.monotonically_increasing_id().alias("place"))
    )
    numbered = reliable_checkpoint(numbered)
    per_task = numbered.groupBy("pid", "g").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n_local"))
    by_group = Window.partitionBy("g").orderBy("pid")
    offsets = per_task.select(
        F.col("pid").alias("t_pid"),
        F.col("g").alias("t_g"),
        "first",
        F.coalesce(
            F.sum("n_local").over(by_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("offset"),
        F.sum("n_local").over(Window.partitionBy("g")).alias("group_size"),
    )
    small = broadcast_within(offsets)
    cond = (numbered["pid"] == small["t_pid"]) & numbered["g"].eqNullSafe(small["t_g"])
    return numbered.join(small, cond).select(
        F.col("g").alias(group),
        F.col("o").alias(order),
        (F.col("offset") + F.col("place") - F.col("first") + 1).alias("position"),
        F.col("group_size"),
    )
