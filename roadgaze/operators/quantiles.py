"""Exact values at given ranks of each group, without sorting the groups.

Values are first counted by range. Only those in the range that holds a wanted rank are then looked at one by one, and
equal ones as a single row with a count. So neither a large group nor a popular value ends up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadgaze.session import broadcast_within, reliable_checkpoint

RANGES = 4_096


def exact_quantiles(rows: DataFrame, group: str, value: str, shares: dict[str, tuple[int, int]]) -> DataFrame:
    """``group`` and a column for each of ``shares``: the value at rank ``ceil(n * a / b)`` of the group's n values, for share ``(a, b)``.

    Ranks count from the smallest value, and equal values take a rank each. Rows with a null group or value are left out.
    """
    values = reliable_checkpoint(rows.select(F.col(group).alias("g"), F.col(value).alias("v")).dropna())
    sizes = reliable_checkpoint(values.groupBy("g").agg(F.min("v").alias("low"), F.max("v").alias("high"), F.count(F.lit(1)).alias("n")))
    place = F.coalesce(F.floor(F.try_divide(F.col("v") - F.col("low"), F.col("high") - F.col("low")) * RANGES), F.lit(0))
    placed = values.join(broadcast_within(sizes.select("g", "low", "high")), "g").select("g", "v", place.alias("range"))
    up_to = Window.partitionBy("g").orderBy("range")
    counts = placed.groupBy("g", "range").agg(F.count(F.lit(1)).alias("here")).withColumn("up_to", F.sum("here").over(up_to))
    ranks = F.explode(F.array(*(F.struct(F.lit(name).alias("name"), F.ceil(F.col("n") * a / b).alias("rank")) for name, (a, b) in shares.items())))
    wanted = sizes.select("g", ranks.alias("w")).select("g", "w.*")
    cuts = reliable_checkpoint(counts.join(wanted, "g").where((F.col("rank") <= F.col("up_to")) & (F.col("rank") > F.col("up_to") - F.col("here")))
                               .select("g", "range", "name", (F.col("rank") - F.col("up_to") + F.col("here")).alias("rank")))
    near = placed.join(broadcast_within(cuts), ["g", "range"]).groupBy("g", "name", "rank", "v").agg(F.count(F.lit(1)).alias("here"))
    passed = near.withColumn("up_to", F.sum("here").over(Window.partitionBy("g", "name").orderBy("v"))).where(F.col("up_to") >= F.col("rank"))
    found = passed.groupBy("g").agg(*(F.min(F.when(F.col("name") == name, F.col("v"))).alias(name) for name in shares))
    return found.withColumnRenamed("g", group)
