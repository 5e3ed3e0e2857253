"""Area under the ROC curve from rank sums, with ties, for groups of any size.

Equal scores are counted as one row. The scores of a group are cut into ranges of about equal size; pairs from different
ranges follow from the ranges' counts, so only pairs within a range need its scores in order, and each range is a task's work of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadgaze.session import reliable_checkpoint

RANGES = 64


def area_under_curve(scored: DataFrame, group: list[str], score: str = "score", positive: str = "positive") -> DataFrame:
    """``group, positives, negatives, auc``: the share of (positive, negative) pairs in which the positive row has the higher score.

    Equal scores count half. ``auc`` is null without positives or without negatives.
    """
    counts = reliable_checkpoint(scored.groupBy(*group, F.col(score).alias("score")).agg(
        F.count_if(positive).alias("pos"), F.count_if(~F.col(positive)).alias("neg")))
    # A short list for each group.
    cuts = counts.groupBy(*group).agg(F.percentile_approx("score", [i / RANGES for i in range(1, RANGES)]).alias("cuts"))
    place = F.size(F.filter("cuts", lambda cut: cut < F.col("score")))
    placed = reliable_checkpoint(counts.join(F.broadcast(reliable_checkpoint(cuts)), group).withColumn("range", place).drop("cuts"))

    def below(*keys: str, order: str):
        return F.coalesce(F.sum("neg").over(Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    ranges = placed.groupBy(*group, "range").agg(F.sum("neg").alias("neg")).select(*group, "range", below(*group, order="range").alias("before"))
    ranked = placed.withColumn("inside", below(*group, "range", order="score")).join(F.broadcast(reliable_checkpoint(ranges)), [*group, "range"])
    won = F.sum(F.col("pos") * (F.col("before") + F.col("inside") + F.col("neg") / 2))
    totals = ranked.groupBy(*group).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), won.alias("won"))
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return totals.select(*group, "positives", "negatives", F.try_divide("won", pairs).alias("auc"))
