"""Accuracy, confusion counts and per-class precision and recall over prediction pairs.

All of them are grouped counts, so each task pre-aggregates before the shuffle and a hot run
folder costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgaze.functions.predictions import is_correct


def accuracy_by(pairs: DataFrame, keys: list[str], ok: str = "ok",
                with_bad: bool = False) -> DataFrame:
    """``keys, total, correct[, bad], accuracy`` where total counts ok pairs."""
    correct = is_correct(F.col("prediction"), F.col("label"))
    aggs = [
        F.count_if(F.col(ok)).alias("total"),
        F.count_if(F.col(ok) & correct).alias("correct"),
    ]
    if with_bad:
        aggs.append(F.count_if(~F.col(ok)).alias("bad"))
    out = pairs.groupBy(*keys).agg(*aggs)
    return out.withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("total")))


def confusion_counts(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, label, prediction, pairs`` over pairs where neither number is NaN."""
    usable = pairs.where(F.col("ok") & ~F.isnan("prediction") & ~F.isnan("label"))
    return usable.groupBy(*keys, "label", "prediction").agg(F.count(F.lit(1)).alias("pairs"))


def precision_recall(confusion: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and class: ``tp, predicted, actual, precision, recall, f1`` from confusion counts."""
    as_actual = confusion.select(*keys, F.col("label").alias("class"), F.col("pairs").alias("actual"),
                                 F.lit(0).cast("bigint").alias("predicted"),
                                 F.when(F.col("label") == F.col("prediction"), F.col("pairs"))
                                 .otherwise(0).cast("bigint").alias("tp"))
    as_predicted = confusion.select(*keys, F.col("prediction").alias("class"),
                                    F.lit(0).cast("bigint").alias("actual"),
                                    F.col("pairs").alias("predicted"),
                                    F.lit(0).cast("bigint").alias("tp"))
    per_class = as_actual.unionByName(as_predicted).groupBy(*keys, "class").agg(
        F.sum("tp").alias("tp"), F.sum("predicted").alias("predicted"), F.sum("actual").alias("actual")
    )
    precision = F.try_divide(F.col("tp").cast("double"), F.col("predicted"))
    recall = F.try_divide(F.col("tp").cast("double"), F.col("actual"))
    out = per_class.withColumns({"precision": precision, "recall": recall})
    return out.withColumn(
        "f1",
        F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
    ).select(*keys, "class", "tp", "predicted", "actual", "precision", "recall", "f1")
