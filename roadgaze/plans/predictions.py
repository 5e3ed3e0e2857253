"""Reports over saved prediction lines ``(prediction,label)``, one table row per text line.

Each function takes a DataFrame of ``line_id, file, value`` lines, or the folder holding the
``prediction_lines`` table, and returns a DataFrame.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgaze.functions.predictions import (
    is_correct,
    model_family,
    parsed_prediction_columns,
    run_folder,
)
from roadgaze.operators.metrics import accuracy_by, confusion_counts, precision_recall
from roadgaze.session import new_run_dir, reliable_checkpoint
from roadgaze.sources.tables import read_table

REDRAWS_TOGETHER = 500


def parse_prediction_lines(lines: DataFrame) -> DataFrame:
    """``line_id, file, prediction, label, ok`` for every line."""
    p = parsed_prediction_columns(F.col("value"))
    return lines.select("line_id", "file", p["prediction"].alias("prediction"),
                        p["label"].alias("label"), p["ok"].alias("ok"))


def prediction_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every saved prediction line, flagging the ones that cannot be read."""
    return parse_prediction_lines(read_table(spark, tables_dir, "prediction_lines"))


def accuracy_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per prediction file: parsable pairs, correct pairs and their ratio."""
    pairs = prediction_scan(spark, tables_dir)
    return accuracy_by(pairs, ["file"]).select("file", "total", "correct", "accuracy")


def run_accuracy(pairs: DataFrame) -> DataFrame:
    """Per run folder: ``run, total, correct, bad, accuracy`` (part files pooled)."""
    with_run = pairs.withColumn("run", run_folder(F.col("file")))
    return accuracy_by(with_run, ["run"], with_bad=True).select(
        "run", "total", "correct", "bad", "accuracy")


def unparsable_lines(pairs: DataFrame) -> DataFrame:
    """Lines that do not parse, with their file and line id."""
    return pairs.where(~F.col("ok")).select("line_id", "file")


def accuracy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run folder: pairs held, pairs right, lines that do not parse, and the accuracy.

    The lines that do not parse are listed, with file and line id, in a new run folder.
    """
    pairs = prediction_scan(spark, tables_dir)
    unparsable_lines(pairs).write.mode("errorifexists").parquet(
        f"{new_run_dir(spark, 'accuracy_report')}/unparsable")
    return run_accuracy(pairs)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run folder, pairs counted by true label and predicted label (NaN pairs left out)."""
    pairs = prediction_scan(spark, tables_dir).withColumn("run", run_folder(F.col("file")))
    return confusion_counts(pairs, ["run"]).select("run", "label", "prediction", "pairs")


def precision_recall_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run folder and class: hits, predictions, occurrences, precision, recall and F1."""
    pairs = prediction_scan(spark, tables_dir).withColumn("run", run_folder(F.col("file")))
    return precision_recall(confusion_counts(pairs, ["run"]), ["run"])


def accuracy_by_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model family (NB, LR, DT, RF): run folders, pooled pairs, pooled correct and accuracy."""
    pairs = prediction_scan(spark, tables_dir).withColumns({
        "family": model_family(F.col("file")),
        "run": run_folder(F.col("file")),
    })
    correct = is_correct(F.col("prediction"), F.col("label"))
    out = pairs.groupBy("family").agg(
        F.count_distinct("run").alias("runs"),
        F.count_if(F.col("ok")).alias("total"),
        F.count_if(F.col("ok") & correct).alias("correct"),
    )
    return out.withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("total")))


def _redrawn(runs: pd.DataFrame) -> pd.DataFrame:
    """Pooled accuracies of one family when its runs are drawn anew, with replacement; the same ones at every start."""
    runs = runs.sort_values("run")
    family, block, total, correct = runs["family"].iat[0], int(runs["block"].iat[0]), runs["total"].to_numpy(), runs["correct"].to_numpy()
    random = np.random.default_rng([block, zlib.crc32(family.encode())])
    found = []
    for _ in range(REDRAWS_TOGETHER):
        drawn = random.integers(0, len(runs), len(runs))
        found.append(correct[drawn].sum() / total[drawn].sum())
    return pd.DataFrame({"model": family, "redraw": block * REDRAWS_TOGETHER + np.arange(REDRAWS_TOGETHER), "value": found})


def accuracy_intervals(pairs: DataFrame, redraws: int = 10_000) -> DataFrame:
    """``model, other, value, lower, upper``: each family's accuracy (``other`` is empty), and by how much it exceeds another's.

    ``lower`` and ``upper`` hold 95% of the values that come out if the saved runs are drawn anew. Whole runs
    are drawn, since the lines of one run stem from one fitted model. Only a short row for each run is drawn from.
    """
    named = pairs.where("ok").select(model_family(F.col("file")).alias("family"), run_folder(F.col("file")).alias("run"),
                                     is_correct(F.col("prediction"), F.col("label")).alias("right"))
    runs = reliable_checkpoint(named.where("family IS NOT NULL").groupBy("family", "run").agg(
        F.count(F.lit(1)).alias("total"), F.count_if("right").alias("correct")))
    blocks = runs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(-(-redraws // REDRAWS_TOGETHER) - 1))))
    drawn = blocks.groupBy("family", "block").applyInPandas(_redrawn, "model string, redraw long, value double")
    whole = runs.groupBy(F.col("family").alias("model")).agg((F.sum("correct") / F.sum("total")).alias("value")).withColumn("redraw", F.lit(-1).cast("long"))
    # The families' own accuracies go along as redraw -1.
    each = reliable_checkpoint(drawn.unionByName(whole))
    other = each.toDF("other", "redraw", "other_value")
    both = each.join(other, "redraw").where(F.col("model") < F.col("other")).select("model", "other", "redraw", (F.col("value") - F.col("other_value")).alias("value"))
    rows = each.select("model", F.lit("").alias("other"), "redraw", "value").unionByName(both)
    again = F.when(F.col("redraw") >= 0, F.col("value"))
    bounds = F.percentile(again, F.array(F.lit(0.025), F.lit(0.975)))
    return rows.groupBy("model", "other").agg(F.max(F.when(F.col("redraw") < 0, F.col("value"))).alias("value"), bounds.alias("b")).select(
        "model", "other", "value", F.col("b")[0].alias("lower"), F.col("b")[1].alias("upper"))


def model_accuracy_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How certain each model family's accuracy is over all saved runs, and whether one family beats another by more than chance."""
    return accuracy_intervals(prediction_scan(spark, tables_dir))
