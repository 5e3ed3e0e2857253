"""Naive Bayes jobs over record lines: fit, score, inspect and save prediction pairs.

The train and test rows come from an ordered split of every record file (first 75% of its
lines train), keeping lines with a whole label 0..9, exactly ``width`` values and none
negative.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgaze.functions.predictions import prediction_line
from roadgaze.functions.records import DEFAULT_WIDTH
from roadgaze.operators import naive_bayes as nb
from roadgaze.operators.split import with_fold
from roadgaze.plans.records import checked_lines, record_lines, training_rows
from roadgaze.session import new_run_dir, reliable_checkpoint
from roadgaze.sources.sinks import write_lines, write_table


def nb_rows(lines: DataFrame, width: int = DEFAULT_WIDTH) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(train, test, rejected)`` for naive Bayes."""
    rows, rejected = training_rows(lines, width=width, allow_negative=False)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    return train, test, rejected


def naive_bayes_parameters(spark: SparkSession, tables_dir: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Log prior and log feature probabilities per observed label (smoothing 1.0)."""
    train, _, _ = nb_rows(record_lines(spark, tables_dir), width)
    return nb.log_parameters(nb.class_counts(train), width)


def _fit_and_test(spark: SparkSession, tables_dir: str, width: int):
    train, test, rejected = nb_rows(record_lines(spark, tables_dir), width)
    return nb.fit_naive_bayes(train), test, rejected


def batch_score(spark: SparkSession, tables_dir: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Score every kept test line with the model fitted on the train lines."""
    fitted, test, _ = _fit_and_test(spark, tables_dir, width)
    return nb.score(fitted, test, keep=["line_id", "name", "label"]).select(
        "line_id", "name", "prediction", "label")


def naive_bayes_class_scores(spark: SparkSession, tables_dir: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Per test line and observed label: log score, posterior probability and rank."""
    fitted, test, _ = _fit_and_test(spark, tables_dir, width)
    return nb.class_scores(fitted, test).select("line_id", "label", "score", "probability", "rank")


def calibrated_predictions(spark: SparkSession, tables_dir: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """``line_id, label, prediction, margin, chance`` for the last quarter of every record file.

    ``margin`` is the best score minus the second best, and ``chance`` how likely the prediction is right. The
    model learns from the first two quarters. The third shows how often it is right at each margin, as a function that never falls.
    """
    lines = with_fold(record_lines(spark, tables_dir), "file", "line_id", 4)
    rows = write_table(checked_lines(lines, width), new_run_dir(spark, "folds")).where("reason IS NULL")
    learned, shown, last = (rows.where(folds) for folds in ("fold <= 2", "fold = 3", "fold = 4"))
    unknown = F.lit(None).cast("double")
    if learned.isEmpty():
        return last.select("line_id", "label", *(unknown.alias(c) for c in ("prediction", "margin", "chance")))
    fitted = nb.fit_naive_bayes(learned)

    def with_margin(lines: DataFrame) -> DataFrame:
        scored = nb.score(fitted, lines, keep=["line_id", "label"], with_scores=True)
        best = F.sort_array("scores", asc=False)
        return scored.select("line_id", "label", "prediction", F.coalesce(F.get(best, 0) - F.get(best, 1), F.lit(0.0)).alias("margin"))

    return with_chance(with_margin(shown), with_margin(last))


def with_chance(shown: DataFrame, scored: DataFrame) -> DataFrame:
    """``scored`` with the ``chance`` that its predictions are right, learned from the labels of ``shown``; both hold a ``margin``."""
    right = (F.col("prediction") == F.col("label")).cast("double")
    seen = reliable_checkpoint(shown.groupBy("margin").agg(F.avg(right).alias("right"), F.count(F.lit(1)).cast("double").alias("lines")))
    if seen.isEmpty():
        return scored.withColumn("chance", F.lit(None).cast("double"))
    return IsotonicRegression(featuresCol="margin", labelCol="right", weightCol="lines", predictionCol="chance").fit(seen).transform(scored)


def misclassified_records(spark: SparkSession, tables_dir: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Test lines predicted wrong, with file, name and the score margin over the true label."""
    fitted, test, _ = _fit_and_test(spark, tables_dir, width)
    scored = nb.score(fitted, test, keep=["line_id", "file", "name", "label"], with_scores=True)
    labels = F.array(*[F.lit(float(x)) for x in fitted.labels])
    true_index = F.array_position(labels, F.col("label"))
    pred_index = F.array_position(labels, F.col("prediction"))
    margin = F.when(true_index > 0, F.element_at("scores", pred_index.cast("int"))
                    - F.element_at("scores", true_index.cast("int")))
    return scored.where(F.col("prediction") != F.col("label")).select(
        "line_id", "file", "name", "label", "prediction", margin.alias("margin"))


def prediction_lines_of(scored: DataFrame) -> DataFrame:
    """``line_id, line`` with ``line`` = ``(prediction,label)``."""
    return scored.select("line_id", prediction_line(F.col("prediction"), F.col("label")).alias("line"))


def run_naive_bayes_job(spark: SparkSession, lines: DataFrame, run_dir: str,
                        width: int = DEFAULT_WIDTH, single_file: bool = False) -> DataFrame:
    """Fit, score and save: writes ``pairs`` text, ``quarantine`` and ``predictions`` under ``run_dir``.

    Returns ``line_id, prediction, label`` read back from the saved predictions.
    """
    train, test, rejected = nb_rows(lines, width)
    fitted = nb.fit_naive_bayes(train)
    scored = nb.score(fitted, test, keep=["line_id", "label"])
    saved = write_table(scored.select("line_id", "prediction", "label"), f"{run_dir}/predictions")
    write_lines(prediction_lines_of(saved), f"{run_dir}/pairs", single_file=single_file)
    rejected.write.mode("errorifexists").parquet(f"{run_dir}/quarantine")
    return saved


def naive_bayes_job(spark: SparkSession, tables_dir: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Train naive Bayes on the train split, score the test split and save prediction pairs."""
    lines = record_lines(spark, tables_dir)
    return run_naive_bayes_job(spark, lines, new_run_dir(spark, "NBOutput"), width)


def prediction_export(spark: SparkSession, tables_dir: str, width: int = DEFAULT_WIDTH,
                      single_file: bool = False) -> DataFrame:
    """Save naive Bayes pairs as ``(prediction,label)`` lines in a new folder for this run."""
    fitted, test, _ = _fit_and_test(spark, tables_dir, width)
    scored = nb.score(fitted, test, keep=["line_id", "label"])
    run_dir = new_run_dir(spark, "NBOutput")
    saved = write_table(prediction_lines_of(scored), f"{run_dir}/lines")
    write_lines(saved, f"{run_dir}/pairs", single_file=single_file)
    return saved
