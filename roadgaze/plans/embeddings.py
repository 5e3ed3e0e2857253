"""Stand-in images from the shared embedding table, and the naive Bayes smoke job over them.

Each embedding of 64 values becomes an 8x8 gray image: ``p = min(255, max(0, floor((x + 1) * 128)))``
computed in double precision, so the whole image path can run on a table every deployment has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgaze.functions.predictions import is_correct
from roadgaze.operators import naive_bayes as nb
from roadgaze.operators.split import with_split
from roadgaze.session import reliable_checkpoint
from roadgaze.sources.tables import read_table


def quantise(values):
    """Map values in about [-1, 1] to whole gray levels 0..255."""
    return F.transform(values, lambda x: F.least(
        F.lit(255), F.greatest(F.lit(0), F.floor((x.cast("double") + 1) * 128))).cast("int"))


def embedding_pixels_of(embeddings: DataFrame) -> DataFrame:
    """``vec_id, label, width, height, pixels`` for embeddings without nulls."""
    complete = embeddings.where(
        F.col("embedding").isNotNull()
        & (F.size(F.array_compact("embedding")) == F.size("embedding")))
    square = F.size("embedding") == 64
    return complete.select(
        "vec_id", "label",
        F.when(square, F.lit(8)).alias("width"),
        F.when(square, F.lit(8)).alias("height"),
        quantise(F.col("embedding")).alias("pixels"),
    )


def embedding_pixels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn embedding rows into 8x8 gray images with integer pixels."""
    return embedding_pixels_of(read_table(spark, tables_dir, "embeddings"))


def embedding_nb_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantise embeddings to pixels, split per label by vec_id, fit naive Bayes, report accuracy."""
    # A row without a label can be neither learned nor checked.
    pixels = embedding_pixels(spark, tables_dir).where(F.col("label").isNotNull())
    # Fitting, label listing and scoring read these rows; they are written once.
    rows = reliable_checkpoint(with_split(pixels, "label", "vec_id").select(
        "vec_id", F.col("label").cast("double").alias("label"),
        F.col("pixels").cast("array<double>").alias("features"), "split"))
    fitted = nb.fit_naive_bayes(rows.where(F.col("split") == "train"))
    # Scoring is narrow, so every row is scored and one aggregation counts both splits.
    scored = nb.score(fitted, rows, keep=["split", "label"])
    is_test = F.col("split") == "test"
    out = scored.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(is_test).alias("test_rows"),
        F.count_if(is_test & is_correct(F.col("prediction"), F.col("label"))).alias("correct"),
    )
    return out.withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("test_rows")))
