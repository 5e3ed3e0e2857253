"""Hold-out accuracy with near-identical frames kept together.

Frames of one drive look alike. With some of them in training and some in the test, a model seems better than it is.
Each photo gets a print of 56 bits, which tell where it gets darker from left to right. Photos with similar prints form groups
across classes and collections, and the split takes whole groups.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadgaze.functions.arrow_arrays import int_array, int_values
from roadgaze.operators import naive_bayes as nb
from roadgaze.operators.alike import alike_prints, component_roots
from roadgaze.operators.ranking import group_positions
from roadgaze.operators.split import is_train
from roadgaze.plans.photo_models import holdout_accuracy
from roadgaze.plans.photos import DEFAULT_SIZE, image_resize
from roadgaze.session import broadcast_within, new_run_dir, reliable_checkpoint, ship_by_value
from roadgaze.sources.sinks import write_table

# By name, every Python worker would load this module, and pandas and Spark ML with it.
ship_by_value(sys.modules[__name__])

#: Cells in each direction, the bits that compare neighbours in a row, and how many may differ in alike photos.
CELLS, PRINT_BITS, MOST_DIFFERENT = 8, 56, 6


def frame_print(pixels: np.ndarray, width: int, height: int) -> int:
    """One bit for each pair of horizontal neighbours among 8x8 cells: set if the left one is brighter."""
    cells = pixels.reshape(CELLS, height // CELLS, CELLS, width // CELLS).sum((1, 3))
    brighter = (cells[:, :-1] > cells[:, 1:]).ravel()
    return int(brighter @ (1 << np.arange(PRINT_BITS, dtype=np.int64)))


def _prints(pixels: pa.Array) -> pa.Array:
    return int_array([frame_print(int_values(p), *DEFAULT_SIZE) for p in pixels], np.int64)


frame_prints = F.arrow_udf(_prints, T.LongType())


def alike_groups(images: DataFrame, most: int = MOST_DIFFERENT) -> DataFrame:
    """``origin`` and ``group_id``, the smallest origin of its group, for images with a ``print``."""
    roots = component_roots(alike_prints(images, PRINT_BITS, most))
    linked = images.select("origin", "print").join(broadcast_within(roots), F.col("print") == F.col("node"), "left")
    # Roots are hashes; a print without links stands for itself.
    rooted = reliable_checkpoint(linked.select("origin", F.coalesce("root", F.xxhash64("print")).alias("root")))
    groups = reliable_checkpoint(rooted.groupBy("root").agg(F.min("origin").alias("group_id")))
    return rooted.join(broadcast_within(groups), "root").select("origin", "group_id")


def split_groups(grouped: DataFrame) -> DataFrame:
    """``group_id`` and ``split``: of each folder's groups, in order, those that end within its first 75% of photos train.

    A group belongs to the folder of its smallest origin.
    """
    order = F.concat("group_id", F.lit("\0"), "origin")
    folder = F.regexp_replace("group_id", "/[^/]*$", "")
    places = group_positions(grouped.select(folder.alias("folder"), order.alias("order")), "folder", "order")
    # Photos of a group follow each other, so the place of its last one counts all up to there.
    ends = places.groupBy(F.substring_index("order", "\0", 1).alias("group_id")).agg(F.max("position").alias("last"), F.max("group_size").alias("photos"))
    return ends.select("group_id", F.when(is_train(F.col("last"), F.col("photos")), "train").otherwise("test").alias("split"))


def alike_frames_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``origin, label, group_id, split, prediction`` of every photo; naive Bayes predicts those of the test side.

    The accuracy is saved as ``accuracy`` in a new run folder.
    """
    run_dir = new_run_dir(spark, "alike_frames")
    images = write_table(image_resize(spark, tables_dir).select("origin", "label", "pixels", frame_prints("pixels").alias("print")), f"{run_dir}/images")
    grouped = reliable_checkpoint(alike_groups(images))
    sides = grouped.join(broadcast_within(reliable_checkpoint(split_groups(grouped))), "group_id")
    rows = reliable_checkpoint(images.join(sides, "origin").select(
        "origin", "label", "group_id", "split", F.col("pixels").cast("array<double>").alias("features")))
    train, test = (rows.where(F.col("split") == side).withColumn("label", F.col("label").cast("double")) for side in ("train", "test"))
    keep = ["origin", "label", "group_id", "split"]
    tested = test.select(keep).withColumn("prediction", F.lit(None).cast("double")) if train.isEmpty() else nb.score(nb.fit_naive_bayes(train), test, keep=keep)
    result = write_table(tested.unionByName(train.select(keep).withColumn("prediction", F.lit(None).cast("double")))
                         .withColumn("label", F.col("label").cast("int")), f"{run_dir}/photos")
    holdout_accuracy(result.where("split = 'train'"), result.where("split = 'test'")).write.parquet(f"{run_dir}/accuracy")
    return result
