"""Ordered train/test split: the first 75% of each group's rows train, the rest test.

For a group of ``n`` rows the row at position ``i`` (from 1, by the order key) trains when
``i <= 0.75 n``, so train gets ``floor(0.75 n)`` rows and a one-row group is all test. The
result depends only on the rows of the group, never on partitioning or on other groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadgaze.operators.ranking import group_positions
from roadgaze.session import broadcast_within, reliable_checkpoint

TRAIN_NUMERATOR = 3
TRAIN_DENOMINATOR = 4


def is_train(position: Column, group_size: Column) -> Column:
    """``position <= 0.75 * group_size`` in exact integer arithmetic."""
    return position * TRAIN_DENOMINATOR <= group_size * TRAIN_NUMERATOR


def train_count(group_size: Column) -> Column:
    return F.floor(group_size * TRAIN_NUMERATOR / TRAIN_DENOMINATOR).cast("bigint")


def split_labels(df: DataFrame, group: str, order: str, partitions: int | None = None) -> DataFrame:
    """``group, order, position, group_size, split`` for every row of ``df``."""
    pos = group_positions(df, group, order, partitions)
    return pos.withColumn(
        "split",
        F.when(is_train(F.col("position"), F.col("group_size")), "train").otherwise("test"),
    )


def split_cutoffs(df: DataFrame, group: str, order: str, partitions: int | None = None) -> DataFrame:
    """One row per group that has train rows: ``group`` and ``cutoff``, its last train order key."""
    pos = group_positions(df, group, order, partitions)
    return pos.where(F.col("position") == train_count(F.col("group_size"))).select(
        F.col(group).alias("_cut_group"), F.col(order).alias("_cutoff")
    )


def apply_cutoffs(df: DataFrame, cutoffs: DataFrame, group: str, order: str) -> DataFrame:
    """Add ``split`` to ``df`` from cut-offs made by ``split_cutoffs`` (possibly of a larger table).

    ``df`` may be a stream; the cut-offs are a static table. They are broadcast when their
    size is small, else joined by group, where adaptive execution splits skewed groups.
    """
    side = broadcast_within(cutoffs)
    joined = df.join(side, df[group].eqNullSafe(side["_cut_group"]), "left")
    return joined.withColumn(
        "split",
        F.when(F.col("_cutoff").isNotNull() & (F.col(order) <= F.col("_cutoff")), "train")
        .otherwise("test"),
    ).drop("_cut_group", "_cutoff")


def with_split(df: DataFrame, group: str, order: str, partitions: int | None = None) -> DataFrame:
    """Add a ``split`` column to the full rows of ``df`` without moving them through a sort.

    Only the cut-off keys (one per group) travel to the full rows.
    """
    return apply_cutoffs(df, split_cutoffs(df, group, order, partitions), group, order)


def with_fold(df: DataFrame, group: str, order: str, folds: int = 4, partitions: int | None = None) -> DataFrame:
    """Add ``fold``: the row at position ``i`` of its group's ``n`` rows is in fold ``ceil(folds * i / n)``.

    As for the split, only the last key of each fold travels to the full rows.
    """
    pos = group_positions(df, group, order, partitions)
    last = [F.max(F.when(F.col("position") * folds <= F.col("group_size") * k, F.col(order))).alias(f"_last{k}")
            for k in range(1, folds)]
    side = broadcast_within(reliable_checkpoint(pos.groupBy(F.col(group).alias("_fold_group")).agg(*last)))
    passed = [F.coalesce(F.col(order) > F.col(f"_last{k}"), F.lit(True)).cast("int") for k in range(1, folds)]
    joined = df.join(side, df[group].eqNullSafe(side["_fold_group"]), "left")
    return joined.withColumn("fold", sum(passed, F.lit(1))).drop(*side.columns)
