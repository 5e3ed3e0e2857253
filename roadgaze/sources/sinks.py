"""Text outputs: record files per class folder, split files, prediction pairs.

Each target is written as a folder of ordered part files (range-partitioned by target and
line order), so a large target is written by many tasks and reading its parts in name order
gives its lines in order. Writes refuse an existing output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_text_by_target(df: DataFrame, path: str, target: str = "target", line: str = "line",
                         order: str | None = None, partitions: int | None = None) -> None:
    """Write ``line`` values into one folder per ``target`` value under ``path``.

    With ``order`` the lines of a target keep that order across its part files.
    """
    out = df.select(F.col(target).alias("target"), F.col(line).alias("value"),
                    *( [F.col(order).alias("_order")] if order else []))
    if order:
        n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        out = out.repartitionByRange(n, "target", "_order").sortWithinPartitions("target", "_order")
        out = out.drop("_order")
    out.write.mode("errorifexists").partitionBy("target").text(path)


def write_lines(df: DataFrame, path: str, line: str = "line", single_file: bool = False) -> None:
    """Write one text line per row to a new folder; ``single_file`` gathers them in one part."""
    out = df.select(F.col(line).alias("value"))
    if single_file:
        out = out.repartition(1)
    out.write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return a DataFrame reading it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
