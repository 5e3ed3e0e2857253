"""Text files on any Spark file system as ``line_id, file, value`` rows, lines in file order.

A text file read by Spark is cut into splits that land in tasks in no fixed order, so the
row order of the DataFrame is not the line order. Every line gets a ``line_id`` that grows
with its position in its file: the place where its split starts, then the line's number in its task. The files are read once,
and nothing is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bits of a line's number in its task, and bytes that every split but a file's last one has at least.
LINE_BITS, LEAST_SPLIT = 31, 1 << 10
#: The same for part files of up to 4 GB, whose ids hold the part number in the bits above.
PART_LINE_BITS, PART_LEAST_SPLIT, PART_BITS = 27, 1 << 16, 43


def _position(line_bits: int, least_split: int) -> Column:
    """A number that grows along the lines of a file."""
    # The upper bits of this id are the task's number.
    line = F.monotonically_increasing_id().bitwiseAND((1 << line_bits) - 1)
    return F.shiftleft(F.floor(F.col("_metadata.file_block_start") / least_split), line_bits) + line


def read_text_lines(spark: SparkSession, paths: str | list[str], line_bits: int = LINE_BITS, least_split: int = LEAST_SPLIT) -> DataFrame:
    """``line_id, file, value`` for every line of the text files at ``paths`` (globs allowed)."""
    return spark.read.text(paths).select(
        _position(line_bits, least_split).alias("line_id"), F.col("_metadata.file_path").alias("file"), "value")


def read_targets(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``line_id, file, value`` of files written by target: ``file`` is the target, however many parts hold it.

    Part files of a target hold its lines in the order of their names, so ids count on from part to part
    in the upper bits.
    """
    lines = read_text_lines(spark, paths, PART_LINE_BITS, PART_LEAST_SPLIT)
    escaped = F.replace(F.regexp_extract("file", "/target=([^/]*)/[^/]*$", 1), F.lit("+"), F.lit("%2B"))
    # The path is an encoded URI, and the folder name in it is escaped once more.
    target = F.url_decode(F.replace(F.url_decode(escaped), F.lit("+"), F.lit("%2B")))
    part = F.regexp_extract("file", "/part-([0-9]+)[^/]*$", 1).cast("long")
    return lines.select((F.shiftleft(part, PART_BITS) + F.col("line_id")).alias("line_id"), target.alias("file"), "value")
