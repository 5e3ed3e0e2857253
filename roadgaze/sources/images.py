"""Image inputs: class folders on a file system, binary file listings, decoded image rows.

``read_image_folders`` uses Spark's image source (decoding in the JVM); ``decode_files`` turns
a binary-file listing (``path, modificationTime, length, content``) into the same decoded rows
with the PNG decoder, so files that arrive as table rows take the same path as files on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgaze.functions.png import decode_gray_udf, decode_png_udf


def read_image_folders(spark: SparkSession, root: str, drop_invalid: bool = False) -> DataFrame:
    """Every file in every class folder under ``root`` as one ``image`` struct row.

    The walk is two levels deep (class folder, then file); ``load(root)`` alone would find no
    files in sub-folders, so a glob is passed.
    """
    return (spark.read.format("image").option("dropInvalid", drop_invalid)
            .load(root.rstrip("/") + "/*/*"))


def read_image_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw files of every class folder under ``root``: ``path, modificationTime, length, content``."""
    return spark.read.format("binaryFile").load(root.rstrip("/") + "/*/*")


def flatten_images(photos: DataFrame) -> DataFrame:
    """``origin, height, width, n_channels, mode, data`` from image-source rows."""
    return photos.select(
        F.col("image.origin").alias("origin"), F.col("image.height").alias("height"),
        F.col("image.width").alias("width"), F.col("image.nChannels").alias("n_channels"),
        F.col("image.mode").alias("mode"), F.col("image.data").alias("data"))


def distinct_images(photos: DataFrame) -> DataFrame:
    """Flattened image rows, one per origin however often a listing repeats it."""
    return flatten_images(photos).dropDuplicates(["origin"])


def decode_files(files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode binary files: ``path, modificationTime, length, width, height, n_channels, data, error``, and the columns to ``keep``.

    ``error`` is ``empty`` or ``undecodable`` for files without pixels. The decoded fields leave
    through a one-element inline: a later filter on them cannot be pushed below it, where it
    would decode every file a second time.
    """
    columns = [*(keep or []), "path", "modificationTime", "length"]
    decoded = files.select(
        *columns, decode_png_udf(F.col("content")).alias("d"))
    return decoded.select(*columns, F.inline(F.array("d")))


def decode_gray_files(files: DataFrame) -> DataFrame:
    """``path, modificationTime, length, width, height, pixels, error`` of binary files, with gray pixels.

    A file is decoded and turned gray by one Python worker. With a step for each, every task would keep two of them.
    """
    columns = ["path", "modificationTime", "length"]
    return files.select(*columns, decode_gray_udf(F.col("content")).alias("d")).select(*columns, F.inline(F.array("d")))
