"""Jobs over decoded image rows (``photos``) and raw landed files (``photo_files``).

Decoded rows carry the image-source struct ``origin, height, width, nChannels, mode, data``;
a listing may repeat an image, so every job works on one row per origin. Undecodable files
show up with width -1 and are left out of pixel work.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadgaze.functions.paths import file_parts, origin_parts
from roadgaze.functions.pixels import gray_bytes, gray_pixels, pixels_of_bytes, resized
from roadgaze.functions.records import bad_name, record_line
from roadgaze.operators.quantiles import exact_quantiles
from roadgaze.session import new_run_dir, reliable_checkpoint
from roadgaze.sources.images import decode_files, distinct_images, flatten_images
from roadgaze.sources.sinks import write_table, write_text_by_target
from roadgaze.sources.tables import read_table

DEFAULT_SIZE = (32, 24)
SMALL_SIZE = (16, 12)
# Relative standard deviation of the distinct-name sketch: two deviations stay under 5%.
NAME_SKETCH_RSD = 0.02


def photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "photos")


def photo_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "photo_files")


# -- labels and pixels -------------------------------------------------------------------

def labeled_images(images: DataFrame) -> DataFrame:
    """Add ``collection, folder, label, name`` to flattened image rows."""
    return images.withColumns(origin_parts(F.col("origin")))


def image_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label each image from its class folder and name it by its decoded file name."""
    return labeled_images(distinct_images(photos(spark, tables_dir))).select(
        "origin", "collection", "folder", "label", "name")


def gray_images(images: DataFrame) -> DataFrame:
    """``origin, ..., gray`` for decodable images, one row per origin.

    Gray conversion is narrow, so it runs before the de-duplication and the shuffle carries
    one byte per pixel instead of three or four.
    """
    ok = images.where(F.col("width") > 0).withColumn(
        "gray", gray_bytes(F.col("data"), F.col("n_channels"))).drop("data")
    return ok.dropDuplicates(["origin"])


def image_grayscale_of(images: DataFrame) -> DataFrame:
    """``origin, width, height, gray`` for decodable images, one gray byte per pixel."""
    return gray_images(images).select("origin", "width", "height", "gray")


def image_grayscale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert every decodable image to gray (0.21 R + 0.72 G + 0.07 B, each term truncated)."""
    return image_grayscale_of(flatten_images(photos(spark, tables_dir)))


def vectorized_images(images: DataFrame) -> DataFrame:
    """``origin, collection, folder, label, name, width, height, pixels`` for decodable, labeled images.

    ``images`` are flattened image rows, repeats allowed; each origin yields one row.
    """
    labeled = labeled_images(images).where(F.col("label").isNotNull())
    gray = gray_images(labeled)
    return gray.select("origin", "collection", "folder", "label", "name", "width", "height",
                       pixels_of_bytes(F.col("gray")).alias("pixels"))


def image_vectorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn each decodable, labeled image into a gray pixel vector of unsigned integers."""
    return vectorized_images(flatten_images(photos(spark, tables_dir))).select(
        "origin", "label", "name", "width", "height", "pixels")


def resize_images(vectors: DataFrame, size: tuple[int, int] = DEFAULT_SIZE) -> DataFrame:
    """Replace ``pixels, width, height`` with the nearest-pixel resize to ``size``."""
    tw, th = size
    # The pixels are resized first, reading the source size, before the size columns change.
    out = vectors.withColumn("pixels", resized(F.col("pixels"), F.col("width"), F.col("height"), tw, th))
    return out.withColumn("width", F.lit(tw)).withColumn("height", F.lit(th))


def image_resize(spark: SparkSession, tables_dir: str, size: tuple[int, int] = DEFAULT_SIZE) -> DataFrame:
    """Rescale every gray image to one size by nearest-pixel sampling, ignoring aspect ratio."""
    vectors = vectorized_images(flatten_images(photos(spark, tables_dir)))
    return resize_images(vectors, size).select("origin", "label", "width", "height", "pixels")


# -- record lines ------------------------------------------------------------------------

def record_rows(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(lines, rejected)``: record lines per image and images whose name would break a line.

    lines: ``origin, target, line`` with target ``<collection>/<folder>_orig``.
    """
    target = F.concat(F.col("collection"), F.lit("/"), F.col("folder"), F.lit("_orig"))
    checked = vectors.withColumn("rejected", bad_name(F.col("name")))
    lines = checked.where(~F.col("rejected")).select(
        "origin", target.alias("target"),
        record_line(F.col("label"), F.col("name"), F.col("pixels")).alias("line"))
    rejected = checked.where(F.col("rejected")).select("origin", F.lit("name").alias("reason"))
    return lines, rejected


def export_records(spark: SparkSession, vectors: DataFrame, run_dir: str) -> DataFrame:
    """Write record lines (one folder per target) and rejects under ``run_dir``; return the lines."""
    lines, rejected = record_rows(vectors)
    saved = write_table(lines, f"{run_dir}/lines_table")
    write_text_by_target(saved, f"{run_dir}/records", order="origin")
    rejected.write.mode("errorifexists").parquet(f"{run_dir}/rejected")
    return saved


def record_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each labeled gray image as one record line, one output per class folder."""
    vectors = vectorized_images(flatten_images(photos(spark, tables_dir)))
    return export_records(spark, vectors, new_run_dir(spark, "records"))


def photos_to_resized_records(spark: SparkSession, tables_dir: str,
                              size: tuple[int, int] = SMALL_SIZE) -> DataFrame:
    """Gray, resize to one size and write record lines, so wide images fit training memory."""
    vectors = resize_images(vectorized_images(flatten_images(photos(spark, tables_dir))), size)
    return export_records(spark, vectors, new_run_dir(spark, "resized_records"))


# -- profiles ----------------------------------------------------------------------------

def photo_shape_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images and bytes per collection, class folder, size and channel count."""
    # Rows are told apart by a SHA-256 of their bytes, so the distinct does not move the bytes.
    flat = flatten_images(photos(spark, tables_dir))
    rows = flat.select("origin", "height", "width", "n_channels", "mode",
                       F.octet_length("data").alias("n_bytes"), F.sha2("data", 256).alias("digest")).distinct()
    images = labeled_images(rows)
    return images.groupBy("collection", "folder", "width", "height", "n_channels").agg(
        F.count_distinct("origin").alias("images"),
        F.sum("n_bytes").cast("bigint").alias("bytes"))


def collection_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable images per collection and label, and their share of the collection."""
    # An image may be listed both with and without pixels, so rows without any go first.
    decodable = flatten_images(photos(spark, tables_dir)).where(F.col("width") > 0)
    images = labeled_images(decodable.select("origin").distinct())
    counts = images.groupBy("collection", "label").agg(F.count(F.lit(1)).alias("images"))
    # The grouped counts hold at most (classes + 1) rows per collection.
    share = F.col("images") / F.sum("images").over(Window.partitionBy("collection"))
    return counts.withColumn("share", share)


def repeated_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origins listed more than once, with how often and whether all copies are equal."""
    images = flatten_images(photos(spark, tables_dir))
    fingerprint = F.sha2(F.concat(
        F.encode(F.to_json(F.struct("height", "width", "n_channels", "mode")), "UTF-8"),
        F.coalesce(F.col("data"), F.lit(b"").cast("binary"))), 256)
    grouped = images.groupBy("origin").agg(
        F.count(F.lit(1)).alias("listed"),
        F.min(fingerprint).alias("lo"), F.max(fingerprint).alias("hi"))
    return grouped.where(F.col("listed") >= 2).select(
        "origin", "listed", (F.col("lo") == F.col("hi")).alias("same"))


def approx_distinct_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct origins and an estimate of distinct names per collection."""
    images = labeled_images(flatten_images(photos(spark, tables_dir)).select("origin", "width"))
    return images.groupBy("collection").agg(
        F.count_distinct("origin").alias("images"),
        F.approx_count_distinct("name", NAME_SKETCH_RSD).alias("names"))


def class_mean_image(spark: SparkSession, tables_dir: str, size: tuple[int, int] = DEFAULT_SIZE) -> DataFrame:
    """Average gray image per class after resizing every photo to one size."""
    vectors = resize_images(vectorized_images(flatten_images(photos(spark, tables_dir))), size)
    values = vectors.select("label", F.posexplode("pixels").alias("pos", "x"))
    # Whole pixel values sum exactly; each task pre-aggregates labels x positions sums.
    sums = values.groupBy("label", "pos").agg(F.count(F.lit(1)).alias("images"),
                                              F.sum(F.col("x").cast("double")).alias("s"))
    # One list per label of a fixed length (the target size), ordered by position.
    per_label = sums.groupBy("label").agg(
        F.max("images").alias("images"),
        F.array_sort(F.collect_list(F.struct("pos", (F.col("s") / F.col("images")).alias("m")))).alias("ms"))
    return per_label.select("label", "images", F.transform("ms", lambda e: e["m"]).alias("mean"))


def _mean_gray(gray: pd.Series) -> pd.Series:
    return pd.Series([int(np.frombuffer(g, np.uint8).sum(dtype=np.int64)) / len(g) for g in gray], dtype=float)


def badly_lit(images: DataFrame, reach: float = 1.5) -> DataFrame:
    """``origin, label, brightness, low, high`` of images outside the usual brightness of their label.

    ``images`` hold ``origin, label, brightness``. The usual range goes ``reach`` times the distance of the quartiles beyond these.
    """
    quartiles = exact_quantiles(images, "label", "brightness", {"q1": (1, 4), "q3": (3, 4)})
    spread = reach * (F.col("q3") - F.col("q1"))
    # One row for each label.
    bounds = quartiles.select("label", (F.col("q1") - spread).alias("low"), (F.col("q3") + spread).alias("high"))
    return images.join(F.broadcast(bounds), "label").where(
        (F.col("brightness") < F.col("low")) | (F.col("brightness") > F.col("high"))).select("origin", "label", "brightness", "low", "high")


def badly_lit_photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photos far darker or brighter than the rest of their class: a model would learn the light from them, not the driver."""
    gray = gray_images(labeled_images(flatten_images(photos(spark, tables_dir))).where(F.col("label").isNotNull()))
    brightness = F.pandas_udf(_mean_gray, "double")("gray")
    return badly_lit(reliable_checkpoint(gray.select("origin", "label", brightness.alias("brightness"))))


# -- raw files ---------------------------------------------------------------------------

def photo_failure_reason(decoded: DataFrame) -> DataFrame:
    """Add ``reason`` (empty, undecodable, bad_folder, or null) to decoded file rows."""
    parts = file_parts(F.col("path"))
    reason = (F.when(F.col("length") == 0, F.lit("empty"))
              .when(F.col("error").isNotNull(), F.lit("undecodable"))
              .when(parts["label"].isNull(), F.lit("bad_folder")))
    return decoded.withColumn("reason", reason)


def image_scan_of(files: DataFrame, unique_paths: bool = False) -> DataFrame:
    """Decoded rows ``origin, width, height, n_channels, data`` for files that decode.

    A listing that may name a file twice is de-duplicated by path first; pass
    ``unique_paths=True`` for a listing whose paths are unique, to skip that shuffle.
    """
    decoded = decode_files(files if unique_paths else files.dropDuplicates(["path"]))
    return decoded.where(F.col("error").isNull()).select(
        F.col("path").alias("origin"), "width", "height", "n_channels", "data")


def image_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode every landed image file once; files that do not decode give no row.

    The decoded table is written once to a new run folder; undecodable files are listed there
    in ``quarantine`` with their path and reason, and the decoded rows are read back from it.
    """
    run_dir = new_run_dir(spark, "image_scan")
    # The landed-file table holds each path once.
    decoded = write_table(decode_files(photo_files(spark, tables_dir)), f"{run_dir}/decoded")
    (decoded.where(F.col("error").isNotNull()).select("path", "length", F.col("error").alias("reason"))
     .write.mode("errorifexists").parquet(f"{run_dir}/quarantine"))
    return decoded.where(F.col("error").isNull()).select(
        F.col("path").alias("origin"), "width", "height", "n_channels", "data")


def photo_decode_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw files that cannot become a labeled image, with the first reason that applies."""
    decoded = photo_failure_reason(decode_files(photo_files(spark, tables_dir)))
    return decoded.where(F.col("reason").isNotNull()).select("path", "length", "reason")


def daily_landing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, bytes and undecodable files per UTC day and class folder."""
    decoded = decode_files(photo_files(spark, tables_dir))
    return daily_counts_of(decoded)


def daily_counts_of(decoded: DataFrame) -> DataFrame:
    """Per UTC day of ``modificationTime`` and class folder: files, bytes and undecodable files.

    The day comes from the instant itself, whatever the session time zone, so a late file
    counts on its own day.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("modificationTime") / 86_400_000_000).cast("int"))
    return decoded.groupBy(day.alias("day"), file_parts(F.col("path"))["folder"].alias("folder")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").cast("bigint").alias("bytes"),
        F.count_if(F.col("error").isNotNull()).alias("undecodable"))


def checked_records(decoded: DataFrame) -> DataFrame:
    """``path, folder, label, name, width, height, pixels, line, reason`` for every decoded file.

    ``reason`` tells why a file gives no record: it does not decode, lacks a class folder or has
    a bad name. Such a file has neither pixels nor a line. Files may be decoded with gray ``pixels`` or with ``n_channels, data``.
    """
    parts = file_parts(F.col("path"))
    reason = (F.when(F.col("error").isNotNull(), F.col("error"))
              .when(parts["label"].isNull(), F.lit("bad_folder"))
              .when(bad_name(parts["name"]), F.lit("name")))
    image = ["pixels"] if "pixels" in decoded.columns else ["n_channels", "data"]
    checked = decoded.select("path", "width", "height", *image,
                             parts["folder"].alias("folder"), parts["label"].alias("label"),
                             parts["name"].alias("name"), reason.alias("reason"))
    usable = F.when(F.col("reason").isNull(), F.col(image[-1]))
    gray = checked.withColumn("pixels", usable if image == ["pixels"] else gray_pixels(usable, F.col("n_channels")))
    line = F.when(F.col("pixels").isNotNull(), record_line(F.col("label"), F.col("name"), F.col("pixels")))
    return gray.select("path", "folder", "label", "name", "width", "height", "pixels", line.alias("line"), "reason")


def class_record_rows(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(records, rejected)`` from checked records: those without a reason, and ``path, reason`` of the rest."""
    return (checked.where(F.col("reason").isNull()).drop("reason"),
            checked.where(F.col("reason").isNotNull()).select("path", "reason"))
