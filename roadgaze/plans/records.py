"""Jobs over feature record lines: parse, quarantine, order, split, profile.

Record files hold one line ``label,name,p0 p1 ...`` per image; a file's line order is its
``line_id`` order. Functions take the ``record_lines`` DataFrame (``line_id, file, value``)
or the folder holding that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadgaze.functions.records import (
    DEFAULT_WIDTH,
    NUM_CLASSES,
    parse_records,
    record_prefix,
    record_set,
    whole_class,
    with_parsed_records,
)
from roadgaze.operators.ranking import group_positions
from roadgaze.operators.split import split_labels, train_count, with_split
from roadgaze.session import new_run_dir
from roadgaze.sources.sinks import write_table, write_text_by_target
from roadgaze.sources.tables import read_table

QUANTILES = (0.25, 0.5, 0.75, 0.9)


def record_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "record_lines")


# -- parsing -----------------------------------------------------------------------------

def labeled_features_of(lines: DataFrame) -> DataFrame:
    """``line_id, label, name, features`` for every valid record line."""
    return (with_parsed_records(lines).where("valid")
            .select("line_id", "label", "name", "features"))


def labeled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse record lines into a numeric label and a dense feature vector (valid lines only)."""
    return labeled_features_of(record_lines(spark, tables_dir))


def quarantine_of(lines: DataFrame, num_classes: int = NUM_CLASSES) -> DataFrame:
    """``line_id, file, reason`` for lines unusable for training, first failing reason."""
    return (parse_records(lines, num_classes=num_classes).select("line_id", "file", "reason")
            .where(F.col("reason").isNotNull()))


def record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List record lines that cannot be used for training, with the first reason that applies."""
    return quarantine_of(record_lines(spark, tables_dir))


def training_rows(lines: DataFrame, width: int = DEFAULT_WIDTH, allow_negative: bool = False,
                  num_classes: int = NUM_CLASSES) -> tuple[DataFrame, DataFrame]:
    """Split every file by line order, then parse and check the lines.

    Returns ``(rows, rejected)``: rows are ``line_id, file, name, label, features, split`` with
    a whole label in range, exactly ``width`` values and (unless allowed) none negative;
    rejected are ``line_id, file, reason`` for every other line.
    """
    return checked_rows(with_split(lines, "file", "line_id"), width, allow_negative, num_classes)


def checked_lines(lines: DataFrame, width: int = DEFAULT_WIDTH, allow_negative: bool = False,
                  num_classes: int = NUM_CLASSES) -> DataFrame:
    """``lines`` parsed, without their text, and the ``reason`` why a line can't train; such lines have no features."""
    parsed = parse_records(lines, num_classes=num_classes)
    reason = F.col("reason")
    if allow_negative:
        reason = F.when(reason != "negative", reason)
    reason = F.coalesce(reason, F.when(F.size("features") != width, F.lit("width")))
    others = [c for c in lines.columns if c != "value"]
    return parsed.select(*others, "name", "label", F.when(reason.isNull(), F.col("features")).alias("features"),
                         reason.alias("reason"))


def checked_rows(split: DataFrame, width: int = DEFAULT_WIDTH, allow_negative: bool = False,
                 num_classes: int = NUM_CLASSES) -> tuple[DataFrame, DataFrame]:
    """Parse and check lines that already carry ``split``; see ``training_rows``.

    Fitting, label listing, scoring and the quarantine all read the parsed lines, so they are parsed
    once and stored as Parquet, from which each reads only its columns.
    """
    checked = write_table(checked_lines(split, width, allow_negative, num_classes),
                          new_run_dir(split.sparkSession, "parsed_lines"))
    rows = checked.where(F.col("reason").isNull()).drop("reason")
    rejected = checked.where(F.col("reason").isNotNull()).select("line_id", "file", "reason")
    return rows, rejected


# -- order and split ---------------------------------------------------------------------

def ordered_split_of(lines: DataFrame) -> DataFrame:
    """``line_id, file, split``: the first 75% of each file's lines (by line_id) train."""
    return split_labels(lines, "file", "line_id").select("line_id", "file", "split")


def ordered_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark the first 75% of each record file's lines as train and the rest as test."""
    return ordered_split_of(record_lines(spark, tables_dir))


def record_scan_of(lines: DataFrame) -> DataFrame:
    """Every line with its file, record set, class prefix, position in the file and file size."""
    pos = group_positions(lines, "file", "line_id").select(
        "line_id", "position", F.col("group_size").alias("lines"))
    return lines.join(pos, "line_id").select(
        "line_id", "file",
        record_set(F.col("file")).alias("set"),
        record_prefix(F.col("file")).alias("prefix"),
        "position", "lines", "value",
    )


def record_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read record lines keeping each line's file, class prefix and position within its file."""
    return record_scan_of(record_lines(spark, tables_dir))


def split_targets_of(lines: DataFrame) -> DataFrame:
    """``line_id, file, split, target, value``: each line routed to ``<set>/<prefix>_<split>``."""
    split = with_split(lines, "file", "line_id")
    target = F.concat_ws("/", record_set(F.col("file")),
                         F.concat(record_prefix(F.col("file")), F.lit("_"), F.col("split")))
    return split.select("line_id", "file", "split", target.alias("target"), "value")


def split_class_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route every record line to its file's train or test file and write both, text unchanged.

    The files are written under a new run folder, never beside the input.
    """
    run_dir = new_run_dir(spark, "split_records")
    routed = write_table(split_targets_of(record_lines(spark, tables_dir)), f"{run_dir}/lines_table")
    write_split_files(routed, f"{run_dir}/split")
    return routed


def write_split_files(routed: DataFrame, path: str) -> None:
    """One text folder per target, its lines in line order; refuses an existing folder."""
    write_text_by_target(routed, path, target="target", line="value", order="line_id")


def split_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every record file's split lines into its train and test files, with their ranks."""
    run_dir = new_run_dir(spark, "split_export")
    saved = write_table(split_export_of(record_lines(spark, tables_dir)), f"{run_dir}/lines_table")
    write_split_files(saved.withColumnRenamed("rank", "line_rank"), f"{run_dir}/split")
    return saved


def split_export_of(lines: DataFrame) -> DataFrame:
    """``line_id, target, rank, value``: split lines with their rank inside the target file."""
    routed = split_targets_of(lines)
    ranks = group_positions(routed, "target", "line_id").select(
        "line_id", F.col("position").alias("rank"))
    return routed.join(ranks, "line_id").select("line_id", "target", "rank", "value")


def split_counts_of(lines: DataFrame) -> DataFrame:
    """Per record file: all lines, train and test counts, and lines that parse."""
    counts = with_parsed_records(lines).groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("valid")).alias("valid"))
    train = train_count(F.col("lines"))
    return counts.select("file", "lines", train.alias("train"),
                         (F.col("lines") - train).alias("test"), "valid")


def split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record file, count lines and how many go to train and to test."""
    return split_counts_of(record_lines(spark, tables_dir))


# -- profiles ----------------------------------------------------------------------------

def usable_labeled(lines: DataFrame, num_classes: int = NUM_CLASSES) -> DataFrame:
    """Valid lines with a whole label in range: ``line_id, file, label, name, features``."""
    parsed = with_parsed_records(lines)
    return parsed.where(F.col("valid") & whole_class(F.col("label"), num_classes)).select(
        "line_id", "file", "label", "name", "features")


def class_balance_of(lines: DataFrame) -> DataFrame:
    """Usable records per (label, split) and their share of the split."""
    parsed = with_parsed_records(with_split(lines, "file", "line_id"))
    kept = parsed.where(F.col("valid") & whole_class(F.col("label")))
    counts = kept.groupBy(F.col("label").cast("int").alias("label"), "split").agg(
        F.count(F.lit(1)).alias("records"))
    # The grouped counts hold at most classes x 2 rows.
    share = F.col("records") / F.sum("records").over(Window.partitionBy("split"))
    return counts.withColumn("share", share)


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count usable records per class and split, to check every class is in train and test."""
    return class_balance_of(record_lines(spark, tables_dir))


def record_width_profile_of(lines: DataFrame) -> DataFrame:
    parsed = with_parsed_records(lines).where("valid")
    return parsed.groupBy("file", F.size("features").alias("width")).agg(
        F.count(F.lit(1)).alias("records"))


def record_width_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records per file and vector length, to find mixed widths before training."""
    return record_width_profile_of(record_lines(spark, tables_dir))


def pixel_values(lines: DataFrame) -> DataFrame:
    """``label, value``: one row per feature value of every usable record (padding included)."""
    kept = usable_labeled(lines)
    return kept.select(F.col("label").cast("int").alias("label"), F.explode("features").alias("value"))


def pixel_intensity_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact count of every pixel value per class over all usable records."""
    values = pixel_values(record_lines(spark, tables_dir))
    return values.groupBy("label", "value").agg(F.count(F.lit(1)).alias("pixels"))


def approx_pixel_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of pixel values per class (rank error << 1%)."""
    values = pixel_values(record_lines(spark, tables_dir))
    q = F.percentile_approx("value", list(QUANTILES), accuracy)
    out = values.groupBy("label").agg(F.count(F.lit(1)).alias("values"), q.alias("q"))
    return out.select("label", "values", *[F.col("q")[i].alias(f"q{int(x * 100)}") for i, x in enumerate(QUANTILES)])


def pixel_position_stats_of(lines: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Per label and position: records, mean and sample standard deviation.

    Sums and sums of squares of whole pixel values are exact in double precision, so the mean
    and the variance ``(n * sum_sq - sum^2) / (n (n - 1))`` are each rounded once.
    """
    kept = usable_labeled(lines).where(F.size("features") == width)
    values = kept.select(F.col("label").cast("int").alias("label"),
                         F.posexplode("features").alias("position", "x"))
    sums = values.groupBy("label", F.col("position").cast("int").alias("position")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("x").alias("s"), F.sum(F.col("x") * F.col("x")).alias("ss"))
    n = F.col("records").cast("double")
    var = (n * F.col("ss") - F.col("s") * F.col("s")) / (n * (n - 1))
    return sums.select(
        "label", "position", "records", (F.col("s") / n).alias("mean"),
        F.when(F.col("records") > 1, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("stddev"),
    )


def pixel_position_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class and pixel position, mean and spread over usable records of one width."""
    return pixel_position_stats_of(record_lines(spark, tables_dir))
