"""Column expressions that parse feature record lines ``label,name,p0 p1 ...``.

A line is split on commas: field 0 is the label, field 1 the image name, field 2 the pixel
values and later fields are ignored. The pixel field loses its trailing spaces and is split on
single spaces; empty tokens (from doubled or leading spaces) are dropped and one 0.0 per
dropped token is appended at the end, so such lines keep their token count. Everything here
is a built-in Spark expression, so parsing stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reasons a record line cannot be used, in the order they are tested.
REASONS = ("blank", "fields", "label", "features", "class", "negative")

DEFAULT_WIDTH = 768
NUM_CLASSES = 10


def _strip_cr(value: Column) -> Column:
    return F.regexp_replace(value, r"\r\z", "")


def whole_class(label: Column, num_classes: int = NUM_CLASSES) -> Column:
    """True when ``label`` is a whole number in ``[0, num_classes)``."""
    return (label >= 0) & (label <= num_classes - 1) & (label == F.floor(label))


def parse_records(df: DataFrame, value_col: str = "value", num_classes: int = NUM_CLASSES) -> DataFrame:
    """Add ``label, name, features, valid, reason`` parsed from ``value_col``.

    ``label``/``name``/``features`` are set for valid lines only; ``reason`` is the first reason
    the line is unusable for training (null when usable). The parse runs as staged projections
    so every split and cast is evaluated once per line, not once per derived column.
    """
    staged = df.withColumn("_line", _strip_cr(F.col(value_col)))
    staged = staged.withColumn("_fields", F.split("_line", ",", -1))
    staged = staged.withColumns({
        "_n_fields": F.size("_fields"),
        "_label": F.get(F.col("_fields"), 0).try_cast("double"),
        "_name": F.get(F.col("_fields"), 1),
        "_tokens": F.split(F.rtrim(F.get(F.col("_fields"), 2)), " ", -1),
    })
    staged = staged.withColumn("_kept", F.array_remove("_tokens", ""))
    staged = staged.withColumns({
        "_nums": F.col("_kept").try_cast("array<double>"),
        "_padding": F.size("_tokens") - F.size("_kept"),
    })
    staged = staged.withColumn(
        "_numbers_ok",
        F.coalesce((F.size("_kept") > 0) & (F.size(F.array_compact("_nums")) == F.size("_nums")), F.lit(False)))
    staged = staged.withColumn("_features", F.concat("_nums", F.array_repeat(F.lit(0.0), F.col("_padding"))))
    valid = (F.col("_n_fields") >= 3) & F.col("_label").isNotNull() & F.col("_numbers_ok")
    staged = staged.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    reason = (
        F.when(F.col("_line") == "", F.lit("blank"))
        .when(F.col("_n_fields") < 3, F.lit("fields"))
        .when(F.col("_label").isNull(), F.lit("label"))
        .when(~F.col("_numbers_ok"), F.lit("features"))
        .when(~whole_class(F.col("_label"), num_classes), F.lit("class"))
        .when(F.array_min("_features") < 0, F.lit("negative"))
    )
    parsed = F.struct(
        F.when(F.col("_valid"), F.col("_label")).alias("label"),
        F.when(F.col("_valid"), F.col("_name")).alias("name"),
        F.when(F.col("_valid"), F.col("_features")).alias("features"),
        F.col("_valid").alias("valid"),
        reason.alias("reason"),
    )
    # The parsed fields leave through a one-element inline: a later filter on them cannot be
    # pushed below it, so it does not re-run the whole parse inside the scan.
    return staged.select(*[F.col(c) for c in df.columns], F.inline(F.array(parsed)))


def with_parsed_records(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``label``, ``name``, ``features`` and ``valid`` parsed from ``value_col``."""
    return parse_records(df, value_col).drop("reason")


def record_set(file: Column) -> Column:
    """Record set of a record file: its path before the last ``/``."""
    return F.regexp_extract(file, r"^(.*)/[^/]*$", 1)


def record_prefix(file: Column) -> Column:
    """Class prefix of a record file: its last path segment up to the first ``_`` (``c3``)."""
    return F.substring_index(F.substring_index(file, "/", -1), "_", 1)


def record_line(label: Column, name: Column, pixels: Column) -> Column:
    """Format ``label,name,p0 p1 ...`` with single spaces and no quoting."""
    return F.concat_ws(",", label.cast("string"), name, F.array_join(pixels.cast("array<string>"), " "))


def bad_name(name: Column) -> Column:
    """Names that would corrupt a record line: null, or holding a comma, CR or LF."""
    return name.isNull() | name.contains(",") | name.contains("\r") | name.contains("\n")
