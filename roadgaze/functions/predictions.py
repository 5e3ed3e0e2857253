"""Column expressions for saved prediction lines ``(prediction,label)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parsed_prediction_columns(value: Column) -> dict[str, Column]:
    """Delete ``(``, ``)`` and spaces, split on commas and read fields 0 and 1 as doubles.

    Exponent form, ``NaN`` and surrounding tabs parse; later fields are ignored. A line with
    fewer than two fields or a field that is not a number is not ``ok`` and gets null numbers.
    """
    fields = F.split(F.translate(value, "() ", ""), ",", -1)
    prediction = F.get(fields, 0).try_cast("double")
    label = F.get(fields, 1).try_cast("double")
    ok = (F.size(fields) >= 2) & prediction.isNotNull() & label.isNotNull()
    return {
        "prediction": F.when(ok, prediction),
        "label": F.when(ok, label),
        "ok": F.coalesce(ok, F.lit(False)),
    }


def is_correct(prediction: Column, label: Column) -> Column:
    """Numeric equality where NaN equals nothing and -0.0 equals 0.0; false for nulls."""
    return F.coalesce(
        ~F.isnan(prediction) & ~F.isnan(label) & (prediction == label), F.lit(False)
    )


def run_folder(file: Column) -> Column:
    """Run folder of a prediction part file: its path without the last segment."""
    return F.regexp_extract(file, r"^(.*)/[^/]*$", 1)


def model_family(file: Column) -> Column:
    """Model family of a prediction file: first path segment minus a trailing ``Output``."""
    return F.regexp_replace(F.substring_index(file, "/", 1), "Output$", "")


def prediction_line(prediction: Column, label: Column) -> Column:
    """``(p,l)`` with both numbers as decimals that keep at least one digit after the point."""
    return F.concat(F.lit("("), prediction.cast("string"), F.lit(","), label.cast("string"), F.lit(")"))
