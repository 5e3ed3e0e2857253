"""Labels and names from image paths ``.../<collection>/<class folder>/<file name>``.

The class label is the folder name without its first character (``c3`` -> 3), accepted only
when that is a whole number in range; ``misc`` or ``c10`` give no label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadgaze.functions.records import NUM_CLASSES


def segment(path: Column, index: int) -> Column:
    """Path segment by position from the end (-1 is the file name)."""
    return F.element_at(F.split(path, "/"), index)


def folder_label(folder: Column, num_classes: int = NUM_CLASSES) -> Column:
    """Integer label of a class folder, or null when the rest of its name is not 0..num_classes-1."""
    rest = F.substring(folder, 2, 1 << 20)
    value = rest.try_cast("int")
    return F.when(rest.rlike("^[0-9]+$") & (value >= 0) & (value < num_classes), value)


def decoded_name(encoded: Column) -> Column:
    """Percent-decode a URI segment as UTF-8, keeping ``+`` as ``+``."""
    return F.try_url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def origin_parts(origin: Column) -> dict[str, Column]:
    """``collection, folder, label, name`` of a percent-encoded image URI."""
    folder = segment(origin, -2)
    return {
        "collection": segment(origin, -3),
        "folder": folder,
        "label": folder_label(folder),
        "name": decoded_name(segment(origin, -1)),
    }


def file_parts(path: Column) -> dict[str, Column]:
    """``folder, label, name`` of a plain (not percent-encoded) file path."""
    folder = segment(path, -2)
    return {"folder": folder, "label": folder_label(folder), "name": segment(path, -1)}
