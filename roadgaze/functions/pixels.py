"""Gray conversion and nearest-pixel resizing of image rasters.

Gray uses the weights 0.21, 0.72 and 0.07 with each term truncated on its own:
``gray = 21 R div 100 + 72 G div 100 + 7 B div 100``, so white becomes 253 (converting
again would give 252; rows are converted exactly once). Bytes arrive as blue, green, red
(then alpha, ignored); one-channel images are already gray. Conversion runs on whole Arrow
batches with NumPy, one array operation per image; resizing is a built-in array expression.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadgaze.functions.arrow_arrays import bytes_array, int_lists
from roadgaze.session import ship_by_value

ship_by_value(sys.modules[__name__])

# Integer gray weights, in percent, for red, green and blue.
RED_WEIGHT, GREEN_WEIGHT, BLUE_WEIGHT = 21, 72, 7


def gray_array(buf: bytes, channels: int) -> np.ndarray:
    """Gray values (uint8, row-major) of one raster in image-source byte order."""
    raw = np.frombuffer(buf, dtype=np.uint8)
    if channels == 1:
        return raw
    px = raw.reshape(-1, channels).astype(np.int32)
    gray = (px[:, 2] * RED_WEIGHT) // 100 + (px[:, 1] * GREEN_WEIGHT) // 100 + (px[:, 0] * BLUE_WEIGHT) // 100
    return gray.astype(np.uint8)


def _grays(data: pa.Array, channels: pa.Array) -> list[np.ndarray | None]:
    return [gray_array(d.as_buffer(), c.as_py()) if d.is_valid and c.is_valid else None for d, c in zip(data, channels)]


def _gray_bytes(data: pa.Array, channels: pa.Array) -> pa.Array:
    return bytes_array(_grays(data, channels))


def _gray_pixels(data: pa.Array, channels: pa.Array) -> pa.Array:
    return int_lists(_grays(data, channels))


def _bytes_to_pixels(data: pa.Array) -> pa.Array:
    return int_lists([np.frombuffer(d.as_buffer(), np.uint8) if d.is_valid else None for d in data])


gray_bytes = F.arrow_udf(_gray_bytes, T.BinaryType())
gray_pixels = F.arrow_udf(_gray_pixels, T.ArrayType(T.IntegerType()))
pixels_of_bytes = F.arrow_udf(_bytes_to_pixels, T.ArrayType(T.IntegerType()))


def resized(pixels: Column, width: Column, height: Column, target_width: int, target_height: int) -> Column:
    """Nearest-pixel resize of row-major ``pixels`` to ``target_width x target_height``.

    Output pixel (x, y) takes source pixel ``((2x+1) W div 2TW, (2y+1) H div 2TH)``, so an
    image already of the target size is unchanged and aspect ratio is ignored.
    """
    tw, th = int(target_width), int(target_height)

    def sample(k):
        x = k % tw
        y = F.floor(k / tw)
        sx = F.floor((2 * x + 1) * width / (2 * tw))
        sy = F.floor((2 * y + 1) * height / (2 * th))
        return F.element_at(pixels, (sy * width + sx + 1).cast("int"))

    return F.transform(F.sequence(F.lit(0), F.lit(tw * th - 1)), sample)
