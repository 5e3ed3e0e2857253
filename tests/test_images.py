"""PNG decoding, gray conversion, resizing and labels on images built here."""

from __future__ import annotations

import struct
import subprocess
import sys
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from roadgaze.functions.paths import origin_parts
from roadgaze.functions.pixels import gray_array, gray_bytes, gray_pixels, pixels_of_bytes, resized
from roadgaze.plans.photos import checked_records, class_record_rows, image_scan_of, photo_failure_reason
from roadgaze.session import IMAGE_BATCH_BYTES
from roadgaze.sources.images import decode_files, decode_gray_files
from roadgaze.sources.tables import read_table


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))


def _paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    return a if pa <= pb and pa <= pc else (b if pb <= pc else c)


def make_png(samples: np.ndarray, colour: int, filters=(0,), palette=None, trns=None) -> bytes:
    """Encode ``samples`` (height x width x channels, uint8) with the given row filters."""
    h, w = samples.shape[:2]
    rows = samples.reshape(h, -1).astype(int)
    bpp = samples.shape[2] if samples.ndim == 3 else 1
    raw = bytearray()
    prev = [0] * rows.shape[1]
    for y in range(h):
        kind = filters[y % len(filters)]
        line = list(rows[y])
        out = []
        for i, x in enumerate(line):
            a = line[i - bpp] if i >= bpp else 0
            b = prev[i]
            c = prev[i - bpp] if i >= bpp else 0
            pred = [0, a, b, (a + b) // 2, _paeth(a, b, c)][kind]
            out.append((x - pred) & 0xFF)
        raw.append(kind)
        raw.extend(out)
        prev = line
    header = struct.pack(">IIBBBBB", w, h, 8, colour, 0, 0, 0)
    body = _chunk(b"IHDR", header)
    if palette is not None:
        body += _chunk(b"PLTE", bytes(np.asarray(palette, dtype=np.uint8).reshape(-1)))
    if trns is not None:
        body += _chunk(b"tRNS", bytes(trns))
    body += _chunk(b"IDAT", zlib.compress(bytes(raw)))
    return b"\x89PNG\r\n\x1a\n" + body + _chunk(b"IEND", b"")


GRAY_CASES = [((0, 0, 0), 0), ((255, 0, 0), 53), ((0, 255, 0), 183), ((0, 0, 255), 17),
              ((255, 255, 255), 253), ((253, 253, 253), 252), ((100, 100, 100), 100)]


def test_gray_weights_truncate_each_term():
    bgr = np.array([[b, g, r] for (r, g, b), _ in GRAY_CASES], dtype=np.uint8).tobytes()
    assert list(gray_array(bgr, 3)) == [g for _, g in GRAY_CASES]
    bgra = np.array([[b, g, r, 7] for (r, g, b), _ in GRAY_CASES], dtype=np.uint8).tobytes()
    assert list(gray_array(bgra, 4)) == [g for _, g in GRAY_CASES]
    assert list(gray_array(bytes([5, 250]), 1)) == [5, 250]


def test_two_by_two_example():
    # red, green, blue, white in image-source byte order (B, G, R)
    data = bytes.fromhex("0000FF00FF00FF0000FFFFFF")
    assert list(gray_array(data, 3)) == [53, 183, 17, 253]


def png_of(raw, width, height, depth, colour, interlace=0, extra=b""):
    header = struct.pack(">IIBBBBB", width, height, depth, colour, 0, 0, interlace)
    return b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", header) + extra + _chunk(b"IDAT", zlib.compress(raw)) + _chunk(b"IEND", b"")


def test_each_file_is_decoded_once(spark):
    files = spark.createDataFrame([], "path string, modificationTime timestamp, length bigint, content binary")
    plan = decode_files(files).where("error is null").select("path", "data")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_one_python_step_turns_files_into_gray_records(spark):
    """With a step each for decoding and gray, every task would keep two Python workers."""
    images = [make_png(np.random.default_rng(n).integers(0, 256, (5, 4, 3), dtype=np.uint8), 2) for n in range(3)]  # made up for the test
    files = spark.createDataFrame(
        [(f"file:/landing/b1/{folder}/{n}.png", None, len(c), bytearray(c))
         for n, (folder, c) in enumerate([("c1", images[0]), ("c2", images[1]), ("c3", b"junk"), ("misc", images[2]), ("c4", b"")])],
        "path string, modificationTime timestamp, length bigint, content binary")
    checked = checked_records(decode_gray_files(files))
    assert checked._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert sorted(map(str, checked.collect())) == sorted(map(str, checked_records(decode_files(files)).collect()))


def test_decode_files_and_records(spark):
    rgb = np.array([[[255, 0, 0], [0, 255, 0]], [[0, 0, 255], [255, 255, 255]]], dtype=np.uint8)
    files = [
        ("file:/landing/b1/c3/g x+y.png", make_png(rgb, 2)),
        ("file:/landing/b1/c3/empty.png", b""),
        ("file:/landing/b1/misc/a.png", make_png(rgb, 2)),
        ("file:/landing/b1/c4/Thumbs.db_1", b"junk"),
        ("file:/landing/b1/c5/a,b.png", make_png(rgb, 2)),
    ]
    df = spark.createDataFrame(
        [(p, None, len(c), bytearray(c)) for p, c in files],
        "path string, modificationTime timestamp, length bigint, content binary")
    decoded = decode_files(df)
    records, rejected = class_record_rows(checked_records(decoded))
    rec = {r.path: r for r in records.collect()}
    assert list(rec) == ["file:/landing/b1/c3/g x+y.png"]
    row = rec["file:/landing/b1/c3/g x+y.png"]
    assert (row.label, row.name, row.width, row.height) == (3, "g x+y.png", 2, 2)
    assert list(row.pixels) == [53, 183, 17, 253]
    assert row.line == "3,g x+y.png,53 183 17 253"
    reasons = {r.path: r.reason for r in rejected.collect()}
    assert reasons == {"file:/landing/b1/c3/empty.png": "empty",
                       "file:/landing/b1/misc/a.png": "bad_folder",
                       "file:/landing/b1/c4/Thumbs.db_1": "undecodable",
                       "file:/landing/b1/c5/a,b.png": "name"}
    scanned = {r.origin: (r.width, r.height, r.n_channels) for r in image_scan_of(df.union(df)).collect()}
    assert scanned == {"file:/landing/b1/c3/g x+y.png": (2, 2, 3), "file:/landing/b1/misc/a.png": (2, 2, 3),
                       "file:/landing/b1/c5/a,b.png": (2, 2, 3)}
    failures = {r.path: r.reason for r in photo_failure_reason(decoded).where("reason is not null").collect()}
    assert failures["file:/landing/b1/c3/empty.png"] == "empty"
    assert failures["file:/landing/b1/misc/a.png"] == "bad_folder"


def test_resize_examples(spark):
    df = spark.createDataFrame(
        [(4, 4, list(range(16))), (4, 2, list(range(8))), (2, 1, [10, 20])],
        "width int, height int, pixels array<int>")
    two = [list(r.r) for r in df.select(resized(F.col("pixels"), F.col("width"), F.col("height"), 2, 2).alias("r")).collect()]
    assert two[0] == [5, 7, 13, 15]
    row = [list(r.r) for r in df.select(resized(F.col("pixels"), F.col("width"), F.col("height"), 2, 1).alias("r")).collect()]
    assert row[1] == [5, 7]
    wide = [list(r.r) for r in df.select(resized(F.col("pixels"), F.col("width"), F.col("height"), 4, 1).alias("r")).collect()]
    assert wide[2] == [10, 10, 20, 20]
    same = [list(r.r) for r in df.select(resized(F.col("pixels"), F.col("width"), F.col("height"), 4, 4).alias("r")).collect()]
    assert same[0] == list(range(16))


def test_origin_labels_and_names(spark):
    df = spark.createDataFrame([("file:///data/col/c3/g%20x+y.png",), ("file:///data/col/c10/a.jpg",),
                                ("file:///data/col/misc/caf%C3%A9%20271.JPG",)], "origin string")
    parts = origin_parts(F.col("origin"))
    got = df.select(parts["collection"].alias("c"), parts["folder"].alias("f"),
                    parts["label"].alias("l"), parts["name"].alias("n")).collect()
    assert [tuple(r) for r in got] == [("col", "c3", 3, "g x+y.png"), ("col", "c10", None, "a.jpg"),
                                       ("col", "misc", None, "café 271.JPG")]


def test_gray_udf_matches_numpy(spark):
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, size=24, dtype=np.uint8).tobytes()
    df = spark.createDataFrame([(bytearray(data), 3), (bytearray(data), 4), (bytearray(data), 1)],
                               "data binary, n int")
    got = [bytes(r.g) for r in df.select(gray_bytes(F.col("data"), F.col("n")).alias("g")).collect()]
    assert got == [gray_array(data, 3).tobytes(), gray_array(data, 4).tobytes(), data]


def test_decoder_matches_spark_image_source(spark):
    import os
    import tempfile

    from roadgaze.sources.images import read_image_files, read_image_folders

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rng = np.random.default_rng(11)
    images = {
        "c0/rgb.png": make_png(rng.integers(0, 256, size=(3, 5, 3), dtype=np.uint8), 2, (1, 4)),
        "c1/gray.png": make_png(rng.integers(0, 256, size=(4, 4, 1), dtype=np.uint8), 0, (2,)),
        "c2/alpha.png": make_png(rng.integers(0, 256, size=(2, 6, 4), dtype=np.uint8), 6, (3,)),
        "c3/g x+y.png": make_png(rng.integers(0, 256, size=(480, 640, 3), dtype=np.uint8), 2, (0,)),
        "c4/notes.txt": b"made-up text standing in for a stray file",
    }
    for rel, content in images.items():
        os.makedirs(os.path.join(root, os.path.dirname(rel)), exist_ok=True)
        with open(os.path.join(root, rel), "wb") as fh:
            fh.write(content)
    jvm = {os.path.basename(r.image.origin.replace("%20", " ")): r.image
           for r in read_image_folders(spark, root).collect()}
    ours = {os.path.basename(r.path): r for r in decode_files(read_image_files(spark, root)).collect()}
    assert set(jvm) == set(ours) == {"rgb.png", "gray.png", "alpha.png", "g x+y.png", "notes.txt"}
    assert jvm["notes.txt"].width == -1 and ours["notes.txt"].error == "undecodable"
    for name in ("rgb.png", "gray.png", "alpha.png", "g x+y.png"):
        a, b = jvm[name], ours[name]
        assert (a.width, a.height, a.nChannels) == (b.width, b.height, b.n_channels)
        assert bytes(a.data) == bytes(b.data)
    names = {r.name for r in read_image_folders(spark, root).select(
        origin_parts(F.col("image.origin"))["name"].alias("name")).collect()}
    assert "g x+y.png" in names


def test_images_reach_python_in_batches_of_bounded_size(spark, tmp_path):
    raster = b"\x07" * 300_000
    listed = spark.range(80).select(F.concat(F.lit("a"), "id").alias("path"), F.lit(raster).alias("content"))
    listed.coalesce(1).write.parquet(str(tmp_path / "photo_files.parquet"))

    def batch_bytes(content: pd.Series) -> pd.Series:
        return pd.Series([int(content.str.len().sum())] * len(content))

    files = read_table(spark, str(tmp_path), "photo_files").coalesce(1)
    sizes = [r[0] for r in files.select(F.pandas_udf(batch_bytes, "long")("content")).collect()]
    assert len(sizes) == 80 and max(sizes) <= IMAGE_BATCH_BYTES + 2 * len(raster)


def test_pixel_lists_keep_missing_and_empty_images(spark):
    rows = [(1, None), (2, b""), (3, bytes([0, 200, 255]))]
    found = spark.createDataFrame(rows, "id int, gray binary").coalesce(1).select("id", pixels_of_bytes("gray"), gray_pixels("gray", F.lit(1)))
    assert sorted(map(tuple, found.collect())) == [(1, None, None), (2, [], []), (3, [0, 200, 255], [0, 200, 255])]


def test_pixels_leave_python_in_small_batches(spark, tmp_path):
    raster = b"\x07" * 300_000
    listed = spark.range(80).select(F.concat(F.lit("a"), "id").alias("path"), F.lit(raster).alias("content"))
    listed.coalesce(1).write.parquet(str(tmp_path / "photo_files.parquet"))

    def integer_bytes(content: pd.Series) -> pd.Series:
        return pd.Series([4 * int(content.str.len().sum())] * len(content))

    files = read_table(spark, str(tmp_path), "photo_files").coalesce(1)
    sizes = [r[0] for r in files.select(F.pandas_udf(integer_bytes, "long")("content")).collect()]
    assert len(sizes) == 80 and max(sizes) <= 8 << 20


def test_image_functions_load_no_pandas():
    """Every Python worker of an executor would hold pandas, so their memory would grow by a third."""
    code = """
import sys
import pyarrow as pa
from roadgaze.functions import pixels, png
data = pa.Array.from_buffers(pa.binary(), 1, [None, pa.py_buffer(bytes([0, 0, 0, 0, 3, 0, 0, 0])), pa.py_buffer(bytes(3))])
channels = pa.Array.from_buffers(pa.int32(), 1, [None, pa.py_buffer(bytes([3, 0, 0, 0]))])
for function, given in ((pixels._gray_bytes, (data, channels)), (pixels._gray_pixels, (data, channels)), (pixels._bytes_to_pixels, (data,)), (png._decoded, (data,)), (png._decoded_gray, (data,))):
    assert len(function(*given)) == 1
    assert "pandas" not in sys.modules, function
"""
    subprocess.run([sys.executable, "-c", code], check=True, timeout=120)
