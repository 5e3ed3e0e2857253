"""Alike frames against a plain search over all pairs, on prints made up for the test."""

from __future__ import annotations

import random
import subprocess
import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import functions as F

from roadgaze.operators.alike import component_roots
from roadgaze.plans import alike_frames, photo_models


def plain_groups(prints):
    group = {o: o for o in prints}

    def root(o):
        while group[o] != o:
            o = group[o]
        return o

    names = sorted(prints)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= 6:
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {o: root(o) for o in names}


def test_groups_and_split_equal_a_plain_version(spark):
    rnd = random.Random(6)
    prints = {}
    for i in range(250):
        known = list(prints.values())
        value = rnd.choice(known) if known and i % 2 else rnd.getrandbits(56)
        for bit in rnd.sample(range(56), rnd.randint(0, 7) if i % 2 else 0):
            value ^= 1 << bit
        prints[f"file:///data/s{i % 3}/c{i % 2}/{i:03}.png"] = value
    images = spark.createDataFrame(list(prints.items()), "origin string, print long").repartition(5)
    grouped = alike_frames.alike_groups(images)
    expected = plain_groups(prints)
    assert {r.origin: r.group_id for r in grouped.collect()} == expected

    folders = {}
    for group in expected.values():
        folders.setdefault(group.rpartition("/")[0], []).append(group)
    train = set()
    for groups in folders.values():
        done = 0
        for group in sorted(set(groups)):
            done += groups.count(group)
            if done <= 0.75 * len(groups):
                train.add(group)
    assert {r.group_id for r in alike_frames.split_groups(grouped).where("split = 'train'").collect()} == train


def test_long_chains_are_one_component(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert component_roots(links).select("root").distinct().count() == 1


def test_prints_compare_neighbouring_cells():
    pixels = np.zeros((24, 32), int)
    pixels[0, 0] = 1  # only the first cell is brighter than its neighbour
    assert alike_frames.frame_print(pixels.ravel(), 32, 24) == 1
    pixels[-1, -5] = 1  # so is the one before the last
    assert alike_frames.frame_print(pixels.ravel(), 32, 24) == 1 + (1 << 55)


def test_prints_load_no_pandas(spark):
    """Every Python worker of an executor would hold pandas and all that the job's module loads."""
    frames = np.random.default_rng(3).integers(0, 256, (40, 768))  # made up for the test
    rows = spark.createDataFrame([(i, f.tolist()) for i, f in enumerate(frames)], "id int, pixels array<int>")
    found = rows.repartition(3).select("id", alike_frames.frame_prints("pixels")).collect()
    assert {r[0]: r[1] for r in found} == {i: alike_frames.frame_print(f, 32, 24) for i, f in enumerate(frames)}

    code = """
import pickle, sys
import pyarrow as pa
prints = pickle.load(sys.stdin.buffer)
pixels = pa.ListArray.from_arrays(pa.Array.from_buffers(pa.int32(), 2, [None, pa.py_buffer(bytes([0, 0, 0, 0, 0, 3, 0, 0]))]),
                                  pa.Array.from_buffers(pa.int32(), 768, [None, pa.py_buffer(bytes(4 * 768))]))
assert len(prints(pixels)) == 1
assert "pandas" not in sys.modules
"""
    subprocess.run([sys.executable, "-c", code], input=cloudpickle.dumps(alike_frames._prints), check=True, timeout=120)


def test_photos_without_alike_ones_split_as_usual(spark, sf001):
    rows = alike_frames.alike_frames_job(spark, sf001).collect()
    assert all((r.prediction is None) == (r.split == "train") for r in rows)
    usual = photo_models.split_images(photo_models.resize_images(photo_models.vectorized_images(
        photo_models.flatten_images(photo_models.photos(spark, sf001))))).select("origin", "split").collect()
    assert {(r.origin, r.split) for r in rows} == {(r.origin, r.split) for r in usual}  # this table holds no alike photos
    tested = [r for r in rows if r.split == "test"]
    assert sum(r.prediction == r.label for r in tested) > 0.8 * len(tested)
