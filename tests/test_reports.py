"""Brightness, chances and landing days against plain versions."""

from __future__ import annotations

import math
import os
import random
import tempfile
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np

from conftest import data_root
from roadgaze.operators.quantiles import exact_quantiles
from roadgaze.plans import naive_bayes, photos, predictions
from roadgaze.sources.tables import stream_table
from roadgaze.streaming import jobs, queries

DAY = 86_400_000_000


def test_quantiles_equal_a_full_sort(spark):
    rnd = random.Random(3)
    groups = {"a": [rnd.gauss(0, 1) for _ in range(999)] + [0.25] * 500, "b": [7.0] * 5, "c": [1.0], "d": [1e300, -1e300, 0.0, 0.0]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [(None, 1.0), ("a", None)]
    found = exact_quantiles(spark.createDataFrame(rows, "k string, x double").repartition(5), "k", "x", {"q1": (1, 4), "q3": (3, 4), "top": (1, 1)})
    assert {r.k: (r.q1, r.q3, r.top) for r in found.collect()} == {
        g: tuple(sorted(v)[math.ceil(len(v) * s) - 1] for s in (0.25, 0.75, 1)) for g, v in groups.items()}


def test_badly_lit_photos_equal_a_plain_version(spark, sf001):
    light = defaultdict(dict)
    for r in photos.image_vectorize(spark, sf001).collect():
        light[r.label][r.origin] = sum(r.pixels) / len(r.pixels)
    expected = set()
    for label, images in light.items():
        values = sorted(images.values())
        q1, q3 = (values[math.ceil(len(values) * s / 4) - 1] for s in (1, 3))
        low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        expected |= {(o, label, v, low, high) for o, v in images.items() if v < low or v > high}
    assert set(map(tuple, photos.badly_lit_photos(spark, sf001).collect())) == expected


def test_chances_never_fall_and_fit_best(spark):
    rnd = random.Random(5)
    seen = [(rnd.randint(0, 40) / 4, float(rnd.random() < 0.6)) for _ in range(300)]
    new = [-1.0, 0.1, 3.3, 5.0, 99.0]
    shown = spark.createDataFrame([(m, r, 1.0) for m, r in seen], "margin double, prediction double, label double")
    found = {r.margin: r.chance for r in naive_bayes.with_chance(shown, spark.createDataFrame([(m,) for m in new], "margin double")).collect()}
    blocks = []  # neighbouring margins are pooled as long as the share of right lines falls
    for margin in sorted({m for m, _ in seen}):
        right = [r for m, r in seen if m == margin]
        blocks.append(([margin], sum(right), len(right)))
        while len(blocks) > 1 and blocks[-2][1] / blocks[-2][2] >= blocks[-1][1] / blocks[-1][2]:
            b, a = blocks.pop(), blocks.pop()
            blocks.append((a[0] + b[0], a[1] + b[1], a[2] + b[2]))
    x, y = zip(*((m, right / n) for margins, right, n in blocks for m in margins))
    assert np.allclose([found[m] for m in new], np.interp(new, x, y))
    assert naive_bayes.with_chance(shown.limit(0), shown).where("chance IS NULL").count() == 300


def test_chances_tell_more_than_being_always_sure(spark):
    """Made-up margins: the larger one is, the more often its prediction is right."""
    rnd = random.Random(11)
    seen, new = ([(m, float(rnd.random() < 0.4 + m / 20), 1.0) for m in (rnd.uniform(0, 10) for _ in range(3000))] for _ in range(2))
    shown, scored = (spark.createDataFrame(rows, "margin double, prediction double, label double") for rows in (seen, new))
    rows = naive_bayes.with_chance(shown, scored).collect()
    right = np.array([r.prediction == r.label for r in rows])
    chance = np.array([r.chance for r in rows])
    assert np.mean((chance - right) ** 2) < 0.8 * np.mean((1 - right) ** 2)
    assert all(abs(chance[part].mean() - right[part].mean()) < 0.06 for part in np.array_split(np.argsort(chance), 5))


def test_calibrated_predictions_are_right_as_often_as_they_say(spark):
    # The smaller tables have only a few lines in the last quarter.
    rows = naive_bayes.calibrated_predictions(spark, os.path.join(data_root(), "sf0.1")).collect()
    assert len({r.line_id for r in rows}) == len(rows) > 500
    assert all(0 <= r.chance <= 1 and r.margin >= 0 for r in rows)
    assert abs(np.mean([r.chance for r in rows]) - np.mean([r.prediction == r.label for r in rows])) < 0.01


def plain_days(files):
    landings = defaultdict(list)
    for path, time, length in files:
        landings[path.rsplit("/", 2)[0]].append((path, time, length))
    days, newest = defaultdict(Counter), None
    for _, landed in sorted(landings.items(), key=lambda x: (max(t for _, t, _ in x[1]), x[0])):
        for _, time, length in landed:
            day = time // DAY
            kind = "on_time" if newest is None or time >= newest else "too_late" if (day + 8) * DAY <= newest else "late"
            days[day][kind] += 1
            days[day]["bytes"] += length * (kind != "too_late")
        newest = max([newest or 0, *(t for _, t, _ in landed)])
    return {(date(1970, 1, 1) + timedelta(d), c["on_time"], c["late"], c["too_late"], c["bytes"]) for d, c in days.items()}


def test_landing_days_count_late_files_by_their_own_day(spark, sf001):
    rows = spark.sql(f"SELECT path, unix_micros(modificationTime), length FROM parquet.`{sf001}/photo_files.parquet`").collect()
    assert set(map(tuple, queries.landing_day_report(spark, sf001).collect())) == plain_days(rows)


def test_landing_days_go_on_after_a_stop(spark):
    """Made-up landings, one for each start; some of their files are days or weeks old."""
    folder, files = tempfile.mkdtemp(prefix="run-", dir="/tmp"), []
    for number, ages in enumerate([[0, 1], [0, 3, 9, 30], [1, 8], [0]]):
        landed = [(f"file:/landing/b{number}/c1/{i}.png", (20_000 + 2 * number - age) * DAY + 5, i + 1) for i, age in enumerate(ages)]
        files += landed
        spark.createDataFrame(landed, "path string, t long, length long").selectExpr(
            "path", "timestamp_micros(t) AS modificationTime", "length", "CAST('' AS binary) AS content").coalesce(1).write.mode("append").parquet(f"{folder}/photo_files.parquet")
        jobs.run_landing_days(spark, stream_table(spark, folder, "photo_files"), f"{folder}/job")
    assert set(map(tuple, jobs.read_landing_days(spark, f"{folder}/job").collect())) == plain_days(files)
    assert spark.read.parquet(f"{folder}/job/too_late").count() == sum(r[3] for r in plain_days(files)) > 0


def test_accuracy_intervals_follow_the_runs(spark):
    """Made-up runs: two families of some size, and one with a single run."""
    rnd = random.Random(1)
    runs = {"NB": [(rnd.randint(50, 150), rnd.uniform(0.5, 0.9)) for _ in range(30)], "RF": [(100, rnd.uniform(0.6, 0.9)) for _ in range(12)], "DT": [(40, 0.5)]}
    rows = [(f"{family}Output/{n}/part-00000", float(i < total * share), 1.0, True) for family, found in runs.items() for n, (total, share) in enumerate(found) for i in range(total)]
    pairs = spark.createDataFrame([*rows, ("LROutput/1/part-00000", None, None, False)], "file string, prediction double, label double, ok boolean")
    found = {(r.model, r.other): (r.value, r.lower, r.upper) for r in predictions.accuracy_intervals(pairs).collect()}
    assert set(found) == {("NB", ""), ("RF", ""), ("DT", ""), ("DT", "NB"), ("DT", "RF"), ("NB", "RF")}
    assert found["DT", ""] == (0.5, 0.5, 0.5)

    generator = np.random.default_rng(99)
    drawn, own = {}, {}
    for family, sizes in runs.items():
        total = np.array([t for t, _ in sizes])
        right = np.array([sum(i < t * share for i in range(t)) for t, share in sizes])
        weights = generator.multinomial(len(total), np.full(len(total), 1 / len(total)), 20_000)
        drawn[family], own[family] = weights @ right / (weights @ total), right.sum() / total.sum()
    for (model, other), (value, lower, upper) in found.items():
        values = drawn[model] - (drawn[other] if other else 0)
        low, high = np.quantile(values, [0.025, 0.975])
        assert abs(value - own[model] + (own[other] if other else 0)) < 1e-12
        assert max(abs(lower - low), abs(upper - high)) <= 0.08 * (high - low) + 1e-12
    again = predictions.accuracy_intervals(pairs.repartition(7)).collect()
    assert {(r.model, r.other): (r.value, r.lower, r.upper) for r in again} == found
