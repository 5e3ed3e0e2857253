"""Written text outputs read back through the text reader give the rows they were made from."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from roadgaze.plans.naive_bayes import run_naive_bayes_job
from roadgaze.plans.photos import export_records, photos, vectorized_images
from roadgaze.plans.predictions import parse_prediction_lines
from roadgaze.plans.records import labeled_features_of, record_lines
from roadgaze.sources.images import flatten_images
from roadgaze.sources.text import read_text_lines


def test_record_lines_round_trip(spark, sf001):
    run_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/records"
    vectors = vectorized_images(flatten_images(photos(spark, sf001)))
    saved = export_records(spark, vectors, run_dir)
    back = labeled_features_of(read_text_lines(spark, f"{run_dir}/records/*/part-*"))
    got = sorted((r.name, r.label, tuple(r.features)) for r in back.collect())
    expected = sorted((r.name, float(r.label), tuple(float(p) for p in r.pixels))
                      for r in vectors.join(saved.select("origin"), "origin").collect())
    assert got == expected
    targets = {r.target for r in saved.select("target").distinct().collect()}
    assert all(t.endswith("_orig") and "/" in t for t in targets)


def test_prediction_pairs_round_trip(spark, sf001):
    run_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/NBOutput/run"
    saved = run_naive_bayes_job(spark, record_lines(spark, sf001), run_dir, single_file=True)
    files = read_text_lines(spark, f"{run_dir}/pairs")
    assert files.select("file").distinct().count() == 1
    back = parse_prediction_lines(files)
    assert back.where(~F.col("ok")).count() == 0
    got = sorted((r.prediction, r.label) for r in back.collect())
    assert got == sorted((r.prediction, r.label) for r in saved.collect())
    assert spark.read.parquet(f"{run_dir}/quarantine").count() > 0
