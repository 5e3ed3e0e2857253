"""Model jobs over the tables: row counts, keys, accuracy floors and saved files."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import spark_rows
from roadgaze.functions.records import DEFAULT_WIDTH
from roadgaze.operators.split import with_fold
from roadgaze.plans import models, photo_models, photos
from roadgaze.plans.naive_bayes import nb_rows
from roadgaze.plans.records import record_lines
from roadgaze.session import new_run_dir

FLOORS = {"NB": 0.8, "LR": 0.8, "RF": 0.8, "DT": 0.5}


@pytest.fixture(scope="module")
def all_models(spark, sf001):
    return {r.model: r for r in models.all_models_accuracy(spark, sf001).collect()}


def test_all_models_learn(spark, sf001, all_models):
    _, test, _ = nb_rows(record_lines(spark, sf001))
    assert {r.test_rows for r in all_models.values()} == {test.count()}
    assert set(all_models) == set(FLOORS)


def test_training_from_files_equals_training_from_the_table(spark, sf001, all_models):
    rows = models.train_test_files_job(spark, sf001).collect()
    assert len({(r.model, r.file) for r in rows}) == len(rows)
    assert all(r.file.endswith("_test") and r.file.startswith("records/") for r in rows)
    for model, whole in all_models.items():
        mine = [r for r in rows if r.model == model]
        assert sum(r.test_rows for r in mine) == whole.test_rows
        if model == "NB":
            assert sum(r.correct for r in mine) == whole.correct


def test_cross_validation_holds_out_every_line_once(spark, sf001, all_models):
    rows = {(r.model, r.fold): r for r in models.cross_validated_accuracy(spark, sf001).collect()}
    assert set(rows) == {(model, fold) for model in FLOORS for fold in range(1, 5)}
    last, whole = rows["NB", 4], all_models["NB"]
    assert (last.test_rows, last.correct) == (whole.test_rows, whole.correct)
    train, test, _ = nb_rows(record_lines(spark, sf001))
    assert sum(rows["NB", fold].test_rows for fold in range(1, 5)) == train.count() + test.count()


def test_folds_follow_positions(spark):
    rows = [(g, i) for g, n in (("a", 1), ("b", 3), ("c", 10)) for i in range(1, n + 1)]
    found = with_fold(spark.createDataFrame(rows, "g string, i long"), "g", "i").collect()
    size = {"a": 1, "b": 3, "c": 10}
    assert {(r.g, r.i): r.fold for r in found} == {(g, i): -(-4 * i // size[g]) for g, i in rows}


@pytest.mark.parametrize("kind", ["LR", "DT", "RF"])
def test_model_job_saves_pairs_rejects_and_accuracy(spark, sf001, kind):
    run = new_run_dir(spark, "job")
    lines = record_lines(spark, sf001)
    saved = models.run_model_job(spark, kind, lines, run)
    _, test, rejected = models.model_rows(lines, DEFAULT_WIDTH)
    assert spark_rows(saved.select("line_id", "label")) == spark_rows(test.select("line_id", "label"))
    assert spark.read.text(f"{run}/pairs").where(F.col("value").rlike(r"^\([0-9.]+,[0-9.]+\)$")).count() == test.count()
    assert spark_rows(spark.read.parquet(f"{run}/quarantine")) == spark_rows(rejected)
    assert spark.read.parquet(f"{run}/accuracy").first().total == test.count()


def test_photo_classes_equal_a_plain_version(spark, sf001):
    found = {r.origin: r for r in photo_models.classify_photos_job(spark, sf001).collect()}
    train = nb_rows(record_lines(spark, sf001))[0].select("label", "features").collect()
    x, y = np.array([r.features for r in train]), np.array([r.label for r in train])
    labels = np.unique(y)
    sums = np.array([x[y == k].sum(axis=0) for k in labels]) + 1
    theta = np.log(sums / sums.sum(axis=1, keepdims=True))
    prior = np.log([((y == k).sum() + 1) / (len(y) + len(labels)) for k in labels])
    gray = photos.image_resize(spark, sf001).collect()
    assert gray and {r.origin for r in gray} <= set(found)
    for r in gray:
        scores = prior + theta @ np.array(r.pixels, dtype=float)
        chances = np.exp(scores - scores.max()) / np.exp(scores - scores.max()).sum()
        assert found[r.origin].prediction == labels[scores.argmax()]
        assert np.allclose([found[r.origin][f"c{int(k)}"] for k in labels], chances, atol=1e-6)
