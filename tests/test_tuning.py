"""Tuning: the choice follows the held-out lines, and naive Bayes equals a plain count at every smoothing."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from roadgaze.operators import naive_bayes as nb
from roadgaze.plans import tuning


def rows_with_folds(spark, n=240, width=16):
    """Random pixels that tell the label only partly, so that settings differ."""
    random = np.random.default_rng(3)
    rows = []
    for i in range(n):
        label = i % 4
        pixels = random.integers(0, 60, width) + np.where(np.arange(width) % 4 == label, 12, 0)
        rows.append((i, float(label), [float(p) for p in pixels], 1 + i * 4 // n))
    return rows, spark.createDataFrame(rows, "line_id long, label double, features array<double>, fold int")


def right_by_counting(rows, smoothing, learned, tested):
    x, y, fold = (np.array([r[k] for r in rows]) for k in (2, 1, 3))
    fit, test = fold <= learned, fold == tested
    labels = np.unique(y[fit])
    sums = np.array([x[fit][y[fit] == c].sum(0) for c in labels]) + smoothing
    prior = np.log(np.array([(y[fit] == c).sum() for c in labels]) + smoothing)
    scores = prior + x[test] @ np.log(sums / sums.sum(1, keepdims=True)).T
    return int((labels[scores.argmax(1)] == y[test]).sum())


def test_tuning_counts_and_choice(spark, tmp_path):
    rows, table = rows_with_folds(spark)
    found = tuning.tune(table, str(tmp_path / "models")).collect()
    assert len(found) == 12 and {r.valid_rows for r in found} == {60}
    for kind, (_, values) in tuning.SETTINGS.items():
        mine = [r for r in found if r.model == kind]
        chosen = [r for r in mine if r.chosen]
        assert len(chosen) == 1 and chosen[0].valid_correct == max(r.valid_correct for r in mine)
        best = {r.setting for r in mine if r.valid_correct == chosen[0].valid_correct}
        assert chosen[0].setting == (values[0] if values[0] in best else min(best))
        assert chosen[0].test_rows == 60
        assert all(r.test_rows is None and r.test_correct is None for r in mine if not r.chosen)
        if kind == "NB":
            assert all(r.valid_correct == right_by_counting(rows, r.setting, 2, 3) for r in mine)
            assert chosen[0].test_correct == right_by_counting(rows, chosen[0].setting, 3, 4)
    saved = nb.load_model(spark, str(tmp_path / "models" / "NB"))
    last = nb.score(saved, table.where("fold = 4"), keep=["label"])
    assert last.where(F.col("label") == F.col("prediction")).count() == next(r.test_correct for r in found if r.model == "NB" and r.chosen)


def test_tuning_without_lines_to_learn_from(spark, tmp_path):
    _, table = rows_with_folds(spark)
    found = tuning.tune(table.where("fold = 4"), str(tmp_path / "models")).collect()
    assert {(r.valid_rows, r.valid_correct) for r in found} == {(0, 0)}
    assert {(r.model, r.setting, r.test_rows, r.test_correct) for r in found if r.chosen} == {
        ("NB", 1.0, 60, 0), ("LR", 0.0, 60, 0), ("DT", 5.0, 60, 0), ("RF", 100.0, 60, 0)}
