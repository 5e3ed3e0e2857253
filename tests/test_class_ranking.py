"""Ranking quality against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from roadgaze.operators.ranking_quality import area_under_curve
from roadgaze.plans import class_ranking
from roadgaze.plans.models import model_rows
from roadgaze.plans.records import record_lines


def plain_area(rows):
    won = [(a > b) + (a == b) / 2 for a, up in rows if up for b, other in rows if not other]
    return sum(won) / len(won) if won else None


def test_area_equals_all_pairs(spark):
    rnd = random.Random(2)
    groups = {"spread": [(rnd.gauss(i % 2, 1), i % 2 == 1) for i in range(700)], "ties": [(float(rnd.randint(0, 3)), rnd.random() < 0.3) for _ in range(500)],
              "one value": [(1.0, i < 3) for i in range(9)], "no negatives": [(1.0, True), (2.0, True)]}
    rows = [(g, s, p) for g, scored in groups.items() for s, p in scored]
    found = area_under_curve(spark.createDataFrame(rows, "g string, score double, positive boolean").repartition(4), ["g"])
    for r in found.collect():
        assert (r.positives, r.negatives) == (sum(p for _, p in groups[r.g]), sum(not p for _, p in groups[r.g]))
        assert r.auc == pytest.approx(plain_area(groups[r.g]))


def test_log_odds_tell_near_certain_rows_apart(spark):
    rows = spark.createDataFrame([([-900.0, -100.0, -1000.0],), ([-900.0, -99.0, -1000.0],), ([-5.0, -5.0, -5.0],)], "s array<double>")
    found = [r[0] for r in rows.select(class_ranking.log_odds(F.col("s"), 1)).collect()]
    assert found == pytest.approx([800, 801, -np.log(2)])


def test_models_rank_their_classes(spark):
    tables = f"{data_root()}/sf0.1"  # the smaller tables hold a few test lines only
    _, test, _ = model_rows(record_lines(spark, tables), allow_negative=False)
    lines = {int(r.label): r["count"] for r in test.groupBy("label").count().collect()}
    rows = class_ranking.class_ranking_quality(spark, tables).collect()
    assert {(r.model, r.label): (r.positives, r.negatives) for r in rows} == {
        (m, k): (n, sum(lines.values()) - n) for m in ("NB", "LR", "DT", "RF") for k, n in lines.items()}
    assert all(r.auc > (0.7 if r.model == "DT" else 0.95) for r in rows)
