"""Approximate and derived reports checked against exact counts computed here."""

from __future__ import annotations

import os
from collections import defaultdict

import duckdb
import pytest

from roadgaze.plans import naive_bayes, photos, records


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_distinct_name_estimate_within_five_percent(spark, sf01):
    names = defaultdict(set)
    origins = defaultdict(set)
    for r in photos.image_label(spark, sf01).collect():
        names[r.collection].add(r.name)
        origins[r.collection].add(r.origin)
    got = {r.collection: r for r in photos.approx_distinct_names(spark, sf01).collect()}
    assert set(got) == set(names)
    for c, r in got.items():
        assert r.images == len(origins[c])
        assert abs(r.names - len(names[c])) <= 0.05 * len(names[c])


def test_quantiles_have_rank_error_under_one_percent(spark, sf01):
    hist = defaultdict(list)
    for r in records.pixel_intensity_histogram(spark, sf01).collect():
        hist[r.label].append((r.value, r.pixels))
    for r in records.approx_pixel_quantiles(spark, sf01).collect():
        values = sorted(hist[r.label])
        n = sum(c for _, c in values)
        assert r.values == n
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.9, r.q90)):
            below = sum(c for x, c in values if x < v)
            upto = below + dict(values)[v]
            # v fills ranks below+1 .. upto; one of them must be within 1% of q*n.
            assert below + 1 - 0.01 * n <= q * n <= upto + 0.01 * n


def test_misclassified_margins_match_class_scores(spark, sf01):
    scores = {(r.line_id, r.label): r.score for r in naive_bayes.naive_bayes_class_scores(spark, sf01).collect()}
    wrong = naive_bayes.misclassified_records(spark, sf01).collect()
    scored = {r.line_id: r for r in naive_bayes.batch_score(spark, sf01).collect()}
    assert {r.line_id for r in wrong} == {k for k, r in scored.items() if r.prediction != r.label}
    for r in wrong:
        assert r.margin >= 0
        assert abs(r.margin - (scores[(r.line_id, r.prediction)] - scores[(r.line_id, r.label)])) < 1e-6


def test_daily_landing_counts_match_file_listing(spark, sf01):
    got = {(r.day, r.folder): (r.files, r.bytes, r.undecodable)
           for r in photos.daily_landing_counts(spark, sf01).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(f"""
        SELECT CAST(modificationTime AS DATE) AS day, string_split(path, '/')[-2] AS folder,
               count(*) AS files, sum(length) AS bytes
        FROM read_parquet('{sf01}/photo_files.parquet') GROUP BY 1, 2""").fetchall()
    assert {(d, f): (n, b) for d, f, n, b in rows} == {k: v[:2] for k, v in got.items()}
    failures = photos.photo_decode_failures(spark, sf01)
    unreadable = failures.where("reason in ('empty', 'undecodable')").count()
    assert sum(v[2] for v in got.values()) == unreadable
