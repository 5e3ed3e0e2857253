"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

from roadgaze.operators import naive_bayes as nb
from roadgaze.operators import ranking
from roadgaze.operators.split import with_split
from roadgaze.plans import photos, predictions, records


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_naive_bayes_scoring_adds_no_shuffle(spark):
    rows = spark.createDataFrame([(i, float(i % 3), [float(i % 5), 1.0]) for i in range(30)],
                                 "line_id bigint, label double, features array<double>")
    fitted = nb.fit_naive_bayes(rows)
    assert "Exchange" not in plan(nb.score(fitted, rows, keep=["line_id", "label"]))


def test_split_meets_full_rows_through_a_broadcast(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/record_lines.parquet")
    text = plan(with_split(lines, "file", "line_id"))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_grouped_reports_pre_aggregate(spark, sf001):
    assert "partial_count" in plan(records.pixel_intensity_histogram(spark, sf001))
    assert "partial_count" in plan(predictions.confusion_matrix(spark, sf001))


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan(predictions.accuracy_by_family(spark, sf001))
    assert "ReadSchema: struct<file:string,value:string>" in text
    label_plan = plan(photos.image_label(spark, sf001))
    assert "data:binary" not in label_plan


def test_image_dedupe_shuffles_gray_bytes_not_raw_data(spark, sf001):
    text = plan(photos.image_vectorize(spark, sf001))
    shuffle = text[text.index("Exchange hashpartitioning(origin"):]
    # Below the per-origin shuffle the gray conversion has already run.
    assert "_gray_bytes" in shuffle


def test_record_parse_filters_stay_above_the_parse(spark, sf001):
    text = plan(records.labeled_features(spark, sf001))
    scan = [line for line in text.splitlines() if "FileScan" in line][0]
    assert "split(" not in scan
    assert "Generate inline" in text


def test_positions_are_numbered_without_python_workers(spark, monkeypatch):
    numbered = []
    monkeypatch.setattr(ranking, "reliable_checkpoint", lambda df: numbered.append(plan(df)) or df)
    ranking.group_positions(spark.range(10).selectExpr("id % 2 AS g", "id AS o"), "g", "o")
    assert len(numbered) == 1 and "InPandas" not in numbered[0]
