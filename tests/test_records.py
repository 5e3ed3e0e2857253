"""Record-line parsing, quarantine reasons, ordered split and ranking on rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadgaze.operators.ranking import group_positions
from roadgaze.operators.split import split_labels, with_split
from roadgaze.plans.records import (
    labeled_features_of,
    quarantine_of,
    record_scan_of,
    split_counts_of,
    split_export_of,
)

# Record lines made up for the test, some deliberately malformed.
PARSE_CASES = [
    ("3,a.jpg,1 2 3", (3.0, "a.jpg", [1.0, 2.0, 3.0])),
    ("3,a.jpg,1  2", (3.0, "a.jpg", [1.0, 2.0, 0.0])),
    ("3,a.jpg, 1 2", (3.0, "a.jpg", [1.0, 2.0, 0.0])),
    ("3,a.jpg,1 2  ", (3.0, "a.jpg", [1.0, 2.0])),
    ("3,a.jpg,1 2,zzz", (3.0, "a.jpg", [1.0, 2.0])),
    ("3,,1 2", (3.0, "", [1.0, 2.0])),
    ("3,a.jpg,12.0 7\r", (3.0, "a.jpg", [12.0, 7.0])),
    ("3,a,b.jpg,1 2", None),
    ("x,a.jpg,1", None),
    ("3,a.jpg", None),
    ("3,a.jpg,", None),
    ("3,a.jpg, ", None),
    ("", None),
]


def lines_df(spark, values, file="records/s/c3_orig"):
    return spark.createDataFrame([(i, file, v) for i, v in enumerate(values)],
                                 "line_id bigint, file string, value string")


def test_labeled_features_examples(spark):
    df = lines_df(spark, [v for v, _ in PARSE_CASES])
    got = {r.line_id: (r.label, r.name, list(r.features)) for r in labeled_features_of(df).collect()}
    for i, (_, expected) in enumerate(PARSE_CASES):
        if expected is None:
            assert i not in got
        else:
            assert got[i] == expected


def test_quarantine_reasons(spark):
    values = ["", "3,a.jpg", "x,a.jpg,1 2", "3,a.jpg, ", "3,a.jpg,1 q", "12,a.jpg,1 2",
              "3.5,a.jpg,1", "3,a.jpg,1 -2", "3,a.jpg,1 2", " ,a.jpg,1"]
    expected = ["blank", "fields", "label", "features", "features", "class", "class", "negative", None, "label"]
    got = {r.line_id: r.reason for r in quarantine_of(lines_df(spark, values)).collect()}
    for i, reason in enumerate(expected):
        assert got.get(i) == reason


@pytest.mark.parametrize("n,train", [(1, 0), (2, 1), (3, 2), (4, 3), (5, 3), (8, 6), (5003, 3752)])
def test_split_counts_per_group_size(spark, n, train):
    df = lines_df(spark, ["3,a,1"] * n)
    out = split_labels(df, "file", "line_id").groupBy("split").count().collect()
    counts = {r.split: r["count"] for r in out}
    assert counts.get("train", 0) == train
    assert counts.get("test", 0) == n - train


def test_split_is_first_lines_and_ignores_partitioning(spark):
    rows = [(i * 7 + (i % 3), f"set/c{i % 4}_orig", "v") for i in range(3000)]
    df = spark.createDataFrame(rows, "line_id bigint, file string, value string")
    one = {r.line_id: r.split for r in with_split(df.coalesce(1), "file", "line_id").collect()}
    many = {r.line_id: r.split for r in with_split(df.repartition(11), "file", "line_id").collect()}
    assert one == many
    for f in range(4):
        ids = sorted(lid for lid, file, _ in rows if file == f"set/c{f}_orig")
        cut = len(ids) * 3 // 4
        assert all(one[i] == "train" for i in ids[:cut])
        assert all(one[i] == "test" for i in ids[cut:])


def test_positions_match_a_plain_window_with_a_hot_group(spark):
    # One group holds most rows, so it spans several range partitions.
    rows = [(i, "hot" if i % 10 else f"g{i % 7}") for i in range(20000)]
    df = spark.createDataFrame(rows, "o bigint, g string")
    got = {(r.g, r.o): (r.position, r.group_size) for r in group_positions(df, "g", "o", 16).collect()}
    expected = {}
    for g in {g for _, g in rows}:
        ids = sorted(o for o, gg in rows if gg == g)
        for pos, o in enumerate(ids, 1):
            expected[(g, o)] = (pos, len(ids))
    assert got == expected


def test_positions_survive_small_file_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        import tempfile
        path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lines"
        lines_df(spark, [f"3,img_{i}.jpg,1 2 3" for i in range(5003)]).write.parquet(path)
        df = spark.read.parquet(path)
        assert df.rdd.getNumPartitions() > 1
        counts = {r.split: r["count"] for r in split_labels(df, "file", "line_id").groupBy("split").count().collect()}
        assert counts == {"train": 3752, "test": 1251}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_record_scan_and_split_export(spark):
    df = spark.createDataFrame(
        [(10, "r/s1/c3_orig", "a"), (5, "r/s1/c3_orig", "b"), (7, "r/s1/c3_orig", ""),
         (1, "r/s1/c3_orig", "b"), (3, "r/s2/c1_orig", "x")],
        "line_id bigint, file string, value string")
    scan = {r.line_id: (r.set, r.prefix, r.position, r.lines) for r in record_scan_of(df).collect()}
    assert scan == {1: ("r/s1", "c3", 1, 4), 5: ("r/s1", "c3", 2, 4), 7: ("r/s1", "c3", 3, 4),
                    10: ("r/s1", "c3", 4, 4), 3: ("r/s2", "c1", 1, 1)}
    export = {r.line_id: (r.target, r.rank, r.value) for r in split_export_of(df).collect()}
    assert export == {1: ("r/s1/c3_train", 1, "b"), 5: ("r/s1/c3_train", 2, "b"),
                      7: ("r/s1/c3_train", 3, ""), 10: ("r/s1/c3_test", 1, "a"),
                      3: ("r/s2/c1_test", 1, "x")}
    counts = {r.file: (r.lines, r.train, r.test, r.valid) for r in split_counts_of(df).collect()}
    assert counts == {"r/s1/c3_orig": (4, 3, 1, 0), "r/s2/c1_orig": (1, 0, 1, 0)}


def test_negative_and_padding_pass_through_parse(spark):
    df = lines_df(spark, ["4,n.png,5 -1  "])
    row = labeled_features_of(df).select(F.col("features")).first()
    assert list(row.features) == [5.0, -1.0]
