"""Prediction-line parsing, accuracy, confusion counts and precision/recall on rows built here."""

from __future__ import annotations

import math

from roadgaze.operators.metrics import confusion_counts, precision_recall
from roadgaze.plans.predictions import parse_prediction_lines, run_accuracy
from pyspark.sql import functions as F

from roadgaze.functions.predictions import run_folder


def lines(spark, values, file="NBOutput/1/part-00000"):
    return spark.createDataFrame([(i, file, v) for i, v in enumerate(values)],
                                 "line_id bigint, file string, value string")


def test_parse_examples(spark):
    # Prediction lines made up for the test, some deliberately malformed.
    values = ["(3.0,3.0)", "( 7.0, 7.0)", "(0,0.0)", "(3.0;3.0)", "", "(NaN,3.0)", "(9.0E0,5.0)  ",
              "(5.0,1.0)\t", "7.0,9.0", "(0.0,0.0,0.0)", "(-0.0,0.0)"]
    got = {r.line_id: (r.prediction, r.label, r.ok) for r in parse_prediction_lines(lines(spark, values)).collect()}
    assert got[0] == (3.0, 3.0, True)
    assert got[1] == (7.0, 7.0, True)
    assert got[2] == (0.0, 0.0, True)
    assert got[3] == (None, None, False)
    assert got[4] == (None, None, False)
    assert math.isnan(got[5][0]) and got[5][1:] == (3.0, True)
    assert got[6] == (9.0, 5.0, True)
    assert got[7] == (5.0, 1.0, True)
    assert got[8] == (7.0, 9.0, True)
    assert got[9] == (0.0, 0.0, True)
    assert got[10][2] is True


def test_accuracy_example_and_edge_cases(spark):
    pairs = parse_prediction_lines(lines(spark, ["(3.0,3.0)", "(1.0,2.0)", "( 7.0, 7.0)", "(0,0.0)"]))
    row = run_accuracy(pairs).first()
    assert (row.total, row.correct, row.bad, row.accuracy) == (4, 3, 0, 0.75)
    odd = parse_prediction_lines(lines(spark, ["(NaN,NaN)", "", "(-0.0,0.0)"]))
    row = run_accuracy(odd).first()
    assert (row.total, row.correct, row.bad) == (2, 1, 1)
    none_ok = parse_prediction_lines(lines(spark, [""]))
    row = run_accuracy(none_ok).first()
    assert (row.total, row.correct, row.accuracy) == (0, 0, None)


def test_precision_recall_against_hand_counts(spark):
    values = ["(1.0,1.0)", "(1.0,2.0)", "(2.0,2.0)", "(3.0,2.0)", "(NaN,1.0)"]
    pairs = parse_prediction_lines(lines(spark, values)).withColumn("run", run_folder(F.col("file")))
    conf = {(r.label, r.prediction): r.pairs for r in confusion_counts(pairs, ["run"]).collect()}
    assert conf == {(1.0, 1.0): 1, (2.0, 1.0): 1, (2.0, 2.0): 1, (2.0, 3.0): 1}
    pr = {r["class"]: r for r in precision_recall(confusion_counts(pairs, ["run"]), ["run"]).collect()}
    assert (pr[1.0].tp, pr[1.0].predicted, pr[1.0].actual) == (1, 2, 1)
    assert pr[1.0].precision == 0.5 and pr[1.0].recall == 1.0
    assert (pr[3.0].tp, pr[3.0].precision, pr[3.0].recall, pr[3.0].f1) == (0, 0.0, None, None)
    assert abs(pr[2.0].recall - 1 / 3) < 1e-12
