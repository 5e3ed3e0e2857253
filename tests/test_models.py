"""Naive Bayes against a brute-force NumPy version, and the three Spark ML models on separable rows."""

from __future__ import annotations

from functools import partial
from threading import Barrier

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadgaze.operators import classifiers as clf
from roadgaze.operators import naive_bayes as nb
from roadgaze.operators.split import with_split


def separable_rows(spark, labels=range(10), n=400, width=64):
    """Rows whose features encode the label's bits (plus background noise)."""
    labels = list(labels)
    rows = []
    for i in range(n):
        label = labels[i % len(labels)]
        feats = [float((i * 7 + j * 13) % 17 + (200 if ((label >> (j % 4)) & 1) == (j // 4) % 2 else 0))
                 for j in range(width)]
        rows.append((i, float(label), feats))
    df = spark.createDataFrame(rows, "line_id bigint, label double, features array<double>")
    return with_split(df, "label", "line_id")


def brute_force_nb(train_x, train_y, test_x):
    labels = np.unique(train_y)
    n, d = train_x.shape
    prior = np.array([np.log((np.sum(train_y == c) + 1) / (n + len(labels))) for c in labels])
    sums = np.array([train_x[train_y == c].sum(axis=0) for c in labels])
    theta = np.log((sums + 1) / (sums.sum(axis=1, keepdims=True) + d))
    scores = prior + test_x @ theta.T
    return labels, prior, theta, labels[np.argmax(scores, axis=1)]


def to_numpy(df):
    rows = df.orderBy("line_id").collect()
    return (np.array([r.features for r in rows]), np.array([r.label for r in rows]),
            [r.line_id for r in rows])


def test_split_of_separable_rows(spark):
    rows = separable_rows(spark)
    counts = {r.split: r["count"] for r in rows.groupBy("split").count().collect()}
    assert counts == {"train": 300, "test": 100}


def test_naive_bayes_matches_brute_force(spark):
    rows = separable_rows(spark)
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    tx, ty, _ = to_numpy(train)
    sx, sy, ids = to_numpy(test)
    labels, prior, theta, expected = brute_force_nb(tx, ty, sx)
    fitted = nb.fit_naive_bayes(train)
    got = {r.line_id: r.prediction for r in nb.score(fitted, test, keep=["line_id"]).collect()}
    assert [got[i] for i in ids] == list(expected)
    assert (expected == sy).all()
    params = nb.log_parameters(nb.class_counts(train), 64).collect()
    for r in params:
        k = int(np.where(labels == r.label)[0][0])
        assert abs(r.log_prior - prior[k]) < 1e-12
        assert abs(r.log_theta - theta[k, r.feature]) < 1e-12
    per_label = {}
    for r in params:
        per_label[r.label] = per_label.get(r.label, 0.0) + np.exp(r.log_theta)
    assert all(abs(v - 1) < 1e-9 for v in per_label.values())


def test_class_scores_rank_and_probabilities(spark):
    rows = separable_rows(spark)
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    fitted = nb.fit_naive_bayes(train)
    scores = nb.class_scores(fitted, test).collect()
    by_line = {}
    for r in scores:
        by_line.setdefault(r.line_id, []).append(r)
    predicted = {r.line_id: r.prediction for r in nb.score(fitted, test, keep=["line_id"]).collect()}
    for line, rs in by_line.items():
        assert abs(sum(r.probability for r in rs) - 1) < 1e-9
        top = [r for r in rs if r.rank == 1][0]
        assert top.label == predicted[line]
        assert sorted(r.rank for r in rs) == list(range(1, 11))


def test_naive_bayes_predicts_observed_labels_not_indexes(spark):
    rows = separable_rows(spark, labels=[2, 5, 9], n=90)
    fitted = nb.fit_naive_bayes(rows.where("split = 'train'"))
    assert fitted.labels == [2.0, 5.0, 9.0]
    preds = {r.prediction for r in nb.score(fitted, rows.where("split = 'test'"), keep=["line_id"]).collect()}
    assert preds <= {2.0, 5.0, 9.0}


def test_naive_bayes_rejects_negative_features(spark):
    df = spark.createDataFrame([(0, 1.0, [1.0, -2.0]), (1, 0.0, [3.0, 4.0])],
                               "line_id bigint, label double, features array<double>")
    with pytest.raises(Exception):
        nb.fit_naive_bayes(df)


def test_ties_go_to_the_smaller_label(spark):
    # Two labels with identical training rows score every test row equally.
    df = spark.createDataFrame([(0, 4.0, [1.0, 2.0]), (1, 7.0, [1.0, 2.0])],
                               "line_id bigint, label double, features array<double>")
    fitted = nb.fit_naive_bayes(df)
    assert nb.score(fitted, df, keep=["line_id"]).select(F.collect_set("prediction")).first()[0] == [4.0]


@pytest.mark.parametrize("kind", ["LR", "DT", "RF"])
def test_models_learn_separable_rows_and_ignore_input_layout(spark, kind):
    rows = separable_rows(spark)
    train = rows.where("split = 'train'")
    test = rows.where("split = 'test'")
    first = clf.predict(clf.fit(kind, train.coalesce(1)), test, keep=["line_id", "label"])
    second = clf.predict(clf.fit(kind, train.repartition(7)), test, keep=["line_id", "label"])
    a = {r.line_id: (r.prediction, r.label) for r in first.collect()}
    b = {r.line_id: r.prediction for r in second.collect()}
    assert {k: v[0] for k, v in a.items()} == b
    correct = sum(1 for p, label in a.values() if p == label)
    assert correct == 100


def test_model_settings():
    assert clf.LOGISTIC_SETTINGS["fitIntercept"] is False and clf.LOGISTIC_SETTINGS["regParam"] == 0.0
    assert clf.LOGISTIC_SETTINGS["maxIter"] == 100 and clf.LOGISTIC_SETTINGS["tol"] == 1e-6
    assert (clf.TREE_SETTINGS["maxDepth"], clf.TREE_SETTINGS["maxBins"]) == (5, 32)
    assert (clf.FOREST_SETTINGS["numTrees"], clf.FOREST_SETTINGS["maxDepth"],
            clf.FOREST_SETTINGS["maxBins"], clf.FOREST_SETTINGS["seed"]) == (100, 30, 34, 12345)


def test_large_tables_train_in_few_partitions(spark):
    """Each partition counts for every node of a forest, so their number must grow far slower than the rows."""
    rows = spark.range(200_000).select(F.array_repeat(F.lit(1.0), 1_000).alias("features"))
    assert clf.layout_partitions(rows.limit(1)) == clf.layout_partitions(rows) == 4


def test_models_are_fitted_at_the_same_time(spark):
    both = Barrier(2, timeout=60)

    def task(name):
        both.wait()  # fails unless another task runs
        return name

    assert clf.run_together(spark, [partial(task, name) for name in "abcd"], at_once=2) == list("abcd")


def test_models_fitted_together_equal_models_fitted_alone(spark):
    train = separable_rows(spark).where("split = 'train'")
    together = clf.fit_each(("LR", "DT", "RF"), train)
    assert list(together) == ["LR", "DT", "RF"]
    assert together["DT"].toDebugString.split("\n", 1)[1] == clf.fit("DT", train).toDebugString.split("\n", 1)[1]
    assert [t.numNodes for t in together["RF"].trees] == [t.numNodes for t in clf.fit("RF", train).trees]
