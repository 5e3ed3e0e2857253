"""Chooses each model's setting on held-out lines, and checks the choice on lines that had no part in it.

Every record file is cut into quarters by line order. Models learn from the first two, the third
chooses a setting for each kind of model, and the chosen ones, refitted on three quarters, are tested on the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgaze.functions.predictions import is_correct
from roadgaze.functions.records import DEFAULT_WIDTH
from roadgaze.operators import classifiers as clf
from roadgaze.operators import naive_bayes as nb
from roadgaze.operators.split import with_fold
from roadgaze.plans.records import checked_lines, record_lines
from roadgaze.session import new_run_dir
from roadgaze.sources.sinks import write_table

#: For each kind of model the setting that is tried and its values; the usual one comes first.
SETTINGS = {
    "NB": ("smoothing", (nb.SMOOTHING, 0.1, 10.0)),
    "LR": ("regParam", (0.0, 0.01, 0.1)),
    "DT": ("maxDepth", (5, 10, 20)),
    "RF": ("numTrees", (100, 20, 50)),
}


def fit_settings(train: DataFrame, wanted: list[tuple[str, float]], key: str = "line_id") -> dict:
    """A model for each wanted (kind, value); all but naive Bayes share one stored training layout."""
    found = {(kind, value): nb.fit_naive_bayes(train, smoothing=value) for kind, value in wanted if kind == "NB"}
    # Forests take longest, so they start first.
    others = sorted((which for which in wanted if which[0] != "NB"), reverse=True)
    models = clf.fit_several([(kind, {SETTINGS[kind][0]: value}) for kind, value in others], train, key) if others else []
    return found | dict(zip(others, models))


def count_correct(models: dict, rows: DataFrame) -> dict:
    """How many of ``rows`` each model predicts right, in one pass."""
    scored, names = rows.select("label", "features"), {}
    for number, (which, model) in enumerate(models.items()):
        keep = ["label", *names.values()]
        names[which] = f"m{number}"
        if which[0] == "NB":
            scored = nb.score(model, scored, keep=[*keep, "features"]).withColumnRenamed("prediction", names[which])
        else:
            scored = clf.predict(model, scored, keep=keep, prefix=names[which]).withColumnRenamed(f"{names[which]}prediction", names[which])
    counts = scored.agg(*(F.count_if(is_correct(F.col(c), F.col("label"))).alias(c) for c in names.values())).first()
    return {which: counts[name] for which, name in names.items()}


def tune(rows: DataFrame, save_to: str) -> DataFrame:
    """``model, setting, valid_rows, valid_correct, chosen, test_rows, test_correct`` for rows with a ``fold`` from 1 to 4.

    Of settings that are right equally often, the usual one is chosen, else the smallest. The chosen
    models are saved under ``save_to``, one folder each. Where there is nothing to learn from, no prediction is right.
    """
    sizes = {r["fold"]: r["count"] for r in rows.groupBy("fold").count().collect()}  # one row for each quarter
    every = [(kind, value) for kind, (_, values) in SETTINGS.items() for value in values]

    def fit_and_count(wanted, learn_to: int):
        if not sum(sizes.get(fold, 0) for fold in range(1, learn_to + 1)):
            return {}, dict.fromkeys(wanted, 0)
        models = fit_settings(rows.where(F.col("fold") <= learn_to), wanted)
        return models, count_correct(models, rows.where(F.col("fold") == learn_to + 1))

    _, valid = fit_and_count(every, 2)
    chosen = [(kind, min(values, key=lambda v: (-valid[kind, v], v != values[0], v))) for kind, (_, values) in SETTINGS.items()]
    models, tested = fit_and_count(chosen, 3)
    for (kind, _), model in models.items():
        if kind == "NB":
            nb.save_model(model, rows.sparkSession, f"{save_to}/{kind}")
        else:
            model.save(f"{save_to}/{kind}")
    report = [(kind, float(value), sizes.get(3, 0), valid[kind, value], (kind, value) in tested,
               sizes.get(4, 0) if (kind, value) in tested else None, tested.get((kind, value))) for kind, value in every]
    return rows.sparkSession.createDataFrame(
        report, "model string, setting double, valid_rows long, valid_correct long, chosen boolean, test_rows long, test_correct long")


def model_tuning_job(spark: SparkSession, tables_dir: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """The best setting of each model for the record lines; saves the chosen models in a new run folder."""
    lines = with_fold(record_lines(spark, tables_dir), "file", "line_id", 4)
    run = new_run_dir(spark, "tuning")
    return tune(write_table(checked_lines(lines, width), f"{run}/lines").where("reason IS NULL"), f"{run}/models")
