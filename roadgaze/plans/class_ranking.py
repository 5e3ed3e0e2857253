"""How well each model ranks the images of a class above all others, which accuracy hides for rare or easily confused classes."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgaze.functions.records import DEFAULT_WIDTH, NUM_CLASSES
from roadgaze.operators import classifiers as clf
from roadgaze.operators import naive_bayes as nb
from roadgaze.operators.ranking_quality import area_under_curve
from roadgaze.plans.models import OUTPUT_FOLDERS, model_rows
from roadgaze.plans.records import record_lines


def log_odds(scores: Column, place: int) -> Column:
    """Log odds of the class at ``place`` from the log scores of all classes.

    They order rows as the probability does, but don't round to 0 or 1.
    """
    own = F.get(scores, place)
    others = F.filter(scores, lambda x, i: i != place)
    top = F.array_max(others)
    rest = top + F.log(F.aggregate(others, F.lit(0.0), lambda total, x: total + F.exp(x - top)))
    return F.coalesce(own - rest, F.lit(0.0))


def _ranked(model: str, labels: list[int], score_of: dict[int, Column]) -> Column:
    """One entry for each class. A class that training didn't see has no score of its own, so all rows tie."""
    return F.array(*(F.struct(F.lit(model).alias("model"), F.lit(k).alias("class"), (score_of[k] if k in labels else F.lit(0.0)).alias("score"))
                     for k in range(NUM_CLASSES)))


def class_ranking_quality(spark: SparkSession, tables_dir: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """``model, label, positives, negatives, auc`` for each model and class with a test line."""
    train, test, _ = model_rows(record_lines(spark, tables_dir), width, allow_negative=False)
    labels = sorted(int(r.label) for r in train.select("label").distinct().collect())  # ten at most
    if labels:
        fitted = nb.fit_naive_bayes(train)
        scores = nb.score(fitted, test, keep=["label"], with_scores=True)
        found = [scores.select("label", F.inline(_ranked("NB", labels, {k: log_odds(F.col("scores"), i) for i, k in enumerate(labels)})))]
        vectors = test.select("label", array_to_vector("features").alias("features"))
        for kind, model in clf.fit_each(("LR", "DT", "RF"), train).items():
            chances = model.transform(vectors).select("label", vector_to_array("probability").alias("p"))
            found.append(chances.select("label", F.inline(_ranked(kind, labels, {k: F.get("p", k) for k in labels}))))
    else:
        found = [test.select("label", F.inline(_ranked(kind, [], {}))) for kind in OUTPUT_FOLDERS]
    scored = reduce(DataFrame.unionByName, found).withColumn("positive", F.col("label") == F.col("class"))
    out = area_under_curve(scored, ["model", "class"]).where("positives > 0")
    return out.select("model", F.col("class").alias("label"), "positives", "negatives", F.col("auc") if labels else F.lit(None).cast("double").alias("auc"))
