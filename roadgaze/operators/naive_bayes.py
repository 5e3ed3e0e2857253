"""Multinomial naive Bayes with additive smoothing, treating pixel intensities as counts.

For N train rows, K observed labels, D features, n_c rows of label c and feature sums S_cj:

    log_prior_c   = ln((n_c + 1) / (N + K))
    log_theta_cj  = ln((S_cj + 1) / (sum_j S_cj + D))

and a row is predicted as the observed label maximising ``log_prior_c + sum_j x_j log_theta_cj``,
ties going to the smaller label. The counts are one ``groupBy(label, feature)`` sum, so
every task pre-aggregates its rows and only K x D partial sums per task are shuffled. Scoring
uses Spark ML's model, which ships the K x D parameters inside the task closure and scores
each row without a shuffle; its class indexes are mapped back to the observed labels.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadgaze.session import reliable_checkpoint

SMOOTHING = 1.0


def class_counts(train: DataFrame, label: str = "label", features: str = "features") -> DataFrame:
    """``label, feature, n, s``: rows of each label and the sum of each feature over them.

    Feature values are exploded and summed per (label, feature); every task pre-aggregates,
    so the shuffle carries at most labels x features partial sums per task. Whole pixel
    values sum exactly in double precision, in any order.
    """
    values = train.select(F.col(label).alias("label"), F.posexplode(F.col(features)).alias("feature", "x"))
    return values.groupBy("label", "feature").agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("s"))


def log_parameters(counts: DataFrame, width: int, smoothing: float = SMOOTHING) -> DataFrame:
    """``label, feature, log_prior, log_theta`` from per-(label, feature) counts and sums.

    The per-label summary holds one row per observed label (at most the number of classes),
    so the window over all of it spans a handful of rows, and it is broadcast to the
    label x feature rows.
    """
    # The counts are used twice, and hold one row for each label and feature.
    counts = reliable_checkpoint(counts)
    per_label = counts.groupBy("label").agg(F.max("n").alias("n_c"), F.sum("s").alias("total"))
    everything = Window.partitionBy()
    priors = per_label.select(
        F.col("label").alias("p_label"), "total",
        F.log((F.col("n_c") + F.lit(smoothing))
              / (F.sum("n_c").over(everything) + F.count(F.lit(1)).over(everything) * F.lit(smoothing))
              ).alias("log_prior"))
    joined = counts.join(F.broadcast(priors), counts["label"] == priors["p_label"])
    return joined.select(
        "label",
        F.col("feature").cast("int").alias("feature"),
        "log_prior",
        F.log((F.col("s") + F.lit(smoothing)) / (F.col("total") + F.lit(width * smoothing))).alias("log_theta"),
    )


@dataclass
class FittedNaiveBayes:
    """A fitted model and the observed labels its class indexes stand for (ascending)."""

    model: NaiveBayesModel
    labels: list[float]

    def label_of(self, index_col):
        """Map a class index column to the label it stands for."""
        return F.element_at(F.array(*[F.lit(float(x)) for x in self.labels]), index_col.cast("int") + 1)


def fit_naive_bayes(train: DataFrame, label: str = "label", features: str = "features",
                    smoothing: float = SMOOTHING) -> FittedNaiveBayes:
    """Fit on ``train`` (``label`` double, ``features`` array<double>, no negative values)."""
    rows = train.select(F.col(label).alias("label"), array_to_vector(F.col(features)).alias("vec"))
    estimator = NaiveBayes(smoothing=smoothing, modelType="multinomial",
                           featuresCol="vec", labelCol="label")
    model = estimator.fit(rows)
    # One row per observed label: bounded by the number of classes.
    labels = sorted(r[0] for r in train.select(label).distinct().collect())
    return FittedNaiveBayes(model, labels)


def save_model(fitted: FittedNaiveBayes, spark: SparkSession, path: str) -> None:
    """Save the model, then its labels, so that a complete ``labels`` folder stands for a complete model."""
    fitted.model.write().overwrite().save(f"{path}/model")
    # Literals need no Python on the executors, unlike local rows, for which each would start further workers.
    values = F.array(*[F.lit(float(x)) for x in fitted.labels]).cast("array<double>")
    labels = spark.range(1).select(F.explode(values).alias("label"))
    labels.write.mode("overwrite").parquet(f"{path}/labels")


def load_model(spark: SparkSession, path: str) -> FittedNaiveBayes:
    labels = sorted(r[0] for r in spark.read.parquet(f"{path}/labels").collect())
    return FittedNaiveBayes(NaiveBayesModel.load(f"{path}/model"), labels)


def score(fitted: FittedNaiveBayes, rows: DataFrame, features: str = "features",
          keep: list[str] | None = None, with_scores: bool = False) -> DataFrame:
    """Predict a label for each row; optionally keep the per-class ``scores`` array."""
    keep = keep if keep is not None else [c for c in rows.columns if c != features]
    vec = rows.select(*keep, array_to_vector(F.col(features)).alias("_vec"))
    model = fitted.model.copy()
    model.setFeaturesCol("_vec").setPredictionCol("_index").setRawPredictionCol("_raw")
    model.setProbabilityCol("_prob")
    out = model.transform(vec)
    cols = [*keep, fitted.label_of(F.col("_index")).alias("prediction")]
    if with_scores:
        cols += [vector_to_array("_raw").alias("scores"), vector_to_array("_prob").alias("probabilities")]
    return out.select(*cols)


def class_scores(fitted: FittedNaiveBayes, rows: DataFrame, key: str = "line_id",
                 features: str = "features") -> DataFrame:
    """``key, label, score, probability, rank``: one row per row and observed label."""
    scored = score(fitted, rows.select(key, features), features, keep=[key], with_scores=True)
    labels = F.array(*[F.lit(float(x)) for x in fitted.labels])
    exploded = scored.select(
        key,
        F.posexplode(F.arrays_zip(F.col("scores").alias("score"), F.col("probabilities").alias("probability"))).alias("i", "sp"),
    ).select(
        key,
        F.element_at(labels, F.col("i") + 1).alias("label"),
        F.col("sp.score").alias("score"),
        F.col("sp.probability").alias("probability"),
    )
    by_row = Window.partitionBy(key).orderBy(F.col("score").desc(), F.col("label").asc())
    return exploded.withColumn("rank", F.row_number().over(by_row))
