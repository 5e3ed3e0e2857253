"""Logistic regression, decision tree and random forest with fixed settings and a fixed layout.

Settings: ten-class logistic regression with no
intercept and no regularisation (L-BFGS, 100 iterations, tolerance 1e-6, standardised
features); one Gini tree of depth 5 with 32 bins; a forest of 100 Gini trees of depth 30 with
34 bins, sqrt(D) features per node and seed 12345. All features are continuous.

Tree bagging and split sampling depend on how rows are partitioned, so training rows are
first hash-partitioned on the row key into a number of partitions fixed by the input size and
sorted inside each: the same rows then give the same model on any cluster, whatever the
input layout.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgaze.session import reliable_checkpoint

# Fewest partitions of the training layout, and the input bytes each one stands for. Every partition passes on
# counts for every node of a forest, and larger tables give larger trees, so many small partitions cost more than they share out.
TRAINING_PARTITIONS = 4
BYTES_PER_TRAINING_PARTITION = 512 * 1024 * 1024
# Models that are fitted at the same time: a single one has fewer partitions than a cluster has cores.
FITS_AT_ONCE = 4

LOGISTIC_SETTINGS = dict(family="multinomial", fitIntercept=False, regParam=0.0,
                         elasticNetParam=0.0, maxIter=100, tol=1e-6, standardization=True)
TREE_SETTINGS = dict(impurity="gini", maxDepth=5, maxBins=32, seed=0)
FOREST_SETTINGS = dict(numTrees=100, featureSubsetStrategy="auto", impurity="gini",
                       maxDepth=30, maxBins=34, seed=12345, cacheNodeIds=True)

ESTIMATORS = {
    "LR": lambda: LogisticRegression(**LOGISTIC_SETTINGS),
    "DT": lambda: DecisionTreeClassifier(**TREE_SETTINGS),
    "RF": lambda: RandomForestClassifier(**FOREST_SETTINGS),
}


def layout_partitions(train: DataFrame) -> int:
    """Partition count for the training layout, from the number and width of the rows.

    It depends only on the data, never on the cluster, so the same rows give the same model
    anywhere, and it grows with the data so no training task gets an unbounded share.
    """
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("features")).alias("d")).first()
    row_bytes = 8 * (stats["d"] or 0) + 16
    return max(TRAINING_PARTITIONS, -(-(stats["n"] * row_bytes) // BYTES_PER_TRAINING_PARTITION))


def training_layout(train: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """``label, vec`` rows hash-partitioned on ``key`` and sorted by it inside each partition."""
    if partitions is None:
        partitions = layout_partitions(train)
    return (train.repartition(partitions, key).sortWithinPartitions(key)
            .select(F.col("label"), array_to_vector("features").alias("features")))


def fit(kind: str, train: DataFrame, key: str = "line_id", partitions: int | None = None):
    """Fit the ``LR``, ``DT`` or ``RF`` model on ``train`` (``key, label, features``)."""
    return ESTIMATORS[kind]().fit(reliable_checkpoint(training_layout(train, key, partitions)))


def fit_each(kinds: tuple[str, ...], train: DataFrame, key: str = "line_id", at_once: int = FITS_AT_ONCE) -> dict:
    """The usual model of each of ``kinds``, by kind."""
    # Forests take longest, so they start first.
    first = sorted(kinds, reverse=True)
    models = dict(zip(first, fit_several([(kind, {}) for kind in first], train, key, at_once)))
    return {kind: models[kind] for kind in kinds}


def run_together(spark: SparkSession, tasks: list[Callable], at_once: int = FITS_AT_ONCE) -> list:
    """The results of ``tasks``, in their order. Up to ``at_once`` of them run at the same time."""
    with ThreadPool(at_once) as pool:
        return pool.map(lambda task: task(), [inheritable_thread_target(spark)(task) for task in tasks], chunksize=1)


def fit_several(wanted: list[tuple[str, dict]], train: DataFrame, key: str = "line_id", at_once: int = FITS_AT_ONCE) -> list:
    """A model for each wanted (kind, changed settings), all from one stored training layout."""
    stored = reliable_checkpoint(training_layout(train, key))
    return run_together(train.sparkSession, [partial(ESTIMATORS[kind]().setParams(**settings).fit, stored) for kind, settings in wanted], at_once)


def predict(model, rows: DataFrame, keep: list[str], prefix: str = "") -> DataFrame:
    """Add ``<prefix>prediction`` to ``rows`` (which hold ``features``), keeping ``keep`` columns."""
    vec = rows.select(*keep, array_to_vector("features").alias("_vec"), "features")
    m = model.copy()
    m.setFeaturesCol("_vec").setPredictionCol(f"{prefix}prediction")
    if hasattr(m, "setRawPredictionCol"):
        m.setRawPredictionCol(f"_{prefix}raw")
    if hasattr(m, "setProbabilityCol"):
        m.setProbabilityCol(f"_{prefix}prob")
    out = m.transform(vec)
    return out.select(*keep, "features", f"{prefix}prediction")
