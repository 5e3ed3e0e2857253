"""Training jobs for logistic regression, decision tree and random forest, and model reports.

Rows come from the ordered split of every record file, with a whole label 0..9 and exactly
``width`` values; these models accept negative values. Every job saves its prediction pairs
as ``(prediction,label)`` lines and its rejected lines with reasons in a new run folder.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadgaze.functions.predictions import is_correct
from roadgaze.functions.records import DEFAULT_WIDTH
from roadgaze.operators import classifiers as clf
from roadgaze.operators import naive_bayes as nb
from roadgaze.operators.split import with_fold
from roadgaze.plans.naive_bayes import prediction_lines_of
from roadgaze.plans.records import (
    checked_lines,
    checked_rows,
    record_lines,
    split_targets_of,
    training_rows,
    write_split_files,
)
from roadgaze.session import new_run_dir
from roadgaze.sources.sinks import write_lines, write_table
from roadgaze.sources.text import read_targets

OUTPUT_FOLDERS = {"NB": "NBOutput", "LR": "LROutput", "DT": "DTOutput", "RF": "RFOutput"}


def model_rows(lines: DataFrame, width: int = DEFAULT_WIDTH, allow_negative: bool = True):
    rows, rejected = training_rows(lines, width=width, allow_negative=allow_negative)
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test"), rejected


def run_model_job(spark: SparkSession, kind: str, lines: DataFrame, run_dir: str,
                  width: int = DEFAULT_WIDTH, single_file: bool = False) -> DataFrame:
    """Fit ``kind`` on the train rows, score the test rows, save pairs and rejects under ``run_dir``.

    Writes ``predictions`` (Parquet), ``pairs`` (text), ``quarantine`` and ``accuracy``.
    """
    train, test, rejected = model_rows(lines, width)
    model = clf.fit(kind, train)
    scored = clf.predict(model, test, keep=["line_id", "label"])
    saved = write_table(scored.select("line_id", "prediction", "label"), f"{run_dir}/predictions")
    write_lines(prediction_lines_of(saved), f"{run_dir}/pairs", single_file=single_file)
    rejected.write.mode("errorifexists").parquet(f"{run_dir}/quarantine")
    accuracy = saved.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_correct(F.col("prediction"), F.col("label"))).alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("total")))
    accuracy.write.mode("errorifexists").parquet(f"{run_dir}/accuracy")
    return saved


def logistic_regression_job(spark: SparkSession, tables_dir: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Train ten-class logistic regression, score the test split, save pairs and accuracy."""
    return run_model_job(spark, "LR", record_lines(spark, tables_dir), new_run_dir(spark, OUTPUT_FOLDERS["LR"]), width)


def decision_tree_job(spark: SparkSession, tables_dir: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Train one Gini decision tree, score the test split and save prediction pairs."""
    return run_model_job(spark, "DT", record_lines(spark, tables_dir), new_run_dir(spark, OUTPUT_FOLDERS["DT"]), width)


def random_forest_job(spark: SparkSession, tables_dir: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Train a 100-tree Gini random forest, score the test split and save prediction pairs."""
    return run_model_job(spark, "RF", record_lines(spark, tables_dir), new_run_dir(spark, OUTPUT_FOLDERS["RF"]), width)


def _fitted(spark: SparkSession, tables_dir: str, kind: str, width: int):
    train, _, _ = model_rows(record_lines(spark, tables_dir), width)
    return clf.fit(kind, train)


def logistic_regression(spark: SparkSession, tables_dir: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Coefficients of the ten-class logistic regression: ``class, feature, coefficient``."""
    model = _fitted(spark, tables_dir, "LR", width)
    matrix = model.coefficientMatrix.toArray()
    # The model's K x D coefficients are already on the driver; their size is fixed by the model.
    rows = [(int(k), int(j), float(matrix[k, j])) for k in range(matrix.shape[0]) for j in range(matrix.shape[1])]
    return spark.createDataFrame(rows, "class int, feature int, coefficient double")


def logistic_objective_history(spark: SparkSession, tables_dir: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Training loss after each L-BFGS iteration: ``iteration, loss``."""
    model = _fitted(spark, tables_dir, "LR", width)
    history = model.summary.objectiveHistory
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(history)], "iteration int, loss double")


def _tree_rules(text: str, tree: int) -> list[tuple]:
    rows = []
    for i, line in enumerate(text.splitlines()):
        stripped = line.strip()
        if not stripped or stripped.startswith(("DecisionTree", "RandomForest", "Tree ")):
            continue
        depth = (len(line) - len(line.lstrip(" "))) // 2
        rows.append((tree, i, depth, stripped))
    return rows


def decision_tree(spark: SparkSession, tables_dir: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Split rules of the depth-5 Gini tree, one row per rule line: ``tree, line, depth, rule``."""
    model = _fitted(spark, tables_dir, "DT", width)
    return spark.createDataFrame(_tree_rules(model.toDebugString, 0),
                                 "tree int, line int, depth int, rule string")


def random_forest(spark: SparkSession, tables_dir: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """The fitted forest, one row per tree: ``tree, weight, nodes, depth``."""
    model = _fitted(spark, tables_dir, "RF", width)
    rows = [(i, float(w), int(t.numNodes), int(t.depth))
            for i, (t, w) in enumerate(zip(model.trees, model.treeWeights))]
    return spark.createDataFrame(rows, "tree int, weight double, nodes int, depth int")


def forest_feature_importance(spark: SparkSession, tables_dir: str, width: int = DEFAULT_WIDTH,
                              image_width: int = 32) -> DataFrame:
    """Importance of every pixel position in the 100-tree forest, with its rank and x, y."""
    model = _fitted(spark, tables_dir, "RF", width)
    values = model.featureImportances.toArray()
    rows = [(int(j), int(j % image_width), int(j // image_width), float(v)) for j, v in enumerate(values)]
    df = spark.createDataFrame(rows, "feature int, x int, y int, importance double")
    return df.withColumn("rank", F.row_number().over(
        Window.partitionBy().orderBy(F.col("importance").desc(), F.col("feature"))))


def score_with_all(train: DataFrame, test: DataFrame, keep: list[str], key: str = "line_id", at_once: int = clf.FITS_AT_ONCE) -> DataFrame:
    """``keep`` columns of the test rows with ``NB``, ``LR``, ``DT`` and ``RF`` predictions of models fit on ``train``."""
    fitted_nb = nb.fit_naive_bayes(train)
    models = clf.fit_each(("LR", "DT", "RF"), train, key, at_once)
    scored = nb.score(fitted_nb, test, keep=[*keep, "features"]).withColumnRenamed("prediction", "NB")
    for kind, model in models.items():
        scored = clf.predict(model, scored, keep=[c for c in scored.columns if c != "features"], prefix=kind)
        scored = scored.withColumnRenamed(f"{kind}prediction", kind)
    return scored.drop("features")


def _score_all(spark: SparkSession, lines: DataFrame, width: int) -> DataFrame:
    train, test, _ = model_rows(lines, width, allow_negative=False)
    return score_with_all(train, test, ["line_id", "label"])


def accuracy_of_all(scored: DataFrame, keys: list[str]) -> DataFrame:
    """``model, keys, test_rows, correct, accuracy`` from rows of ``score_with_all``."""
    long = scored.select(*keys, "label", F.explode(F.array(*[
        F.struct(F.lit(k).alias("model"), F.col(k).alias("prediction")) for k in OUTPUT_FOLDERS])).alias("m"))
    out = long.groupBy(F.col("m.model").alias("model"), *keys).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(is_correct(F.col("m.prediction"), F.col("label"))).alias("correct"))
    return out.withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("test_rows")))


def all_models_accuracy(spark: SparkSession, tables_dir: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """All four models fit on the same train split; hold-out accuracy of each, side by side."""
    return accuracy_of_all(_score_all(spark, record_lines(spark, tables_dir), width), [])


def cross_validated_accuracy(spark: SparkSession, tables_dir: str, width: int = DEFAULT_WIDTH, folds: int = 4) -> DataFrame:
    """Accuracy of each model on each fold of every record file, fit on the other folds.

    It shows whether the accuracy depends on which part of the files is held out.
    """
    lines = with_fold(record_lines(spark, tables_dir), "file", "line_id", folds)
    checked = write_table(checked_lines(lines, width), new_run_dir(spark, "folds"))
    rows = checked.where(F.col("reason").isNull())
    sizes = {r["fold"]: r["count"] for r in rows.groupBy("fold").count().collect()}  # one row per fold

    def accuracy_on(fold: int) -> DataFrame:
        here = F.col("fold") == fold
        if sizes.get(fold) and sum(sizes.values()) > sizes[fold]:
            return accuracy_of_all(score_with_all(rows.where(~here), rows.where(here), ["fold", "label"], at_once=1), ["fold"])
        # Nothing to score, or nothing to learn from.
        correct = 0 if sum(sizes.values()) else None
        empty = [(kind, fold, sizes.get(fold, 0), None if sizes.get(fold) else correct, None) for kind in OUTPUT_FOLDERS]
        return spark.createDataFrame(empty, "model string, fold int, test_rows long, correct long, accuracy double")

    return reduce(DataFrame.unionByName, clf.run_together(spark, [partial(accuracy_on, fold) for fold in range(1, folds + 1)]))


def run_on_files(spark: SparkSession, train_paths: str | list[str], test_paths: str | list[str],
                 width: int = DEFAULT_WIDTH) -> DataFrame:
    """Fit every model on the lines of given train files and report its accuracy on each given test file.

    The files are folders as the split export writes them. Each model's pairs go to a new run folder of
    its own, and rejected lines with file and reason to another.
    """
    sides = [read_targets(spark, paths).withColumn("split", F.lit(split))
             for split, paths in (("train", train_paths), ("test", test_paths))]
    rows, rejected = checked_rows(sides[0].unionByName(sides[1]), width)
    write_table(rejected, new_run_dir(spark, "rejected_lines"))
    # Line ids are unique within a file only.
    rows = rows.withColumn("key", F.concat_ws(":", "file", "line_id"))
    scored = score_with_all(rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test"),
                            ["file", "line_id", "label"], key="key")
    saved = write_table(scored, new_run_dir(spark, "test_scores"))
    for kind, folder in OUTPUT_FOLDERS.items():
        pairs = prediction_lines_of(saved.select("line_id", F.col(kind).alias("prediction"), "label"))
        write_lines(pairs, new_run_dir(spark, folder))
    return accuracy_of_all(saved, ["file"])


def train_test_files_job(spark: SparkSession, tables_dir: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Write the record lines to train and test files, then train and score from these files alone."""
    split = f"{new_run_dir(spark, 'split_files')}/split"
    write_split_files(split_targets_of(record_lines(spark, tables_dir)), split)
    return run_on_files(spark, f"{split}/target=*_train", f"{split}/target=*_test", width)


def model_agreement(spark: SparkSession, tables_dir: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Per test line, the four models' predictions and how many of them equal the label."""
    scored = _score_all(spark, record_lines(spark, tables_dir), width)
    agree = sum((is_correct(F.col(k), F.col("label"))).cast("int") for k in ["NB", "LR", "DT", "RF"])
    return scored.select("line_id", "label", F.col("NB").alias("nb"), F.col("LR").alias("lr"),
                         F.col("DT").alias("dt"), F.col("RF").alias("rf"), agree.alias("agree"))
