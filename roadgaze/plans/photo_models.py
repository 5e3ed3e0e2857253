"""From decoded photos to hold-out accuracy: label, gray, (resize), split per class folder, fit, count.

Images are split per ``collection/folder`` by origin: the first 75% of each folder's images
train, the rest test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgaze.functions.paths import origin_parts
from roadgaze.functions.pixels import pixels_of_bytes
from roadgaze.functions.predictions import is_correct
from roadgaze.functions.records import NUM_CLASSES
from roadgaze.operators import classifiers as clf
from roadgaze.operators import naive_bayes as nb
from roadgaze.operators.split import with_split
from roadgaze.plans.naive_bayes import nb_rows
from roadgaze.plans.photos import DEFAULT_SIZE, SMALL_SIZE, gray_images, photos, resize_images, vectorized_images
from roadgaze.plans.records import record_lines
from roadgaze.session import new_run_dir, reliable_checkpoint
from roadgaze.sources.images import flatten_images


def split_images(vectors: DataFrame) -> DataFrame:
    """``origin, label, features, split`` with the split taken per class folder by origin."""
    keyed = vectors.withColumn("folder_key", F.concat_ws("/", "collection", "folder"))
    split = with_split(keyed, "folder_key", "origin")
    # Fitting, label listing and scoring read these rows, so they are converted once and
    # written to the shared checkpoint folder.
    return reliable_checkpoint(split.select(
        "origin", F.col("label").cast("double").alias("label"),
        F.col("pixels").cast("array<double>").alias("features"), "split"))


def holdout_accuracy(train: DataFrame, scored: DataFrame) -> DataFrame:
    """One row: ``train_rows, test_rows, correct, accuracy`` from the train rows and the scored test rows."""
    trained = train.select(F.lit(True).alias("trains"), F.lit(False).alias("right"))
    tested = scored.select(F.lit(False).alias("trains"), is_correct(F.col("prediction"), F.col("label")).alias("right"))
    out = trained.unionByName(tested).agg(
        F.count_if("trains").alias("train_rows"), F.count_if(~F.col("trains")).alias("test_rows"),
        F.count_if("right").alias("correct"))
    return out.withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("test_rows")))


def photos_to_nb_accuracy(spark: SparkSession, tables_dir: str,
                          size: tuple[int, int] = DEFAULT_SIZE) -> DataFrame:
    """Naive Bayes hold-out accuracy on decodable, labeled photos of one size."""
    tw, th = size
    vectors = vectorized_images(flatten_images(photos(spark, tables_dir)))
    rows = split_images(vectors.where((F.col("width") == tw) & (F.col("height") == th)))
    train, test = (rows.where(F.col("split") == side) for side in ("train", "test"))
    return holdout_accuracy(train, nb.score(nb.fit_naive_bayes(train), test, keep=["label"]))


def resized_forest_accuracy(spark: SparkSession, tables_dir: str,
                            size: tuple[int, int] = SMALL_SIZE) -> DataFrame:
    """Random forest hold-out accuracy on all photos resized to one small size."""
    vectors = resize_images(vectorized_images(flatten_images(photos(spark, tables_dir))), size)
    rows = split_images(vectors)
    train, test = (rows.where(F.col("split") == side) for side in ("train", "test"))
    return holdout_accuracy(train, clf.predict(clf.fit("RF", train, key="origin"), test, keep=["label"]))


def classify_photos(fitted: nb.FittedNaiveBayes, images: DataFrame, size: tuple[int, int] = DEFAULT_SIZE) -> DataFrame:
    """``origin, name, prediction`` and a probability for each class (``c0`` to ``c9``) of every photo that decodes.

    ``images`` are flattened image rows. The class folder plays no part.
    """
    gray = gray_images(images).select("origin", "width", "height", pixels_of_bytes(F.col("gray")).alias("pixels"))
    rows = resize_images(gray, size).select("origin", F.col("pixels").cast("array<double>").alias("features"))
    scored = nb.score(fitted, rows, keep=["origin"], with_scores=True)
    chances = [F.get("probabilities", fitted.labels.index(k)) if k in fitted.labels else F.lit(0.0) for k in range(NUM_CLASSES)]
    return scored.select("origin", origin_parts(F.col("origin"))["name"].alias("name"), "prediction",
                         *[chance.alias(f"c{k}") for k, chance in enumerate(chances)])


def classify_photos_job(spark: SparkSession, tables_dir: str, size: tuple[int, int] = DEFAULT_SIZE) -> DataFrame:
    """Classify photos of unknown class with a naive Bayes model that was fit on record lines and saved."""
    saved = new_run_dir(spark, "photo_classes")
    train, _, _ = nb_rows(record_lines(spark, tables_dir), size[0] * size[1])
    nb.save_model(nb.fit_naive_bayes(train), spark, saved)
    return classify_photos(nb.load_model(spark, saved), flatten_images(photos(spark, tables_dir)), size)
