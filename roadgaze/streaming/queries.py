"""Streaming jobs over a folder of tables: each watches its table's files and returns its result.

Every call consumes the input available at start and returns the job's result read back from its
run folder. That is a fresh one under the session's output root, or ``run_dir``: naming the folder
of an earlier run goes on from where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadgaze.functions.records import DEFAULT_WIDTH
from roadgaze.operators import naive_bayes as nb
from roadgaze.plans.naive_bayes import nb_rows
from roadgaze.session import new_run_dir, path_exists
from roadgaze.sources.tables import read_table, stream_table
from roadgaze.streaming import jobs

RECORD_COLUMNS = ["path", "folder", "label", "name", "width", "height", "pixels", "line"]


def stream_photo_ingest(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Convert landed image files into gray record lines per class folder, restartably."""
    out = run_dir or new_run_dir(spark, "photo_ingest")
    jobs.run_photo_ingest(spark, stream_table(spark, tables_dir, "photo_files"), out)
    return jobs.read_photo_records(spark, out).select(*RECORD_COLUMNS)


def photos_to_class_records(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Convert every landed image file into one gray record line, one record file per class folder.

    Runs the restartable ingest over everything landed so far: a stopped run resumes from its
    checkpoint, and a fresh run refuses an existing output folder.
    """
    out = run_dir or new_run_dir(spark, "class_records")
    jobs.run_photo_ingest(spark, stream_table(spark, tables_dir, "photo_files"), out)
    return jobs.read_photo_records(spark, out).select(*RECORD_COLUMNS)


def landing_day_report(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Landed files by day: on time, late, and too late to be counted in a report that was closed a week after the day."""
    out = run_dir or new_run_dir(spark, "landing_days")
    jobs.run_landing_days(spark, stream_table(spark, tables_dir, "photo_files"), out)
    return jobs.read_landing_days(spark, out)


def stream_score_new_photos(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                            width: int = DEFAULT_WIDTH) -> DataFrame:
    """Score newly landed 32x24 photos with naive Bayes fitted once on the record files.

    The model is saved beside the run folder before scoring starts, and a restart scores with it.
    """
    out = run_dir or new_run_dir(spark, "photo_scores")
    saved = f"{out.rstrip('/')}_model"
    if not path_exists(spark, f"{saved}/labels/_SUCCESS"):
        train, _, _ = nb_rows(read_table(spark, tables_dir, "record_lines"), width)
        nb.save_model(nb.fit_naive_bayes(train), spark, saved)
    fitted = nb.load_model(spark, saved)
    jobs.run_photo_scoring(spark, stream_table(spark, tables_dir, "photo_files"), fitted, out)
    return jobs.read_photo_scores(spark, out)


def stream_accuracy_by_run(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running totals of right, wrong and unreadable prediction lines per run folder."""
    out = run_dir or new_run_dir(spark, "accuracy_totals")
    jobs.run_accuracy_totals(spark, stream_table(spark, tables_dir, "prediction_lines"), out)
    return jobs.read_accuracy_totals(spark, out)


def incremental_nb_update(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                          width: int = DEFAULT_WIDTH) -> DataFrame:
    """Naive Bayes parameters from counts accumulated as record lines arrive."""
    out = run_dir or new_run_dir(spark, "nb_counts")
    jobs.run_nb_counts(spark, stream_table(spark, tables_dir, "record_lines"), out, width)
    return jobs.read_nb_parameters(spark, out, width)


def record_table_upsert(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Latest record per set, class prefix and image name, merged as lines arrive."""
    out = run_dir or new_run_dir(spark, "record_table")
    jobs.run_record_upsert(spark, stream_table(spark, tables_dir, "record_lines"), out)
    return jobs.read_record_table(spark, out)
