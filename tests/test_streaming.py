"""Incremental jobs: input landing in two batches, with a stop between them, gives the batch result."""

from __future__ import annotations

import os
import tempfile
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import normal_rows, spark_rows
from roadgaze.functions.records import DEFAULT_WIDTH
from roadgaze.operators import naive_bayes as nb
from roadgaze.plans.naive_bayes import nb_rows
from roadgaze.plans.photos import checked_records, class_record_rows
from roadgaze.plans.predictions import parse_prediction_lines, run_accuracy
from roadgaze.sources.images import decode_files
from roadgaze.sources.tables import LINES_SCHEMA, read_table, stream_table
from roadgaze.streaming import jobs, queries


def land_in_two_batches(spark, tables_dir, name, order):
    """A landing folder holding ``name`` as a folder of part files; the second half lands later."""
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = read_table(spark, tables_dir, name)
    key = F.unix_micros(order) if dict(table.dtypes)[order] == "timestamp" else F.col(order)
    keyed = table.withColumn("_key", key)
    cut = keyed.approxQuantile("_key", [0.5], 0.0)[0]
    first = keyed.where(F.col("_key") <= cut).drop("_key")
    second = keyed.where(F.col("_key") > cut).drop("_key")
    target = f"{landing}/{name}.parquet"
    first.write.parquet(target)
    return landing, target, second


def run_twice(spark, landing, target, second, name, run):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/job"
    run(stream_table(spark, landing, name), out)
    second.write.mode("append").parquet(target)
    run(stream_table(spark, landing, name), out)
    # A restart with nothing new changes nothing.
    run(stream_table(spark, landing, name), out)
    return out


def test_accuracy_totals_resume_without_double_counting(spark, sf001):
    landing, target, second = land_in_two_batches(spark, sf001, "prediction_lines", "line_id")
    out = run_twice(spark, landing, target, second, "prediction_lines",
                    lambda s, o: jobs.run_accuracy_totals(spark, s, o))
    expected = run_accuracy(parse_prediction_lines(read_table(spark, sf001, "prediction_lines")))
    assert spark_rows(jobs.read_accuracy_totals(spark, out)) == spark_rows(expected)


def test_files_dated_weeks_back_are_taken(spark):
    """Made-up prediction lines; the second file is dated 40 days before the first."""
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out, folder = f"{landing}/job", f"{landing}/prediction_lines.parquet"
    seen = set()
    for number, value in enumerate(["(1.0,1.0)", "(2.0,1.0)"]):
        spark.createDataFrame([(number, f"NBOutput/1/part-{number}", value)], LINES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        for path in {os.path.join(folder, name) for name in os.listdir(folder)} - seen:
            os.utime(path, (time.time() - 40 * 86_400 * number,) * 2)
            seen.add(path)
        jobs.run_accuracy_totals(spark, stream_table(spark, landing, "prediction_lines"), out)
    assert [(r.total, r.correct) for r in jobs.read_accuracy_totals(spark, out).collect()] == [(2, 1)]


def test_nb_counts_of_growing_files_equal_the_batch_parameters(spark, sf001):
    lines = read_table(spark, sf001, "record_lines")
    place = F.percent_rank().over(Window.partitionBy("file").orderBy("line_id"))
    third = lines.withColumn("third", F.least(F.floor(place * 3), F.lit(2)))
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = f"{landing}/job"
    for k in range(3):  # every file grows twice, with a stop before each time
        third.where(F.col("third") == k).drop("third").write.mode("append").parquet(f"{landing}/record_lines.parquet")
        jobs.run_nb_counts(spark, stream_table(spark, landing, "record_lines"), out)
    train, _, _ = nb_rows(lines)
    expected = nb.log_parameters(nb.class_counts(train), DEFAULT_WIDTH)
    assert spark_rows(jobs.read_nb_parameters(spark, out)) == spark_rows(expected)


def test_record_upsert_is_idempotent(spark, sf001):
    landing, target, _ = land_in_two_batches(spark, sf001, "record_lines", "line_id")
    again = spark.read.parquet(target)
    out = run_twice(spark, landing, target, again, "record_lines",
                    lambda s, o: jobs.run_record_upsert(spark, s, o))
    once = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/job"
    fresh = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    again.write.parquet(f"{fresh}/record_lines.parquet")
    jobs.run_record_upsert(spark, stream_table(spark, fresh, "record_lines"), once)
    assert spark_rows(jobs.read_record_table(spark, out)) == spark_rows(jobs.read_record_table(spark, once))


def test_record_upsert_stores_each_key_once_and_ignores_unfinished_versions(spark):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = f"{landing}/job"
    for line_id in (1, 2, 3):
        row = (line_id, "records/a/c1_orig", f"1,same.png,{line_id} 0")
        spark.createDataFrame([row], "line_id long, file string, value string").write.mode("append").parquet(f"{landing}/record_lines.parquet")
        jobs.run_record_upsert(spark, stream_table(spark, landing, "record_lines"), out)
    spark.range(1).write.parquet(f"{out}/table/batch_id=9")
    os.remove(f"{out}/table/batch_id=9/_SUCCESS")  # as a job stopped while writing leaves it
    assert [(r.line_id, r.features) for r in jobs.read_record_table(spark, out).collect()] == [(3, [3.0, 0.0])]


def test_record_upsert_leaves_other_buckets_unwritten(spark):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = f"{landing}/job"
    schema = "line_id long, file string, value string"
    first = [(k, f"records/a/c{k}_orig", f"{k},a.png,{k} 0") for k in range(10)]
    for rows in (first, [(10, "records/a/c3_orig", "3,a.png,7 7")], [(11, "records/a/c3_orig", "not a record")]):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{landing}/record_lines.parquet")
        jobs.run_record_upsert(spark, stream_table(spark, landing, "record_lines"), out)
    written = [len([n for n in os.listdir(f"{out}/table/batch_id={k}") if n.startswith("bucket=")]) for k in range(3)]
    assert written[0] > 1 and written[1:] == [1, 0]
    found = {r.prefix: (r.line_id, r.features) for r in jobs.read_record_table(spark, out).collect()}
    assert len(found) == 10 and sorted(found.values())[-1] == (10, [7.0, 7.0])


def test_named_run_folders_resume(spark, sf001):
    runs = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for job in (queries.stream_photo_ingest, queries.stream_score_new_photos, queries.stream_accuracy_by_run,
                queries.incremental_nb_update, queries.record_table_upsert):
        first, again = (spark_rows(job(spark, sf001, run_dir=f"{runs}/{job.__name__}")) for _ in range(2))
        assert first and first == again, job.__name__


def test_photo_ingest_resumes_without_lost_or_doubled_rows(spark, sf001):
    landing, target, second = land_in_two_batches(spark, sf001, "photo_files", "modificationTime")
    out = run_twice(spark, landing, target, second, "photo_files",
                    lambda s, o: jobs.run_photo_ingest(spark, s, o))
    records, _ = class_record_rows(checked_records(decode_files(read_table(spark, sf001, "photo_files"))))
    got = jobs.read_photo_records(spark, out)
    assert got.count() == got.select("path").distinct().count()
    assert normal_rows([tuple(r) for r in got.select(*records.columns).collect()]) == spark_rows(records)


def test_existing_foreign_folder_is_refused(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    try:
        jobs.run_accuracy_totals(spark, stream_table(spark, sf001, "prediction_lines"), out)
    except FileExistsError:
        return
    raise AssertionError("an existing folder without a checkpoint was accepted")
