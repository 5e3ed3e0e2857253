"""Incremental jobs with Structured Streaming: files and lines are taken as they land.

Every job keeps its progress (and any running state) in a checkpoint folder inside its output
folder, so a stopped job restarted on the same folder resumes without losing or repeating
input. Micro-batch outputs are written to ``batch_id=<n>`` folders with overwrite, so a batch
replayed after a failure replaces its own earlier attempt instead of adding to it.

The file source hands each landed file to exactly one micro-batch, and a listing names a
path once, so batches are not de-duplicated again.

Each ``run_*`` function takes a streaming DataFrame and an output folder and runs until the
input available at start is consumed (``availableNow``) or, with ``continuous=True``, until
stopped; ``read_*`` functions return the job's current result as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadgaze.functions.paths import file_parts
from roadgaze.functions.predictions import is_correct, parsed_prediction_columns, run_folder
from roadgaze.functions.records import DEFAULT_WIDTH, record_prefix, record_set, with_parsed_records
from roadgaze.operators import naive_bayes as nb
from roadgaze.operators.ranking import group_positions
from roadgaze.operators.split import apply_cutoffs, train_count
from roadgaze.plans.photos import checked_records, class_record_rows
from roadgaze.plans.records import checked_lines
from roadgaze.session import broadcast_within, path_exists, reliable_checkpoint
from roadgaze.sources.images import decode_gray_files
from roadgaze.streaming.versions import VersionedTable

CHECKPOINT = "_checkpoint"


def _start(stream: DataFrame, out_dir: str, handle, mode: str = "append",
           continuous: bool = False, interval: str = "30 seconds"):
    writer = (stream.writeStream.outputMode(mode).foreachBatch(handle)
              .option("checkpointLocation", f"{out_dir}/{CHECKPOINT}"))
    writer = writer.trigger(processingTime=interval) if continuous else writer.trigger(availableNow=True)
    query = writer.start()
    if not continuous:
        query.awaitTermination()
    return query


def _batch_path(base: str, batch_id: int) -> str:
    return f"{base}/batch_id={batch_id}"


def _latest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the newest ``batch_id`` folder under ``base`` (complete-mode snapshots)."""
    table = spark.read.parquet(base)
    latest = table.agg(F.max("batch_id")).first()[0]
    return table.where(F.col("batch_id") == latest).drop("batch_id")


def refuse_foreign_folder(spark: SparkSession, out_dir: str) -> None:
    """Refuse an existing output folder unless it holds this job's own checkpoint (a restart)."""
    if path_exists(spark, out_dir) and not path_exists(spark, f"{out_dir}/{CHECKPOINT}"):
        raise FileExistsError(f"output folder exists and is not a restartable run: {out_dir}")


# -- photos to record lines --------------------------------------------------------------

def run_photo_ingest(spark: SparkSession, files: DataFrame, out_dir: str, continuous: bool = False):
    """Decode landed files once, convert to gray record lines and write them per class folder.

    Writes ``records`` (Parquet rows, with the reason for files that give none), and from them
    ``lines`` (text, one folder per ``<folder>_orig``) and ``quarantine`` (``path, reason``).
    """
    refuse_foreign_folder(spark, out_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rec_path = _batch_path(f"{out_dir}/records", batch_id)
        checked_records(decode_gray_files(batch)).write.mode("overwrite").parquet(rec_path)
        saved, rejected = class_record_rows(spark.read.parquet(rec_path))
        saved_lines = saved.select(F.concat("folder", F.lit("_orig")).alias("target"), "line", "path")
        _write_lines_overwrite(saved_lines, _batch_path(f"{out_dir}/lines", batch_id))
        rejected.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/quarantine", batch_id))

    return _start(files, out_dir, handle, continuous=continuous)


def _write_lines_overwrite(lines: DataFrame, path: str) -> None:
    out = lines.select(F.col("target"), F.col("line").alias("value"), F.col("path"))
    n = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (out.repartitionByRange(n, "target", "path").sortWithinPartitions("target", "path")
     .drop("path").write.mode("overwrite").partitionBy("target").text(path))


def read_photo_records(spark: SparkSession, out_dir: str, keep_batch: bool = False) -> DataFrame:
    """The records of all batches, with ``batch_id`` if asked for."""
    records, _ = class_record_rows(spark.read.parquet(f"{out_dir}/records"))
    return records if keep_batch else records.drop("batch_id")


# -- files by day ------------------------------------------------------------------------

DAY = 86_400_000_000


def run_landing_days(spark: SparkSession, files: DataFrame, out_dir: str, grace_days: int = 7, continuous: bool = False):
    """Count landed files by the UTC day of their own time, and close a day ``grace_days`` after its end.

    A landing is what arrives in one folder of class folders; landings are taken in the order of their newest files. A file is late if an earlier
    landing held a newer one, and too late if its day was closed by then. Writes counts (``days``), the time reached (``newest``) and
    the files that came ``too_late``, each by micro-batch. A landing that is spread over micro-batches counts as several.
    """
    refuse_foreign_folder(spark, out_dir)
    listed = files.select("path", "length", F.regexp_replace("path", "/[^/]*/[^/]*$", "").alias("landing"), F.unix_micros("modificationTime").alias("time"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        reached = None
        if path_exists(spark, f"{out_dir}/newest"):
            reached = spark.read.parquet(f"{out_dir}/newest").where(F.col("batch_id") < batch_id).agg(F.max("newest")).first()[0]
        # One row for each landing of the batch.
        earlier = Window.orderBy("newest", "landing").rowsBetween(Window.unboundedPreceding, -1)
        landings = reliable_checkpoint(batch.groupBy("landing").agg(F.max("time").alias("newest")))
        before = reliable_checkpoint(landings.select("landing", F.greatest(F.max("newest").over(earlier), F.lit(reached).cast("long")).alias("before")))
        day = F.floor(F.col("time") / DAY)
        kind = F.when((day + 1 + grace_days) * DAY <= F.col("before"), "too_late").when(F.col("time") < F.col("before"), "late").otherwise("on_time")
        judged = batch.join(broadcast_within(before), "landing").select("path", "length", F.date_from_unix_date(day.cast("int")).alias("day"), kind.alias("kind"))
        judged.where("kind = 'too_late'").select("path", "day").write.mode("overwrite").parquet(_batch_path(f"{out_dir}/too_late", batch_id))
        kinds = [F.count_if(F.col("kind") == name).alias(name) for name in ("on_time", "late", "too_late")]
        counts = judged.groupBy("day").agg(*kinds, F.sum(F.when(F.col("kind") != "too_late", F.col("length")).otherwise(0)).alias("bytes"))
        counts.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/days", batch_id))
        landings.agg(F.max("newest").alias("newest")).write.mode("overwrite").parquet(_batch_path(f"{out_dir}/newest", batch_id))

    return _start(listed, out_dir, handle, continuous=continuous)


def read_landing_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """``day, on_time, late, too_late, bytes`` over all micro-batches."""
    columns = ("on_time", "late", "too_late", "bytes")
    return spark.read.parquet(f"{out_dir}/days").groupBy("day").agg(*(F.sum(c).alias(c) for c in columns))


# -- scoring new photos ------------------------------------------------------------------

def run_photo_scoring(spark: SparkSession, files: DataFrame, fitted: nb.FittedNaiveBayes, out_dir: str,
                      size: tuple[int, int] = (32, 24), continuous: bool = False):
    """Score each landed file of the model's size with one fitted model."""
    refuse_foreign_folder(spark, out_dir)
    tw, th = size

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_gray_files(batch)
        ok = decoded.where(F.col("error").isNull() & (F.col("width") == tw) & (F.col("height") == th))
        rows = ok.select("path", file_parts(F.col("path"))["label"].alias("label"),
                         F.col("pixels").cast("array<double>").alias("features"))
        scored = nb.score(fitted, rows, keep=["path", "label"])
        scored.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/scores", batch_id))

    return _start(files, out_dir, handle, continuous=continuous)


def read_photo_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/scores").select("path", "label", "prediction")


# -- running accuracy per run folder -----------------------------------------------------

def run_accuracy_totals(spark: SparkSession, lines: DataFrame, out_dir: str, continuous: bool = False):
    """Keep per-run totals of parsable, correct and unparsable prediction lines in state."""
    refuse_foreign_folder(spark, out_dir)
    p = parsed_prediction_columns(F.col("value"))
    parsed = lines.select(run_folder(F.col("file")).alias("run"), p["prediction"].alias("prediction"),
                          p["label"].alias("label"), p["ok"].alias("ok"))
    totals = parsed.groupBy("run").agg(
        F.count_if(F.col("ok")).alias("total"),
        F.count_if(F.col("ok") & is_correct(F.col("prediction"), F.col("label"))).alias("correct"),
        F.count_if(~F.col("ok")).alias("bad"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(f"{out_dir}/totals", batch_id))

    return _start(totals, out_dir, handle, mode="complete", continuous=continuous)


def read_accuracy_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    totals = _latest_snapshot(spark, f"{out_dir}/totals")
    return totals.withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("total"))).select(
        "run", "total", "correct", "bad", "accuracy")


# -- naive Bayes counts kept current -----------------------------------------------------

def run_nb_counts(spark: SparkSession, lines: DataFrame, out_dir: str,
                  width: int = DEFAULT_WIDTH, continuous: bool = False):
    """Accumulate per-label row counts and feature sums of train lines as record files grow.

    The first 75% of a file's lines train, so a growing file moves lines from test to train. Each batch
    adds its lines to those still on the test side, stores them parsed in ``open`` with their new
    split, and adds the ones that now train to ``counts``; later batches don't read these again.
    ``trained`` holds the number of trained lines per file. Both are kept in buckets by file, and a batch
    rewrites only those of its own files. A file's lines must arrive in line order.
    """
    refuse_foreign_folder(spark, out_dir)
    counts = VersionedTable(spark, f"{out_dir}/counts")
    lines_open, trained = (VersionedTable(spark, f"{out_dir}/{name}", ("file",)) for name in ("open", "trained"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Counts are written last, so a version of them stands for all three tables.
        before = counts.latest(before=batch_id)
        rows = checked_lines(batch, width).select("file", "line_id", "label", "features")
        keys = batch.select("file", "line_id")
        done = keys.limit(0).select("file", F.lit(0).cast("long").alias("trained"))
        if before is not None:
            buckets = lines_open.touched(batch)
            waiting = lines_open.read(before, buckets).where(F.col("split") == "test").drop("split")
            rows, keys = rows.unionByName(waiting), keys.unionByName(waiting.select("file", "line_id"))
            done = trained.read(before, buckets)

        sizes = keys.groupBy("file").agg(F.count(F.lit(1)).alias("open")).join(done.select("file", "trained"), "file", "full").select(
            "file", F.coalesce("open", F.lit(0)).alias("open"), F.coalesce("trained", F.lit(0)).alias("before"))
        trained.write(sizes.select("file", "before", train_count(F.col("open") + F.col("before")).alias("trained")), batch_id)
        moved = trained.read_written(batch_id).select("file", (F.col("trained") - F.col("before")).alias("moved"))
        cutoffs = group_positions(keys, "file", "line_id").join(moved, "file").where(F.col("position") == F.col("moved")).select(
            F.col("file").alias("_cut_group"), F.col("line_id").alias("_cutoff"))
        lines_open.write(apply_cutoffs(rows, reliable_checkpoint(cutoffs), "file", "line_id"), batch_id)
        new = nb.class_counts(lines_open.read_written(batch_id).where((F.col("split") == "train") & F.col("features").isNotNull()))
        if before is not None:
            new = new.unionByName(counts.read(before)).groupBy("label", "feature").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
        counts.write(new, batch_id)

    return _start(lines, out_dir, handle, continuous=continuous)


def read_nb_parameters(spark: SparkSession, out_dir: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    return nb.log_parameters(VersionedTable(spark, f"{out_dir}/counts").read(), width)


# -- latest record per set, class and name -----------------------------------------------

def run_record_upsert(spark: SparkSession, lines: DataFrame, out_dir: str, continuous: bool = False):
    """Merge valid record lines into a table keyed by ``set, prefix, name`` (latest line wins).

    Each micro-batch merges its newest line per key into the buckets of its sets and classes, with one
    row per key, and leaves other buckets unwritten. Replaying a batch, or applying the same lines
    twice, changes nothing.
    """
    refuse_foreign_folder(spark, out_dir)
    table = VersionedTable(spark, f"{out_dir}/table", ("set", "prefix"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        before, new = table.latest(before=batch_id), latest_of_batch(batch)
        if before is not None:
            new = latest_per_key(new.unionByName(table.read(before, table.touched(new.select("set", "prefix")))))
        table.write(new, batch_id)

    return _start(lines, out_dir, handle, continuous=continuous)


def latest_of_batch(lines: DataFrame) -> DataFrame:
    parsed = with_parsed_records(lines).where("valid").select(
        record_set(F.col("file")).alias("set"), record_prefix(F.col("file")).alias("prefix"),
        "name", "line_id", "label", "features")
    return latest_per_key(parsed)


def latest_per_key(rows: DataFrame) -> DataFrame:
    """One row per ``set, prefix, name``: the one with the largest ``line_id``."""
    newest = F.max_by(F.struct("line_id", "label", "features"), "line_id")
    return rows.groupBy("set", "prefix", "name").agg(newest.alias("r")).select(
        "set", "prefix", "name", "r.line_id", "r.label", "r.features")


def read_record_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return VersionedTable(spark, f"{out_dir}/table").read()
