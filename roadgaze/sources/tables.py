"""Parquet tables the jobs read, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadgaze.session import bound_image_batches

PHOTOS_SCHEMA = (
    "image struct<origin:string, height:int, width:int, nChannels:int, mode:int, data:binary>"
)
PHOTO_FILES_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
LINES_SCHEMA = "line_id bigint, file string, value string"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>, label int"

SCHEMAS = {
    "photos": PHOTOS_SCHEMA,
    "photo_files": PHOTO_FILES_SCHEMA,
    "camera_files": PHOTO_FILES_SCHEMA,
    "record_lines": LINES_SCHEMA,
    "prediction_lines": LINES_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
}


IMAGE_TABLES = ("photos", "photo_files", "camera_files")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` (one Parquet file or folder per table)."""
    if name in IMAGE_TABLES:
        bound_image_batches(spark)
    return spark.read.parquet(table_path(tables_dir, name))


# Without it, Spark leaves out files that are a week older than the newest one. Files may be copied late.
OLDEST_FILE = "36500d"
# Files taken per micro-batch, so a large backlog is worked off in bounded batches.
MAX_FILES_PER_TRIGGER = 1000


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Read table ``name`` as a stream of files landing in ``tables_dir``.

    The folder is watched for files named like the table, so a landing folder that gains
    ``<name>.parquet`` files (or a table folder of part files) streams the same way.
    """
    if name in IMAGE_TABLES:
        bound_image_batches(spark)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", OLDEST_FILE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
