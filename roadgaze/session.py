"""Session helpers: shared folders for checkpoints and job outputs, and guarded broadcasts.

Jobs that cut lineage or write results need a folder every executor can reach. The cluster
names it in ``spark.checkpoint.dir``; nothing here invents a machine-local fallback.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest size that a side may have, measured over its rows, before it is broadcast to every task.
BROADCAST_MAX_BYTES = 64 << 20

# Bytes of images that a task hands to Python at once. Spark's own limit counts rows, whatever their size. Gray pixels
# come back as integers of four bytes and are copied on their way, so a worker holds many times a batch.
IMAGE_BATCH_BYTES = 1 << 20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

OUTPUT_DIR_CONF = "roadgaze.output.dir"


def ship_by_value(module) -> None:
    """Send ``module``'s task-side Python functions to executors by value.

    Executors then run them without the package being installed there.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)


def bound_image_batches(spark: SparkSession) -> None:
    """Let tasks hand images to Python in batches of a bounded size, unless the session sets a limit of its own."""
    spark.conf.set(BATCH_BYTES_CONF, spark.conf.get(BATCH_BYTES_CONF, str(IMAGE_BATCH_BYTES)))


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, taking it from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        # A local session runs on one machine, so a fresh folder of its own is shared by all tasks.
        configured = tempfile.mkdtemp(prefix="roadgaze-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs create their run folders (``roadgaze.output.dir`` or the checkpoint folder)."""
    try:
        configured = spark.conf.get(OUTPUT_DIR_CONF)
    except Exception:
        configured = None
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/outputs"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder path for one run of ``job``; it does not exist yet."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _value_bytes(column: Column, kind: T.DataType) -> Column:
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(column), F.lit(0)) + 16
    if isinstance(kind, T.StructType):
        return sum((_value_bytes(column[f.name], f.dataType) for f in kind.fields), F.lit(16))
    if isinstance(kind, T.ArrayType):
        if isinstance(kind.elementType, (T.StringType, T.BinaryType, T.StructType, T.ArrayType)):
            each = F.transform(column, lambda x: _value_bytes(x, kind.elementType).cast("long"))
            return F.coalesce(F.aggregate(each, F.lit(16).cast("long"), lambda a, b: a + b), F.lit(16))
        return F.greatest(F.size(column), F.lit(0)) * 8 + 16
    return F.lit(8)


def measured_bytes(df: DataFrame) -> int:
    """Bytes that the rows of ``df`` take in memory, summed over all of them."""
    row = sum((_value_bytes(df[f.name], f.dataType) for f in df.schema.fields), F.lit(8))
    return df.agg(F.sum(row.cast("long"))).first()[0] or 0


def broadcast_within(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` marked for a broadcast if its measured size allows it, else as it is, for a shuffled join.

    Measuring runs ``df`` once, so pass a checkpointed or stored DataFrame.
    """
    return F.broadcast(df) if measured_bytes(df) <= max_bytes else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "roadgaze",
                  extra: dict | None = None) -> SparkSession:
    """Session with the settings the jobs assume: AQE with skew handling, UTC, no web UI.

    Checkpoint files of DataFrames that are no longer referenced are cleaned up, since
    positions within groups checkpoint their numbered keys on every call.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "1024")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
