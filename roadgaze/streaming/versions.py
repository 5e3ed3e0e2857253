"""Tables that micro-batches update bucket by bucket.

A row's bucket follows from its key columns. A batch writes only the buckets that it touches, as
``batch_id=<n>/bucket=<b>``, and a bucket's rows are those of the newest complete version that holds it.
A version counts once Spark has marked it as complete, so readers switch to it at once, and a job stopped
while writing leaves the version before in force. A replayed batch starts again from the version before it
and replaces its own earlier attempt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Buckets of a table. Folders that exist depend on it, so a table keeps the number that it began with.
BUCKETS = 64


class VersionedTable:
    """A table under ``path``, in buckets by ``keys``, or in one bucket without keys.

    A bucket that once held rows must not become empty: an update writes at least one row to each bucket it touches.
    """

    def __init__(self, spark: SparkSession, path: str, keys: tuple[str, ...] = ()):
        self.spark, self.path, self.keys = spark, path, keys
        self.written: list[tuple[int, int]] = []

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(BUCKETS)).cast("int") if self.keys else F.lit(0)

    def _hadoop_path(self, path: str):
        jvm_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return jvm_path, jvm_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _numbers(self, path: str, name: str) -> list[int]:
        """The numbers behind ``name=`` of the folders in ``path``, from the largest."""
        folder, files = self._hadoop_path(path)
        if not files.exists(folder):
            return []
        names = [status.getPath().getName() for status in files.listStatus(folder)]
        return sorted((int(n.split("=")[1]) for n in names if n.startswith(f"{name}=")), reverse=True)

    def _complete(self, up_to: int | None = None) -> list[int]:
        """Complete versions, from the newest."""
        found = []
        for version in self._numbers(self.path, "batch_id"):
            marker, files = self._hadoop_path(f"{self.path}/batch_id={version}/_SUCCESS")
            if (up_to is None or version <= up_to) and files.exists(marker):
                found.append(version)
        return found

    def _places(self, up_to: int | None = None) -> dict[int, int]:
        """For each bucket the newest complete version that holds it."""
        found: dict[int, int] = {}
        for version in self._complete(up_to):
            for bucket in self._numbers(f"{self.path}/batch_id={version}", "bucket"):
                found.setdefault(bucket, version)
        return found

    def latest(self, before: int | None = None) -> int | None:
        """The newest complete version, or the newest one older than ``before``."""
        return next(iter(self._complete(None if before is None else before - 1)), None)

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that ``rows`` belong to."""
        return [r[0] for r in rows.select(self._bucket()).distinct().collect()]  # at most BUCKETS rows

    def read(self, version: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The table as of ``version``, or the newest one; of some buckets only, if they are named."""
        places = self._places(version)
        if not places:
            raise FileNotFoundError(f"no complete version under {self.path}")
        wanted = [b for b in places if buckets is None or b in buckets]
        # Without a wanted bucket, any other one gives the columns.
        folders = [f"{self.path}/batch_id={places[b]}/bucket={b}" for b in wanted or list(places)[:1]]
        rows = self.spark.read.parquet(*folders)
        return rows if wanted else rows.limit(0)

    def read_written(self, version: int) -> DataFrame:
        """Only what ``version`` itself wrote."""
        return self.spark.read.parquet(f"{self.path}/batch_id={version}").drop("bucket")

    def write(self, rows: DataFrame, version: int) -> None:
        """Store ``rows``, which are all rows of the buckets that they belong to, as ``version``.

        Then remove buckets that this object wrote before and that neither readers nor a replay need.
        """
        # Rebalancing deals a large bucket to several tasks and small ones to one.
        dealt = rows.withColumn("bucket", self._bucket()).hint("rebalance", F.col("bucket"))
        dealt.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/batch_id={version}")
        self.written += [(version, b) for b in self._numbers(f"{self.path}/batch_id={version}", "bucket")]
        needed = set(self._places().items()) | set(self._places(version - 1).items())
        for old, bucket in [w for w in self.written if w[::-1] not in needed]:
            folder, files = self._hadoop_path(f"{self.path}/batch_id={old}/bucket={bucket}")
            files.delete(folder, True)
            self.written.remove((old, bucket))
