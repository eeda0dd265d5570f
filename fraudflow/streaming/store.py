"""Tables written by streaming jobs, made safe to retry.

``BatchTable`` (feature snapshots, emitted updates, decisions) keeps one committed folder per
micro-batch id: a batch replayed after a failure finds its commit and writes nothing, so
``foreachBatch`` output is exactly-once. Nothing is ever deleted. ``FeatureStore`` keeps
the feature store as numbered versions: an upsert reads the newest committed version, merges the new
snapshots keyed by feature key (newest window wins) and commits the next version, so readers never
see a half-written store and applying the same snapshots twice changes nothing.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudflow.operators.velocity import latest_snapshots

COMMIT_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write to ``folder`` finished (its commit marker exists)."""
    fs, _ = _fs(spark, folder)
    jvm = spark.sparkContext._jvm
    return fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/{COMMIT_MARKER}"))


def child_folders(spark: SparkSession, folder: str) -> list[str]:
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def writing_query(spark: SparkSession) -> str:
    """The id of the streaming query whose micro-batch is being written; ``batch`` outside of streams."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"


def make_folder(spark: SparkSession, path: str) -> None:
    """Make an empty folder unless it exists, so that a stream can wait for its first file."""
    fs, folder = _fs(spark, path)
    fs.mkdirs(folder)


def claim(spark: SparkSession, path: str) -> bool:
    """Create an empty file; of several callers only the first is told that it did."""
    fs, file = _fs(spark, path)
    return fs.createNewFile(file)


def append_new(rows: DataFrame, path: str, key: list[str]) -> None:
    """Append those rows to a Parquet table whose ``key`` it does not hold yet, so a repeated run adds nothing."""
    make_folder(rows.sparkSession, path)
    known = rows.sparkSession.read.schema(rows.schema).parquet(path).select(*key)
    rows.join(known, key, "left_anti").select(*rows.columns).write.mode("append").parquet(path)


class BatchTable:
    """Append-only table written by micro-batches: ``<path>/batch_id=<n>/attempt=<query>.<microseconds>.<id>``.

    Each write goes to a fresh attempt folder and nothing is ever deleted. A batch is known by its number and
    the streaming query that wrote it; the query's id lives in its checkpoint. So a batch replayed after a
    failure finds its commit and writes nothing, while a query with a new checkpoint, whose numbers start at 0
    again, adds its rows beside those already there. The time in a folder's name tells which came later. Attempts that never committed are ignored by readers.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._committed: dict[int, dict[str, str]] = {}

    def batch_folders(self, batch_id: int, writer: str | None = None) -> dict[str, str]:
        """The committed folder of a batch per query. It never changes, so a ``writer`` already known is not
        looked up again."""
        known = self._committed.setdefault(batch_id, {})
        if writer is None or writer not in known:
            folder = f"{self.path}/batch_id={batch_id}"
            for name in sorted(child_folders(self.spark, folder)):
                query = name.removeprefix("attempt=").partition(".")[0]
                if name.startswith("attempt=") and query not in known and committed(self.spark, f"{folder}/{name}"):
                    known[query] = f"{folder}/{name}"
        return known

    def batch_folder(self, batch_id: int) -> str | None:
        """The committed folder of a batch of the query that asks, or None."""
        writer = writing_query(self.spark)
        return self.batch_folders(batch_id, writer).get(writer)

    def write_batch(self, rows: DataFrame, batch_id: int) -> bool:
        """Write one batch unless this query already committed it; returns whether it wrote."""
        if self.batch_folder(batch_id) is not None:
            return False
        rows.write.mode("errorifexists").parquet(
            f"{self.path}/batch_id={batch_id}/attempt={writing_query(self.spark)}.{time.time_ns() // 1000:020d}.{uuid.uuid4().hex}")
        return True

    def committed_folders(self) -> list[str]:
        return [folder for name in child_folders(self.spark, self.path) if name.startswith("batch_id=")
                for folder in self.batch_folders(int(name.split("=", 1)[1])).values()]

    def read(self, keep_order: bool = False) -> DataFrame:
        """All committed rows; with ``keep_order`` also their ``batch_id`` and ``written``, which rises from write to write
        whichever query wrote."""
        folders = self.committed_folders()
        if not folders:
            raise FileNotFoundError(f"no committed batch under {self.path}")
        df = self.spark.read.option("basePath", self.path).parquet(*folders)
        written = F.split(F.col("attempt").cast("string"), r"\.")[1]
        return df.withColumn("written", written).drop("attempt") if keep_order else df.drop("attempt", "batch_id")


class FeatureStore:
    """Key-value feature store as numbered Parquet versions keyed by ``feature_key``."""

    def __init__(self, spark: SparkSession, path: str, key: str = "feature_key"):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key

    def versions(self) -> list[int]:
        found = []
        for name in child_folders(self.spark, self.path):
            if name.startswith("version=") and committed(self.spark, f"{self.path}/{name}"):
                found.append(int(name.split("=", 1)[1]))
        return sorted(found)

    def read(self) -> DataFrame | None:
        versions = self.versions()
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.path}/version={versions[-1]}")

    def upsert(self, snapshots: DataFrame) -> int:
        """Merge ``snapshots`` into the store and commit a new version; returns its number."""
        current = self.read()
        merged = snapshots if current is None else current.unionByName(snapshots.select(*current.columns))
        versions = self.versions()
        version = (versions[-1] + 1) if versions else 1
        latest_snapshots(merged, self.key).write.mode("errorifexists").parquet(f"{self.path}/version={version}")
        return version


class BucketStore:
    """Rows per key in hashed buckets, so that an update rewrites only buckets with changed keys.

    A batch writes new files for its buckets under ``<path>/data/commit=<n>`` and then a row per bucket to
    ``<path>/commits/commit=<n>``, which names the commit that holds each bucket's rows, and one per streaming query with
    its last batch. Readers take the newest complete commit. A batch that was taken in before changes nothing. Only one
    query may write at a time.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int = 64):
        self.spark, self.path, self.key, self.buckets = spark, path.rstrip("/"), key, buckets

    def _newest(self) -> tuple[int, dict[int, int], dict[str, int]]:
        """Number of the newest commit, the commit of each bucket, and the last batch taken in from each query."""
        done = sorted((int(name.removeprefix("commit=")) for name in child_folders(self.spark, f"{self.path}/commits")),
                      reverse=True)
        for number in done:
            if committed(self.spark, f"{self.path}/commits/commit={number}"):
                rows = self.spark.read.parquet(f"{self.path}/commits/commit={number}").collect()  # a row a bucket and query
                return (number, {r.bucket: r.held_by for r in rows if r.bucket is not None},
                        {r.writer: r.batch_id for r in rows if r.writer is not None})
        return -1, {}, {}

    def _rows(self, held: dict[int, int]) -> DataFrame | None:
        files = [f"{self.path}/data/commit={number}/bucket={bucket}" for bucket, number in held.items()]
        return self.spark.read.parquet(*files) if files else None

    def read(self) -> DataFrame | None:
        return self._rows(self._newest()[1])

    def update(self, changes: DataFrame, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Add ``changes`` to the rows of their buckets and store what ``merge`` makes of both."""
        number, held, taken = self._newest()
        writer = writing_query(self.spark)
        if batch_id <= taken.get(writer, -1):
            return
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        touched = [row[0] for row in changes.select(bucket).distinct().collect()]  # at most one number a bucket
        if not touched:
            return
        before = self._rows({b: held[b] for b in touched if b in held})
        merged = merge(changes if before is None else before.unionByName(changes))
        # A crashed attempt may have left files under the next number; take the first one that is free.
        number = 1 + max([number, *(int(name.removeprefix("commit=")) for name in child_folders(self.spark, f"{self.path}/data"))])
        (merged.withColumn("bucket", bucket).repartition("bucket")
               .write.partitionBy("bucket").parquet(f"{self.path}/data/commit={number}"))
        rows = [(b, n, None, None) for b, n in (held | dict.fromkeys(touched, number)).items()]
        rows += [(None, None, query, batch) for query, batch in (taken | {writer: batch_id}).items()]
        (self.spark.createDataFrame(rows, "bucket int, held_by long, writer string, batch_id long").coalesce(1)
             .write.parquet(f"{self.path}/commits/commit={number}"))
