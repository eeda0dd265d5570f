"""Jobs over the archived payment history: range reads and the date-partitioned layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudflow.session import prepare, work_path
from fraudflow.sources.tables import PAYMENT_ARCHIVE, read_table

# Event-time range of the partial history read by ``history_date_range_scan``: [start, end).
RANGE_START = "2026-02-01 00:00:00"
RANGE_END = "2026-02-15 00:00:00"


def scan_range(history: DataFrame, start: str, end: str, time_col: str = "event_time") -> DataFrame:
    """Rows with ``start <= time < end``; the filter reaches the Parquet scan (and partition pruning
    when the history is laid out by event date)."""
    t = F.col(time_col)
    return history.filter((t >= F.lit(start).cast("timestamp")) & (t < F.lit(end).cast("timestamp")))


def write_by_date(history: DataFrame, path: str, time_col: str = "event_time") -> None:
    """Write the history as Parquet partitioned by ``event_date``, the UTC date of the event time.

    Rows are range-partitioned on the event time first, so each task writes one or two dates instead
    of every task writing a small file into every date folder. ``path`` must not exist yet.
    """
    (history.withColumn("event_date", F.to_date(time_col))
            .repartitionByRange(time_col)
            .write.mode("errorifexists").partitionBy("event_date").parquet(path))


def read_by_date(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def history_date_range_scan(spark: SparkSession, root: str) -> DataFrame:
    """Archived payments of the first half of February 2026."""
    return scan_range(read_table(prepare(spark), root, PAYMENT_ARCHIVE), RANGE_START, RANGE_END)


def partition_history_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the archive partitioned by event date; rows written per date, counted from the output."""
    path = work_path(spark, "history_by_date")
    write_by_date(read_table(prepare(spark), root, PAYMENT_ARCHIVE), path)
    return read_by_date(spark, path).groupBy("event_date").agg(F.count(F.lit(1)).alias("row_count"))
