"""Streaming ingest that takes every payment once, however often its message is sent again."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudflow.config import DEFAULT_PROFILE, VelocityProfile
from fraudflow.functions.time import MICROS, floor_div, micros
from fraudflow.operators.ingest import PAYMENT_COLUMNS, route_feed, valid_payments
from fraudflow.operators.velocity import window_counts
from fraudflow.streaming.ingest_job import IngestPaths, start_dead_letters
from fraudflow.streaming.runner import with_trigger
from fraudflow.streaming.store import BatchTable, BucketStore, make_folder


class SeenMessages:
    """Digests of the messages taken in so far, in one folder per hour of their payments.

    Copies are equal byte for byte, so they carry the same event time: a batch looks only into the hours of its own
    payments, however long the job has run and however late a copy comes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def unseen(self, payments: DataFrame) -> DataFrame:
        hours = [row.hour for row in payments.select("hour").distinct().collect()]  # the hours that a batch spans
        if not hours:
            return payments
        folders = [f"{self.path}/hour={hour}" for hour in hours]
        for folder in folders:
            make_folder(self.spark, folder)
        return payments.join(self.spark.read.schema("digest binary").parquet(*folders), "digest", "left_anti")

    def add(self, payments: DataFrame) -> None:
        """Adding payments again does no harm."""
        (payments.select("hour", "digest").hint("rebalance", F.col("hour"))
                 .write.mode("append").partitionBy("hour").parquet(self.path))


def window_store(spark: SparkSession, paths: IngestPaths) -> BucketStore:
    """Five-minute key-type counts of the payments taken in, bucketed by window."""
    return BucketStore(spark, f"{paths.root}/window_counts", "window_start")


def start_single_payments(spark: SparkSession, raw: DataFrame, paths: IngestPaths, profile: VelocityProfile = DEFAULT_PROFILE,
                          available_now: bool = False) -> StreamingQuery:
    """Archive each distinct valid message of ``raw`` once, under its smallest ``msg_id``, and count it once.

    Messages come in the order of ``msg_id`` from batch to batch. The archive's batch is committed first; the digests and
    counts follow from what it holds. A batch that failed half way is taken up from there, so nothing is lost or doubled.
    """
    archive, seen = BatchTable(spark, paths.archive), SeenMessages(spark, f"{paths.root}/seen")
    counts = window_store(spark, paths)

    def add_up(rows: DataFrame) -> DataFrame:
        return rows.groupBy("window_start", "window_end", "key_type").agg(F.sum("txn_count").alias("txn_count"))

    def take_in(batch: DataFrame, batch_id: int) -> None:
        if archive.batch_folder(batch_id) is None:
            first = F.min_by(F.struct("msg_id", "hour", *PAYMENT_COLUMNS), "msg_id")
            once = batch.groupBy("digest").agg(first.alias("p")).select("digest", "p.*").persist(StorageLevel.MEMORY_AND_DISK)
            try:
                archive.write_batch(seen.unseen(once), batch_id)
            finally:
                once.unpersist()
        taken = spark.read.parquet(archive.batch_folder(batch_id))
        seen.add(taken)
        counts.update(window_counts(taken, "key_type", profile.window_seconds), batch_id, add_up)

    keep = ("msg_id", "digest")
    digested = raw.withColumn("digest", F.unhex(F.sha2("value", 256)))
    valid = valid_payments(route_feed(digested, keep=keep, with_text=False), keep=keep)
    hour = floor_div(micros(F.col("event_time")), 3600 * MICROS)
    writer = (valid.withColumn("hour", hour).writeStream.foreachBatch(take_in)
              .option("checkpointLocation", paths.checkpoint("single_payments")))
    return with_trigger(writer, f"{profile.trigger_seconds} seconds", available_now).start()


def start_single_ingest(spark: SparkSession, raw: DataFrame, paths: IngestPaths, profile: VelocityProfile = DEFAULT_PROFILE,
                        available_now: bool = False) -> list[StreamingQuery]:
    """The ingest job without copies: dead letters as they come, every payment once in archive and counts."""
    return [start_dead_letters(route_feed(raw), paths, available_now),
            start_single_payments(spark, raw, paths, profile, available_now)]
