"""The streaming ingest job: one raw payment stream fanned out to three independent queries.

* dead letters - the original text of every bad message, as fast as data arrives;
* archive      - valid payments appended to the Parquet history every 10 s, late ones included;
* features     - five-minute key-type counts with a one-minute lateness allowance, emitted in update
                 mode every 30 s and published as snapshots with a 360 s expiry.

Each query has its own checkpoint, so each recovers on its own; the file sinks are exactly-once and
the feature publisher writes one committed folder per micro-batch, so a replayed batch adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudflow.config import DEFAULT_PROFILE, WATERMARK_DELAY, VelocityProfile
from fraudflow.functions.text import feature_key
from fraudflow.operators.ingest import PAYMENT_COLUMNS, dead_letters, route_feed, valid_payments
from fraudflow.operators.velocity import window_counts
from fraudflow.streaming.runner import with_trigger
from fraudflow.streaming.store import BatchTable, FeatureStore, committed


@dataclass(frozen=True)
class IngestPaths:
    """Where the ingest job writes: three sinks and one checkpoint folder per query."""

    root: str

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    @property
    def dead_letters(self) -> str:
        return f"{self.root}/dead_letters"

    @property
    def snapshots(self) -> str:
        return f"{self.root}/feature_snapshots"

    @property
    def store(self) -> str:
        return f"{self.root}/feature_store"

    def checkpoint(self, query: str) -> str:
        return f"{self.root}/_checkpoints/{query}"


def processing_clock(batch: DataFrame, batch_id: int) -> Column:
    """Publish time of a live micro-batch: the wall clock."""
    return F.current_timestamp()


def snapshot_publisher(spark: SparkSession, paths: IngestPaths, profile: VelocityProfile = DEFAULT_PROFILE,
                       clock: Callable[[DataFrame, int], Column] = processing_clock):
    """``foreachBatch`` callback writing changed window counts as feature snapshots, then upserting
    them into the feature store. Empty batches write nothing; a replayed batch id is skipped."""
    table = BatchTable(spark, paths.snapshots)
    store = FeatureStore(spark, paths.store)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not batch.isEmpty():
                _publish(batch, batch_id)
        finally:
            batch.unpersist()

    def _publish(batch: DataFrame, batch_id: int) -> None:
        published = clock(batch, batch_id)
        snapshots = batch.select(
            feature_key(F.col("key_type")).alias("feature_key"),
            "key_type",
            "window_start",
            "txn_count",
            published.alias("published_at"),
            (published + F.make_dt_interval(secs=F.lit(profile.ttl_seconds))).alias("expires_at"),
        )
        table.write_batch(snapshots, batch_id)
        # Upserting the committed batch again after a retry changes nothing, so always apply it.
        store.upsert(table.spark.read.parquet(table.batch_folder(batch_id)))

    return publish


def start_dead_letters(routed: DataFrame, paths: IngestPaths, available_now: bool = False,
                       sink_format: str = "parquet", sink_options: dict | None = None) -> StreamingQuery:
    """Forward the original text of bad messages; with Kafka, the message id becomes the key."""
    bad = dead_letters(routed)
    if sink_format == "kafka":
        bad = bad.select(F.col("msg_id").cast("string").alias("key"), "value")
    writer = (bad.writeStream.format(sink_format).outputMode("append")
                 .option("checkpointLocation", paths.checkpoint("dead_letters")))
    if sink_format != "kafka":
        writer = writer.option("path", paths.dead_letters)
    for k, v in (sink_options or {}).items():
        writer = writer.option(k, v)
    return with_trigger(writer, None, available_now).start()


def start_archive(routed: DataFrame, paths: IngestPaths, interval: str = "10 seconds",
                  available_now: bool = False, keep: tuple[str, ...] = ()) -> StreamingQuery:
    """Append valid payments, in archive column order, to the Parquet history, after the columns ``keep``."""
    valid = valid_payments(routed, keep=keep).select(*keep, *PAYMENT_COLUMNS)
    writer = (valid.writeStream.format("parquet").outputMode("append")
                   .option("path", paths.archive)
                   .option("checkpointLocation", paths.checkpoint("archive")))
    return with_trigger(writer, interval, available_now).start()


def window_count_updates(routed: DataFrame, profile: VelocityProfile = DEFAULT_PROFILE,
                         delay: str | None = WATERMARK_DELAY) -> DataFrame:
    """Five-minute key-type counts of valid payments, late rows cut by the watermark."""
    valid = valid_payments(routed)
    if delay:
        valid = valid.withWatermark("event_time", delay)
    return window_counts(valid, "key_type", profile.window_seconds)


def start_features(spark: SparkSession, routed: DataFrame, paths: IngestPaths,
                   profile: VelocityProfile = DEFAULT_PROFILE, interval: str = "30 seconds",
                   available_now: bool = False,
                   clock: Callable[[DataFrame, int], Column] = processing_clock) -> StreamingQuery:
    writer = (window_count_updates(routed, profile).writeStream.outputMode("update")
              .foreachBatch(snapshot_publisher(spark, paths, profile, clock))
              .option("checkpointLocation", paths.checkpoint("features")))
    return with_trigger(writer, interval, available_now).start()


def positions_at(feed: DataFrame, start: str) -> dict[int, int]:
    """Per feed partition, the first message that the broker accepted at or after ``start``."""
    since = feed.filter(F.col("broker_time") >= F.lit(start).cast("timestamp"))
    return {r.feed_partition: r.first_id for r in since.groupBy("feed_partition").agg(F.min("msg_id").alias("first_id")).collect()}


def from_positions(spark: SparkSession, raw: DataFrame, paths: IngestPaths, positions: dict[int, int]) -> DataFrame:
    """The messages of ``raw`` from each partition's starting position on; partitions without one give nothing.

    The positions of a job's first start are stored beside its checkpoints. A restart goes on with those, whatever it
    is given, so no message is skipped or read that the first start had not chosen.
    """
    stored = f"{paths.root}/_checkpoints/start_positions"
    if not committed(spark, stored):
        spark.createDataFrame(list(positions.items()), "feed_partition int, first_id long").coalesce(1).write.parquet(stored)
    first = F.lit(None).cast("long")
    for row in spark.read.parquet(stored).collect():  # one row a partition of the topic
        first = F.when(F.col("feed_partition") == row.feed_partition, F.lit(row.first_id)).otherwise(first)
    return raw.filter(F.col("msg_id") >= first)


def start_ingest(spark: SparkSession, raw: DataFrame, paths: IngestPaths, *,
                 positions: dict[int, int] | None = None, keep: tuple[str, ...] = (),
                 profile: VelocityProfile = DEFAULT_PROFILE, available_now: bool = False,
                 dead_letter_format: str = "parquet", dead_letter_options: dict | None = None,
                 clock: Callable[[DataFrame, int], Column] = processing_clock) -> list[StreamingQuery]:
    """Start the three ingest queries over one raw stream of ``msg_id, value`` messages.

    ``positions`` are the starting positions of a fresh job (see :func:`from_positions`); the archive begins with the
    message columns ``keep``.

    Each query reads the source on its own (so each can recover on its own); run them until any
    stops with :func:`fraudflow.streaming.runner.await_any_then_stop`.
    """
    if positions is not None:
        raw = from_positions(spark, raw, paths, positions)
    return [
        start_dead_letters(route_feed(raw), paths, available_now, dead_letter_format, dead_letter_options),
        start_archive(route_feed(raw, keep=keep, with_text=False), paths, available_now=available_now, keep=keep),
        start_features(spark, route_feed(raw, with_text=False), paths, profile, available_now=available_now,
                       clock=clock),
    ]
