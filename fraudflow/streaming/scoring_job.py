"""The closed loop as streams: score requests as they arrive and publish them back to the feed.

The model is loaded once, before the query starts, and the job refuses to start without one. Each
micro-batch validates its requests, looks up the velocity count at each request's arrival, predicts,
applies the override and writes decisions, rejected requests and published messages into
per-batch folders, so a batch replayed after a failure writes nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudflow.config import DEFAULT_PROFILE, VelocityProfile
from fraudflow.functions.time import MICROS, micros
from fraudflow.operators import velocity as vel
from fraudflow.operators.cache import lookup_counts, writes_in_reach
from fraudflow.operators.decisions import apply_velocity_rule
from fraudflow.operators.ingest import valid_payments, route_feed
from fraudflow.operators.model import score
from fraudflow.operators.requests import REQUEST_FIELDS, encode_scored_events, validate_requests
from fraudflow.streaming.runner import last_emitted, with_trigger
from fraudflow.streaming.store import BatchTable

DECISION_COLUMNS = ("request_id", *REQUEST_FIELDS, "fraud_alert", "action", "recent_count", "reason")


@dataclass(frozen=True)
class ScoringPaths:
    root: str

    @property
    def decisions(self) -> str:
        return f"{self.root}/decisions"

    @property
    def rejected(self) -> str:
        return f"{self.root}/rejected"

    @property
    def published(self) -> str:
        return f"{self.root}/published"

    def checkpoint(self, query: str) -> str:
        return f"{self.root}/_checkpoints/{query}"


def feature_writes(snapshots: BatchTable) -> DataFrame:
    """The feature snapshots that the ingest job has published so far, as parsed cache writes.

    One publication can hold several windows of a key type; the newest window is the one served.
    Before the first publication there are no writes.
    """
    try:
        rows = snapshots.read()
    except FileNotFoundError:
        rows = snapshots.spark.createDataFrame([], "key_type int, window_start timestamp, txn_count long, "
                                                   "published_at timestamp, expires_at timestamp")
    return (rows.groupBy("key_type", F.col("published_at").alias("written_at"))
                .agg(F.max_by(F.struct("txn_count", "expires_at"), "window_start").alias("w"))
                .select("key_type", "written_at", "w.*", F.lit(True).alias("readable")))


def start_scoring(spark: SparkSession, requests_stream: DataFrame, cache_writes: Callable[[], DataFrame],
                  model: PipelineModel | None, paths: ScoringPaths, *, threshold: int = DEFAULT_PROFILE.threshold,
                  available_now: bool = False, interval: str | None = None,
                  publish: Callable[[DataFrame], None] | None = None) -> StreamingQuery:
    """Start the scoring query.

    ``cache_writes`` opens the parsed cache writes; it is called in each micro-batch, so writes made after
    the start are seen. The lookup clock is each request's ``received_at``. ``publish`` sends a batch's
    messages (``key``, ``value``) on, for example to a topic, besides the published folder; a batch repeated
    after a failure is sent again.
    """
    if model is None:
        raise FileNotFoundError("no model loaded: the scoring stream does not start without one")
    decisions = BatchTable(spark, paths.decisions)
    rejected = BatchTable(spark, paths.rejected)
    published = BatchTable(spark, paths.published)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        validated = validate_requests(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rejected.write_batch(validated.filter(~F.col("accepted"))
                                          .select("request_id", "received_at", "body", "failed"), batch_id)
            accepted = validated.filter(F.col("accepted"))
            earliest = accepted.agg(F.min(micros(F.col("received_at")))).first()[0]
            looked = lookup_counts(accepted, writes_in_reach(cache_writes(), earliest), with_status=False)
            decided = apply_velocity_rule(score(model, looked), threshold)
            decisions.write_batch(decided.select(*DECISION_COLUMNS, "received_at"), batch_id)
            written = spark.read.parquet(decisions.batch_folder(batch_id))
            messages = encode_scored_events(written).select("request_id", "value")
            published.write_batch(messages, batch_id)
            if publish:
                publish(messages.select(F.col("request_id").cast("string").alias("key"), "value"))
        finally:
            validated.unpersist()

    writer = (requests_stream.writeStream.foreachBatch(score_batch)
                             .option("checkpointLocation", paths.checkpoint("scoring")))
    return with_trigger(writer, interval, available_now).start()


def slot_count_updates(feed_stream: DataFrame, profile: VelocityProfile = DEFAULT_PROFILE,
                       delay: str | None = None) -> DataFrame:
    """Valid payments per key type and trigger slot, as a stream; the running window count of any
    slot follows from these (see :func:`fraudflow.operators.velocity.running_snapshots`)."""
    valid = valid_payments(route_feed(feed_stream))
    if delay:
        valid = valid.withWatermark("event_time", delay)
    return vel.slot_counts(valid, "key_type", profile)


def published_snapshots(updates: BatchTable, profile: VelocityProfile = DEFAULT_PROFILE,
                        first_slot: int | None = None) -> DataFrame:
    """Snapshots as published so far: the last emitted count of each slot, summed within windows.

    With ``first_slot``, only slots from there on are read (plus the earlier slots of its window,
    which the running sums need), so a long-running lookup reads a bounded span of history.
    """
    rows = updates.read(keep_order=True)
    if first_slot is not None:
        per_window = profile.window_seconds // profile.trigger_seconds
        rows = rows.filter(F.col("slot") >= F.lit(first_slot - per_window))
    slots = last_emitted(rows, ["key_type", "slot"], ["slot_count"])
    return vel.running_snapshots(slots, "key_type", profile)


def served_counts(accepted: DataFrame, updates: BatchTable, profile: VelocityProfile = DEFAULT_PROFILE) -> DataFrame | None:
    """Adds ``recent_count``, the newest unexpired snapshot published before each request's arrival; None without
    requests."""
    step = profile.trigger_seconds * MICROS
    earliest = accepted.agg(F.min(micros(F.col("received_at")))).first()[0]
    if earliest is None:
        return None
    # A snapshot older than the TTL before the first request can serve none of them.
    first_slot = (earliest - profile.ttl_seconds * MICROS) // step - 1
    return vel.replay_against(accepted, published_snapshots(updates, profile, first_slot), "key_type", profile, "received_at")


def start_live_lookup(spark: SparkSession, requests_stream: DataFrame, updates_path: str, out_path: str,
                      checkpoint: str, profile: VelocityProfile = DEFAULT_PROFILE,
                      available_now: bool = False) -> StreamingQuery:
    """Serve each accepted request the newest unexpired snapshot published before its arrival, reading
    the snapshots another query keeps publishing to ``updates_path``."""
    table = BatchTable(spark, out_path)
    updates = BatchTable(spark, updates_path)

    def lookup(batch: DataFrame, batch_id: int) -> None:
        accepted = validate_requests(batch).filter(F.col("accepted")).select("request_id", "key_type", "received_at")
        served = served_counts(accepted, updates, profile)
        if served is not None:
            table.write_batch(served.select("request_id", "key_type", "received_at", "recent_count"), batch_id)

    writer = requests_stream.writeStream.foreachBatch(lookup).option("checkpointLocation", checkpoint)
    return with_trigger(writer, None, available_now).start()
