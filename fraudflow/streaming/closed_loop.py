"""Ingest and scoring as one loop: scored requests become payments, whose counts later requests are served.

Both sides share one clock, the event time. Every accepted request is published to the payment feed as a payment
made when it arrived, whatever its decision will be. Ingest reads the feed and what was published, and counts both
per 30-second slot. A request is then scored with the slots that had ended when it arrived, so it never counts
itself and always counts for later ones. Since no count depends on a decision, a run that first publishes, then
counts, then scores gives the same result however the streams are cut into batches.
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
from fraudflow.operators.decisions import apply_velocity_rule
from fraudflow.operators.ingest import route_feed
from fraudflow.operators.model import score
from fraudflow.operators.requests import validate_requests
from fraudflow.streaming import ingest_job, monitors, scoring_job
from fraudflow.streaming.runner import await_all, with_trigger
from fraudflow.streaming.store import BatchTable, make_folder


@dataclass(frozen=True)
class LoopPaths(ingest_job.IngestPaths):
    """Sinks of the loop: those of ingest, the published requests, slot counts and decisions."""

    @property
    def published(self) -> str:
        return f"{self.root}/published"

    @property
    def slots(self) -> str:
        return f"{self.root}/slot_counts"

    @property
    def decisions(self) -> str:
        return f"{self.root}/decisions"


def start_publisher(requests: DataFrame, paths: LoopPaths, available_now: bool = False) -> StreamingQuery:
    return monitors.start_scored_event_publisher(requests, paths.published, paths.checkpoint("published"), available_now)


def start_loop_ingest(spark: SparkSession, feed: DataFrame, paths: LoopPaths, profile: VelocityProfile = DEFAULT_PROFILE,
                      available_now: bool = False) -> list[StreamingQuery]:
    """Dead letters, archive and slot counts over the feed and the published requests."""
    make_folder(spark, paths.published)
    published = (spark.readStream.schema("request_id long, value string").parquet(paths.published)
                 .select(F.col("request_id").alias("msg_id"), F.col("value").cast("binary")))
    raw = feed.select("msg_id", "value").unionByName(published)
    return [
        ingest_job.start_dead_letters(route_feed(raw), paths, available_now),
        ingest_job.start_archive(route_feed(raw, with_text=False), paths, available_now=available_now),
        monitors.start_update_recorder(spark, scoring_job.slot_count_updates(raw, profile), paths.slots,
                                       paths.checkpoint("slots"), f"{profile.trigger_seconds} seconds", available_now),
    ]


def start_loop_scoring(spark: SparkSession, requests: DataFrame, model: PipelineModel, paths: LoopPaths,
                       profile: VelocityProfile = DEFAULT_PROFILE, available_now: bool = False) -> StreamingQuery:
    """Decide each accepted request with the counts that ingest has published."""
    decisions, slots = BatchTable(spark, paths.decisions), BatchTable(spark, paths.slots)

    def decide(batch: DataFrame, batch_id: int) -> None:
        accepted = validate_requests(batch).filter(F.col("accepted")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            served = scoring_job.served_counts(accepted, slots, profile)
            if served is not None:
                decided = apply_velocity_rule(score(model, served), profile.threshold)
                decisions.write_batch(decided.select(*scoring_job.DECISION_COLUMNS, "received_at"), batch_id)
        finally:
            accepted.unpersist()

    writer = requests.writeStream.foreachBatch(decide).option("checkpointLocation", paths.checkpoint("decisions"))
    return with_trigger(writer, None, available_now).start()


def run_closed_loop(spark: SparkSession, feed: Callable[[], DataFrame], requests: Callable[[], DataFrame],
                    model: PipelineModel | None, paths: LoopPaths, profile: VelocityProfile = DEFAULT_PROFILE) -> None:
    """Take the loop through all that has landed, then stop; the next run goes on from the checkpoints.

    ``feed`` and ``requests`` open the streams. Everything that happened before a request should have landed with it.
    A failing query stops those beside it, and nothing is scored after a failure or without a model.
    """
    if model is None:
        raise FileNotFoundError("no model loaded: the loop does not start without one")
    await_all([start_publisher(requests(), paths, available_now=True)])
    await_all(start_loop_ingest(spark, feed(), paths, profile, available_now=True))
    await_all([start_loop_scoring(spark, requests(), model, paths, profile, available_now=True)])


def start_closed_loop(spark: SparkSession, feed: Callable[[], DataFrame], requests: Callable[[], DataFrame],
                      model: PipelineModel | None, paths: LoopPaths,
                      profile: VelocityProfile = DEFAULT_PROFILE) -> list[StreamingQuery]:
    """The loop as a service: all queries at once, until any stops (``await_any_then_stop``). Requests are then served
    the counts published so far."""
    if model is None:
        raise FileNotFoundError("no model loaded: the loop does not start without one")
    make_folder(spark, paths.published)
    return [start_publisher(requests(), paths), *start_loop_ingest(spark, feed(), paths, profile),
            start_loop_scoring(spark, requests(), model, paths, profile)]
