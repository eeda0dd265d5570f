"""Streaming jobs over the payment tables, run to completion with ``availableNow`` triggers and
returning what their sinks hold afterwards. In production the same builders run with processing-time
triggers against Kafka or a landing folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fraudflow.config import DEFAULT_PROFILE, MODEL_NAME
from fraudflow.operators.cache import parse_cache_writes
from fraudflow.operators.ingest import PAYMENT_COLUMNS, route_feed, valid_payments
from fraudflow.plans.training import trained_registry
from fraudflow.session import prepare, work_path
from fraudflow.sources.replay import land_in_order
from fraudflow.sources.tables import (ARCHIVE_SCHEMA, CACHE_WRITES, DECISION_LOG, FEED_SCHEMA, PAYMENT_FEED,
                                      SCORE_REQUESTS, read_table, stream_folder, stream_table)
from fraudflow.streaming import account_features as af
from fraudflow.streaming import closed_loop as cl
from fraudflow.streaming import ingest_job as ij
from fraudflow.streaming import monitors as mon
from fraudflow.streaming import scoring_job as sj
from fraudflow.streaming import single_ingest as si
from fraudflow.streaming.runner import await_all
from fraudflow.streaming.store import BatchTable, BucketStore, FeatureStore


def _feed_stream(spark: SparkSession, root: str) -> DataFrame:
    return stream_table(prepare(spark), root, PAYMENT_FEED)


def _archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path).select(*PAYMENT_COLUMNS)


def ingest_payment_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the three-sink ingest job over the feed; return the archive it wrote."""
    paths = ij.IngestPaths(work_path(spark, "ingest"))
    await_all(ij.start_ingest(spark, _feed_stream(spark, root), paths, available_now=True))
    return _archive(spark, paths.archive)


def resume_ingest_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Stop the ingest job after part of the feed is committed and restart it from its checkpoints.

    The feed is landed as four msg_id-ordered files; the first run sees the first two, commits them
    and stops; the restart sees all four and must add only the rest. Returns the final archive.
    """
    prepare(spark)
    paths = ij.IngestPaths(work_path(spark, "resumed_ingest"))
    landing = f"{paths.root}/landing"
    feed = read_table(spark, root, PAYMENT_FEED)
    bounds = land_in_order(feed, landing, "msg_id", parts=4, last_part=1)
    await_all(ij.start_ingest(spark, stream_folder(spark, landing, FEED_SCHEMA), paths, available_now=True))
    land_in_order(feed, landing, "msg_id", parts=4, first_part=2, bounds=bounds)
    await_all(ij.start_ingest(spark, stream_folder(spark, landing, FEED_SCHEMA), paths, available_now=True))
    return _archive(spark, paths.archive)


def stream_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Forward bad messages' original text to the dead-letter sink as they arrive."""
    paths = ij.IngestPaths(work_path(spark, "dead_letters"))
    await_all([ij.start_dead_letters(route_feed(_feed_stream(spark, root)), paths, available_now=True)])
    return spark.read.parquet(paths.dead_letters).select("msg_id", "value")


def stream_archive(spark: SparkSession, root: str) -> DataFrame:
    """Append valid messages to the Parquet history every ten seconds, late ones kept."""
    paths = ij.IngestPaths(work_path(spark, "archive"))
    await_all([ij.start_archive(route_feed(_feed_stream(spark, root)), paths, available_now=True)])
    return _archive(spark, paths.archive)


def stream_key_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute key-type counts with a one-minute lateness allowance, updated while windows are
    open; returns the last count emitted for each window."""
    base = work_path(spark, "key_type_counts")
    updates = ij.window_count_updates(route_feed(_feed_stream(spark, root)), DEFAULT_PROFILE)
    await_all([mon.start_update_recorder(spark, updates, f"{base}/updates", f"{base}/_checkpoint",
                                         available_now=True)])
    return mon.final_updates(spark, f"{base}/updates", ["window_start", "window_end", "key_type"], ["txn_count"])


def event_clock(batch: DataFrame, batch_id: int) -> Column:
    """Publish time for replays of history: the end of the newest window the batch updated, a time
    that moves with the data instead of the wall clock."""
    newest = batch.agg(F.max("window_end")).first()[0]
    return F.lit(newest).cast("timestamp")


def stream_feature_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Publish changed key-type window counts with a 360 s expiry and upsert them into the feature
    store; returns the store's final content."""
    paths = ij.IngestPaths(work_path(spark, "feature_publisher"))
    query = ij.start_features(spark, route_feed(_feed_stream(spark, root)), paths, DEFAULT_PROFILE,
                              available_now=True, clock=event_clock)
    await_all([query])
    return FeatureStore(spark, paths.store).read()


def stream_live_feature_lookup(spark: SparkSession, root: str) -> DataFrame:
    """A request stream served from the snapshots a running feed query publishes: each accepted
    request gets the newest unexpired key-type count published before it arrived."""
    prepare(spark)
    base = work_path(spark, "live_lookup")
    updates = sj.slot_count_updates(_feed_stream(spark, root), DEFAULT_PROFILE)
    await_all([mon.start_update_recorder(spark, updates, f"{base}/slots", f"{base}/_checkpoints/slots",
                                         available_now=True)])
    requests = stream_table(spark, root, SCORE_REQUESTS)
    await_all([sj.start_live_lookup(spark, requests, f"{base}/slots", f"{base}/served",
                                    f"{base}/_checkpoints/served", DEFAULT_PROFILE, available_now=True)])
    return BatchTable(spark, f"{base}/served").read()


def stream_distinct_keys_per_account(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct payee keys per account and five-minute window, as a stream; last value counts."""
    base = work_path(spark, "distinct_keys")
    valid = valid_payments(route_feed(_feed_stream(spark, root)))
    await_all([mon.start_update_recorder(spark, mon.distinct_key_updates(valid), f"{base}/updates",
                                         f"{base}/_checkpoint", available_now=True)])
    return mon.final_updates(spark, f"{base}/updates", ["window_start", "window_end", "account_id"],
                             ["distinct_keys"])


def stream_decision_counts(spark: SparkSession, root: str) -> DataFrame:
    """Blocks and approvals per five-minute window as the decision log grows; last value counts."""
    base = work_path(spark, "decision_counts")
    log = stream_table(prepare(spark), root, DECISION_LOG)
    await_all([mon.start_update_recorder(spark, mon.decision_count_updates(log), f"{base}/updates",
                                         f"{base}/_checkpoint", available_now=True)])
    return mon.final_updates(spark, f"{base}/updates", ["window_start", "window_end", "action", "reason"],
                             ["decisions"])


def stream_publish_scored_events(spark: SparkSession, root: str) -> DataFrame:
    """Append each accepted request, encoded as a payment message, to the payment feed sink."""
    base = work_path(spark, "scored_events")
    requests = stream_table(prepare(spark), root, SCORE_REQUESTS)
    await_all([mon.start_scored_event_publisher(requests, f"{base}/feed", f"{base}/_checkpoint",
                                                available_now=True)])
    return spark.read.parquet(f"{base}/feed").select("request_id", "value")


def stream_score_requests(spark: SparkSession, root: str) -> DataFrame:
    """Score requests as they arrive with the newest model, publish them back to the feed sink; returns
    the decisions written."""
    prepare(spark)
    _, model = trained_registry(spark, root).load_latest(MODEL_NAME)
    paths = sj.ScoringPaths(work_path(spark, "scoring"))
    writes = parse_cache_writes(read_table(spark, root, CACHE_WRITES))
    requests = stream_table(spark, root, SCORE_REQUESTS)
    await_all([sj.start_scoring(spark, requests, lambda: writes, model, paths, available_now=True)])
    return BatchTable(spark, paths.decisions).read().select(*sj.DECISION_COLUMNS)


def closed_loop_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Run ingest and scoring as one loop: every accepted request becomes a payment that later requests' counts
    include; returns the decisions."""
    prepare(spark)
    _, model = trained_registry(spark, root).load_latest(MODEL_NAME)
    paths = cl.LoopPaths(work_path(spark, "closed_loop"))
    cl.run_closed_loop(spark, lambda: stream_table(spark, root, PAYMENT_FEED),
                       lambda: stream_table(spark, root, SCORE_REQUESTS), model, paths)
    return BatchTable(spark, paths.decisions).read().select(
        "request_id", "key_type", "recent_count", "fraud_alert", "action", "reason")


def stream_account_features(spark: SparkSession, root: str) -> DataFrame:
    """Per account, payments and distinct payee keys of its newest five-minute window, kept in a bucketed store while
    the feed streams in; returns the store."""
    base = work_path(spark, "account_features")
    store = BucketStore(spark, f"{base}/store", "account_id")
    await_all([af.start_account_features(spark, _feed_stream(spark, root), store, f"{base}/_checkpoint", available_now=True)])
    return af.account_features(store)


# Broker time from which ``ingest_from_start_offsets`` replays the feed.
REPLAY_START = "2026-03-09 00:00:00"


def ingest_from_start_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Start a fresh ingest job at the first message of every feed partition since a given time; returns its archive
    with the position of each row."""
    paths = ij.IngestPaths(work_path(spark, "replayed_ingest"))
    positions = ij.positions_at(read_table(prepare(spark), root, PAYMENT_FEED), REPLAY_START)
    keep = ("msg_id", "feed_partition")
    await_all(ij.start_ingest(spark, _feed_stream(spark, root), paths, positions=positions, keep=keep, available_now=True))
    schema = StructType([*FEED_SCHEMA.fields[:2], *ARCHIVE_SCHEMA.fields])
    return spark.read.schema(schema).parquet(paths.archive).select(*keep, *PAYMENT_COLUMNS)


def stream_trailing_distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per payment, the distinct payee keys its account used in the five minutes before it, counted as payments stream
    in; late ones are left out."""
    base = work_path(spark, "trailing_keys")
    await_all([af.start_trailing_distinct_keys(spark, _feed_stream(spark, root), base, available_now=True)])
    return mon.final_updates(spark, f"{base}/counts", ["msg_id", "account_id", "event_time"], ["distinct_keys"])


def ingest_without_resent_copies(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the feed taking each payment once, however often its message was sent; returns the archive."""
    paths = ij.IngestPaths(work_path(spark, "single_ingest"))
    await_all(si.start_single_ingest(spark, _feed_stream(spark, root), paths, available_now=True))
    return BatchTable(spark, paths.archive).read().select("msg_id", *PAYMENT_COLUMNS)
