"""Serving jobs: request validation, cache reads and lookups, decisions and decision-log monitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudflow.config import DEFAULT_PROFILE
from fraudflow.operators import cache as C
from fraudflow.operators import decisions as D
from fraudflow.operators import requests as R
from fraudflow.plans.ingest import valid_feed_payments
from fraudflow.session import materialize, prepare, work_path
from fraudflow.sources.tables import CACHE_WRITES, DECISION_LOG, SCORE_REQUESTS, read_table
from fraudflow.streaming.store import append_new

# Instant at which the cache content is inspected by ``unexpired_features_as_of``.
INSPECTION_INSTANT = "2026-03-09 12:00:00"


def validated_requests(spark: SparkSession, root: str) -> DataFrame:
    return R.validate_requests(read_table(prepare(spark), root, SCORE_REQUESTS))


def validate_score_requests(spark: SparkSession, root: str) -> DataFrame:
    """Accept or reject each raw request body, with the four inputs read from it."""
    return validated_requests(spark, root).select("request_id", "accepted", *R.REQUEST_FIELDS)


def rejected_request_fields(spark: SparkSession, root: str) -> DataFrame:
    """Rejected requests per failing input combination ('body' when not a JSON object)."""
    return R.rejected_field_counts(validated_requests(spark, root))


def encode_scored_events(spark: SparkSession, root: str) -> DataFrame:
    """Publish a payment message for each accepted request to a feed folder; returns what was written."""
    accepted = R.accepted_requests(validated_requests(spark, root))
    out = work_path(spark, "published_events")
    R.encode_scored_events(accepted).select("request_id", "value").write.parquet(out)
    return spark.read.parquet(out)


def cache_writes(spark: SparkSession, root: str) -> DataFrame:
    return C.parse_cache_writes(read_table(prepare(spark), root, CACHE_WRITES))


def latest_feature_values(spark: SparkSession, root: str) -> DataFrame:
    """Current cache content: the last write of every key, read as a count, with its expiry."""
    return C.latest_values(cache_writes(spark, root)).select(
        "feature_key", "key_type", "txn_count", "written_at", "expires_at")


def unexpired_features_as_of(spark: SparkSession, root: str) -> DataFrame:
    """What the cache held at a fixed instant: latest write per key if not yet expired."""
    return C.values_as_of(cache_writes(spark, root), INSPECTION_INSTANT).select(
        "feature_key", "key_type", "txn_count", "written_at", "expires_at")


def looked_up_requests(spark: SparkSession, root: str, with_status: bool = True) -> DataFrame:
    accepted = R.accepted_requests(validated_requests(spark, root))
    return C.lookup_counts(accepted, cache_writes(spark, root), with_status=with_status)


def live_feature_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The velocity count the cache served each accepted request at its arrival."""
    return looked_up_requests(spark, root, with_status=False).select("request_id", "key_type", "recent_count")


def feature_lookup_misses(spark: SparkSession, root: str) -> DataFrame:
    """Daily requests per lookup class: missing, expired, unreadable, served."""
    return C.lookup_misses(looked_up_requests(spark, root)).select(
        "request_date", "requests", "missing", "expired", "unreadable", "served")


def velocity_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Decision records with the velocity override over a fixed stand-in for the model."""
    looked = looked_up_requests(spark, root, with_status=False).withColumn("prediction", D.stand_in_prediction())
    return D.apply_velocity_rule(looked, DEFAULT_PROFILE.threshold).select(
        "request_id", *R.REQUEST_FIELDS, "fraud_alert", "action", "recent_count", "reason")


def decision_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(prepare(spark), root, DECISION_LOG)


def decision_counts(spark: SparkSession, root: str) -> DataFrame:
    """Blocks and approvals per five-minute window, action and reason."""
    return D.decision_counts(decision_log(spark, root))


def decision_rule_audit(spark: SparkSession, root: str) -> DataFrame:
    """Logged decisions that break the velocity rule or whose flag disagrees with the action."""
    return D.rule_violations(D.distinct_decisions(decision_log(spark, root)), DEFAULT_PROFILE.threshold).select(
        "request_id", "decided_at", "recent_count", "fraud_alert", "action", "reason")


def decision_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50/p95/p99 request-to-decision latency per hour."""
    requests = read_table(prepare(spark), root, SCORE_REQUESTS)
    return D.latency_quantiles(D.distinct_decisions(decision_log(spark, root)), requests)


def undecided_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests that never got a decision, flagged accepted or rejected at validation."""
    return D.undecided(validated_requests(spark, root), decision_log(spark, root))


def served_count_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Decisions whose logged velocity count differs from what the cache served at the request's
    arrival (a null logged count differs from any served count). Detects drift between the serving
    path and the cache write log: clock skew, lost writes, or a service reading the wrong key."""
    served = looked_up_requests(spark, root).select("request_id", "received_at", "key_type", "lookup_status",
                                                   F.col("recent_count").alias("served_count"))
    logged = D.distinct_decisions(decision_log(spark, root)).select(
        "request_id", F.col("recent_count").alias("logged_count"))
    return (served.join(logged, "request_id")
                  .filter(~F.col("logged_count").eqNullSafe(F.col("served_count")))
                  .select("request_id", "received_at", "key_type", "logged_count", "served_count", "lookup_status"))


def republish_lost_requests(spark: SparkSession, root: str, feed_sink: str | None = None) -> DataFrame:
    """Send decided requests that never reached the payment feed to it, each once however often the job runs; returns
    them with their time of publication."""
    accepted = R.accepted_requests(validated_requests(spark, root))
    lost = materialize(D.unpublished_requests(accepted, decision_log(spark, root), valid_feed_payments(spark, root)))
    append_new(R.encode_scored_events(lost, "event_time").select("request_id", "value"),
               feed_sink or work_path(spark, "republished_requests"), ["request_id"])
    return lost
