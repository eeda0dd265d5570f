"""Velocity-feature jobs: window counts over history, feature-store snapshots and upserts,
point-in-time replays and backtests of the velocity override."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudflow.config import DEFAULT_PROFILE, SCALED_PROFILE
from fraudflow.operators import accounts as acc
from fraudflow.operators import distinct_keys as dk
from fraudflow.operators import velocity as vel
from fraudflow.operators.model import exact_pr_auc
from fraudflow.plans.ingest import valid_feed_payments
from fraudflow.session import materialize, prepare, work_path
from fraudflow.sources.tables import PAYMENT_ARCHIVE, read_table
from fraudflow.streaming.store import FeatureStore, append_new


def archive(spark: SparkSession, root: str) -> DataFrame:
    return read_table(prepare(spark), root, PAYMENT_ARCHIVE)


def history_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Backfill of the five-minute key-type counts over the whole archive."""
    return vel.window_counts(archive(spark, root), "key_type")


def feature_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return vel.feature_snapshots(valid_feed_payments(spark, root), "key_type", DEFAULT_PROFILE)


def publish_feature_snapshots(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Snapshots as the publisher writes them every 30 s, added to a snapshot table and read back.

    ``table`` is a table to go on with: a snapshot that it holds already is not written again.
    """
    table = table or work_path(spark, "feature_snapshots")
    append_new(feature_snapshots(spark, root), table, ["key_type", "published_at", "txn_count"])
    return spark.read.parquet(table)


def upsert_feature_store(spark: SparkSession, root: str) -> DataFrame:
    """Final feature-store content after upserting every snapshot; newest window wins."""
    store = FeatureStore(spark, work_path(spark, "feature_store"))
    store.upsert(feature_snapshots(spark, root))
    return store.read().select("feature_key", "key_type", "window_start", "txn_count", "published_at")


def _replay_input(spark: SparkSession, root: str) -> DataFrame:
    # Replay reads the rows twice (slot counts and the join back): parse once, keep three columns.
    return materialize(valid_feed_payments(spark, root).select("msg_id", "key_type", "event_time"))


def replay_velocity_features(spark: SparkSession, root: str) -> DataFrame:
    """The count each valid payment would have been served by the feature store when it arrived."""
    return vel.replay_recent_counts(_replay_input(spark, root), "key_type", DEFAULT_PROFILE).select(
        "msg_id", "key_type", "event_time", "recent_count")


def replay_velocity_features_scaled(spark: SparkSession, root: str) -> DataFrame:
    """Replay under durations 72 times longer, so sparse traffic exercises the override."""
    valid = _replay_input(spark, root)
    replayed = vel.replay_recent_counts(valid, "key_type", SCALED_PROFILE)
    return replayed.select("msg_id", "key_type", "event_time", "recent_count",
                           (F.col("recent_count") > SCALED_PROFILE.threshold).alias("rule_fired"))


def history_replay_features(spark: SparkSession, root: str) -> DataFrame:
    """Serving-time velocity counts for every archived payment, for training-time features."""
    rows = archive(spark, root).select("txn_id", "key_type", "event_time", "is_fraud")
    return vel.replay_recent_counts(rows, "key_type", DEFAULT_PROFILE).select(
        "txn_id", "key_type", "event_time", "is_fraud", "recent_count")


def account_replay_features(spark: SparkSession, root: str) -> DataFrame:
    """Point-in-time velocity counts keyed by paying account."""
    valid = materialize(valid_feed_payments(spark, root).filter(F.col("account_id").isNotNull())
                        .select("msg_id", "account_id", "event_time"))
    return vel.replay_recent_counts(valid, "account_id", DEFAULT_PROFILE).select(
        "msg_id", "account_id", "event_time", "recent_count")


def velocity_block_share_by_key_type(spark: SparkSession, root: str) -> DataFrame:
    """Share of payments the override would block, per key type and day."""
    return vel.block_share(replay_velocity_features(spark, root), DEFAULT_PROFILE.threshold)


def velocity_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Blocked payments and caught or missed fraud at thresholds 0 to 20 over labelled history."""
    return vel.threshold_sweep(history_replay_features(spark, root), range(0, 21))


def account_velocity_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """The override backtest with the velocity count keyed by paying account instead of key type: for
    thresholds 0 to 20, archived payments blocked and labelled fraud caught or missed. Payments without
    an account (re-published after scoring) are left out. Compares the per-user feature with the
    global one, which blocks every payer of a busy key type."""
    rows = archive(spark, root).filter(F.col("account_id").isNotNull()).select("account_id", "event_time", "is_fraud")
    return vel.threshold_sweep(vel.replay_recent_counts(rows, "account_id", DEFAULT_PROFILE), range(0, 21))


def velocity_score_pr_auc(spark: SparkSession, root: str) -> DataFrame:
    """PR-AUC of the replayed velocity count as a fraud score."""
    return exact_pr_auc(history_replay_features(spark, root), "recent_count", "is_fraud")


def _keyed_payments(spark: SparkSession, root: str) -> DataFrame:
    valid = valid_feed_payments(spark, root).filter(F.col("account_id").isNotNull() & F.col("dest_key").isNotNull())
    return dk.with_payee_key(valid).select("msg_id", "account_id", "event_time", "payee_key")


def distinct_keys_per_account(spark: SparkSession, root: str) -> DataFrame:
    """Distinct payee keys each account used in the five minutes before each payment."""
    return dk.distinct_keys_before(materialize(_keyed_payments(spark, root)), lookback_seconds=300)


def approx_distinct_keys_per_account(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct payee keys per account and five-minute window."""
    return dk.approx_distinct_keys(_keyed_payments(spark, root), window_seconds=300)


def account_history_features(spark: SparkSession, root: str) -> DataFrame:
    """What the account of every archived payment had done before it: the customer context of a payment."""
    return acc.account_history(archive(spark, root))


def fraud_rings(spark: SparkSession, root: str, members: str | None = None) -> DataFrame:
    """Groups of accounts tied together by the payees of their fraudulent payments, with size and loss.

    The accounts of every ring are written to the new table ``members``.
    """
    members = members or work_path(spark, "fraud_ring_members")
    payments = materialize(acc.ring_payments(archive(spark, root)))
    acc.ring_members(payments).write.parquet(members)
    return acc.ring_summary(payments, spark.read.parquet(members))
