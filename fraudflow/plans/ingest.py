"""Ingest jobs over the raw payment feed: parsing, validation, routing and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudflow.operators import ingest as ing
from fraudflow.operators.velocity import window_counts
from fraudflow.session import materialize, prepare, work_path
from fraudflow.sources.tables import PAYMENT_FEED, read_table
from fraudflow.streaming.store import append_new


def feed(spark: SparkSession, root: str) -> DataFrame:
    """The raw feed."""
    return read_table(prepare(spark), root, PAYMENT_FEED)


def routed_feed(spark: SparkSession, root: str, keep=("msg_id",), with_text: bool = True) -> DataFrame:
    return ing.route_feed(feed(spark, root), keep=keep, with_text=with_text)


def valid_feed_payments(spark: SparkSession, root: str, keep=("msg_id",)) -> DataFrame:
    return ing.valid_payments(routed_feed(spark, root, keep, with_text=False), keep=keep)


def parse_payment_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every feed message decoded and parsed, text kept beside the fields."""
    return ing.parse_payments(feed(spark, root))


def flag_invalid_payments(spark: SparkSession, root: str) -> DataFrame:
    """Per message: bad or not, and which required fields are missing."""
    return routed_feed(spark, root, with_text=False).select("msg_id", "is_bad", "missing_fields")


def dead_letter_payments(spark: SparkSession, root: str) -> DataFrame:
    """Write the original text of every message that fails ingest validation to a dead-letter folder; returns
    what was written."""
    out = work_path(spark, "dead_letter_payments")
    ing.dead_letters(routed_feed(spark, root)).write.parquet(out)
    return spark.read.parquet(out)


def valid_payments(spark: SparkSession, root: str) -> DataFrame:
    """Messages that pass ingest validation, payment fields flattened."""
    return valid_feed_payments(spark, root)


def key_type_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid payments per key type in five-minute tumbling windows (the serving feature)."""
    return window_counts(valid_feed_payments(spark, root), "key_type")


def account_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid payments per paying account in five-minute tumbling windows (the per-user feature)."""
    valid = valid_feed_payments(spark, root).filter(F.col("account_id").isNotNull())
    return window_counts(valid, "account_id")


def ingest_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Messages, valid rows, dead letters and late rows per UTC arrival date."""
    return ing.daily_summary(routed_feed(spark, root, keep=("msg_id", "broker_time"), with_text=False))


def dead_letter_field_counts(spark: SparkSession, root: str) -> DataFrame:
    """Dead letters per combination of missing required fields."""
    return ing.dead_letter_field_counts(routed_feed(spark, root, with_text=False))


def late_payment_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Valid payments that reached the broker more than a minute after they happened."""
    return ing.late_arrivals(valid_feed_payments(spark, root, keep=("msg_id", "broker_time")))


def untrainable_valid_payments(spark: SparkSession, root: str) -> DataFrame:
    """Archived payments training will drop, naming what each lacks."""
    return ing.untrainable(valid_feed_payments(spark, root))


def payment_range_checks(spark: SparkSession, root: str) -> DataFrame:
    """Valid payments failing optional range checks, naming the checks."""
    return ing.range_check_failures(valid_feed_payments(spark, root))


def dead_letter_rate_by_partition(spark: SparkSession, root: str) -> DataFrame:
    """Messages and dead letters per feed partition and UTC arrival date, with the dead-letter share,
    to trace a misbehaving producer to the partition it writes to."""
    flagged = routed_feed(spark, root, keep=("msg_id", "feed_partition", "broker_time"), with_text=False)
    return (flagged.groupBy("feed_partition", F.to_date("broker_time").alias("arrival_date"))
                   .agg(F.count(F.lit(1)).alias("messages"),
                        F.count(F.when(F.col("is_bad"), 1)).alias("dead_letters"))
                   .withColumn("dead_letter_share", F.col("dead_letters") / F.col("messages")))


def repair_dead_letters(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read the dead letters again more leniently and send repaired payments back to the feed; returns them.

    Messages go to ``<out>/feed``, each once however often the job runs, and the text of those that stay broken to
    ``<out>/dead_letters``.
    """
    out = out or work_path(spark, "repaired_dead_letters")
    reread = materialize(ing.reread_leniently(ing.dead_letters(routed_feed(spark, root))))
    repaired = ing.flag_invalid(reread)
    append_new(repaired.filter(~F.col("is_bad")).select("msg_id", ing.encode_payment().alias("message"))
               .withColumnRenamed("message", "value"), f"{out}/feed", ["msg_id"])
    append_new(repaired.filter("is_bad").select("msg_id", "value"), f"{out}/dead_letters", ["msg_id"])
    return ing.valid_payments(repaired)
