"""The feature cache read as a table: its write log, its content at an instant, and point-in-time
lookups for scoring requests.

A write stores a value under a key and sets the key's expiry to written_at + ttl. A read at time t
sees the latest write at or before t (on equal times, the larger count) if it has not expired; a
value that is not a whole number reads as 0. Missing, expired and unreadable lookups all serve 0 but
are told apart for monitoring.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudflow.functions.text import count_or_zero, feature_key_type, readable_count
from fraudflow.functions.time import MICROS, floor_div, micros

MISSING, EXPIRED, UNREADABLE, SERVED = "missing", "expired", "unreadable", "served"


def parse_cache_writes(writes: DataFrame) -> DataFrame:
    """Read each write's count, readability, key type (five-minute counts only) and expiry."""
    return writes.select(
        "feature_key",
        feature_key_type(F.col("feature_key")).alias("key_type"),
        count_or_zero(F.col("value")).alias("txn_count"),
        readable_count(F.col("value")).alias("readable"),
        "written_at",
        "ttl_seconds",
        (F.col("written_at") + F.make_dt_interval(secs=F.col("ttl_seconds"))).alias("expires_at"),
    )


def _newest_write(columns: list[str]) -> Column:
    # Latest write wins; equal times go to the larger count (then the longer expiry, for determinism).
    return F.max_by(F.struct(*columns), F.struct("written_at", "txn_count", "expires_at"))


def latest_values(parsed: DataFrame, key: str = "feature_key") -> DataFrame:
    """Per key, its latest write. Expiry is not applied."""
    return parsed.groupBy(key).agg(_newest_write(parsed.columns).alias("w")).select("w.*")


def values_as_of(parsed: DataFrame, as_of, key: str = "feature_key") -> DataFrame:
    """What the cache held at ``as_of``: each key's latest write at or before it, if unexpired."""
    instant = F.lit(as_of).cast("timestamp") if not isinstance(as_of, Column) else as_of
    return (latest_values(parsed.filter(F.col("written_at") <= instant), key)
            .filter(instant < F.col("expires_at")))


def writes_in_reach(parsed_writes: DataFrame, since: int | None) -> DataFrame:
    """The writes that decide which count a lookup at ``since`` (microseconds) or later is served.

    They start at the oldest write that has not expired by then. Every later one stays, expired or not,
    because it replaced the value before it. Without ``since`` there is no lookup, so no write is needed.
    """
    if since is None:
        return parsed_writes.filter(F.lit(False))
    unexpired = parsed_writes.filter(F.col("expires_at") > F.timestamp_micros(F.lit(since)))
    oldest = unexpired.agg(F.min(micros(F.col("written_at")))).first()[0]
    return parsed_writes.filter(F.col("written_at") >= F.timestamp_micros(F.lit(oldest).cast("long")))


def lookup_counts(requests: DataFrame, parsed_writes: DataFrame, key: str = "key_type",
                  as_of_col: str = "received_at", bucket_seconds: int = 30, with_status: bool = True) -> DataFrame:
    """Point-in-time cache lookup for each request: ``recent_count`` and, if asked for, ``lookup_status``.

    Only five-minute count keys take part. Each write serves its key from written_at until the next
    write or its expiry, whichever comes first; these serving intervals never overlap within a key. They
    are cut into ``bucket_seconds`` buckets and equi-joined with the requests on (key, bucket), so the join
    is spread over time rather than over the handful of key types. Only the status needs a join on the key
    alone: a key's first write tells a missing value from an expired one.
    """
    step = bucket_seconds * MICROS
    writes = parsed_writes.filter(F.col("key_type").isNotNull()).withColumnRenamed("key_type", key)
    one_per_instant = (writes.groupBy(key, "written_at")
                             .agg(_newest_write(["written_at", "txn_count", "readable", "expires_at"]).alias("w"))
                             .select(key, "w.*"))
    by_key = Window.partitionBy(key).orderBy("written_at")
    # least() passes over the null that follows a key's last write.
    serving = (one_per_instant.withColumn("next_at", F.lead("written_at").over(by_key))
                              .withColumn("serve_end", F.least("next_at", "expires_at"))
                              .filter(F.col("serve_end") > F.col("written_at")))
    buckets = F.sequence(floor_div(micros(F.col("written_at")), step),
                         floor_div(micros(F.col("serve_end")) - F.lit(1), step))
    intervals = serving.select(F.col(key).alias("_k"), F.explode(buckets).alias("_bucket"),
                               F.col("written_at").alias("_from"), F.col("serve_end").alias("_until"),
                               F.col("txn_count").alias("_count"), F.col("readable").alias("_readable"))

    as_of = F.col(as_of_col)
    req = requests.withColumn("_bucket", floor_div(micros(as_of), step))
    looked_up = req.join(
        intervals,
        (req[key] == intervals["_k"]) & (req["_bucket"] == intervals["_bucket"])
        & (intervals["_from"] <= as_of) & (as_of < intervals["_until"]),
        "left",
    ).drop(intervals["_bucket"]).drop("_k")
    if with_status:
        first_writes = one_per_instant.groupBy(key).agg(F.min("written_at").alias("_first_at"))
        status = (F.when(F.col("_readable"), F.lit(SERVED))
                   .when(F.col("_from").isNotNull(), F.lit(UNREADABLE))
                   .when(as_of >= F.col("_first_at"), F.lit(EXPIRED))
                   .otherwise(F.lit(MISSING)))
        looked_up = looked_up.join(first_writes, key, "left").withColumn("lookup_status", status).drop("_first_at")
    recent = F.when(F.col("_readable"), F.col("_count")).otherwise(F.lit(0)).cast("long")
    return looked_up.withColumn("recent_count", recent).drop("_bucket", "_from", "_until", "_count", "_readable")


def lookup_misses(looked_up: DataFrame, time_col: str = "received_at") -> DataFrame:
    """Daily health of feature serving: requests per lookup class."""
    status = F.col("lookup_status")
    return (looked_up.groupBy(F.to_date(time_col).alias("request_date"))
                     .agg(F.count(F.lit(1)).alias("requests"),
                          *[F.count(F.when(status == s, 1)).alias(s) for s in (MISSING, EXPIRED, UNREADABLE, SERVED)]))
