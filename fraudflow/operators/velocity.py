"""Velocity features: five-minute counts, feature-store snapshots and point-in-time replay.

The serving feature is a tumbling-window count per key (the key type by default): every trigger
interval (30 s) the feature store receives, for each key with new payments, the running count of the
current five-minute window, and a stored count expires 360 s after it was written. Batch replay
follows an idealised clock: payments arrive at their event time, triggers fall on epoch-aligned slot
ends and publishing takes no time.

Scale notes. Every operator first reduces payments to one row per (key, slot), with a partial
aggregate before the shuffle, so a hot key costs one row per 30 s instead of one per payment. The
window functions then run on that reduced table, whose size is bounded by keys x time span / slot,
not by payment volume. Replay joins the payments back on the high-cardinality pair (key, slot), so
no task ever holds all payments of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudflow.config import DEFAULT_PROFILE, VelocityProfile
from fraudflow.functions.text import feature_key
from fraudflow.functions.time import MICROS, floor_div, micros


def window_counts(df: DataFrame, key: str = "key_type", window_seconds: int = 300,
                  time_col: str = "event_time", count_col: str = "txn_count") -> DataFrame:
    """Rows per key in epoch-aligned tumbling windows ``[start, end)``; empty windows give no row.

    Works on streams too (add a watermark first to bound state).
    """
    window = F.window(time_col, f"{window_seconds} seconds")
    return (df.groupBy(window.alias("window"), F.col(key))
              .agg(F.count(F.lit(1)).alias(count_col))
              .select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), key, count_col))


def slot_counts(df: DataFrame, key: str = "key_type", profile: VelocityProfile = DEFAULT_PROFILE,
                time_col: str = "event_time") -> DataFrame:
    """Rows per key and trigger slot: ``(key, slot, slot_count)``. Slot n covers [n*trigger, (n+1)*trigger)."""
    step = profile.trigger_seconds * MICROS
    return (df.groupBy(F.col(key), floor_div(micros(F.col(time_col)), step).alias("slot"))
              .agg(F.count(F.lit(1)).alias("slot_count")))


def running_snapshots(slots: DataFrame, key: str = "key_type",
                      profile: VelocityProfile = DEFAULT_PROFILE) -> DataFrame:
    """Turn slot counts into published snapshots: the window's running count at each slot's end.

    Returns ``(key, slot, window_id, txn_count)``. The window partition holds at most
    window/trigger rows, so the running sum is cheap whatever the payment volume.
    """
    per_window = profile.window_seconds // profile.trigger_seconds
    in_window = (Window.partitionBy(key, "window_id").orderBy("slot")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (slots.withColumn("window_id", floor_div(F.col("slot"), per_window))
                 .withColumn("txn_count", F.sum("slot_count").over(in_window))
                 .select(key, "slot", "window_id", "txn_count"))


def _slot_time(slot: Column, seconds: int, offset: int = 0) -> Column:
    return F.timestamp_micros((slot + F.lit(offset)) * F.lit(seconds * MICROS))


def feature_snapshots(valid: DataFrame, key: str = "key_type", profile: VelocityProfile = DEFAULT_PROFILE,
                      time_col: str = "event_time") -> DataFrame:
    """Snapshots the feature publisher writes: one per key and slot holding payments.

    Columns: feature_key (key type only), key, window_start, txn_count, published_at (the slot's end),
    expires_at (published_at plus the TTL).
    """
    snaps = running_snapshots(slot_counts(valid, key, profile, time_col), key, profile)
    published = _slot_time(F.col("slot"), profile.trigger_seconds, 1)
    cols = [feature_key(F.col(key)).alias("feature_key")] if key == "key_type" else []
    return snaps.select(
        *cols,
        F.col(key),
        F.timestamp_micros(F.col("window_id") * F.lit(profile.window_seconds * MICROS)).alias("window_start"),
        F.col("txn_count"),
        published.alias("published_at"),
        (published + F.make_dt_interval(secs=F.lit(profile.ttl_seconds))).alias("expires_at"),
    )


def latest_snapshots(snapshots: DataFrame, key: str = "feature_key") -> DataFrame:
    """Upsert semantics: per key, the snapshot of the newest window, and within it the newest publish.

    An update to an older window never replaces a newer window's count. Partial aggregation keeps one
    candidate per key per task before the shuffle.
    """
    cols = snapshots.columns
    best = F.max_by(F.struct(*cols), F.struct("window_start", "published_at"))
    return snapshots.groupBy(key).agg(best.alias("s")).select("s.*")


def replay_recent_counts(rows: DataFrame, key: str = "key_type", profile: VelocityProfile = DEFAULT_PROFILE,
                         time_col: str = "event_time", snapshot_source: DataFrame | None = None) -> DataFrame:
    """Point-in-time replay: the count the feature store served each row when it arrived.

    A row at time t in slot s sees the newest snapshot published at or before t, i.e. the one of the
    key's latest slot with payments before s; it serves that count while t is before publish + TTL,
    else 0, and 0 when there is none. A row never counts itself and later rows never change it.

    ``snapshot_source`` defaults to ``rows`` (snapshots built from the same payments). Returns ``rows``
    with ``recent_count`` added.
    """
    if snapshot_source is not None:
        # Rows may fall in slots without a snapshot of their own.
        snaps = running_snapshots(slot_counts(snapshot_source, key, profile, time_col), key, profile)
        return replay_against(rows, snaps, key, profile, time_col)
    snaps = running_snapshots(slot_counts(rows, key, profile, time_col), key, profile)
    # Every row's own slot holds a snapshot, so the newest one before it is the previous slot of the
    # same key: a lag over the reduced table.
    by_key = Window.partitionBy(key).orderBy("slot")
    lookup = snaps.select(
        key,
        F.col("slot").alias("_slot"),
        F.lag("slot").over(by_key).alias("prev_slot"),
        F.lag("txn_count").over(by_key).alias("prev_count"),
    )
    step = profile.trigger_seconds * MICROS
    t = micros(F.col(time_col))
    joined = rows.withColumn("_slot", floor_div(t, step)).join(lookup, [key, "_slot"], "left")
    fresh = t < (F.col("prev_slot") + 1) * F.lit(step) + F.lit(profile.ttl_seconds * MICROS)
    recent = F.when(F.col("prev_slot").isNotNull() & fresh, F.col("prev_count")).otherwise(F.lit(0))
    return joined.withColumn("recent_count", recent.cast("long")).drop("_slot", "prev_slot", "prev_count")


def replay_against(rows: DataFrame, snaps: DataFrame, key: str, profile: VelocityProfile,
                    time_col: str) -> DataFrame:
    """Replay rows against snapshots of other payments: expand each snapshot over the slots where it
    can still be served (TTL / trigger of them), keep the newest per (key, slot) and equi-join."""
    step = profile.trigger_seconds * MICROS
    ttl = profile.ttl_seconds * MICROS
    reach = -(-profile.ttl_seconds // profile.trigger_seconds)
    visible = (snaps.select(key, F.col("slot").alias("snap_slot"), "txn_count")
                    .withColumn("_slot", F.explode(F.sequence(F.col("snap_slot") + 1,
                                                              F.col("snap_slot") + reach)))
                    .groupBy(key, "_slot")
                    .agg(F.max_by(F.struct("snap_slot", "txn_count"), F.col("snap_slot")).alias("s"))
                    .select(key, "_slot", F.col("s.snap_slot").alias("prev_slot"),
                            F.col("s.txn_count").alias("prev_count")))
    t = micros(F.col(time_col))
    joined = rows.withColumn("_slot", floor_div(t, step)).join(visible, [key, "_slot"], "left")
    fresh = t < (F.col("prev_slot") + 1) * F.lit(step) + F.lit(ttl)
    recent = F.when(F.col("prev_slot").isNotNull() & fresh, F.col("prev_count")).otherwise(F.lit(0))
    return joined.withColumn("recent_count", recent.cast("long")).drop("_slot", "prev_slot", "prev_count")


def block_share(replayed: DataFrame, threshold: int = 10, key: str = "key_type",
                time_col: str = "event_time") -> DataFrame:
    """How often the override would fire, per key and UTC date of the payment."""
    hit = F.col("recent_count") > threshold
    return (replayed.groupBy(F.col(key), F.to_date(time_col).alias("event_date"))
                    .agg(F.count(F.lit(1)).alias("payments"),
                         F.count(F.when(hit, 1)).alias("rule_hits"))
                    .withColumn("hit_share", F.col("rule_hits") / F.col("payments")))


def threshold_sweep(replayed: DataFrame, thresholds: range = range(0, 21), label: str = "is_fraud") -> DataFrame:
    """Backtest the override at each threshold T: rows blocked (count above T) and fraud caught or missed.

    Rows are first reduced to one row per distinct count (counts above the largest threshold fall
    together), so the expansion over thresholds touches a handful of rows, never the payments.
    """
    lo, hi = min(thresholds), max(thresholds)
    capped = F.least(F.col("recent_count"), F.lit(hi + 1))
    per_count = (replayed.groupBy(capped.alias("c"))
                         .agg(F.count(F.lit(1)).alias("n"),
                              F.count(F.when(F.col(label) == 1, 1)).alias("n_fraud"),
                              F.count(F.when(F.col(label) == 0, 1)).alias("n_legit")))
    # A zero row guarantees every threshold appears, even over an empty input.
    zero = per_count.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("c"), *[F.lit(0).cast("long").alias(c) for c in ("n", "n_fraud", "n_legit")])
    steps = F.sequence(F.lit(lo), F.lit(hi))
    expanded = per_count.unionByName(zero).withColumn("threshold", F.explode(steps))
    blocked = F.col("c") > F.col("threshold")

    def total(col: str, cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col(col))), F.lit(0)).cast("long")

    return (expanded.groupBy("threshold")
                    .agg(total("n", blocked).alias("blocked"),
                         total("n_fraud", blocked).alias("blocked_fraud"),
                         total("n_legit", blocked).alias("blocked_legit"),
                         total("n_fraud", ~blocked).alias("missed_fraud"))
                    .withColumn("threshold", F.col("threshold").cast("int")))
