"""Decisions: the velocity override on top of the model, and monitors over the decision log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudflow.config import ACTION_APPROVED, ACTION_BLOCKED, REASON_MODEL, REASON_VELOCITY
from fraudflow.functions.text import normalize_action, normalize_reason
from fraudflow.functions.time import MICROS, bucket_start, micros
from fraudflow.operators.requests import REQUEST_FIELDS, stamp_event_time


def stand_in_prediction(amount: Column | None = None, origin_score: Column | None = None) -> Column:
    """A fixed rule used in place of the model where a model is not wanted: large payment from a
    low-score account."""
    amount = F.col("amount") if amount is None else amount
    origin_score = F.col("origin_score") if origin_score is None else origin_score
    return F.when((amount > 100) & (origin_score < 30), F.lit(1)).otherwise(F.lit(0))


def apply_velocity_rule(df: DataFrame, threshold: int = 10, prediction_col: str = "prediction",
                        count_col: str = "recent_count") -> DataFrame:
    """Build the decision: a count strictly above ``threshold`` forces a block for velocity, even when
    the model also said fraud; otherwise the model's class decides and the reason is the base model."""
    over = F.coalesce(F.col(count_col) > threshold, F.lit(False))
    alert = over | (F.col(prediction_col) == 1)
    return (df.withColumn("fraud_alert", alert)
              .withColumn("action", F.when(alert, F.lit(ACTION_BLOCKED)).otherwise(F.lit(ACTION_APPROVED)))
              .withColumn("reason", F.when(over, F.lit(REASON_VELOCITY)).otherwise(F.lit(REASON_MODEL))))


def normalized_log(log: DataFrame) -> DataFrame:
    """The decision log with action upper-cased and reason lower-cased with underscores, both trimmed."""
    return (log.withColumn("action", normalize_action(F.col("action")))
               .withColumn("reason", normalize_reason(F.col("reason"))))


def distinct_decisions(log: DataFrame) -> DataFrame:
    """One row per request id; repeated log rows of a request are copies."""
    return normalized_log(log).dropDuplicates(["request_id"])


def decision_counts(log: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Distinct decided requests per tumbling window of decision time, action and reason.

    Copies of a decision fall into the same group, so counting distinct ids per group needs no
    separate de-duplication shuffle; partial aggregation merges copies before the exchange.
    """
    window = F.window("decided_at", f"{window_seconds} seconds")
    return (normalized_log(log)
            .groupBy(window.alias("window"), "action", "reason")
            .agg(F.count_distinct("request_id").alias("decisions"))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "action", "reason", "decisions"))


def rule_violations(decisions: DataFrame, threshold: int = 10) -> DataFrame:
    """Decisions contradicting the velocity rule, or whose alert flag disagrees with the action."""
    count, action, reason, alert = F.col("recent_count"), F.col("action"), F.col("reason"), F.col("fraud_alert")
    over = F.coalesce(count > threshold, F.lit(False))
    broken = (
        (over & ~((action == ACTION_BLOCKED) & (reason == REASON_VELOCITY)))
        | ((reason == REASON_VELOCITY) & (count.isNull() | (count <= threshold)))
        | (alert & (action != ACTION_BLOCKED))
        | (~alert & (action != ACTION_APPROVED))
    )
    return decisions.filter(F.coalesce(broken, F.lit(False)))


def latency_quantiles(decisions: DataFrame, requests: DataFrame,
                      quantiles: tuple[float, ...] = (0.5, 0.95, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate latency quantiles (ms) per epoch-aligned hour of request arrival.

    ``percentile_approx`` keeps a mergeable sketch per group, so each hour is summarised map-side and
    the answer is always an observed latency within 1/accuracy of the requested rank.
    """
    joined = decisions.select("request_id", "decided_at").join(
        requests.select("request_id", "received_at"), "request_id")
    latency = (micros(F.col("decided_at")) - micros(F.col("received_at"))) / F.lit(MICROS / 1000)
    q = F.percentile_approx(latency, list(quantiles), accuracy)
    return (joined.groupBy(bucket_start(F.col("received_at"), 3600).alias("hour_start"))
                  .agg(F.count(F.lit(1)).alias("decisions"), q.alias("q"))
                  .select("hour_start", "decisions",
                          *[F.col("q")[i].alias(f"p{int(round(p * 100))}_ms") for i, p in enumerate(quantiles)]))


def undecided(validated_requests: DataFrame, log: DataFrame) -> DataFrame:
    """Requests without any decision row, with their validation flag."""
    return (validated_requests.join(log.select("request_id"), "request_id", "left_anti")
                              .select("request_id", "received_at", "accepted"))


def policy_outcomes(decided: DataFrame, threshold: int = 10) -> DataFrame:
    """Fraud and honest payments that each blocking policy stops: the model, the velocity rule, and either of them.

    ``decided`` has ``prediction``, ``recent_count`` and ``is_fraud``. One pass counts all three policies; each has its row
    even without payments.
    """
    model, velocity = F.col("prediction") == 1, F.col("recent_count") > threshold
    policies = {"model": model, "velocity": velocity, "combined": model | velocity}
    fraud = F.col("is_fraud") == 1
    rows = F.array(*[F.struct(F.lit(name).alias("policy"), F.count(F.lit(1)).alias("payments"), F.count_if(fraud).alias("fraud"),
                              F.count_if(blocks & fraud).alias("blocked_fraud"), F.count_if(blocks & ~fraud).alias("blocked_legit"))
                     for name, blocks in policies.items()])
    return decided.agg(rows.alias("rows")).select(F.inline("rows"))


def unpublished_requests(accepted: DataFrame, log: DataFrame, payments: DataFrame) -> DataFrame:
    """Decided requests whose payment message is not among ``payments``: their inputs and, as ``event_time``, the time
    of publication, which is when they were decided."""
    decided = log.groupBy("request_id").agg(F.min("decided_at").alias("decided_at"))
    sent = stamp_event_time(accepted.join(decided, "request_id"), F.col("decided_at"))
    fields = [*REQUEST_FIELDS, "event_time"]
    return sent.select("request_id", *fields).join(payments.select(*fields), fields, "left_anti").select("request_id", *fields)
