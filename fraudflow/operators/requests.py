"""Scoring requests: validation of raw bodies and the payment message published after scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudflow.config import MODEL_FEATURES
from fraudflow.functions import json as J
from fraudflow.functions.fence import fence
from fraudflow.functions.time import format_iso_micros

REQUEST_FIELDS = MODEL_FEATURES


def validate_requests(requests: DataFrame, body_col: str = "body") -> DataFrame:
    """Read the four model inputs from each request body and decide whether it is accepted.

    The body must be a JSON object. A value reads from a JSON number or from a JSON string holding a
    decimal number (white space trimmed). The amount must be finite; the three integer inputs must be
    whole numbers within 32-bit range (64.0 reads as 64). No range checks. Adds ``accepted``,
    ``failed`` (``'body'``, or the inputs that do not read, comma-separated; empty when accepted) and
    the four values, all null unless accepted. Row-wise, so it also runs on streams.

    The work is staged in successive projections - parse, JSON types and trimmed text, numbers,
    checks - so that each intermediate is computed once per row instead of once per use.
    """
    cols = requests.columns
    parsed = requests.select(*cols, J.parse_object(F.col(body_col), REQUEST_FIELDS).alias("_body"))
    body = F.col("_body")
    typed = parsed.select(
        *cols,
        (body.isNotNull() & body[J.CORRUPT_COLUMN].isNull()).alias("_object"),
        *[body[n].alias(f"_{n}_value") for n in REQUEST_FIELDS],
        *[J.json_type(body[n]).alias(f"_{n}_type") for n in REQUEST_FIELDS],
    )
    texts = typed.select(
        *cols, "_object",
        *[F.col(f"_{n}_value") for n in REQUEST_FIELDS],
        *[F.col(f"_{n}_type") for n in REQUEST_FIELDS],
        *[F.when(F.col(f"_{n}_type") == "STRING", J.trim_space(F.col(f"_{n}_value").try_cast("string")))
           .alias(f"_{n}_text") for n in REQUEST_FIELDS],
    )
    numbers = texts.select(
        *cols, "_object",
        *[J.number_or_decimal_text(F.col(f"_{n}_value"), F.col(f"_{n}_type"), F.col(f"_{n}_text")).alias(f"_{n}")
          for n in REQUEST_FIELDS],
    )
    amount = F.col("_amount")
    values = {"amount": F.when(~F.isnan(amount) & (F.abs(amount) != F.lit(float("inf"))), amount)}
    for name in REQUEST_FIELDS[1:]:
        values[name] = J.whole_int(F.col(f"_{name}"))
    checked = numbers.select(*cols, "_object", *[values[n].alias(f"_{n}") for n in REQUEST_FIELDS])
    failing = F.concat_ws(",", *[F.when(F.col(f"_{n}").isNull(), F.lit(n)) for n in REQUEST_FIELDS])
    failed = F.when(~F.coalesce(F.col("_object"), F.lit(False)), F.lit("body")).otherwise(failing)
    accepted = F.col("failed") == ""
    return fence(checked.withColumn("failed", failed)
                        .select(*cols, "failed", accepted.alias("accepted"),
                                *[F.when(accepted, F.col(f"_{n}")).alias(n) for n in REQUEST_FIELDS]))


def accepted_requests(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("accepted"))


def rejected_field_counts(validated: DataFrame) -> DataFrame:
    """Rejected requests per failure description."""
    return (validated.filter(~F.col("accepted"))
                     .groupBy("failed")
                     .agg(F.count(F.lit(1)).alias("requests")))


def stamp_event_time(df: DataFrame, clock: Column | None = None, out: str = "event_time") -> DataFrame:
    """Stamp each row with its publication time: ``clock`` (a column) or, when absent, the current
    time of the query."""
    return df.withColumn(out, F.current_timestamp() if clock is None else clock)


def encode_scored_events(accepted: DataFrame, time_col: str = "received_at") -> DataFrame:
    """The payment message published back to the feed: the four inputs and the event time, no label,
    id or decision. Returns ``value`` as JSON text beside the input columns."""
    payload = F.struct(*[F.col(n) for n in REQUEST_FIELDS], format_iso_micros(F.col(time_col)).alias("event_time"))
    return accepted.withColumn("value", F.to_json(payload))
