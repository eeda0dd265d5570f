"""Ingest: decode raw feed messages, parse payments, route bad ones to dead letters, keep the rest.

A message is bad only when a field the ingest needs (amount, event time, key type) is missing after
parsing. Everything else - NaN or negative amounts, hour 99, missing labels, extra fields - is
archived as it is and judged later by training or by optional range checks. Parsing, routing and
the row checks are row-wise, so they run unchanged on batch and streaming DataFrames without a
shuffle; the reconciliation summaries are partial-then-final aggregates over small group keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudflow.config import INGEST_REQUIRED, LATE_AFTER_SECONDS
from fraudflow.functions import json as J
from fraudflow.functions.fence import fence
from fraudflow.functions.time import format_iso_micros, micros, parse_iso_instant, seconds_between

# Payment fields of a feed message, in archive column order, with how each is read from JSON.
# Integers and the event-time text use Spark's typed JSON reader, which already rejects fractions,
# quoted numbers and overflow. The amount and the payee key are read as VARIANT so their JSON type can
# be checked: the typed reader would take a quoted "NaN" as a number and a number as text.
PAYMENT_FIELDS = (
    ("amount", "number"),
    ("txn_hour", "int"),
    ("origin_score", "int"),
    ("key_type", "int"),
    ("is_fraud", "int"),
    ("event_time", "instant"),
    ("txn_id", "bigint"),
    ("account_id", "bigint"),
    ("dest_key", "text"),
)
PAYMENT_COLUMNS = tuple(name for name, _ in PAYMENT_FIELDS)
_JSON_TYPES = {"number": "VARIANT", "int": "INT", "bigint": "BIGINT", "instant": "STRING", "text": "VARIANT"}


def _read_field(value: Column, kind: str) -> Column:
    if kind == "number":
        return J.json_double(value)
    if kind == "text":
        return J.json_string(value)
    if kind == "instant":
        return parse_iso_instant(value)
    return value


def parse_payments(raw: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ("msg_id",),
                   with_text: bool = True) -> DataFrame:
    """Parse each feed message into payment fields, keeping the decoded text beside them.

    Returns ``keep`` columns, ``text`` (unless ``with_text`` is false, when only parsed fields are
    needed) and the nine payment fields. Field names match exactly; a missing field, a JSON null or a
    value of another JSON type reads as null, and so does every field of text that is not a JSON
    object.
    """
    ddl = ", ".join(f"`{name}` {_JSON_TYPES[kind]}" for name, kind in PAYMENT_FIELDS)
    # Parse once into a struct column, read the fields from it in a second projection (reading them
    # straight off an inline from_json would parse the text again per field), then fence the result
    # so that validity filters test the read fields instead of re-running the parse.
    parsed = raw.select(*keep, F.col(value_col).cast("string").alias("text")).select(
        *keep, "text", F.from_json("text", ddl).alias("_payload"))
    fields = [_read_field(F.col("_payload")[name], kind).alias(name) for name, kind in PAYMENT_FIELDS]
    return fence(parsed.select(*keep, *(["text"] if with_text else []), *fields))


def flag_invalid(parsed: DataFrame, required: tuple[str, ...] = INGEST_REQUIRED) -> DataFrame:
    """Add ``is_bad`` (never null) and ``missing_fields`` naming the null required fields in order."""
    missing = [F.when(F.col(name).isNull(), F.lit(name)) for name in required]
    is_bad = F.lit(False)
    for name in required:
        is_bad = is_bad | F.col(name).isNull()
    return parsed.withColumn("is_bad", is_bad).withColumn("missing_fields", F.concat_ws(",", *missing))


def dead_letters(flagged: DataFrame, keep: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """The original text of every bad message, unchanged."""
    return flagged.filter(F.col("is_bad")).select(*keep, F.col("text").alias("value"))


def valid_payments(flagged: DataFrame, keep: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """The exact complement of :func:`dead_letters`, with the payment fields as columns."""
    return flagged.filter(~F.col("is_bad")).select(*keep, *PAYMENT_COLUMNS)


def route_feed(raw: DataFrame, keep: tuple[str, ...] = ("msg_id",), with_text: bool = True) -> DataFrame:
    """Parse and flag raw feed messages in one step; ``with_text`` keeps the text dead letters need."""
    return flag_invalid(parse_payments(raw, keep=keep, with_text=with_text))


def is_late(broker_time: Column, event_time: Column, allowance_seconds: int = LATE_AFTER_SECONDS) -> Column:
    """True when the broker received the payment more than the allowance after it happened."""
    return (micros(broker_time) - micros(event_time)) > F.lit(allowance_seconds * 1_000_000)


def late_arrivals(valid_with_broker_time: DataFrame, allowance_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Valid payments that reached the broker after the lateness allowance, with their delay."""
    df = valid_with_broker_time
    return (df.filter(is_late(F.col("broker_time"), F.col("event_time"), allowance_seconds))
              .select("msg_id", "key_type", "event_time", "broker_time",
                      seconds_between(F.col("broker_time"), F.col("event_time")).alias("delay_seconds")))


def daily_summary(flagged_with_broker_time: DataFrame, allowance_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Messages, valid rows, dead letters and late valid rows per UTC arrival date."""
    df = flagged_with_broker_time
    valid = ~F.col("is_bad")
    late = valid & is_late(F.col("broker_time"), F.col("event_time"), allowance_seconds)
    return (df.groupBy(F.to_date("broker_time").alias("arrival_date"))
              .agg(F.count(F.lit(1)).alias("messages"),
                   F.count(F.when(valid, 1)).alias("valid_rows"),
                   F.count(F.when(F.col("is_bad"), 1)).alias("dead_letters"),
                   F.count(F.when(late, 1)).alias("late_rows")))


def dead_letter_field_counts(flagged: DataFrame) -> DataFrame:
    """Bad messages per combination of missing required fields."""
    return (flagged.filter(F.col("is_bad"))
                   .groupBy("missing_fields")
                   .agg(F.count(F.lit(1)).alias("messages")))


def untrainable(valid: DataFrame) -> DataFrame:
    """Valid payments that training will drop, naming the inputs each one lacks."""
    lacking = F.concat_ws(
        ",",
        F.when(F.isnan("amount"), F.lit("amount")),
        F.when(F.col("txn_hour").isNull(), F.lit("txn_hour")),
        F.when(F.col("origin_score").isNull(), F.lit("origin_score")),
        F.when(F.col("is_fraud").isNull(), F.lit("is_fraud")),
    )
    return valid.select("msg_id", lacking.alias("lacking")).filter(F.col("lacking") != "")


# Optional range checks on archived payments, in report order: name and failing condition.
RANGE_CHECKS = (
    ("amount_nan", lambda: F.isnan("amount")),
    ("amount_negative", lambda: F.col("amount") < 0),
    ("hour_range", lambda: ~F.col("txn_hour").between(0, 23)),
    ("score_range", lambda: ~F.col("origin_score").between(0, 100)),
    ("key_type_range", lambda: ~F.col("key_type").between(1, 5)),
)


def range_check_failures(valid: DataFrame, checks=RANGE_CHECKS) -> DataFrame:
    """Rows failing at least one range check, with the failed checks named in order. Nulls pass.

    ``checks`` pairs a check name with a function building its failing condition.
    """
    failed = F.concat_ws(",", *[F.when(F.coalesce(cond(), F.lit(False)), F.lit(name)) for name, cond in checks])
    return valid.select("msg_id", failed.alias("failed_checks")).filter(F.col("failed_checks") != "")


def reread_leniently(dead: DataFrame, text_col: str = "value", keep: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """Read dead letters again: payment fields that are there but badly typed or named.

    The payload may also be the only object of an array. A field that is missing takes the first name that differs in
    case alone. Numbers also read from text, and integers from forms such as 3.0. Nothing is guessed: what still does
    not read is null.
    """
    text = F.col(text_col)
    one = F.from_json(text, "ARRAY<MAP<STRING, VARIANT>>")
    fields = F.coalesce(F.from_json(text, "MAP<STRING, VARIANT>"), F.when(F.size(one) == 1, one[0]))
    entries = dead.select(*keep, text_col, F.map_entries(fields).alias("_entries"))

    def named(name: str) -> Column:
        exact = F.filter("_entries", lambda e: e["key"] == name)
        close = F.filter("_entries", lambda e: F.lower(e["key"]) == name)
        return F.coalesce(F.get(exact, F.lit(0)), F.get(close, F.lit(0)))["value"]

    names = [name for name, _ in PAYMENT_FIELDS]
    values = entries.select(*keep, text_col, *[named(name).alias(f"_{name}") for name in names])
    typed = values.select("*", *[J.json_type(F.col(f"_{name}")).alias(f"_{name}_type") for name in names])
    texts = typed.select("*", *[F.when(F.col(f"_{name}_type") == "STRING", J.trim_space(F.col(f"_{name}").try_cast("string")))
                                .alias(f"_{name}_text") for name in names])

    def read(name: str, kind: str) -> Column:
        value, json_type, trimmed = F.col(f"_{name}"), F.col(f"_{name}_type"), F.col(f"_{name}_text")
        number = J.number_or_decimal_text(value, json_type, trimmed)
        if kind == "number":
            return number
        if kind == "int":
            return J.whole_int(number)
        if kind == "bigint":
            # Long ids do not fit a double: whole text and JSON integers are cast as they are.
            whole = F.when(trimmed.rlike(r"^[+-]?[0-9]+(\.0*)?$"), F.split(trimmed, r"\.")[0].try_cast("bigint"))
            near = F.when((number == F.floor(number)) & (F.abs(number) < 2 ** 53), number.cast("bigint"))
            return F.coalesce(J.json_long(value), whole, F.when(json_type != "STRING", near))
        string = F.when(json_type == "STRING", value.try_cast("string"))
        return parse_iso_instant(string) if kind == "instant" else string

    return fence(texts.select(*keep, text_col, *[read(name, kind).alias(name) for name, kind in PAYMENT_FIELDS]))


def encode_payment() -> Column:
    """A payment as the JSON message the feed carries; null fields are left out."""
    fields = [format_iso_micros(F.col(name)).alias(name) if kind == "instant" else F.col(name) for name, kind in PAYMENT_FIELDS]
    # JSON text writes numbers that are not finite in quotes, the feed as bare tokens.
    return F.regexp_replace(F.to_json(F.struct(*fields)), r'^\{"amount":"(NaN|-?Infinity)"', r'{"amount":$1')
