"""Time helpers: strict ISO-8601 parsing and exact epoch-aligned bucketing in microseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000

# yyyy-MM-ddTHH:mm:ss, 0 to 6 fraction digits, then Z, a +HH:MM/-HH:MM offset or nothing (UTC).
ISO_INSTANT = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?\z"


def parse_iso_instant(text: Column) -> Column:
    """Parse strict ISO-8601 text to a timestamp; impossible dates or times and other layouts give null.

    The layout is checked with one regular expression; the conversion is Spark's own string-to-
    timestamp cast, with an explicit Z added when the text carries no zone, so the session time zone
    never matters.
    """
    zoned = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    utc_text = F.when(zoned, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_INSTANT), utc_text.try_cast("timestamp"))


def format_iso_micros(ts: Column) -> Column:
    """UTC text yyyy-MM-ddTHH:mm:ss.ffffffZ with six fraction digits."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def floor_div(value: Column, step: int) -> Column:
    """Exact floor division of a long by a positive constant, also below zero."""
    return ((value - F.pmod(value, F.lit(step))) / F.lit(step)).cast("long")


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    step = seconds * MICROS
    return F.timestamp_micros(floor_div(micros(ts), step) * F.lit(step))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, microseconds kept as the fraction."""
    return (micros(later) - micros(earlier)) / F.lit(float(MICROS))
