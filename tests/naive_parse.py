"""Naive Python readers of feed messages, used by the tests to check the Spark parser row by row."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta, timezone

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?$")
FIELDS = ("amount", "txn_hour", "origin_score", "key_type", "is_fraud", "event_time",
          "txn_id", "account_id", "dest_key")


def first_object(text):
    """The JSON object starting ``text`` (anything after it ignored), or None."""
    if text is None:
        return None
    try:
        obj, _ = json.JSONDecoder().raw_decode(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def iso_instant(value):
    if not isinstance(value, str):
        return None
    m = ISO.match(value)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    frac = int((m.group(7) or "").ljust(6, "0"))
    zone = m.group(8) or "Z"
    try:
        ts = datetime(y, mo, d, h, mi, s, frac, tzinfo=timezone.utc)
    except ValueError:
        return None
    if zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        hh, mm = int(zone[1:3]), int(zone[4:6])
        if hh > 18 or mm > 59:
            return None
        ts = ts - sign * timedelta(hours=hh, minutes=mm)
    return ts


def typed(value, kind):
    if kind == "double":
        if isinstance(value, bool) or not isinstance(value, (int, float)):
            return None
        return float(value)
    if kind in ("int", "long"):
        if isinstance(value, bool) or not isinstance(value, int):
            return None
        bound = 2 ** 31 if kind == "int" else 2 ** 63
        return value if -bound <= value < bound else None
    if kind == "string":
        return value if isinstance(value, str) else None
    if kind == "timestamp":
        return iso_instant(value)
    raise ValueError(kind)


KINDS = dict(amount="double", txn_hour="int", origin_score="int", key_type="int", is_fraud="int",
             event_time="timestamp", txn_id="long", account_id="long", dest_key="string")


def parse_payment(text):
    """Payment fields of one message as the ingest reads them."""
    obj = first_object(text) or {}
    return {name: typed(obj.get(name), KINDS[name]) for name in FIELDS}


def same_double(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b
