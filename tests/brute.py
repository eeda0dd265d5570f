"""Brute-force Python versions of the jobs, used by the tests as independent answers."""

from __future__ import annotations

import bisect
import json
import math
import os
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

from naive_parse import first_object, parse_payment

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
WS = " \t\n\r\x0b\x0c"


def us(ts: datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    d = ts - EPOCH
    return (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds


def table(root: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def feed_rows(root: str) -> list[dict]:
    """Every feed message parsed and judged, with times as epoch microseconds."""
    out = []
    for r in table(root, "payment_feed"):
        text = None if r["value"] is None else bytes(r["value"]).decode("utf-8", errors="replace")
        p = parse_payment(text)
        missing = [f for f in ("amount", "event_time", "key_type") if p[f] is None]
        p.update(msg_id=r["msg_id"], broker_us=us(r["broker_time"]), text=text,
                 is_bad=bool(missing), missing_fields=",".join(missing),
                 t=None if p["event_time"] is None else us(p["event_time"]))
        out.append(p)
    return out


def valid_rows(root: str) -> list[dict]:
    return [r for r in feed_rows(root) if not r["is_bad"]]


def window_counts(rows, key, window_us=300_000_000):
    return Counter((r["t"] // window_us, r[key]) for r in rows)


def replay(rows, key, slot_us=30_000_000, window_slots=10, ttl_us=360_000_000):
    """recent_count per row index: newest snapshot before the row's slot, if still fresh."""
    slots = defaultdict(Counter)
    for r in rows:
        slots[r[key]][r["t"] // slot_us] += 1
    snaps = {}
    for k, per_slot in slots.items():
        ordered = sorted(per_slot)
        running, current_window, counts = 0, None, []
        for s in ordered:
            w = s // window_slots
            running = running + per_slot[s] if w == current_window else per_slot[s]
            current_window = w
            counts.append(running)
        snaps[k] = (ordered, counts)
    out = []
    for r in rows:
        ordered, counts = snaps[r[key]]
        s = r["t"] // slot_us
        i = bisect.bisect_left(ordered, s) - 1
        if i >= 0 and r["t"] < (ordered[i] + 1) * slot_us + ttl_us:
            out.append(counts[i])
        else:
            out.append(0)
    return out


def payee(key: str) -> str:
    return key.strip(WS).lower()


def distinct_keys_before(rows, lookback_us=300_000_000):
    by_account = defaultdict(list)
    for r in rows:
        by_account[r["account_id"]].append((r["t"], payee(r["dest_key"]), r["msg_id"]))
    out = {}
    for items in by_account.values():
        items.sort()
        times = [t for t, _, _ in items]
        for t, _, msg in items:
            lo = bisect.bisect_left(times, t - lookback_us)
            hi = bisect.bisect_left(times, t)
            out[msg] = len({k for _, k, _ in items[lo:hi]})
    return out


DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def read_number(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str):
        text = value.strip(WS)
        return float(text) if DECIMAL.match(text) else None
    return None


def validate(body):
    """(failed, values) of one request body, as the service reads it."""
    obj = first_object(body)
    if obj is None:
        return "body", None
    values = {}
    amount = read_number(obj.get("amount"))
    values["amount"] = amount if amount is not None and math.isfinite(amount) else None
    for name in ("txn_hour", "origin_score", "key_type"):
        n = read_number(obj.get(name))
        ok = n is not None and math.isfinite(n) and n == math.floor(n) and -2**31 <= n <= 2**31 - 1
        values[name] = int(n) if ok else None
    failed = ",".join(n for n in ("amount", "txn_hour", "origin_score", "key_type") if values[n] is None)
    return failed, values


COUNT = re.compile(r"^[+-]?[0-9]+$")
KEY = re.compile(r"^feature_store:tipo_chave:(-?[0-9]+):qtd_5min$")


def cache_writes(root):
    out = []
    for w in table(root, "cache_writes"):
        text = w["value"].strip(WS) if w["value"] is not None else ""
        readable = bool(COUNT.match(text)) and -2**63 <= int(text) < 2**63
        m = KEY.match(w["feature_key"])
        k = int(m.group(1)) if m and f"feature_store:tipo_chave:{int(m.group(1))}:qtd_5min" == w["feature_key"] else None
        written = us(w["written_at"])
        out.append(dict(feature_key=w["feature_key"], key_type=k, count=int(text) if readable else 0,
                        readable=readable, written=written, expires=written + w["ttl_seconds"] * 1_000_000))
    return out


def lookup(requests, writes):
    """(status, recent_count) per request dict with key_type and as_of (microseconds)."""
    by_key = defaultdict(list)
    for w in writes:
        if w["key_type"] is not None:
            by_key[w["key_type"]].append(w)
    out = []
    for r in requests:
        cands = [w for w in by_key.get(r["key_type"], []) if w["written"] <= r["as_of"]]
        if not cands:
            out.append(("missing", 0))
            continue
        w = max(cands, key=lambda w: (w["written"], w["count"], w["expires"]))
        if r["as_of"] >= w["expires"]:
            out.append(("expired", 0))
        elif not w["readable"]:
            out.append(("unreadable", 0))
        else:
            out.append(("served", w["count"]))
    return out
