import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import brute
from compare import spark_rows
from fraudflow.operators import accounts as acc
from fraudflow.plans import features


def payments(root):
    """Archived payments, equal rows once (NaN equals NaN)."""
    rows = brute.table(root, "payment_archive")
    return list({tuple("nan" if v != v else v for v in r.values()): r | {"t": brute.us(r["event_time"])} for r in rows}.values())


def usable(rows):
    return [r["amount"] for r in rows if 0 < r["amount"] < math.inf]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_account_history(spark, scale, request):
    root = request.getfixturevalue(scale)
    by_account = defaultdict(list)
    for r in payments(root):
        if r["account_id"] is not None:
            by_account[r["account_id"]].append(r)
    expected = []
    for account, rows in by_account.items():
        rows.sort(key=lambda r: r["t"])
        for r in rows:
            before = [o for o in rows if o["t"] < r["t"]]
            amounts, keys = usable(before), {brute.payee(o["dest_key"]) for o in before if o["dest_key"] is not None}
            expected.append((r["txn_id"], account, r["t"], len(before), math.fsum(amounts) / len(amounts) if amounts else None,
                             (r["t"] - before[-1]["t"]) / 1e6 if before else None,
                             None if r["dest_key"] is None else brute.payee(r["dest_key"]) not in keys))
    order = lambda row: tuple((v is not None, v) for v in (*row[:4], *row[6:]))
    got = sorted(spark_rows(features.account_history_features(spark, root))[1], key=order)
    expected.sort(key=order)
    assert len(got) == len(expected) and max(r[3] for r in got) > 50
    for a, b in zip(got, expected):
        assert (*a[:4], *a[5:]) == (*b[:4], *b[5:]) and (a[4] == b[4] or math.isclose(a[4], b[4], rel_tol=1e-9))


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_fraud_rings(spark, scale, request, tmp_path):
    root = request.getfixturevalue(scale)
    fraud = [r for r in payments(root) if r["is_fraud"] == 1 and r["account_id"] is not None
             and r["dest_key"] is not None and brute.payee(r["dest_key"])]
    ring = {r["account_id"]: {r["account_id"]} for r in fraud}
    first = {}
    for r in fraud:
        a, b = ring[r["account_id"]], ring[first.setdefault(brute.payee(r["dest_key"]), r["account_id"])]
        if a is not b:
            a |= b
            for account in b:
                ring[account] = a
    by_ring = defaultdict(list)
    for r in fraud:
        if len(ring[r["account_id"]]) > 1:
            by_ring[min(ring[r["account_id"]])].append(r)
    expected = {i: (len({r["account_id"] for r in rows}), len({brute.payee(r["dest_key"]) for r in rows}), len(rows),
                    min(r["t"] for r in rows), max(r["t"] for r in rows)) for i, rows in by_ring.items()}
    got = spark_rows(features.fraud_rings(spark, root, str(tmp_path / "members")))[1]
    assert {r[0]: (*r[1:4], *r[5:]) for r in got} == expected and len(got) == len(expected)
    assert all(math.isclose(r[4], math.fsum(usable(by_ring[r[0]])), rel_tol=1e-9) for r in got)
    members = {(r.ring_id, r.account_id) for r in spark.read.parquet(str(tmp_path / "members")).collect()}
    assert members == {(min(s), a) for a, s in ring.items() if len(s) > 1}


def test_a_long_chain_is_one_ring(spark):
    # Made-up payments: account i pays keys i and i + 1, so neighbours share one key each; account 100 stands alone.
    rows = [(i, f" K{i + j} ", 1, float("nan"), "2026-01-05 00:00:00") for i in range(40) for j in (0, 1)]
    rows += [(100, "other", 1, 5.0, "2026-01-05 00:00:00"), (100, " ", 1, 5.0, "2026-01-05 00:00:00"), (1, " ", 1, 5.0, "2026-01-05 00:00:00")]
    archive = spark.createDataFrame(rows, "account_id long, dest_key string, is_fraud int, amount double, at string")
    paid = acc.ring_payments(archive.withColumn("event_time", F.col("at").cast("timestamp")))
    (ring,) = acc.ring_summary(paid, acc.ring_members(paid)).collect()
    assert tuple(ring)[:5] == (0, 40, 41, 80, 0.0)
    assert acc.ring_members(paid.limit(0)).count() == 0
