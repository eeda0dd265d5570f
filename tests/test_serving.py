import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from compare import spark_rows
from fraudflow.operators import cache as C
from fraudflow.operators import decisions as D
from fraudflow.operators import ingest as ing
from fraudflow.operators import requests as R
from fraudflow.plans import serving


# Request bodies made up for the test, with the expected reading.
BODIES = [
    ('{"amount": 61.9, "txn_hour": 22, "origin_score": 35, "key_type": 2}', ""),
    ('{"amount": " 12.5 ", "txn_hour": "7", "origin_score": 64.0, "key_type": 3}', ""),
    ('{"amount": -5, "txn_hour": 99, "origin_score": 0, "key_type": 9, "extra": true}', ""),
    ('{"amount": NaN, "txn_hour": 1, "origin_score": 1, "key_type": 1}', "amount"),
    ('{"amount": "NaN", "txn_hour": 1, "origin_score": 1, "key_type": 1}', "amount"),
    ('{"amount": "abc", "txn_hour": 14.5, "origin_score": 1, "key_type": 3000000000}', "amount,txn_hour,key_type"),
    ('{"amount": true, "txn_hour": null, "origin_score": "1", "key_type": 1}', "amount,txn_hour"),
    ('{"txn_hour": 1, "origin_score": 1, "key_type": 1}', "amount"),
    ('{"amount": 1.0, "txn_hour": 1, "origin_score": 1, "key_type": 1', "body"),
    ("", "body"),
    ("[1, 2]", "body"),
    ("{}", "amount,txn_hour,origin_score,key_type"),
]


def test_validation_edge_cases(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(BODIES)], "request_id long, body string")
    got = {r.request_id: r for r in R.validate_requests(df).collect()}
    for i, (body, failed) in enumerate(BODIES):
        assert got[i].failed == failed, body
        assert got[i].accepted == (failed == "")
    assert got[1].amount == 12.5 and got[1].txn_hour == 7 and got[1].origin_score == 64
    assert got[3].amount is None and got[3].txn_hour is None


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_validation_matches_brute_force(spark, scale, request):
    root = request.getfixturevalue(scale)
    expected = {r["request_id"]: brute.validate(r["body"]) for r in brute.table(root, "score_requests")}
    got = serving.validated_requests(spark, root).collect()
    assert len(got) == len(expected)
    for r in got:
        failed, values = expected[r.request_id]
        assert r.failed == failed, (r.body, r.failed, failed)
        if failed == "":
            assert (r.amount, r.txn_hour, r.origin_score, r.key_type) == tuple(values[n] for n in R.REQUEST_FIELDS)
        else:
            assert (r.amount, r.txn_hour, r.origin_score, r.key_type) == (None,) * 4
    counts = {r.failed: r.requests for r in serving.rejected_request_fields(spark, root).collect()}
    assert counts == dict(Counter(f for f, _ in expected.values() if f))


def test_encoded_events_round_trip(spark, sf001):
    encoded = serving.encode_scored_events(spark, sf001)
    accepted = serving.validate_score_requests(spark, sf001).filter("accepted")
    received = serving.validated_requests(spark, sf001).select("request_id", "received_at")
    for r in encoded.limit(50).collect():
        assert set(json.loads(r.value)) == {"amount", "txn_hour", "origin_score", "key_type", "event_time"}
    raw = encoded.select(F.col("request_id").alias("msg_id"), F.encode("value", "UTF-8").alias("value"))
    back = ing.route_feed(raw)
    assert back.filter("is_bad").count() == 0
    joined = back.join(accepted.withColumnRenamed("request_id", "msg_id"), "msg_id") \
                 .join(received.withColumnRenamed("request_id", "msg_id"), "msg_id")
    mismatch = joined.filter(~((back["amount"] == accepted["amount"]) & (back["txn_hour"] == accepted["txn_hour"])
                               & (back["origin_score"] == accepted["origin_score"])
                               & (back["key_type"] == accepted["key_type"])
                               & (back["event_time"] == F.col("received_at"))))
    assert joined.count() == accepted.count() and mismatch.count() == 0


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_live_lookup_matches_brute_force(spark, scale, request):
    root = request.getfixturevalue(scale)
    writes = brute.cache_writes(root)
    reqs = []
    for r in brute.table(root, "score_requests"):
        failed, values = brute.validate(r["body"])
        if failed == "":
            reqs.append(dict(request_id=r["request_id"], key_type=values["key_type"], as_of=brute.us(r["received_at"]),
                             day=brute.us(r["received_at"]) // 86_400_000_000))
    expected = dict(zip((r["request_id"] for r in reqs), brute.lookup(reqs, writes)))
    got = {r.request_id: (r.lookup_status, r.recent_count) for r in serving.looked_up_requests(spark, root).collect()}
    assert got == expected
    assert {r.request_id: r.recent_count for r in serving.live_feature_lookup(spark, root).collect()} == \
        {k: v[1] for k, v in expected.items()}
    misses = Counter()
    for r in reqs:
        misses[(r["day"], "requests")] += 1
        misses[(r["day"], expected[r["request_id"]][0])] += 1
    got = Counter()
    for r in serving.feature_lookup_misses(spark, root).select(F.unix_date("request_date").alias("d"), "*").collect():
        for name in ("requests", "missing", "expired", "unreadable", "served"):
            got[(r.d, name)] += r[name]
        assert r.missing + r.expired + r.unreadable + r.served == r.requests
    assert +got == +misses


def test_lookup_expiry_ties_and_unreadable(spark):
    # Cache writes and requests made up for the test.
    writes = spark.createDataFrame([
        ("feature_store:tipo_chave:1:qtd_5min", "5", "2026-03-02 10:00:00", 360),
        ("feature_store:tipo_chave:1:qtd_5min", "7", "2026-03-02 10:00:00", 360),
        ("feature_store:tipo_chave:1:qtd_5min", " 12 ", "2026-03-02 10:10:00", 360),
        ("feature_store:tipo_chave:1:qtd_5min", "12.0", "2026-03-02 10:20:00", 600),
        ("feature_store:tipo_chave:01:qtd_5min", "99", "2026-03-02 10:00:00", 9999),
        ("feature_store:tipo_chave:2:qtd_1h", "99", "2026-03-02 10:00:00", 9999),
    ], "feature_key string, value string, written_at string, ttl_seconds int") \
        .withColumn("written_at", F.col("written_at").cast("timestamp"))
    requests = spark.createDataFrame([
        (1, 1, "2026-03-02 09:59:59"), (2, 1, "2026-03-02 10:00:00"), (3, 1, "2026-03-02 10:05:59.999999"),
        (4, 1, "2026-03-02 10:06:00"), (5, 1, "2026-03-02 10:12:00"), (6, 1, "2026-03-02 10:25:00"),
        (7, 1, "2026-03-02 11:00:00"), (8, 2, "2026-03-02 10:30:00"),
    ], "request_id long, key_type int, received_at string").withColumn("received_at", F.col("received_at").cast("timestamp"))
    got = {r.request_id: (r.lookup_status, r.recent_count)
           for r in C.lookup_counts(requests, C.parse_cache_writes(writes)).collect()}
    assert got == {1: ("missing", 0), 2: ("served", 7), 3: ("served", 7), 4: ("expired", 0), 5: ("served", 12),
                   6: ("unreadable", 0), 7: ("expired", 0), 8: ("missing", 0)}


def test_only_a_cached_count_above_ten_blocks(spark):
    # Two key types made up for the test, one at the limit and one just above it; the model finds no fraud.
    writes = spark.createDataFrame([(f"feature_store:tipo_chave:{key}:qtd_5min", count, "2026-03-05 08:30:00", 360)
                                    for key, count in ((2, "10"), (3, "11"))],
                                   "feature_key string, value string, written_at string, ttl_seconds int") \
        .withColumn("written_at", F.col("written_at").cast("timestamp"))
    requests = spark.createDataFrame(
        [(key, json.dumps({"amount": 7.5 * key, "txn_hour": 8, "origin_score": 20, "key_type": key}), "2026-03-05 08:32:10")
         for key in (2, 3)], "request_id long, body string, received_at string") \
        .withColumn("received_at", F.col("received_at").cast("timestamp"))
    looked = C.lookup_counts(R.validate_requests(requests), C.parse_cache_writes(writes))
    rows = D.apply_velocity_rule(looked.withColumn("prediction", F.lit(0))).orderBy("request_id").collect()
    assert [(r.recent_count, r.action) for r in rows] == [(10, "APPROVED"), (11, "BLOCKED")]


def test_velocity_rule_boundaries(spark):
    df = spark.createDataFrame([(0, 0), (0, 10), (0, 11), (1, 10), (1, 11), (1, None)], "prediction int, recent_count long")
    got = [(r.fraud_alert, r.action, r.reason) for r in D.apply_velocity_rule(df).collect()]
    assert got == [(False, "APPROVED", "base_model"), (False, "APPROVED", "base_model"),
                   (True, "BLOCKED", "high_recent_frequency"), (True, "BLOCKED", "base_model"),
                   (True, "BLOCKED", "high_recent_frequency"), (True, "BLOCKED", "base_model")]


def test_velocity_decisions(spark, sf001):
    rows = serving.velocity_decisions(spark, sf001).collect()
    counts = {r.request_id: r.recent_count for r in serving.live_feature_lookup(spark, sf001).collect()}
    assert len(rows) == len(counts)
    for r in rows:
        stand_in = r.amount > 100 and r.origin_score < 30
        over = counts[r.request_id] > 10
        assert r.fraud_alert == (over or stand_in)
        assert r.reason == ("high_recent_frequency" if over else "base_model")
        assert r.action == ("BLOCKED" if r.fraud_alert else "APPROVED")


def test_latency_quantiles_within_rank_error(spark, sf001):
    log = {r["request_id"]: r for r in brute.table(sf001, "decision_log")}
    received = {r["request_id"]: r["received_at"] for r in brute.table(sf001, "score_requests")}
    per_hour = {}
    for rid, d in log.items():
        if rid in received:
            hour = brute.us(received[rid]) // 3_600_000_000
            per_hour.setdefault(hour, []).append((brute.us(d["decided_at"]) - brute.us(received[rid])) / 1000)
    _, rows = spark_rows(serving.decision_latency_quantiles(spark, sf001))
    assert {r[0] // 3_600_000_000: r[1] for r in rows} == {h: len(v) for h, v in per_hour.items()}
    for hour_us, n, *qs in rows:
        values = sorted(per_hour[hour_us // 3_600_000_000])
        for q, got in zip((0.5, 0.95, 0.99), qs):
            assert any(abs(v - got) < 1e-6 for v in values)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-6]
            assert min(abs(rk - q * n) for rk in ranks) <= max(1, 0.01 * n) + 1


def test_undecided_requests(spark, sf001):
    decided = {r["request_id"] for r in brute.table(sf001, "decision_log")}
    reqs = brute.table(sf001, "score_requests")
    got = {r.request_id: r.accepted for r in serving.undecided_requests(spark, sf001).collect()}
    assert got == {r["request_id"]: brute.validate(r["body"])[0] == "" for r in reqs if r["request_id"] not in decided}


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_served_count_mismatches(spark, scale, request):
    root = request.getfixturevalue(scale)
    writes = brute.cache_writes(root)
    reqs = []
    for r in brute.table(root, "score_requests"):
        failed, values = brute.validate(r["body"])
        if failed == "":
            reqs.append(dict(request_id=r["request_id"], key_type=values["key_type"], as_of=brute.us(r["received_at"])))
    served = dict(zip((r["request_id"] for r in reqs), (c for _, c in brute.lookup(reqs, writes))))
    logged = {r["request_id"]: r["recent_count"] for r in brute.table(root, "decision_log")}
    expected = {rid: (logged[rid], n) for rid, n in served.items() if rid in logged and logged[rid] != n}
    got = {r.request_id: (r.logged_count, r.served_count) for r in serving.served_count_mismatches(spark, root).collect()}
    assert got == expected
