import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from compare import spark_rows
from fraudflow.operators import ingest as ing
from fraudflow.plans import ingest as plans

# Payloads made up for the test: one good payment and variants of it (edge cases of the parser).
GOOD = '{"amount":37.25,"txn_hour":6,"origin_score":51,"key_type":4,"event_time":"2026-03-09T06:12:40Z"}'
CASES = [
    (GOOD, dict(amount=37.25, key_type=4, bad=False)),
    ('{"amount":250,"key_type":1,"event_time":"2026-03-09T10:00:00Z"}', dict(amount=250.0, bad=False)),
    ('{"amount":NaN,"key_type":1,"event_time":"2026-03-09T10:00:00Z"}', dict(amount="nan", bad=False)),
    ('{"amount":"NaN","key_type":1,"event_time":"2026-03-09T10:00:00Z"}', dict(amount=None, bad=True)),
    ('{"amount":"1.5","key_type":1,"event_time":"2026-03-09T10:00:00Z"}', dict(amount=None, bad=True)),
    ('{"amount":1.5,"key_type":"1","event_time":"2026-03-09T10:00:00Z"}', dict(key_type=None, bad=True)),
    ('{"amount":1.5,"key_type":1.0,"event_time":"2026-03-09T10:00:00Z"}', dict(key_type=None, bad=True)),
    ('{"amount":1.5,"key_type":3000000000,"event_time":"2026-03-09T10:00:00Z"}', dict(key_type=None, bad=True)),
    ('{"Amount":1.5,"key_type":1,"event_time":"2026-03-09T10:00:00Z"}', dict(amount=None, bad=True)),
    ('{"amount":1.5,"key_type":1,"event_time":"2026-02-30T10:00:00Z"}', dict(event_time=None, bad=True)),
    ('{"amount":1.5,"key_type":1,"event_time":"2026-03-09 10:00:00"}', dict(event_time=None, bad=True)),
    ('{"amount":1.5,"key_type":1,"event_time":"2026-03-09T10:00:00\\n"}', dict(event_time=None, bad=True)),
    ('{"amount":1.5,"key_type":1,"event_time":1700000000}', dict(event_time=None, bad=True)),
    ('{"amount":1.5,"key_type":1,"event_time":"2026-03-09T07:00:00.5-03:00"}',
     dict(event_time="2026-03-09 10:00:00.500000", bad=False)),
    ('{"amount":1.5,"key_type":1,"event_time":"2026-03-09T10:00:00"}', dict(event_time="2026-03-09 10:00:00.000000", bad=False)),
    ('{"amount":1.5,"key_type":1,"event_time":"2026-03-09T10:00:00Z"} trailing junk', dict(bad=False)),
    ('{"amount":1.5,"key_type":1,"event_time":"2026-03-09T10:00:00Z","extra":[1,{"x":2}]}', dict(bad=False)),
    ('{"amount":1.5,"key_type":1,"dest_key":123,"event_time":"2026-03-09T10:00:00Z"}', dict(dest_key=None, bad=False)),
    ('{"amount":1.5,"key_type":1,"dest_key":" A@B.com ","event_time":"2026-03-09T10:00:00Z"}',
     dict(dest_key=" A@B.com ", bad=False)),
    ('{"amount":1.5,"key_type":1,"event_time":"2026-03-09T10:', dict(amount=None, bad=True)),
    ('[' + GOOD + ']', dict(amount=None, bad=True)),
    ("{}", dict(bad=True)),
    ("null", dict(bad=True)),
    ("plain text", dict(bad=True)),
    ("", dict(bad=True)),
    (None, dict(bad=True)),
]


def test_parser_edge_cases(spark):
    raw = spark.createDataFrame(
        [(i, None if t is None else bytearray(t.encode())) for i, (t, _) in enumerate(CASES)],
        "msg_id long, value binary")
    flagged = ing.route_feed(raw).withColumn("event_time", F.date_format("event_time", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    rows = {r.msg_id: r for r in flagged.collect()}
    for i, (text, expected) in enumerate(CASES):
        row = rows[i]
        assert row.text == text
        assert row.is_bad is expected["bad"], text
        for name, value in expected.items():
            if name == "bad":
                continue
            got = row[name]
            if value == "nan":
                assert got is not None and math.isnan(got), text
            else:
                assert got == value, (text, name, got)


def test_each_missing_required_field_is_named(spark):
    # A payment made up for the test, sent once whole but for its memo and once without each required field.
    payment = {"amount": 18.4, "key_type": 5, "event_time": "2026-03-04T21:30:05Z", "memo": "rent"}
    payloads = [json.dumps({name: value for name, value in payment.items() if name != lost})
                for lost in ("memo", "event_time", "key_type", "amount")]
    raw = spark.createDataFrame([(i, bytearray(p.encode())) for i, p in enumerate(payloads)], "msg_id long, value binary")
    flagged = ing.route_feed(raw)
    assert [r.msg_id for r in ing.valid_payments(flagged).collect()] == [0]
    assert [r.value for r in ing.dead_letters(flagged).orderBy("msg_id").collect()] == payloads[1:]
    assert [r.missing_fields for r in flagged.orderBy("msg_id").collect()] == ["", "event_time", "key_type", "amount"]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_parse_matches_brute_force(spark, scale, request):
    root = request.getfixturevalue(scale)
    expected = {r["msg_id"]: r for r in brute.feed_rows(root)}
    _, rows = spark_rows(plans.parse_payment_messages(spark, root))
    cols = plans.parse_payment_messages(spark, root).columns
    assert len(rows) == len(expected)
    for values in rows:
        got = dict(zip(cols, values))
        exp = expected[got["msg_id"]]
        assert got["text"] == exp["text"]
        assert got["event_time"] == exp["t"]
        for name in ("txn_hour", "origin_score", "key_type", "is_fraud", "txn_id", "account_id", "dest_key"):
            assert got[name] == exp[name], (got["msg_id"], name)
        a, b = got["amount"], exp["amount"]
        assert (a is None and b is None) or (a is not None and b is not None and (a == b or (math.isnan(a) and math.isnan(b))))


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_routing_partitions_the_feed(spark, scale, request):
    root = request.getfixturevalue(scale)
    expected = {r["msg_id"]: r for r in brute.feed_rows(root)}
    flags = {r.msg_id: (r.is_bad, r.missing_fields) for r in plans.flag_invalid_payments(spark, root).collect()}
    assert flags == {m: (r["is_bad"], r["missing_fields"]) for m, r in expected.items()}
    dead = {r.msg_id: r.value for r in plans.dead_letter_payments(spark, root).collect()}
    valid = [r.msg_id for r in plans.valid_payments(spark, root).select("msg_id").collect()]
    assert len(valid) == len(set(valid))
    assert set(dead) | set(valid) == set(expected) and not set(dead) & set(valid)
    assert dead == {m: r["text"] for m, r in expected.items() if r["is_bad"]}
    counts = {r.missing_fields: r.messages for r in plans.dead_letter_field_counts(spark, root).collect()}
    assert counts == dict(Counter(r["missing_fields"] for r in expected.values() if r["is_bad"]))


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_daily_summary_and_late_rows(spark, scale, request):
    root = request.getfixturevalue(scale)
    rows = brute.feed_rows(root)
    day = 86_400_000_000
    expected = Counter()
    for r in rows:
        d = r["broker_us"] // day
        late = (not r["is_bad"]) and r["broker_us"] - r["t"] > 60_000_000
        expected[(d, "m")] += 1
        expected[(d, "v")] += not r["is_bad"]
        expected[(d, "d")] += r["is_bad"]
        expected[(d, "l")] += late
    got = Counter()
    for r in plans.ingest_daily_summary(spark, root).select(
            F.unix_date("arrival_date").alias("d"), "messages", "valid_rows", "dead_letters", "late_rows").collect():
        got[(r.d, "m")] += r.messages
        got[(r.d, "v")] += r.valid_rows
        got[(r.d, "d")] += r.dead_letters
        got[(r.d, "l")] += r.late_rows
    assert +got == +expected
    late = {r.msg_id: r.delay_seconds for r in plans.late_payment_arrivals(spark, root).collect()}
    exp_late = {r["msg_id"]: (r["broker_us"] - r["t"]) / 1e6 for r in rows
                if not r["is_bad"] and r["broker_us"] - r["t"] > 60_000_000}
    assert late.keys() == exp_late.keys()
    assert all(abs(late[m] - exp_late[m]) < 1e-6 for m in late)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_untrainable_and_range_checks(spark, scale, request):
    root = request.getfixturevalue(scale)
    valid = brute.valid_rows(root)

    def lacking(r):
        names = []
        if math.isnan(r["amount"]):
            names.append("amount")
        names += [n for n in ("txn_hour", "origin_score", "is_fraud") if r[n] is None]
        return ",".join(names)

    def failed(r):
        checks = [
            ("amount_nan", math.isnan(r["amount"])),
            ("amount_negative", r["amount"] < 0),
            ("hour_range", r["txn_hour"] is not None and not 0 <= r["txn_hour"] <= 23),
            ("score_range", r["origin_score"] is not None and not 0 <= r["origin_score"] <= 100),
            ("key_type_range", not 1 <= r["key_type"] <= 5),
        ]
        return ",".join(n for n, bad in checks if bad)

    got = {r.msg_id: r.lacking for r in plans.untrainable_valid_payments(spark, root).collect()}
    assert got == {r["msg_id"]: lacking(r) for r in valid if lacking(r)}
    got = {r.msg_id: r.failed_checks for r in plans.payment_range_checks(spark, root).collect()}
    assert got == {r["msg_id"]: failed(r) for r in valid if failed(r)}


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_dead_letter_rate_by_partition(spark, scale, request):
    root = request.getfixturevalue(scale)
    parts = {r["msg_id"]: r["feed_partition"] for r in brute.table(root, "payment_feed")}
    expected = Counter()
    for r in brute.feed_rows(root):
        key = (parts[r["msg_id"]], r["broker_us"] // 86_400_000_000)
        expected[key + ("m",)] += 1
        expected[key + ("d",)] += r["is_bad"]
    got = Counter()
    for r in plans.dead_letter_rate_by_partition(spark, root).select(
            "feed_partition", F.unix_date("arrival_date").alias("d"), "messages", "dead_letters", "dead_letter_share").collect():
        got[(r.feed_partition, r.d, "m")] += r.messages
        got[(r.feed_partition, r.d, "d")] += r.dead_letters
        assert abs(r.dead_letter_share - r.dead_letters / r.messages) < 1e-12
    assert +got == +expected
