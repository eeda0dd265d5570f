from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from compare import spark_rows
from fraudflow.config import SCALED_PROFILE
from fraudflow.operators import velocity as vel
from fraudflow.plans import features, ingest

W = 300_000_000


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_window_counts(spark, scale, request):
    root = request.getfixturevalue(scale)
    valid = brute.valid_rows(root)
    _, rows = spark_rows(ingest.key_type_window_counts(spark, root))
    got = {(ws // W, k): n for ws, we, k, n in rows}
    assert all(we - ws == W for ws, we, _, _ in rows)
    assert got == dict(brute.window_counts(valid, "key_type"))
    assert sum(got.values()) == len(valid)
    _, rows = spark_rows(ingest.account_window_counts(spark, root))
    got = {(ws // W, a): n for ws, _, a, n in rows}
    assert got == dict(brute.window_counts([r for r in valid if r["account_id"] is not None], "account_id"))


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_snapshots_and_store(spark, scale, request):
    root = request.getfixturevalue(scale)
    snaps = features.publish_feature_snapshots(spark, root)
    assert snaps.columns == ["feature_key", "key_type", "window_start", "txn_count", "published_at", "expires_at"]
    _, rows = spark_rows(snaps)
    assert len({(r[1], r[4]) for r in rows}) == len(rows)
    by_window = {}
    for fk, k, ws, n, pub, exp in sorted(rows, key=lambda r: (r[1], r[4])):
        assert fk == f"feature_store:tipo_chave:{k}:qtd_5min"
        assert exp - pub == 360_000_000 and pub % 30_000_000 == 0 and ws <= pub - 30_000_000 < ws + W
        assert n >= by_window.get((k, ws), 0)
        by_window[(k, ws)] = n
    expected = brute.window_counts(brute.valid_rows(root), "key_type")
    assert by_window == {(k, w * W): n for (w, k), n in expected.items()}
    store = {r.key_type: r for r in features.upsert_feature_store(spark, root).collect()}
    _, srows = spark_rows(features.upsert_feature_store(spark, root))
    newest = {}
    for fk, k, ws, n, pub, _ in rows:
        newest[k] = max(newest.get(k, (0, 0, 0)), (ws, pub, n))
    assert {r[1]: (r[2], r[4], r[3]) for r in srows} == newest
    assert set(store) == set(newest)


def test_store_upsert_is_idempotent(spark, sf0001, tmp_path):
    from fraudflow.streaming.store import FeatureStore
    snaps = features.feature_snapshots(spark, sf0001)
    store = FeatureStore(spark, str(tmp_path / "store"))
    store.upsert(snaps)
    first = sorted(map(tuple, store.read().collect()))
    store.upsert(snaps)
    assert sorted(map(tuple, store.read().collect())) == first
    assert store.versions() == [1, 2]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_replay_matches_brute_force(spark, scale, request):
    root = request.getfixturevalue(scale)
    valid = brute.valid_rows(root)
    expected = dict(zip((r["msg_id"] for r in valid), brute.replay(valid, "key_type")))
    got = {r.msg_id: r.recent_count for r in features.replay_velocity_features(spark, root).collect()}
    assert got == expected
    scaled = dict(zip((r["msg_id"] for r in valid),
                      brute.replay(valid, "key_type", 2_160_000_000, 10, 25_920_000_000)))
    rows = features.replay_velocity_features_scaled(spark, root).collect()
    assert {r.msg_id: r.recent_count for r in rows} == scaled
    assert all(r.rule_fired == (r.recent_count > 10) for r in rows)
    assert any(r.rule_fired for r in rows) and not all(r.rule_fired for r in rows)
    keyed = [r for r in valid if r["account_id"] is not None]
    expected = dict(zip((r["msg_id"] for r in keyed), brute.replay(keyed, "account_id")))
    got = {r.msg_id: r.recent_count for r in features.account_replay_features(spark, root).collect()}
    assert got == expected


def test_replay_never_counts_itself_or_later_rows(spark, sf0001):
    valid = ingest.valid_feed_payments(spark, sf0001).select("msg_id", "key_type", "event_time")
    cut = valid.agg(F.expr("percentile_approx(event_time, 0.5)")).first()[0]
    full = {r.msg_id: r.recent_count for r in vel.replay_recent_counts(valid, "key_type").collect()}
    early = valid.filter(F.col("event_time") < F.lit(cut))
    part = {r.msg_id: r.recent_count for r in vel.replay_recent_counts(early, "key_type").collect()}
    assert part and all(full[m] == n for m, n in part.items())


def test_replay_against_other_snapshots(spark):
    # Rows made up for the test: snapshots from one table, lookups from another (as requests are).
    source = spark.createDataFrame([(1, f"2026-03-02 10:00:{s:02d}") for s in (1, 2, 40)] + [(1, "2026-03-02 10:06:10")],
                                   "key_type int, event_time string").withColumn("event_time", F.col("event_time").cast("timestamp"))
    rows = spark.createDataFrame([(i, 1, t) for i, t in enumerate(
        ["2026-03-02 10:00:29", "2026-03-02 10:00:30", "2026-03-02 10:01:05", "2026-03-02 10:06:29",
         "2026-03-02 10:06:30", "2026-03-02 10:07:00", "2026-03-02 10:12:30"])], "id int, key_type int, event_time string") \
        .withColumn("event_time", F.col("event_time").cast("timestamp"))
    got = {r.id: r.recent_count for r in vel.replay_recent_counts(rows, "key_type", snapshot_source=source).collect()}
    # 10:00:30 sees 2 (slot 10:00:00 published then); 10:01:05 sees 3; 10:06:29 still 3 (published
    # 10:01:00, expires 10:07:00); 10:06:30 sees the new window's 1; 10:12:30 expired.
    assert got == {0: 0, 1: 2, 2: 3, 3: 3, 4: 1, 5: 1, 6: 0}


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_distinct_keys_match_brute_force(spark, scale, request):
    root = request.getfixturevalue(scale)
    keyed = [r for r in brute.valid_rows(root) if r["account_id"] is not None and r["dest_key"] is not None]
    expected = brute.distinct_keys_before(keyed)
    got = {r.msg_id: r.distinct_keys for r in features.distinct_keys_per_account(spark, root).collect()}
    assert got == expected
    assert max(got.values()) >= 2


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_approx_distinct_keys_within_bounds(spark, scale, request):
    root = request.getfixturevalue(scale)
    keyed = [r for r in brute.valid_rows(root) if r["account_id"] is not None and r["dest_key"] is not None]
    exact = {}
    for r in keyed:
        exact.setdefault((r["t"] // W, r["account_id"]), set()).add(brute.payee(r["dest_key"]))
    _, rows = spark_rows(features.approx_distinct_keys_per_account(spark, root))
    got = {(ws // W, a): n for ws, _, a, n in rows}
    assert got.keys() == exact.keys()
    ok = sum(1 for k, n in got.items()
             if (abs(n - len(exact[k])) <= 1 if len(exact[k]) < 10 else abs(n - len(exact[k])) <= 0.1 * len(exact[k])))
    assert ok >= 0.99 * len(got) and min(got.values()) >= 1


def test_block_share_and_sweep(spark, sf001):
    share = features.velocity_block_share_by_key_type(spark, sf001).collect()
    replayed = features.replay_velocity_features(spark, sf001).collect()
    assert sum(r.payments for r in share) == len(replayed)
    assert sum(r.rule_hits for r in share) == sum(r.recent_count > 10 for r in replayed)
    assert all(abs(r.hit_share - r.rule_hits / r.payments) < 1e-12 for r in share)
    sweep = sorted(features.velocity_threshold_sweep(spark, sf001).collect())
    assert [r.threshold for r in sweep] == list(range(21))
    assert all(a.blocked >= b.blocked for a, b in zip(sweep, sweep[1:]))
    assert len({r.blocked_fraud + r.missed_fraud for r in sweep}) == 1


def test_threshold_sweep_on_empty_input(spark):
    empty = spark.createDataFrame([], "recent_count long, is_fraud int")
    rows = vel.threshold_sweep(empty).collect()
    assert sorted(r.threshold for r in rows) == list(range(21)) and all(r.blocked == 0 for r in rows)
