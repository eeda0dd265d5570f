"""Replay equals its brute-force definition for random payments and random timing profiles, TTLs that
are not a whole number of triggers included (payments made up for the test)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from fraudflow.config import VelocityProfile
from fraudflow.operators.velocity import replay_recent_counts

START = 1_772_409_600_000_000


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    trigger=st.sampled_from([1, 5, 30]),
    per_window=st.integers(1, 6),
    ttl=st.integers(1, 200),
    offsets=st.lists(st.tuples(st.integers(0, 600_000_000), st.integers(1, 3)), min_size=1, max_size=60),
)
def test_replay_matches_definition(spark, trigger, per_window, ttl, offsets):
    profile = VelocityProfile(trigger * per_window, trigger, ttl)
    rows = [dict(msg_id=i, key_type=k, t=START + off) for i, (off, k) in enumerate(offsets)]
    df = spark.createDataFrame([(r["msg_id"], r["key_type"], r["t"]) for r in rows], "msg_id long, key_type int, t long") \
        .withColumn("event_time", F.timestamp_micros("t"))
    got = {r.msg_id: r.recent_count for r in replay_recent_counts(df, "key_type", profile).collect()}
    expected = brute.replay(rows, "key_type", trigger * 1_000_000, per_window, ttl * 1_000_000)
    assert got == dict(zip((r["msg_id"] for r in rows), expected))
