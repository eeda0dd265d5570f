"""Exactness when one account holds a third of all payments and bursts many payments into one
five-minute bucket (rows made up for the test)."""

import random

from pyspark.sql import functions as F

import brute
from fraudflow.config import DEFAULT_PROFILE
from fraudflow.operators.velocity import replay_recent_counts, window_counts

START = 1_772_409_600_000_000  # 2026-03-02 00:00 UTC in microseconds


def hot_rows(n=6000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        if i % 3 == 0:
            account = 1
            t = START + rng.randrange(0, 2 * 3_600_000_000)  # two busy hours
            key = f"k{rng.randrange(40)}"
        else:
            account = 2 + rng.randrange(500)
            t = START + rng.randrange(0, 86_400_000_000)
            key = f"k{rng.randrange(5)}"
        if i % 97 == 0 and rows:
            t, account, key = rows[-1]["t"], rows[-1]["account_id"], rows[-1]["dest_key"]  # a re-sent copy
        rows.append(dict(msg_id=i, account_id=account, t=t, dest_key=key, key_type=1 + i % 5))
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(r["msg_id"], r["account_id"], r["t"], r["dest_key"], r["key_type"]) for r in rows],
                                 "msg_id long, account_id long, t long, payee_key string, key_type int") \
        .withColumn("event_time", F.timestamp_micros("t"))


def test_hot_account_replay_and_counts(spark):
    rows = hot_rows()
    df = frame(spark, rows)
    got = {r.msg_id: r.recent_count for r in replay_recent_counts(df, "account_id", DEFAULT_PROFILE).collect()}
    assert got == dict(zip((r["msg_id"] for r in rows), brute.replay(rows, "account_id")))
    counts = {(r.window_start, r.account_id): r.txn_count
              for r in window_counts(df, "account_id").select(F.unix_micros("window_start").alias("window_start"),
                                                              "account_id", "txn_count").collect()}
    assert counts == {(w * 300_000_000, a): n for (w, a), n in brute.window_counts(rows, "account_id").items()}
