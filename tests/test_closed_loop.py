import json
from bisect import bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import brute
from compare import spark_rows
from fraudflow.config import ForestParams
from fraudflow.operators.model import fit_forest
from fraudflow.plans import serving, streams, training
from fraudflow.sources.replay import land_in_order
from fraudflow.sources.tables import FEED_SCHEMA, REQUEST_SCHEMA, read_table, stream_folder, stream_table
from fraudflow.streaming import closed_loop as cl
from fraudflow.streaming.store import BatchTable

SLOT, WINDOW, TTL = 30_000_000, 300_000_000, 360_000_000


def replayed(payments, requests):
    """The count each request is served: of its key type's last slot with payments that ended by its arrival."""
    slots = defaultdict(list)
    for key, at in [*payments, *((key, at) for _, key, at in requests)]:
        slots[key].append(at)
    served = {}
    for times in slots.values():
        times.sort()
    for request, key, at in requests:
        before = slots[key][:bisect_right(slots[key], at // SLOT * SLOT - 1)]
        count = 0
        if before:
            slot = before[-1] // SLOT
            start = slot * SLOT // WINDOW * WINDOW
            if at < (slot + 1) * SLOT + TTL:
                count = sum(start <= t < (slot + 1) * SLOT for t in before)
        served[request] = count
    return served


def test_loop_equals_replay(spark, sf0001):
    _, rows = spark_rows(streams.closed_loop_scoring(spark, sf0001))
    accepted = spark_rows(serving.validated_requests(spark, sf0001).where("accepted").select("request_id", "key_type", "received_at"))[1]
    payments = [(r["key_type"], r["t"]) for r in brute.valid_rows(sf0001)]
    assert {r[0]: r[2] for r in rows} == replayed(payments, accepted) and len(rows) == len(accepted)
    assert all((r[5] == "high_recent_frequency") == (r[2] > 10) and r[4] == ("BLOCKED" if r[3] else "APPROVED") for r in rows)


def test_scored_requests_raise_later_counts_across_restarts(spark, sf0001, tmp_path):
    # Made-up requests of one key type, two seconds apart, and no payments beside them.
    body = json.dumps({"amount": 4.5, "txn_hour": 9, "origin_score": 50, "key_type": 2})
    start = 1_772_442_000
    requests = (spark.range(60).select(F.col("id").alias("request_id"), F.timestamp_seconds(F.col("id") * 2 + start).alias("received_at"),
                                       F.lit(body).alias("body")))
    landing, feed = str(tmp_path / "requests"), str(tmp_path / "feed")
    spark.createDataFrame([(1, 0, None, bytearray(b"{}"))], FEED_SCHEMA).write.parquet(feed)
    model = fit_forest(training.training_rows(spark, sf0001), ForestParams(num_trees=3, max_depth=3))
    paths = cl.LoopPaths(str(tmp_path / "loop"))
    run = lambda loaded=model: cl.run_closed_loop(spark, lambda: stream_folder(spark, feed, FEED_SCHEMA),
                                                  lambda: stream_folder(spark, landing, REQUEST_SCHEMA, 1), loaded, paths)
    bounds = land_in_order(requests, landing, "request_id", parts=3, last_part=0)
    with pytest.raises(FileNotFoundError):
        run(None)
    run()
    run()
    land_in_order(requests, landing, "request_id", parts=3, first_part=1, bounds=bounds)
    run()
    rows = BatchTable(spark, paths.decisions).read().collect()
    expected = replayed([], [(k, 2, (start + 2 * k) * 1_000_000) for k in range(60)])
    assert {r.request_id: r.recent_count for r in rows} == expected and len(rows) == 60 and max(expected.values()) > 10
    assert spark.read.parquet(paths.archive).count() == 60 and spark.read.parquet(paths.dead_letters).count() == 1
