import json
import os
from collections import Counter

from pyspark.sql import functions as F

import brute
from compare import normalize, spark_rows
from fraudflow.config import DEFAULT_FOREST
from fraudflow.operators.ingest import PAYMENT_COLUMNS
from fraudflow.operators.model import fit_forest
from fraudflow.plans import features, ingest, serving, streams, training
from fraudflow.sources.tables import FEED_SCHEMA, PAYMENT_FEED, REQUEST_SCHEMA, read_table, stream_folder, stream_table
from fraudflow.streaming import ingest_job as ij
from fraudflow.streaming import scoring_job as sj
from fraudflow.streaming.store import BatchTable
from fraudflow.streaming.runner import await_all


def rows_of(df):
    return Counter(tuple(normalize(v) for v in row) for row in spark_rows(df)[1])


def test_ingest_stream_equals_batch(spark, sf0001, tmp_path):
    paths = ij.IngestPaths(str(tmp_path / "ingest"))
    await_all(ij.start_ingest(spark, stream_table(spark, sf0001, PAYMENT_FEED), paths, available_now=True))
    archive = spark.read.parquet(paths.archive).select(*PAYMENT_COLUMNS)
    assert rows_of(archive) == rows_of(ingest.valid_payments(spark, sf0001).select(*PAYMENT_COLUMNS))
    dead = spark.read.parquet(paths.dead_letters)
    assert rows_of(dead) == rows_of(ingest.dead_letter_payments(spark, sf0001))
    store = spark.read.parquet(paths.snapshots)
    assert store.count() > 0 and store.filter(F.col("expires_at") != F.col("published_at") + F.expr("INTERVAL 360 SECONDS")).count() == 0
    # Restarting from the same checkpoints over the same input adds nothing.
    await_all(ij.start_ingest(spark, stream_table(spark, sf0001, PAYMENT_FEED), paths, available_now=True))
    assert spark.read.parquet(paths.archive).count() == archive.count()
    assert spark.read.parquet(paths.dead_letters).count() == dead.count()


def test_resume_after_stop_loses_and_repeats_nothing(spark, sf0001):
    resumed = streams.resume_ingest_after_stop(spark, sf0001)
    assert rows_of(resumed) == rows_of(ingest.valid_payments(spark, sf0001).select(*PAYMENT_COLUMNS))


def test_stream_sinks_equal_batch(spark, sf0001):
    assert rows_of(streams.stream_dead_letters(spark, sf0001)) == rows_of(ingest.dead_letter_payments(spark, sf0001))
    assert rows_of(streams.stream_archive(spark, sf0001)) == rows_of(
        ingest.valid_payments(spark, sf0001).select(*PAYMENT_COLUMNS))
    assert rows_of(streams.stream_key_type_counts(spark, sf0001)) == rows_of(ingest.key_type_window_counts(spark, sf0001))
    assert rows_of(streams.stream_decision_counts(spark, sf0001)) == rows_of(serving.decision_counts(spark, sf0001))
    assert rows_of(streams.stream_publish_scored_events(spark, sf0001)) == rows_of(serving.encode_scored_events(spark, sf0001))


def test_stream_distinct_keys_exact(spark, sf0001):
    keyed = [r for r in brute.valid_rows(sf0001) if r["account_id"] is not None and r["dest_key"] is not None]
    exact = {}
    for r in keyed:
        exact.setdefault((r["t"] // 300_000_000, r["account_id"]), set()).add(brute.payee(r["dest_key"]))
    _, rows = spark_rows(streams.stream_distinct_keys_per_account(spark, sf0001))
    assert {(ws // 300_000_000, a): n for ws, _, a, n in rows} == {k: len(v) for k, v in exact.items()}


def test_stream_scoring_equals_batch_scoring(spark, sf0001):
    streamed = rows_of(streams.stream_score_requests(spark, sf0001))
    assert streamed == rows_of(training.score_payment_requests(spark, sf0001))


def test_live_lookup_stream_equals_replay(spark, sf0001):
    served = {r.request_id: r.recent_count for r in streams.stream_live_feature_lookup(spark, sf0001).collect()}
    from fraudflow.operators import velocity as vel
    accepted = serving.validated_requests(spark, sf0001).filter("accepted").select("request_id", "key_type", "received_at")
    valid = ingest.valid_feed_payments(spark, sf0001)
    expected = {r.request_id: r.recent_count for r in vel.replay_recent_counts(
        accepted, "key_type", time_col="received_at", snapshot_source=valid.withColumnRenamed("event_time", "received_at")).collect()}
    assert served == expected


def _land(spark, folder, batch, rows, mtime):
    # Payments made up for the test, one file per micro-batch with increasing modification times.
    payloads = [(i, bytearray(json.dumps({"amount": 1.0, "key_type": 1, "event_time": t}).encode())) for i, t in rows]
    path = os.path.join(folder, f"batch-{batch}")
    spark.createDataFrame(payloads, "msg_id long, value binary").coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        if name.endswith(".parquet"):
            target = os.path.join(folder, f"part-{batch}.parquet")
            os.rename(os.path.join(path, name), target)
            os.utime(target, (mtime, mtime))


def test_hard_stop_mid_stream_then_restart(spark, sf0001, tmp_path):
    import time as clock
    from fraudflow.sources.replay import land_in_order
    landing = str(tmp_path / "landing")
    land_in_order(read_table(spark, sf0001, PAYMENT_FEED), landing, "msg_id", parts=6)
    paths = ij.IngestPaths(str(tmp_path / "job"))
    raw = stream_folder(spark, landing, FEED_SCHEMA, max_files_per_trigger=1)
    queries = ij.start_ingest(spark, raw, paths)
    deadline = clock.time() + 120
    while clock.time() < deadline and not all(q.lastProgress and q.lastProgress["batchId"] >= 1 for q in queries[:2]):
        clock.sleep(0.2)
    for q in queries:
        q.stop()
    raw = stream_folder(spark, landing, FEED_SCHEMA, max_files_per_trigger=1)
    await_all(ij.start_ingest(spark, raw, paths, available_now=True))
    archive = spark.read.parquet(paths.archive).select(*PAYMENT_COLUMNS)
    assert rows_of(archive) == rows_of(ingest.valid_payments(spark, sf0001).select(*PAYMENT_COLUMNS))
    assert rows_of(spark.read.parquet(paths.dead_letters)) == rows_of(ingest.dead_letter_payments(spark, sf0001))


def test_replayed_batch_writes_nothing(spark, sf0001, tmp_path):
    from fraudflow.streaming.store import BatchTable
    paths = ij.IngestPaths(str(tmp_path / "job"))
    publish = ij.snapshot_publisher(spark, paths, clock=lambda batch, batch_id: F.lit("2026-03-02 10:00:00").cast("timestamp"))
    updates = ingest.key_type_window_counts(spark, sf0001)
    publish(updates, 7)
    first = rows_of(BatchTable(spark, paths.snapshots).read(keep_order=True))
    store = rows_of(spark.read.parquet(f"{paths.store}/version=1"))
    publish(updates, 7)
    assert rows_of(BatchTable(spark, paths.snapshots).read(keep_order=True)) == first
    assert rows_of(spark.read.parquet(f"{paths.store}/version=2")) == store
    assert sum(first.values()) == updates.count()


def test_stream_feature_store_keeps_newest_window(spark, sf0001):
    store = {r.key_type: r for r in streams.stream_feature_snapshots(spark, sf0001).collect()}
    newest = {}
    for r in ingest.key_type_window_counts(spark, sf0001).collect():
        if r.key_type not in newest or r.window_start > newest[r.key_type].window_start:
            newest[r.key_type] = r
    assert store.keys() == newest.keys()
    for k, r in store.items():
        assert (r.window_start, r.txn_count) == (newest[k].window_start, newest[k].txn_count)
        assert r.feature_key == f"feature_store:tipo_chave:{k}:qtd_5min"
        assert (r.expires_at - r.published_at).total_seconds() == 360


def test_counts_published_after_the_start_block_later_requests(spark, sf0001, tmp_path):
    feed, arriving = str(tmp_path / "feed"), str(tmp_path / "requests")
    ingested, scored = ij.IngestPaths(str(tmp_path / "ingest")), sj.ScoringPaths(str(tmp_path / "scoring"))
    model = fit_forest(training.training_rows(spark, sf0001), DEFAULT_FOREST)
    sent = []

    def score_request(request_id):
        # A made-up request that arrives now.
        body = json.dumps({"amount": 18.25, "txn_hour": 15, "origin_score": 71, "key_type": 4})
        (spark.range(1).select(F.lit(request_id).cast("long").alias("request_id"),
                               F.current_timestamp().alias("received_at"), F.lit(body).alias("body"))
              .write.mode("append").parquet(arriving))
        snapshots = BatchTable(spark, ingested.snapshots)
        await_all([sj.start_scoring(spark, stream_folder(spark, arriving, REQUEST_SCHEMA),
                                    lambda: sj.feature_writes(snapshots), model, scored, available_now=True,
                                    publish=lambda messages: sent.extend(messages.collect()))])
        decisions = BatchTable(spark, scored.decisions).read()
        return {r.request_id: (r.recent_count, r.reason) for r in decisions.collect()}

    assert score_request(1)[1][0] == 0
    # Thirteen made-up payments within one five-minute window.
    payments = [(n, json.dumps({"amount": 7.5 + n, "txn_hour": 15, "origin_score": 71, "key_type": 4,
                                "event_time": f"2026-04-09T15:21:{n:02d}Z"}).encode()) for n in range(13)]
    spark.createDataFrame(payments, "msg_id long, value binary").write.parquet(feed)
    routed = ij.route_feed(stream_folder(spark, feed, FEED_SCHEMA), with_text=False)
    await_all([ij.start_features(spark, routed, ingested, available_now=True)])
    decided = score_request(2)
    assert decided[1][0] == 0 and decided[2] == (13, "high_recent_frequency")
    assert [message.key for message in sent] == ["1", "2"]
