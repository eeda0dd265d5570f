from collections import Counter

import brute
from compare import spark_rows
from fraudflow.operators.ingest import PAYMENT_COLUMNS
from fraudflow.plans import streams
from fraudflow.sources.replay import land_in_order
from fraudflow.sources.tables import FEED_SCHEMA, PAYMENT_FEED, read_table, stream_folder
from fraudflow.streaming import ingest_job as ij
from fraudflow.streaming import single_ingest as si
from fraudflow.streaming.runner import await_all
from fraudflow.streaming.store import BatchTable


def first_copies(root):
    values = {r["msg_id"]: r["value"] for r in brute.table(root, PAYMENT_FEED)}
    first = {}
    for r in sorted(brute.valid_rows(root), key=lambda r: r["msg_id"]):
        first.setdefault(values[r["msg_id"]], r)
    return {r["msg_id"]: r for r in first.values()}


def test_every_payment_is_taken_once(spark, sf001, odd):
    for root in (sf001, odd):
        expected = first_copies(root)
        got = spark_rows(streams.ingest_without_resent_copies(spark, root))[1]
        assert len(got) == len(expected) < len(brute.valid_rows(root))
        at = 1 + PAYMENT_COLUMNS.index("event_time")
        assert {(r[0], r[at], r[at + 1]) for r in got} == {(m, r["t"], r["txn_id"]) for m, r in expected.items()}


def test_restarts_and_a_second_reading_add_nothing(spark, sf0001, tmp_path):
    expected, feed = first_copies(sf0001), read_table(spark, sf0001, PAYMENT_FEED)
    landing, paths, bounds = str(tmp_path / "feed"), ij.IngestPaths(str(tmp_path / "job")), None

    def run(folder=landing):
        await_all(si.start_single_ingest(spark, stream_folder(spark, folder, FEED_SCHEMA), paths, available_now=True))

    for part in range(4):
        bounds = land_in_order(feed, landing, "msg_id", parts=4, first_part=part, last_part=part, bounds=bounds)
        run()
    # The same messages once more under new numbers, as after a replay of the whole topic.
    (feed.withColumn("msg_id", feed.msg_id + 10 ** 9).write.mode("append").parquet(landing))
    run()
    # A job with new checkpoints over the same tables starts from the first message again.
    fresh = si.start_single_payments(spark, stream_folder(spark, landing, FEED_SCHEMA), _Renewed(paths.root), available_now=True)
    await_all([fresh])
    ids = [r.msg_id for r in BatchTable(spark, paths.archive).read().select("msg_id").collect()]
    assert sorted(ids) == sorted(expected)
    counts = {(r[0] // 300_000_000, r[2]): r[3] for r in spark_rows(
        si.window_store(spark, paths).read().select("window_start", "window_end", "key_type", "txn_count"))[1]}
    assert counts == Counter((r["t"] // 300_000_000, r["key_type"]) for r in expected.values())
    bad = sum(r["is_bad"] for r in brute.feed_rows(sf0001))
    assert spark.read.parquet(paths.dead_letters).count() == 2 * bad


class _Renewed(ij.IngestPaths):
    def checkpoint(self, query):
        return f"{self.root}/_renewed/{query}"
