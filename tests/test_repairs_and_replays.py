import json
import math
from datetime import date, datetime, timedelta, timezone

import brute
from compare import normalize, spark_rows
from naive_parse import KINDS, typed
from pyspark.sql import functions as F

from fraudflow.config import MODEL_NAME, ForestParams
from fraudflow.operators import ingest as ing
from fraudflow.operators import model as M
from fraudflow.plans import features, ingest, streams, training
from fraudflow.sources.tables import PAYMENT_FEED, read_table, stream_table
from fraudflow.streaming import ingest_job as ij
from fraudflow.streaming.runner import await_all


def lenient(text):
    """Payment fields of a dead letter, read one by one."""
    try:
        found, _ = json.JSONDecoder(object_pairs_hook=lambda pairs: pairs).raw_decode(text or "")
    except ValueError:
        return {}
    if text.lstrip().startswith("["):
        found = found[0] if len(found) == 1 and text.lstrip()[1:].lstrip().startswith("{") else []
    if not text.lstrip().startswith(("[", "{")):
        return {}
    out = {}
    for name, kind in KINDS.items():
        value = next((v for k, v in found if k == name), next((v for k, v in found if k.lower() == name), None))
        out[name] = typed(value, kind)
        if out[name] is None and kind in ("double", "int", "long") and not isinstance(value, bool):
            try:
                number = float(value.strip()) if isinstance(value, str) else float(value)
            except (TypeError, ValueError, AttributeError):
                continue
            if math.isfinite(number) and (not isinstance(value, str) or set(value.strip()) <= set("0123456789.+-")):
                bound = 2 ** 31 if kind == "int" else 2 ** 63
                out[name] = number if kind == "double" else int(number) if number == int(number) and abs(number) < bound else None
    return out


def test_repaired_dead_letters(spark, sf001, tmp_path):
    expected = {}
    for row in brute.feed_rows(sf001):
        if row["is_bad"]:
            fields = lenient(row["text"])
            if all(fields.get(name) is not None for name in ("amount", "key_type", "event_time")):
                expected[row["msg_id"]] = tuple(normalize(fields[name]) for name in ing.PAYMENT_COLUMNS)
    for _ in range(2):
        repaired = ingest.repair_dead_letters(spark, sf001, str(tmp_path))
        assert {r[0]: tuple(map(normalize, r[1:])) for r in spark_rows(repaired)[1]} == expected and expected
        sent = spark.read.parquet(str(tmp_path / "feed"))
        assert sent.count() == len(expected)
        again = ing.valid_payments(ing.route_feed(sent))
        assert {r[0]: tuple(map(normalize, r[1:])) for r in spark_rows(again)[1]} == expected
    dead = spark.read.parquet(str(tmp_path / "dead_letters"))
    assert dead.count() + len(expected) == ingest.dead_letter_payments(spark, sf001).count()


def test_lenient_reading_of_made_up_messages(spark):
    base = '"event_time": "2026-03-02T10:00:00Z"'
    texts = ['[{"Amount": " 1.50 ", "KEY_TYPE": "3", %s, "txn_id": "9007199254740993"}] x' % base,
             '{"amount": NaN, "key_type": 4.0, %s, "TXN_HOUR": 3.5}' % base, '[{"amount": 1}, {"amount": 2}]', "[]", "", None,
             '{"amount": true, "key_type": 1, %s}' % base, '{"amount": 2, "Key_Type": 1, "key_type": null, %s}' % base]
    rows = spark.createDataFrame(list(enumerate(texts)), "msg_id long, value string")
    got = {r.msg_id: r for r in ing.reread_leniently(rows).collect()}
    assert (got[0].amount, got[0].key_type, got[0].txn_id) == (1.5, 3, 9007199254740993)
    assert math.isnan(got[1].amount) and got[1].key_type == 4 and got[1].txn_hour is None
    assert all(got[k].amount is None for k in (2, 3, 4, 5, 6)) and (got[7].amount, got[7].key_type) == (2.0, None)


def test_snapshots_are_published_once(spark, sf0001, tmp_path):
    table = str(tmp_path / "snapshots")
    assert features.publish_feature_snapshots(spark, sf0001, table).count() == \
        features.publish_feature_snapshots(spark, sf0001, table).count() == features.feature_snapshots(spark, sf0001).count()


def test_ingest_from_chosen_positions(spark, sf0001, tmp_path):
    feed = brute.table(sf0001, "payment_feed")
    start = datetime(2026, 3, 9, tzinfo=timezone.utc)
    first = {}
    for r in feed:
        if brute.us(r["broker_time"]) >= brute.us(start):
            first[r["feed_partition"]] = min(first.get(r["feed_partition"], r["msg_id"]), r["msg_id"])
    read = {r["msg_id"] for r in feed if r["msg_id"] >= first.get(r["feed_partition"], math.inf)}
    valid = {r["msg_id"] for r in brute.valid_rows(sf0001)}
    assert sorted(r.msg_id for r in streams.ingest_from_start_offsets(spark, sf0001).collect()) == sorted(read & valid)

    # A restart keeps the first positions, whatever it is given.
    paths = ij.IngestPaths(str(tmp_path / "job"))
    for positions in (first, {}):
        await_all(ij.start_ingest(spark, stream_table(spark, sf0001, PAYMENT_FEED), paths, positions=positions,
                                  keep=("msg_id",), available_now=True))
        assert spark.read.parquet(paths.archive).count() == len(read & valid)
        assert spark.read.parquet(paths.dead_letters).count() == len(read - valid)


def test_run_table_after_training(spark, sf0001):
    before = training.model_runs(spark, sf0001)
    after = training.record_training_run(spark, sf0001)
    rows = after.exceptAll(before).collect()
    assert before.exceptAll(after).count() == 0 and after.columns == before.columns and len(rows) == 1
    latest = {r.model_name: r for r in M.latest_registered(after).collect()}[MODEL_NAME]
    assert (latest.run_id, latest.version) == (rows[0].run_id, rows[0].version) and rows[0].started_at <= rows[0].ended_at
    # The newest model is found by name alone, as another process would.
    assert training.trained_registry(spark, sf0001).load_latest(MODEL_NAME)[0] == rows[0].version


def test_versions_are_claimed_once(spark, tmp_path):
    one, other = (M.ModelRegistry(spark, str(tmp_path)) for _ in range(2))
    assert [one.claim_version("m"), other.claim_version("m"), one.claim_version("other")] == [1, 2, 1]


def test_weekly_backtest_never_sees_the_future(spark, sf0001):
    rows = M.training_rows(read_table(spark, sf0001, "payment_archive"), keep=("event_time",))
    weeks = {}
    for r in rows.collect():
        day = r.event_time.astimezone(timezone.utc).date() if r.event_time.tzinfo else r.event_time.date()
        monday = day - timedelta(days=day.weekday())
        weeks.setdefault(monday, []).append(r.is_fraud)
    small = ForestParams(num_trees=3, max_depth=3)
    got = {r.week_start: r for r in M.weekly_backtest(rows, small).collect()}
    assert sorted(got) == sorted(weeks)[1:]
    for week, r in got.items():
        assert (r.train_rows, r.test_rows) == (sum(len(v) for w, v in weeks.items() if w < week), len(weeks[week]))
        assert (r.pr_auc is None) == (not any(weeks[week])) or r.pr_auc is None
    # Later weeks do not change earlier results.
    last = max(weeks)
    cut = M.weekly_backtest(rows.filter(F.col("event_time") < F.lit(str(last)).cast("timestamp")), small).collect()
    assert {r.week_start: r for r in cut} == {w: r for w, r in got.items() if w < last}
    assert isinstance(last, date)
