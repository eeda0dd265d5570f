import json

import brute
from compare import spark_rows
from fraudflow.operators import ingest as ing
from fraudflow.plans import serving, streams, training
from fraudflow.sources.tables import  read_table


def test_policy_outcomes(spark, sf0001):
    decided = {r.msg_id: r for r in training.replay_decisions_with_model(spark, sf0001).collect()}
    rows = [(r["is_fraud"], decided[r["msg_id"]]) for r in brute.valid_rows(sf0001) if r["is_fraud"] in (0, 1) and r["msg_id"] in decided]
    blocks = {"model": lambda d: d.prediction == 1, "velocity": lambda d: d.recent_count > 10, "combined": lambda d: d.fraud_alert}
    got = {r.policy: tuple(r)[1:] for r in training.decision_policy_outcomes(spark, sf0001).collect()}
    assert got == {name: (len(rows), sum(f for f, _ in rows), sum(f and b(d) for f, d in rows), sum(not f and b(d) for f, d in rows))
                   for name, b in blocks.items()}


def test_velocity_as_an_input(spark, sf0001):
    base, velocity = sorted(training.velocity_feature_training(spark, sf0001).collect())
    split = training.holdout_split(spark, sf0001).groupBy("side").count().collect()
    assert {(base.train_rows, base.test_rows), (velocity.train_rows, velocity.test_rows)} == {
        tuple(r["count"] for r in sorted(split, key=lambda r: r.side, reverse=True))}
    assert (base.feature_count, velocity.feature_count, base.pr_auc_gain) == (4, 5, 0.0)
    assert abs(velocity.pr_auc_gain - (velocity.pr_auc - base.pr_auc)) < 1e-12


def test_lost_requests_are_published_once(spark, sf0001, tmp_path):
    fields = ("amount", "txn_hour", "origin_score", "key_type")
    payments = {(*(r[f] for f in fields), r["t"]) for r in brute.valid_rows(sf0001)}
    decided = {r["request_id"]: brute.us(r["decided_at"]) for r in brute.table(sf0001, "decision_log")}
    accepted = serving.validated_requests(spark, sf0001).where("accepted").collect()
    expected = {r.request_id: (*(r[f] for f in fields), decided[r.request_id]) for r in accepted if r.request_id in decided}
    expected = {k: v for k, v in expected.items() if v not in payments}
    for _ in range(2):
        lost = serving.republish_lost_requests(spark, sf0001, str(tmp_path / "feed"))
        assert {r[0]: r[1:] for r in spark_rows(lost)[1]} == expected and expected
        sent = spark.read.parquet(str(tmp_path / "feed"))
        assert sent.count() == len(expected)
    assert list(json.loads(sent.first().value)) == [*fields, "event_time"]
    again = ing.valid_payments(ing.route_feed(sent.withColumnRenamed("request_id", "msg_id")))
    assert {r[0]: (*r[1:5], r[6]) for r in spark_rows(again)[1]} == expected
