from collections import defaultdict

from fraudflow.operators import model as M
from fraudflow.plans import serving, training


def largest_gap(left, right):
    """The two-sample Kolmogorov-Smirnov statistic by its definition."""
    return max(abs(sum(x <= v for x in left) / len(left) - sum(x <= v for x in right) / len(right)) for v in {*left, *right})


def test_drift_equals_its_definition(spark, sf0001):
    baseline = training.training_rows(spark, sf0001).collect()
    days = defaultdict(list)
    for row in serving.validated_requests(spark, sf0001).where("accepted").collect():
        days[row.received_at.date()].append(row)
    rows = training.model_input_drift(spark, sf0001).collect()
    assert len(rows) == 4 * len(days)
    for row in rows[::7]:
        own = days[row.request_date]
        expected = largest_gap([b[row.input] for b in baseline], [r[row.input] for r in own])
        assert row.requests == len(own) and abs(row.drift - expected) < 1e-12


def test_drift_of_equal_and_missing_baselines(spark):
    # Made-up inputs: one day like the baseline, one beyond all its values.
    schema = "day date, amount double, txn_hour int, origin_score int, key_type int"
    rows = spark.sql("select date'2026-03-02' as day, 5.0D * (id % 3) as amount, 1 as txn_hour, 2 as origin_score, 3 as key_type from range(9)")
    far = rows.selectExpr("date'2026-03-03' as day", "amount + 100 as amount", "txn_hour", "origin_score", "key_type")
    got = {(str(r.day), r.input): r.drift for r in M.input_drift(rows, rows.unionAll(far), "day").collect()}
    assert got == {(day, name): float((day, name) == ("2026-03-03", "amount"))
                   for day in ("2026-03-02", "2026-03-03") for name in M.MODEL_FEATURES}
    assert all(r.drift is None and r.requests == 9 for r in M.input_drift(rows.limit(0), rows, "day").collect())
    assert M.input_drift(rows, spark.createDataFrame([], schema), "day").count() == 0


def test_nightly_split_is_the_random_holdout_split(spark, sf0001):
    run = training.nightly_fraud_training(spark, sf0001).first()
    sides = {r.side: r["count"] for r in training.random_holdout_split(spark, sf0001).groupBy("side").count().collect()}
    assert (run.train_rows, run.test_rows) == (sides["train"], sides["test"])
