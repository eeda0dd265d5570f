from collections import Counter

import pytest
from pyspark.sql import functions as F

from fraudflow.config import MODEL_NAME, ForestParams
from fraudflow.operators import model as M
from fraudflow.plans import training


def brute_pr_auc(pairs):
    scores = sorted({s for s, _ in pairs}, reverse=True)
    positives = sum(1 for _, y in pairs if y == 1)
    if positives == 0:
        return None
    points = []
    for s in scores:
        tp = sum(1 for x, y in pairs if x >= s and y == 1)
        fp = sum(1 for x, y in pairs if x >= s and y != 1)
        points.append((tp / positives, tp / (tp + fp)))
    area, prev_r, prev_p = 0.0, 0.0, points[0][1]
    for r, p in points:
        area += (r - prev_r) * (p + prev_p) / 2
        prev_r, prev_p = r, p
    return area


def test_exact_pr_auc(spark):
    # Scores and labels made up for the test, with ties and a null label.
    pairs = [(0.9, 1), (0.8, 0), (0.8, 1), (0.5, 0), (0.5, 0), (0.3, 1), (0.1, 0), (0.0, None)]
    df = spark.createDataFrame(pairs, "score double, is_fraud int")
    got = M.exact_pr_auc(df, "score").first().pr_auc
    assert abs(got - brute_pr_auc([p for p in pairs if p[1] is not None])) < 1e-12
    none = spark.createDataFrame([(0.5, 0), (0.2, 0)], "score double, is_fraud int")
    assert M.exact_pr_auc(none, "score").first().pr_auc is None


def test_split_laws(spark, sf001):
    split = training.holdout_split(spark, sf001).collect()
    sides = {}
    for r in split:
        if r.txn_id is not None:
            assert sides.setdefault(r.txn_id, r.side) == r.side
        else:
            assert r.side == "test"
    assert len(split) == training.training_rows(spark, sf001).count()
    share = sum(r.side == "train" for r in split) / len(split)
    assert 0.65 < share < 0.75
    rand = training.random_holdout_split(spark, sf001)
    first = Counter(map(tuple, rand.collect()))
    again = Counter(map(tuple, training.random_holdout_split(spark, sf001).collect()))
    assert first == again
    assert sum(first.values()) == len(split)
    share = sum(n for row, n in first.items() if row[-1] == "train") / sum(first.values())
    assert abs(share - 0.7) < 0.05


def test_training_refuses_bad_label_sets(spark):
    one_class = spark.createDataFrame([(1.0, 1, 1, 1, 0), (2.0, 2, 2, 2, 0)],
                                      "amount double, txn_hour int, origin_score int, key_type int, is_fraud int")
    with pytest.raises(M.TrainingDataError):
        M.require_two_classes(M.label_counts(one_class).collect())
    with pytest.raises(M.TrainingDataError):
        M.require_two_classes(M.label_counts(one_class.limit(0)).collect())


def test_feature_vectors(spark, sf0001):
    rows = training.training_rows(spark, sf0001).collect()
    vecs = training.feature_vectors(spark, sf0001).collect()
    assert Counter((tuple(v.features), v.label) for v in vecs) == Counter(
        ((float(r.amount), float(r.txn_hour), float(r.origin_score), float(r.key_type)), float(r.is_fraud)) for r in rows)


def test_registry_refuses_to_score_without_model(spark, tmp_path):
    registry = M.ModelRegistry(spark, str(tmp_path / "registry"))
    with pytest.raises(FileNotFoundError):
        registry.load_latest(MODEL_NAME)


def test_nightly_training_and_scoring(spark, sf001):
    run = training.nightly_fraud_training(spark, sf001).first()
    runs = training.model_runs(spark, sf001)
    top = runs.filter((F.col("model_name") == MODEL_NAME) & (F.col("status") == "FINISHED")).agg(F.max("version")).first()[0]
    assert run.version == top + 1 and (run.num_trees, run.max_depth) == (50, 10)
    assert run.train_rows + run.test_rows == training.training_rows(spark, sf001).count()
    assert 0.0 <= run.pr_auc <= 1.0

    scored = training.score_holdout(spark, sf001)
    rows = scored.collect()
    assert all(0.0 <= r.probability <= 1.0 and r.prediction == int(r.probability > 0.5) for r in rows)
    fraud_share = sum(r.is_fraud for r in rows) / len(rows)
    auc = M.exact_pr_auc(scored, "probability").first().pr_auc
    assert auc >= 2 * fraud_share
    assert run.pr_auc >= 2 * fraud_share

    first = {r.request_id: (r.probability, r.prediction) for r in training.score_with_latest_model(spark, sf001).collect()}
    again = {r.request_id: (r.probability, r.prediction) for r in training.score_with_latest_model(spark, sf001).collect()}
    assert first == again and len(first) > 0


def test_model_decisions(spark, sf001):
    decisions = training.score_payment_requests(spark, sf001).collect()
    assert decisions and all(r.action == ("BLOCKED" if r.fraud_alert else "APPROVED") for r in decisions)
    assert all((r.reason == "high_recent_frequency") == (r.recent_count > 10) for r in decisions)
    replayed = training.replay_decisions_with_model(spark, sf001).collect()
    assert all(r.fraud_alert == (r.recent_count > 10 or r.prediction == 1) for r in replayed)


def test_published_model_scores_like_the_fitted_one(spark, sf0001, tmp_path):
    rows = training.training_rows(spark, sf0001)
    model = M.fit_forest(rows, ForestParams(num_trees=5, max_depth=4))
    registry = M.ModelRegistry(spark, str(tmp_path / "registry"))
    registry.publish(model, {"model_name": "check", "version": 1, "num_trees": 5, "max_depth": 4,
                             "train_rows": rows.count(), "test_rows": 0, "pr_auc": 0.0})
    version, loaded = registry.load_latest("check")
    assert version == 1
    before = Counter(map(tuple, M.score(model, rows).collect()))
    after = Counter(map(tuple, M.score(loaded, rows).collect()))
    assert before == after


def test_run_table_tells_failed_from_finished_runs(spark, sf0001, tmp_path):
    registry = M.ModelRegistry(spark, str(tmp_path / "registry"))
    archive = training.archive(spark, sf0001)
    with pytest.raises(M.TrainingDataError):
        M.train_and_publish(archive.filter("is_fraud = 0"), registry, "small")
    assert registry.latest_version("small") is None
    M.train_and_publish(archive, registry, "small")
    runs = {r.status: r for r in registry.runs().collect()}
    assert runs["FAILED"].version is None and runs["FINISHED"].version == 1
    assert all(r.run_id and r.started_at <= r.ended_at for r in runs.values())
    # The run table serves as the history of another registry.
    assert M.ModelRegistry(spark, str(tmp_path / "next"), history=registry.runs()).next_version("small") == 2


def test_scoring_uses_the_model_of_the_last_nightly_run(spark, sf0001):
    before = training.trained_registry(spark, sf0001).root
    version = training.nightly_fraud_training(spark, sf0001).first().version
    after = training.trained_registry(spark, sf0001)
    assert after.root != before and after.latest_version(MODEL_NAME) == version


def test_long_training_tables_are_summed_up_by_bins(spark, monkeypatch, tmp_path):
    # Payments made up for the test: a rare key type is always fraud, and so are most large amounts at night.
    rows = spark.range(30_000).select(
        (F.pmod(F.xxhash64("id"), F.lit(100_000)) / 100).alias("amount"), (F.col("id") % 24).cast("int").alias("txn_hour"),
        F.lit(7).alias("origin_score"), F.when(F.col("id") % 500 == 0, 9).otherwise(F.col("id") % 3).cast("int").alias("key_type"))
    rows = rows.withColumn("is_fraud", ((F.col("key_type") == 9) | (F.col("amount") > 900) & (F.col("txn_hour") < 6)).cast("int"))
    monkeypatch.setattr(M, "FIT_ROWS", 2_000)
    bins = M.input_bins(rows, 30_000)
    assert [len(cuts) - 2 for cuts in bins.getSplitsArray()] == [32, 24, 1, 4]
    binned = bins.transform(rows)
    sizes = [r["count"] for r in binned.groupBy("amount_bin").count().collect()]
    assert len(sizes) == 32 and max(sizes) < 1.1 * min(sizes)
    points = M.binned_points(binned, 30_000, bins.getOutputCols())
    combinations = binned.select(*bins.getOutputCols(), "is_fraud").distinct().count()
    assert points.count() <= 2_000 + combinations
    assert points.agg(F.sum("weight")).first()[0] == pytest.approx(30_000)

    params = ForestParams(num_trees=5, max_depth=6)
    model = M.fit_forest(rows, params)
    # The forest grew on the points, not on every row.
    assert "weight" == model.stages[-1].getOrDefault("weightCol")
    assert M.fit_forest(rows.repartition(3), params).stages[-1].toDebugString.split("\n")[1:] == model.stages[-1].toDebugString.split("\n")[1:]
    scored = M.score(model, rows)
    assert scored.columns == [*rows.columns, "probability", "prediction"]
    assert M.exact_pr_auc(scored, "probability").first().pr_auc > 0.9
    model.write().save(str(tmp_path / "model"))
    assert M.score(M.PipelineModel.load(str(tmp_path / "model")), rows).exceptAll(scored).isEmpty()
