"""Training and scoring jobs: training rows, splits, the nightly forest, registry reads and
model-based decisions over requests and over replayed history."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudflow.config import DEFAULT_FOREST, DEFAULT_PROFILE, MODEL_NAME
from fraudflow.operators import decisions as D
from fraudflow.operators import model as M
from fraudflow.operators import requests as R
from fraudflow.operators import tuning
from fraudflow.operators import velocity as vel
from fraudflow.plans.ingest import valid_feed_payments
from fraudflow.plans.serving import looked_up_requests, validated_requests
from fraudflow.session import kept_path, materialize, prepare, work_path
from fraudflow.sources.tables import MODEL_RUNS, PAYMENT_ARCHIVE, read_table
from fraudflow.streaming.store import make_folder


def archive(spark: SparkSession, root: str) -> DataFrame:
    return read_table(prepare(spark), root, PAYMENT_ARCHIVE)


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    """The four model inputs and the label of every archived row that has them all."""
    return M.training_rows(archive(spark, root))


def training_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trainable rows per label; stops with an error on an empty or one-class training set."""
    counts = M.label_counts(training_rows(spark, root)).collect()
    M.require_two_classes(counts)
    return spark.createDataFrame(counts, "is_fraud int, row_count long")


def training_rows_with_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Training rows with the key-type velocity count serving would have seen for each payment, the
    input of a model that learns from the velocity feature instead of only being overridden by it."""
    rows = archive(spark, root).select("txn_id", "event_time", *M.TRAINING_COLUMNS)
    replayed = vel.replay_recent_counts(rows, "key_type", DEFAULT_PROFILE)
    return M.training_rows(replayed, keep=("txn_id", "recent_count")).select(
        "txn_id", "amount", "txn_hour", "origin_score", "key_type", "recent_count", "is_fraud")


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Repeatable 70/30 split of the training rows by payment id."""
    rows = M.training_rows(archive(spark, root), keep=("txn_id",))
    return rows.withColumn("side", M.hash_side(F.col("txn_id"), int(DEFAULT_FOREST.train_fraction * 100)))


def random_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded random 70/30 split of the training rows."""
    rows = M.training_rows(archive(spark, root), keep=("txn_id",))
    return M.label_random_split(rows, DEFAULT_FOREST.train_fraction, DEFAULT_FOREST.split_seed)


def feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Model input vectors (amount, hour, score, key type) and labels of the training rows."""
    return M.feature_arrays(training_rows(spark, root))


def model_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(prepare(spark), root, MODEL_RUNS)


def latest_model_version(spark: SparkSession, root: str) -> DataFrame:
    """Newest finished version per registered model name."""
    return M.latest_registered(model_runs(spark, root))


def model_quality_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Published model versions that scored worse than the version before them."""
    return M.quality_regressions(model_runs(spark, root))


def _nightly_run(spark: SparkSession, root: str, runs: DataFrame) -> tuple[M.ModelRegistry, dict]:
    """Train on the archive under ``root`` into a new registry that continues ``runs``, and note the registry where
    scoring jobs of any process look for it."""
    registry = M.ModelRegistry(spark, work_path(spark, "registry"), history=runs)
    run = M.train_and_publish(archive(spark, root), registry, MODEL_NAME, DEFAULT_FOREST)
    (spark.createDataFrame([(registry.root, time.time_ns())], REGISTRIES).coalesce(1)
          .write.mode("append").parquet(kept_path(spark, "registries", root)))
    return registry, run


# Registries written for one folder of tables, and when.
REGISTRIES = "registry string, written long"


def nightly_fraud_training(spark: SparkSession, root: str) -> DataFrame:
    """Fit the forest on the whole archive, measure holdout PR-AUC, publish the next version."""
    _, run = _nightly_run(spark, root, model_runs(spark, root))
    return spark.createDataFrame([run], M.RUN_SCHEMA).select(
        "model_name", "version", "num_trees", "max_depth", "train_rows", "test_rows", "pr_auc")


def trained_registry(spark: SparkSession, root: str) -> M.ModelRegistry:
    """The registry with the model that the nightly job saved last; without one, the job runs first."""
    notes = kept_path(spark, "registries", root)
    make_folder(spark, notes)
    newest = lambda: spark.read.schema(REGISTRIES).parquet(notes).agg(F.max_by("registry", "written")).first()[0]
    if newest() is None:
        nightly_fraud_training(spark, root)
    return M.ModelRegistry(spark, newest(), history=model_runs(spark, root))


def score_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Fit on the repeatable train side and score every test-side row."""
    split = holdout_split(spark, root)
    model = M.fit_forest(split.filter(F.col("side") == "train"), DEFAULT_FOREST)
    test = split.filter(F.col("side") == "test")
    return M.score(model, test).select("txn_id", "is_fraud", "probability", "prediction")


def score_with_latest_model(spark: SparkSession, root: str) -> DataFrame:
    """Score every accepted request with the newest saved model, loaded once."""
    _, model = trained_registry(spark, root).load_latest(MODEL_NAME)
    accepted = R.accepted_requests(validated_requests(spark, root))
    return M.score(model, accepted).select("request_id", "probability", "prediction")


def score_payment_requests(spark: SparkSession, root: str) -> DataFrame:
    """The decision service as a batch job.

    Validates requests (rejected ones are written apart), looks up the cached velocity count at each
    arrival, predicts with the newest model, applies the override, writes the decisions and publishes
    every accepted request back to the payment feed sink.
    """
    _, model = trained_registry(spark, root).load_latest(MODEL_NAME)
    out = work_path(spark, "decision_service")
    validated = validated_requests(spark, root)
    validated.filter(~F.col("accepted")).select("request_id", "received_at", "body", "failed") \
             .write.mode("errorifexists").parquet(f"{out}/rejected")
    decided = decide_requests(model, looked_up_requests(spark, root, with_status=False))
    decided.write.mode("errorifexists").parquet(f"{out}/decisions")
    decisions = spark.read.parquet(f"{out}/decisions")
    R.encode_scored_events(decisions).select("request_id", "value") \
     .write.mode("errorifexists").parquet(f"{out}/published")
    return decisions.select("request_id", *R.REQUEST_FIELDS, "fraud_alert", "action", "recent_count", "reason")


def decide_requests(model, looked_up: DataFrame, threshold: int = DEFAULT_PROFILE.threshold) -> DataFrame:
    """Model class plus the velocity override for requests that carry ``recent_count``."""
    return D.apply_velocity_rule(M.score(model, looked_up), threshold)


def replay_decisions_with_model(spark: SparkSession, root: str) -> DataFrame:
    """Backtest full decisions on past valid payments: model class plus replayed velocity override."""
    _, model = trained_registry(spark, root).load_latest(MODEL_NAME)
    valid = materialize(valid_feed_payments(spark, root))
    replayed = vel.replay_recent_counts(valid, "key_type", DEFAULT_PROFILE)
    scorable = replayed.filter(~F.isnan("amount") & F.col("txn_hour").isNotNull() & F.col("origin_score").isNotNull())
    decided = D.apply_velocity_rule(M.score(model, scorable), DEFAULT_PROFILE.threshold)
    return decided.select("msg_id", "recent_count", "prediction", "fraud_alert", "reason")


def model_input_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per day and model input, how far the accepted scoring requests lie from the data the model is trained on."""
    accepted = R.accepted_requests(validated_requests(spark, root)).withColumn("request_date", F.to_date("received_at"))
    return M.input_drift(training_rows(spark, root), accepted, "request_date")


def record_training_run(spark: SparkSession, root: str, runs: DataFrame | None = None) -> DataFrame:
    """Run the nightly training once and return the run table with it: every earlier run unchanged and one row more.

    ``runs`` are the earlier runs, by default those of the folder.
    """
    runs = model_runs(spark, root) if runs is None else runs
    registry, _ = _nightly_run(spark, root, runs)
    return runs.unionByName(registry.runs().select(*runs.columns))


def weekly_retraining_backtest(spark: SparkSession, root: str) -> DataFrame:
    """For each week of history, the PR-AUC of a forest trained on everything before it."""
    return M.weekly_backtest(M.training_rows(archive(spark, root), keep=("event_time",)))


def decision_policy_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What the model alone, the velocity rule alone and both together would have blocked of the labelled live
    payments."""
    labels = valid_feed_payments(spark, root).filter(F.col("is_fraud").isin(0, 1)).select("msg_id", "is_fraud")
    return D.policy_outcomes(replay_decisions_with_model(spark, root).join(labels, "msg_id"))


def velocity_feature_training(spark: SparkSession, root: str) -> DataFrame:
    """Compare the holdout PR-AUC of the forest with and without the replayed velocity count as a fifth input."""
    rows = training_rows_with_velocity(spark, root)
    split = materialize(rows.withColumn("side", M.hash_side(F.col("txn_id"), int(DEFAULT_FOREST.train_fraction * 100))))
    train, test = (split.filter(F.col("side") == side) for side in ("train", "test"))
    M.require_two_classes(M.label_counts(train).collect())
    sizes = train.count(), test.count()
    areas = {}
    for name, features in (("base", M.MODEL_FEATURES), ("velocity", (*M.MODEL_FEATURES, "recent_count"))):
        model = M.fit_forest(train, DEFAULT_FOREST, features)
        areas[name] = len(features), M.exact_pr_auc(M.score(model, test), "probability").first()[0]
    base = areas["base"][1]
    out = [(name, count, *sizes, area, None if area is None else area - base) for name, (count, area) in areas.items()]
    return spark.createDataFrame(out, "model string, feature_count int, train_rows long, test_rows long, pr_auc double, "
                                      "pr_auc_gain double")


def tune_fraud_forest(spark: SparkSession, root: str, runs: str | None = None) -> DataFrame:
    """Choose the forest's tree count and depth by cross-validation on the train side and measure the choice on the
    holdout. Every combination is recorded in the run table of the registry folder ``runs``."""
    registry = M.ModelRegistry(spark, runs or work_path(spark, "tuning"))
    return tuning.tune_forest(holdout_split(spark, root), registry, f"{MODEL_NAME}_tuning")
