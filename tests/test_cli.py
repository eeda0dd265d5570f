"""The command-line jobs run end to end on landed files: ingest, then train on its archive, then
score requests with the new model."""

from fraudflow import cli
from fraudflow.sources.replay import land_in_order
from fraudflow.sources.tables import CACHE_WRITES, MODEL_RUNS, PAYMENT_FEED, SCORE_REQUESTS, read_table, table_path


def test_ingest_train_score(spark, sf001, tmp_path):
    landing, requests = str(tmp_path / "landing"), str(tmp_path / "requests")
    land_in_order(read_table(spark, sf001, PAYMENT_FEED), landing, "msg_id", parts=2)
    land_in_order(read_table(spark, sf001, SCORE_REQUESTS), requests, "request_id", parts=2)
    out = str(tmp_path / "ingest")
    cli.main(["ingest", "--landing", landing, "--out", out, "--once"])
    archive = spark.read.parquet(f"{out}/archive")
    assert archive.count() > 0 and archive.columns[:4] == ["amount", "txn_hour", "origin_score", "key_type"]

    registry = str(tmp_path / "registry")
    cli.main(["train", "--archive", f"{out}/archive", "--registry", registry,
              "--runs", table_path(sf001, MODEL_RUNS)])
    runs = spark.read.parquet(f"{registry}/runs").collect()
    assert len(runs) == 1 and 0.0 <= runs[0].pr_auc <= 1.0

    scoring = str(tmp_path / "scoring")
    cli.main(["score", "--requests", requests, "--cache-log", table_path(sf001, CACHE_WRITES),
              "--registry", registry, "--out", scoring, "--once"])
    decisions = spark.read.parquet(f"{scoring}/decisions")
    published = spark.read.parquet(f"{scoring}/published")
    assert decisions.count() == published.count() > 0
