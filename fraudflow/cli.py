"""Command line for the long-running and scheduled jobs.

    python -m fraudflow.cli ingest --landing s3a://feed/landing --out s3a://fraud/ingest
    python -m fraudflow.cli ingest --kafka broker:9092 --topic payments --dlq-topic payments-dlq --out ...
    python -m fraudflow.cli train --archive s3a://fraud/ingest/archive --registry s3a://fraud/registry
    python -m fraudflow.cli score --requests s3a://api/requests --cache-log s3a://cache/writes \\
        --registry s3a://fraud/registry --out s3a://fraud/scoring
    python -m fraudflow.cli score --requests s3a://api/requests --ingested s3a://fraud/ingest \\
        --registry s3a://fraud/registry --out s3a://fraud/scoring --kafka broker:9092 --topic payments

``ingest`` runs the three-sink streaming job until any sink stops; ``train`` is the nightly job;
``score`` runs the scoring stream with the newest model and the counts of a cache log or of an ingest job. ``--once`` drains what has landed and stops.
"""

from __future__ import annotations

import argparse
import json
import os

from fraudflow.config import DEFAULT_FOREST, MODEL_NAME
from fraudflow.operators.cache import parse_cache_writes
from fraudflow.operators.model import ModelRegistry, train_and_publish
from fraudflow.session import build_session
from fraudflow.sources.tables import (FEED_SCHEMA, REQUEST_SCHEMA, kafka_sink_options, kafka_source_options,
                                      stream_folder)
from fraudflow.streaming import ingest_job, scoring_job
from fraudflow.streaming.runner import await_all, await_any_then_stop
from fraudflow.streaming.store import BatchTable


def _ingest(spark, args) -> None:
    paths = ingest_job.IngestPaths(args.out)
    if args.kafka:
        options = kafka_source_options(args.kafka, args.topic, starting_offsets=args.starting_offsets,
                                       username=os.environ.get("FEED_USER"),
                                       password=os.environ.get("FEED_PASSWORD"))
        # A message id unique across topic partitions: partition * 2^40 + offset.
        raw = spark.readStream.format("kafka").options(**options).load().selectExpr(
            "CAST(partition AS BIGINT) * 1099511627776 + offset AS msg_id", "value")
        dlq = kafka_sink_options(args.kafka, args.dlq_topic, username=os.environ.get("FEED_USER"),
                                 password=os.environ.get("FEED_PASSWORD"))
        queries = ingest_job.start_ingest(spark, raw, paths, available_now=args.once,
                                          dead_letter_format="kafka", dead_letter_options=dlq)
    else:
        raw = stream_folder(spark, args.landing, FEED_SCHEMA)
        queries = ingest_job.start_ingest(spark, raw, paths, available_now=args.once)
    (await_all if args.once else lambda qs: await_any_then_stop(spark, qs))(queries)


def _train(spark, args) -> None:
    history = spark.read.parquet(args.runs) if args.runs else None
    registry = ModelRegistry(spark, args.registry, history=history)
    run = train_and_publish(spark.read.parquet(args.archive), registry, args.name, DEFAULT_FOREST)
    print(json.dumps(run, default=str))


def _score(spark, args) -> None:
    _, model = ModelRegistry(spark, args.registry).load_latest(args.name)
    snapshots = BatchTable(spark, ingest_job.IngestPaths(args.ingested).snapshots) if args.ingested else None

    def writes():
        return scoring_job.feature_writes(snapshots) if snapshots else parse_cache_writes(spark.read.parquet(args.cache_log))

    def send(messages):
        sink = kafka_sink_options(args.kafka, args.topic, username=os.environ.get("FEED_USER"),
                                  password=os.environ.get("FEED_PASSWORD"))
        messages.write.format("kafka").options(**sink).save()

    requests = stream_folder(spark, args.requests, REQUEST_SCHEMA)
    query = scoring_job.start_scoring(spark, requests, writes, model, scoring_job.ScoringPaths(args.out),
                                      available_now=args.once, publish=send if args.kafka else None)
    (await_all if args.once else lambda qs: await_any_then_stop(spark, qs))([query])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fraudflow")
    sub = parser.add_subparsers(dest="command", required=True)
    ingest = sub.add_parser("ingest", help="streaming ingest: dead letters, archive, feature snapshots")
    ingest.add_argument("--landing", help="folder of landing Parquet files with msg_id and value")
    ingest.add_argument("--kafka", help="bootstrap servers; read the topic instead of a folder")
    ingest.add_argument("--topic", default="payments")
    ingest.add_argument("--dlq-topic", default="payments-dlq")
    ingest.add_argument("--starting-offsets", default="latest", help="where a new Kafka job begins")
    ingest.add_argument("--out", required=True)
    ingest.add_argument("--once", action="store_true")
    train = sub.add_parser("train", help="nightly training over the whole archive")
    train.add_argument("--archive", required=True)
    train.add_argument("--registry", required=True)
    train.add_argument("--runs", help="earlier run table; versions continue after its newest")
    train.add_argument("--name", default=MODEL_NAME)
    score = sub.add_parser("score", help="scoring stream over arriving requests")
    score.add_argument("--requests", required=True)
    counts = score.add_mutually_exclusive_group(required=True)
    counts.add_argument("--cache-log", help="write log of the feature cache")
    counts.add_argument("--ingested", help="output folder of the ingest job, whose published counts are served")
    score.add_argument("--kafka", help="bootstrap servers; scored requests are sent to the topic too")
    score.add_argument("--topic", default="payments")
    score.add_argument("--registry", required=True)
    score.add_argument("--name", default=MODEL_NAME)
    score.add_argument("--out", required=True)
    score.add_argument("--once", action="store_true")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"fraudflow-{args.command}", rocksdb_state=args.command != "train")
    {"ingest": _ingest, "train": _train, "score": _score}[args.command](spark, args)


if __name__ == "__main__":
    main()
