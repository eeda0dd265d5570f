"""Batch and streaming readers of the project's Parquet tables.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Readers stay lazy: Catalyst prunes the
columns a job uses and pushes its filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAYMENT_FEED = "payment_feed"
PAYMENT_ARCHIVE = "payment_archive"
SCORE_REQUESTS = "score_requests"
DECISION_LOG = "decision_log"
CACHE_WRITES = "cache_writes"
MODEL_RUNS = "model_runs"

FEED_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("feed_partition", T.IntegerType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

DECISION_LOG_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("decided_at", T.TimestampType()),
    T.StructField("fraud_alert", T.BooleanType()),
    T.StructField("action", T.StringType()),
    T.StructField("recent_count", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("model_version", T.LongType()),
])

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("amount", T.DoubleType()),
    T.StructField("txn_hour", T.IntegerType()),
    T.StructField("origin_score", T.IntegerType()),
    T.StructField("key_type", T.IntegerType()),
    T.StructField("is_fraud", T.IntegerType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("txn_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("dest_key", T.StringType()),
])

STREAM_SCHEMAS = {
    PAYMENT_FEED: FEED_SCHEMA,
    SCORE_REQUESTS: REQUEST_SCHEMA,
    DECISION_LOG: DECISION_LOG_SCHEMA,
    PAYMENT_ARCHIVE: ARCHIVE_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``; an unreadable table raises."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` as a file stream with its fixed schema.

    The table may be one file or a folder of part files. A file stream takes folders and patterns, so the name
    is given as a pattern that only this table matches; files landing later are picked up in modification order.
    """
    reader = spark.readStream.schema(STREAM_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parque[t]")


def stream_folder(spark: SparkSession, folder: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Read every Parquet file landing in ``folder`` as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def kafka_source_options(bootstrap: str, topic: str, *, starting_offsets: str = "latest",
                         fail_on_data_loss: bool = False, username: str | None = None,
                         password: str | None = None) -> dict[str, str]:
    """Options for ``readStream.format("kafka")`` on the payment topic, with SCRAM login when given."""
    options = {
        "kafka.bootstrap.servers": bootstrap,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    options.update(kafka_auth_options(username, password))
    return options


def kafka_sink_options(bootstrap: str, topic: str, *, username: str | None = None,
                       password: str | None = None) -> dict[str, str]:
    """Options for ``writeStream.format("kafka")`` to a payment or dead-letter topic."""
    return {"kafka.bootstrap.servers": bootstrap, "topic": topic, **kafka_auth_options(username, password)}


def kafka_auth_options(username: str | None, password: str | None) -> dict[str, str]:
    if not username:
        return {}
    jaas = ('org.apache.kafka.common.security.scram.ScramLoginModule required '
            f'username="{username}" password="{password or ""}";')
    return {
        "kafka.security.protocol": "SASL_PLAINTEXT",
        "kafka.sasl.mechanism": "SCRAM-SHA-512",
        "kafka.sasl.jaas.config": jaas,
    }
