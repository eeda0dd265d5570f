"""Session construction and the shared work folder jobs write their tables and checkpoints to."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every fraudflow job relies on: UTC times, adaptive execution with skew handling.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Streaming state kept in RocksDB (off-heap, spills to local disk) instead of the JVM heap, for jobs
# whose state grows with accounts or keys.
ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "fraudflow", conf: dict | None = None,
                  rocksdb_state: bool = False) -> SparkSession:
    """Create or reuse a session with the library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if rocksdb_state:
        conf = {**ROCKSDB_STATE, **(conf or {})}
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; payment times are UTC instants."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor reaches. Only a local session without the
    setting gets a fresh folder of its own, as tests do.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running fraudflow jobs")
    root = tempfile.mkdtemp(prefix="fraudflow-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/fraudflow/{name}-{uuid.uuid4().hex[:12]}"


def kept_path(spark: SparkSession, name: str, root: str) -> str:
    """A folder under the checkpoint root that all runs over the tables in ``root`` share."""
    return f"{checkpoint_root(spark)}/fraudflow/kept/{name}-{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and read it back with its lineage cut.

    Used where a job reads the same parsed rows in two branches: parsing raw payloads twice would
    cost far more than writing the few columns the job needs once, and a lost executor then
    recomputes from the written rows instead of from the raw feed.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
