"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime, timezone

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("payment_feed", "payment_archive", "score_requests", "decision_log", "cache_writes", "model_runs")


def data_root(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1, or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(root, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    """Collect with timestamps as epoch microseconds, so no local time zone gets involved."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.columns, [tuple(r) for r in df.select(*cols).collect()]


def normalize(value):
    """A hashable, comparable form of a collected value (NaN equals NaN, times in microseconds)."""
    return _norm(value)


def _norm(value):
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
        return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
    if isinstance(value, date):
        return value.isoformat()
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def assert_same_rows(spark_df: DataFrame, root: str, sql: str, check_names: bool = True) -> int:
    """Assert equal multisets of rows (and column names); returns the row count."""
    s_names, s_rows = spark_rows(spark_df)
    d_names, d_rows = duckdb_rows(root, sql)
    if check_names:
        assert s_names == d_names, (s_names, d_names)
    left = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    right = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    only_spark = list((left - right).elements())[:5]
    only_duck = list((right - left).elements())[:5]
    assert left == right, f"spark-only {only_spark} duckdb-only {only_duck} ({len(s_rows)} vs {len(d_rows)} rows)"
    return len(s_rows)
