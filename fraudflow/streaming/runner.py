"""Running groups of streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def with_trigger(writer: DataStreamWriter, interval: str | None, available_now: bool) -> DataStreamWriter:
    """``availableNow`` drains what has landed and stops (backfills, tests); otherwise a
    processing-time trigger, or as fast as data arrives when ``interval`` is None."""
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def await_any_then_stop(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Block until one query stops or fails, then stop the rest; a failure is re-raised."""
    try:
        spark.streams.awaitAnyTermination()
    finally:
        stop_all(queries)
    raise_failure(queries)


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query to finish (``availableNow`` runs). The first failure stops the rest and is re-raised."""
    try:
        while any(query.isActive for query in queries):
            raise_failure(queries)
            for query in queries:
                query.awaitTermination(1)
    finally:
        stop_all(queries)
    raise_failure(queries)


def stop_all(queries: list[StreamingQuery]) -> None:
    for query in queries:
        if query.isActive:
            query.stop()


def raise_failure(queries: list[StreamingQuery]) -> None:
    for query in queries:
        error = query.exception()
        if error is not None:
            raise error


def last_emitted(updates: DataFrame, key: list[str], value_cols: list[str], order_col: str = "written") -> DataFrame:
    """Reduce update-mode output to the last value emitted per key (never sum the updates).

    A query that begins anew numbers its batches from 0 again, so the time of writing decides, not the batch.
    """
    best = F.max_by(F.struct(*value_cols), F.col(order_col))
    return updates.groupBy(*key).agg(best.alias("v")).select(*key, *[F.col(f"v.{c}").alias(c) for c in value_cols])
