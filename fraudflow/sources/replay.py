"""Replay a stored table as a stream: land it in a folder as files that arrive in order.

File streams pick up files in modification order, so writing the table in ``parts`` consecutive
chunks of ``order_col`` (one parallel write per chunk) makes a stream over the folder read the chunks in
that order, a few files per micro-batch when ``maxFilesPerTrigger`` is set. Used to backfill streaming jobs from
history and to exercise restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def chunk_bounds(df: DataFrame, order_col: str, parts: int) -> list:
    """``parts + 1`` increasing boundaries of ``order_col`` (approximate quantiles, ends exact)."""
    probs = [i / parts for i in range(1, parts)]
    inner = df.approxQuantile(order_col, probs, 0.001) if probs else []
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    bounds = sorted({lo, *inner, hi})
    return bounds if len(bounds) > 1 else bounds * 2


def land_in_order(df: DataFrame, folder: str, order_col: str, parts: int = 4,
                  first_part: int = 0, last_part: int | None = None, bounds: list | None = None) -> list:
    """Append chunks ``first_part`` to ``last_part`` (inclusive) of ``df`` to ``folder`` in order.

    Returns the boundaries used, so later chunks can be landed in another call.
    """
    bounds = bounds or chunk_bounds(df, order_col, parts)
    count = len(bounds) - 1
    last = count - 1 if last_part is None else min(last_part, count - 1)
    col = F.col(order_col)
    for i in range(first_part, last + 1):
        upper = col <= bounds[i + 1] if i == count - 1 else col < bounds[i + 1]
        chunk = df.filter((col >= bounds[i]) & upper) if i else df.filter(upper)
        chunk.write.mode("append").parquet(folder)
    return bounds
