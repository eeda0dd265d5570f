"""Connected components of large link tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudflow.session import materialize


def connected(links: DataFrame, keep: Callable[[DataFrame], DataFrame] = materialize) -> DataFrame:
    """One row per node that has links to others: ``node`` and ``root``, the least node it is connected to. Least nodes
    themselves have no row.

    ``links`` has columns ``a`` and ``b``. Each round ties every node's larger neighbours to its least one, then
    every node and its smaller neighbours to theirs; a few rounds turn every component into a star. Rounds work
    on links alone, so no component is ever gathered in one place. ``keep`` writes a round's links to the shared folder
    and reads them back.
    """
    links = keep(_ordered(links))
    seen = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = _ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        links = keep(_ordered(larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                              .unionAll(least.toDF("a", "b"))))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.toDF("node", "root")
        seen = now


def _ordered(links: DataFrame) -> DataFrame:
    """Links from the larger to the smaller node, each once."""
    return (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct())
