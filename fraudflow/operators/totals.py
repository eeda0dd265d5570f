"""Running totals over tables of any size.

A window without partition columns sorts everything in one task. Here rows are dealt by ranges of the order, every
range adds up its own rows, and only one total per range is carried on to the next ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudflow.session import materialize


def in_ranges(rows: DataFrame, *order) -> DataFrame:
    """``rows`` dealt by ranges of ``order``, with the number of each row's range as ``_range``. Rows equal in the order
    share a range."""
    return materialize(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))


def with_running_totals(ranged: DataFrame, order: list, totals: dict[str, str], by: tuple[str, ...] = ()) -> DataFrame:
    """Adds sums over all rows up to and with the current one in ``order``, equal ones included.

    ``ranged`` comes from :func:`in_ranges` over the same order; ``totals`` maps new columns to those they add up; with
    ``by``, each group (of columns without nulls) has totals of its own.
    """
    within = Window.partitionBy("_range", *by).orderBy(*order)
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("_range", *by).agg(*[F.sum(column).alias(f"_{name}") for name, column in totals.items()])
    before = sums.select("_range", *by, *[F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}")
                                         for name in totals])
    added = ranged.select("*", *[F.sum(column).over(within).alias(name) for name, column in totals.items()])
    return added.join(before, ["_range", *by]).select(
        *ranged.columns, *[(F.col(name) + F.col(f"_{name}")).alias(name) for name in totals])


def with_history(ranged: DataFrame, order: str, by: tuple[str, ...], totals: dict[str, str], newest: str) -> DataFrame:
    """Adds sums over the rows of the same group strictly before the current one, and the last ``order`` among them as
    ``newest`` (null without any).

    ``ranged`` comes from :func:`in_ranges` over ``by`` and the whole-number column ``order``; groups have no nulls.
    """
    within = Window.partitionBy("_range", *by).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("_range", *by).agg(F.max(order).alias(f"_{newest}"),
                                             *[F.sum(column).alias(f"_{name}") for name, column in totals.items()])
    before = sums.select("_range", *by, F.max(f"_{newest}").over(earlier).alias(f"_{newest}"),
                         *[F.sum(f"_{name}").over(earlier).alias(f"_{name}") for name in totals])
    added = ranged.select("*", F.max(order).over(within).alias(newest),
                          *[F.sum(column).over(within).alias(name) for name, column in totals.items()])
    none = F.lit(0)
    return added.join(before, ["_range", *by]).select(
        *ranged.columns, F.coalesce(newest, f"_{newest}").alias(newest),
        *[(F.coalesce(name, none) + F.coalesce(f"_{name}", none)).alias(name) for name in totals])
