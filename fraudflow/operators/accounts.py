"""What the archive tells about paying accounts: each one's history at every payment, and groups of accounts whose
fraudulent payments went to the same payees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudflow.functions.time import MICROS, micros
from fraudflow.operators.components import connected
from fraudflow.operators.distinct_keys import with_payee_key
from fraudflow.operators.totals import in_ranges, with_history


def usable_amount() -> Column:
    """The amount where it is finite and above 0, else null. NaN sorts above infinity."""
    return F.when((F.col("amount") > 0) & (F.col("amount") < float("inf")), F.col("amount"))


def account_history(archive: DataFrame) -> DataFrame:
    """Per archived payment, what its account had done strictly before it.

    Equal rows are one payment; rows without an account are left out, and payments at the same instant do not see each
    other. ``prior_payments`` counts the earlier payments, ``prior_mean_amount`` averages their usable amounts,
    ``seconds_since_last`` is the time since the newest one and ``new_payee`` tells that none went to the same payee key
    (null without a key). Payments are dealt by ranges of account and time, so an account's history may span many tasks.
    """
    rows = with_payee_key(archive.filter(F.col("account_id").isNotNull()).dropDuplicates())
    ranged = in_ranges(rows.select("txn_id", "account_id", "event_time", "payee_key", micros(F.col("event_time")).alias("_t"),
                                   F.lit(1).cast("long").alias("_one"), usable_amount().alias("_amount"))
                           .withColumn("_usable", F.col("_amount").isNotNull().cast("long")), "account_id", "_t")
    history = with_history(ranged, "_t", ("account_id",), newest="_last",
                           totals={"prior_payments": "_one", "_prior_usable": "_usable", "_prior_amount": "_amount"})
    first_use = (ranged.filter(F.col("payee_key").isNotNull()).groupBy("account_id", "payee_key")
                       .agg(F.min("_t").alias("_first_use")))
    return history.join(first_use, ["account_id", "payee_key"], "left").select(
        "txn_id", "account_id", "event_time", "prior_payments",
        F.try_divide("_prior_amount", "_prior_usable").alias("prior_mean_amount"),
        ((F.col("_t") - F.col("_last")) / F.lit(float(MICROS))).alias("seconds_since_last"),
        (F.col("_first_use") == F.col("_t")).alias("new_payee"))


def ring_payments(archive: DataFrame) -> DataFrame:
    """The payments that can tie accounts together: fraud with an account and a payee key, equal rows once."""
    fraud = archive.filter((F.col("is_fraud") == 1) & F.col("account_id").isNotNull() & F.col("dest_key").isNotNull())
    return (with_payee_key(fraud.dropDuplicates()).filter(F.col("payee_key") != "")
            .select("account_id", "payee_key", "event_time", usable_amount().alias("amount")))


def ring_members(payments: DataFrame) -> DataFrame:
    """``ring_id`` and ``account_id`` of every account that shares payees with another one, directly or through others.

    A ring is named by its smallest account. Every payee key ties its accounts to the smallest of them, so a key that
    thousands of accounts paid gives as many links, not pairs.
    """
    paid = payments.select("account_id", "payee_key").distinct()
    least = paid.groupBy("payee_key").agg(F.min("account_id").alias("b"))
    found = connected(paid.join(least, "payee_key").select(F.col("account_id").alias("a"), "b"))
    return (found.select(F.col("root").alias("ring_id"), F.col("node").alias("account_id"))
                 .unionAll(found.select("root", "root").distinct()))


def ring_summary(payments: DataFrame, members: DataFrame) -> DataFrame:
    """Size, loss and time span of each ring."""
    return payments.join(members, "account_id").groupBy("ring_id").agg(
        F.count_distinct("account_id").alias("accounts"), F.count_distinct("payee_key").alias("payee_keys"),
        F.count(F.lit(1)).alias("payments"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"),
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"))
