"""The corpus jobs over a folder of tables: (spark, folder) → DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudflow.llm import benchmarks, bpe, interactions, jaccard, licenses, mixing, nearest, passages, quality, secrets, suffixes
from fraudflow.sources.tables import read_table

DOCUMENTS = "documents"


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return bpe.token_digest(read_table(spark, root, DOCUMENTS), bpe.default_vocabulary())


def drop_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the sentences that stand in an earlier one."""
    return passages.drop_repeated_passages(read_table(spark, root, DOCUMENTS))


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document."""
    return secrets.secret_digest(read_table(spark, root, DOCUMENTS))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.mix_report(read_table(spark, root, DOCUMENTS))


def drop_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere."""
    return suffixes.drop_repeated_strings(read_table(spark, root, DOCUMENTS))


def link_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return jaccard.near_duplicates(read_table(spark, root, DOCUMENTS))


def find_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.notice_digest(read_table(spark, root, DOCUMENTS))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The twenty embeddings with the largest inner products for every twentieth one."""
    return nearest.top_products(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """The quality verdict on every document with the counts it rests on."""
    return quality.judge_quality(read_table(spark, root, DOCUMENTS), ["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that stand in passages of benchmark items."""
    return benchmarks.contamination_report(read_table(spark, root, DOCUMENTS), read_table(spark, root, "benchmark"))


def audit_filter_orders(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove from every source's documents in each order."""
    return interactions.interaction_audit(read_table(spark, root, DOCUMENTS), read_table(spark, root, "labels"))
