"""Text normalisation of keys, logged decisions and cached counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudflow.config import FEATURE_KEY_PREFIX, FEATURE_KEY_SUFFIX
from fraudflow.functions.json import trim_space

# A cached value reads as a count when it is an optional sign followed by decimal digits.
COUNT_TEXT = r"^[+-]?[0-9]+$"
FEATURE_KEY_PATTERN = r"^feature_store:tipo_chave:(-?[0-9]+):qtd_5min$"


def payee_key(dest_key: Column) -> Column:
    """Payee keys compare after trimming white space and lower-casing; punctuation still matters."""
    return F.lower(trim_space(dest_key))


def normalize_action(action: Column) -> Column:
    return F.upper(trim_space(action))


def normalize_reason(reason: Column) -> Column:
    return F.regexp_replace(F.lower(trim_space(reason)), " ", "_")


def feature_key(key_type: Column) -> Column:
    """The feature-store key of a key type's five-minute count."""
    return F.concat(F.lit(FEATURE_KEY_PREFIX), key_type.cast("string"), F.lit(FEATURE_KEY_SUFFIX))


def feature_key_type(key: Column) -> Column:
    """The key type k of a key written exactly as the five-minute count of k; null for other keys."""
    k = F.regexp_extract(key, FEATURE_KEY_PATTERN, 1).try_cast("int")
    return F.when(k.isNotNull() & (feature_key(k) == key), k)


def is_count_text(value: Column) -> Column:
    return F.coalesce(trim_space(value).rlike(COUNT_TEXT), F.lit(False))


def count_or_zero(value: Column) -> Column:
    """A cached value as a count: signed decimal digits after trimming, anything else reads as 0."""
    parsed = F.when(is_count_text(value), trim_space(value).try_cast("long"))
    return F.coalesce(parsed, F.lit(0).cast("long"))


def readable_count(value: Column) -> Column:
    """True when the cached value reads as a count (and fits in 64 bits)."""
    return is_count_text(value) & trim_space(value).try_cast("long").isNotNull()
