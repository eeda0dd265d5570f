"""Typed reading of JSON fields with exact type rules.

Payloads are parsed once with ``from_json`` into one VARIANT per field. A variant remembers the JSON
type of its value, so each reader can accept exactly the JSON types a field allows: an integer field
rejects ``3.0`` and ``"3"``, a number field rejects ``"1.5"``, a text field rejects numbers. Parsing
stops at the end of the first JSON object, so trailing junk is ignored, and a bare ``NaN`` token reads
as a number. Everything stays inside Spark's JSON parser and whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT_COLUMN = "_corrupt_record"
INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1


def parse_object(text: Column, fields: Iterable[str]) -> Column:
    """Parse ``text`` into a struct holding one VARIANT per named field, plus the corrupt-record text.

    The struct is null for empty or null text. ``CORRUPT_COLUMN`` is set when the text does not start
    with a JSON object (a cut-off object, an array, a bare value or plain text); then every field is
    null.
    """
    ddl = ", ".join(f"`{name}` VARIANT" for name in fields) + f", `{CORRUPT_COLUMN}` STRING"
    return F.from_json(text, ddl, {"columnNameOfCorruptRecord": CORRUPT_COLUMN, "mode": "PERMISSIVE"})


def json_type(value: Column) -> Column:
    """The JSON type of a variant as Spark names it: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, ..."""
    return F.schema_of_variant(value)


def is_json_number(value: Column) -> Column:
    kind = json_type(value)
    return kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | kind.startswith("DECIMAL")


def is_json_integer(value: Column) -> Column:
    return json_type(value).isin("BIGINT", "INT", "SMALLINT", "TINYINT")


def json_double(value: Column) -> Column:
    """Any JSON number as a double (integers widen, a bare NaN stays NaN); null for other types."""
    return F.when(is_json_number(value), value.try_cast("double"))


def json_long(value: Column) -> Column:
    """A JSON integer within 64-bit range; null otherwise."""
    return F.when(is_json_integer(value), value.try_cast("bigint"))


def json_string(value: Column) -> Column:
    """A JSON string, unchanged; null for numbers and other types."""
    return F.when(json_type(value) == "STRING", value.try_cast("string"))


# A decimal number inside a JSON string: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
NUMBER_TYPES = ("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")


def number_or_decimal_text(value: Column, kind: Column, trimmed_text: Column) -> Column:
    """A JSON number, or a JSON string holding a decimal number once trimmed, as a double.

    ``kind`` is the value's JSON type (:func:`json_type`) and ``trimmed_text`` its text when it is a
    string, both computed beforehand so they are evaluated once.
    """
    numeric = kind.isin(*NUMBER_TYPES) | kind.startswith("DECIMAL")
    return (F.when(numeric, value.try_cast("double"))
             .when(trimmed_text.rlike(DECIMAL_TEXT), trimmed_text.try_cast("double")))


def whole_int(number: Column) -> Column:
    """``number`` as an int when it is a whole number within 32-bit range, else null."""
    whole = (number == F.floor(number)) & (number >= INT32_MIN) & (number <= INT32_MAX)
    return F.when(whole, number.cast("int"))


def trim_space(text: Column) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")
