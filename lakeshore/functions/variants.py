"""Expressions over JSON values stored as variants.

Unlike ``from_json``, variants distinguish a missing field from an explicit null, and a number
from a numeric string.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshore.functions.text import parse_decimal

_END_SENTINEL = uuid.uuid4().hex[:16]


def parse_json_strict(text: Column, data_type: str = "variant") -> Column:
    """Parse text as exactly one JSON value of ``data_type``, or return null if invalid.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array with a trailing sentinel, and accepted only if the sentinel is the second element.
    """

    def extract_value(pair: Column) -> Column:
        is_single_value = F.try_variant_get(pair, "$[1]", "string") == _END_SENTINEL
        return F.when(is_single_value, F.try_variant_get(pair, "$[0]", data_type))

    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]')))
    return F.transform(F.array(pair), extract_value)[0]


def has_value(value: Column) -> Column:
    """Return true unless the field is missing or a JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def string_or_null(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def integer_only(value: Column) -> Column:
    """Return a JSON integer that fits in 64 bits, or null for anything else, including ``2.0``."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.cast("bigint"))


def number_only(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def coerce_integer(value: Column) -> Column:
    """Truncate a number toward zero, or convert a boolean or integer string; otherwise null."""
    integer = value.try_cast("bigint")
    # The cast clamps the double 2**63 to the maximum bigint instead of returning null.
    is_double = F.schema_of_variant(value) == "DOUBLE"
    return F.when(is_double, F.nullif(integer, F.lit(2**63 - 1))).otherwise(integer)


def coerce_number(value: Column) -> Column:
    """Convert a number, boolean or numeric string to a double; otherwise return null."""
    parsed_number = parse_decimal(F.trim(value.cast("string")))
    is_string = F.schema_of_variant(value) == "STRING"
    return F.when(is_string, parsed_number).otherwise(value.try_cast("double"))
