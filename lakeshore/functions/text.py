"""Expressions over plain text: numbers, CSV fields, paths and labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A[+-]?\d++\z"
_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_CSV_FIELD = r'(?>"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'


def parse_integer(text: Column) -> Column:
    """Parse a base-10 string as a 64-bit integer, or return null if invalid."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, or return null if invalid.

    Unlike a plain cast, this rejects values such as ``NaN`` and ``1d``.
    """
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def csv_fields(line: Column) -> Column:
    """Split an RFC 4180 line into unquoted fields, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        inner = field.substr(F.lit(2), F.length(field) - 2)
        unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD}),"))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z"),
        F.transform(fields, unquote),
    )


def file_name(path: Column | str) -> Column:
    """Return the part of a path after its last slash."""
    return F.substring_index(path, "/", -1)


def first_matching_label(conditions: Mapping[str, Column | str]) -> Column:
    """Return the first label whose condition is true, or null. Conditions may be SQL strings."""
    return F.coalesce(*_label_expressions(conditions))


def all_matching_labels(conditions: Mapping[str, Column | str]) -> Column:
    """Return an array of the labels whose conditions are true, in the order given."""
    return F.array_compact(F.array(*_label_expressions(conditions))).cast(
        "array<string>"
    )


def _label_expressions(conditions: Mapping[str, Column | str]) -> list[Column]:
    return [
        F.when(F.expr(condition) if isinstance(condition, str) else condition, label)
        for label, condition in conditions.items()
    ]
