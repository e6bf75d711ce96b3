"""UTC date and timestamp expressions, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_DATE_AND_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?"
_OFFSET = r"(?:Z|[+-]\d\d:\d\d)"

# Regex replacements that normalize lenient timestamp formats to the strict format.
_NORMALIZATION_RULES = (
    (r"\A(.{10})\z", "$1T00:00"),
    (r"\A(.{10}) ", "$1T"),
    (r"(T\d\d:\d\d)(?=[Z+-]|\z)", "$1:00"),
    (r"(T.*[+-]\d\d)(\d\d)\z", "$1:$2"),
)

# Epoch microseconds immediately before year 1 and immediately after year 9999.
_OUT_OF_RANGE_MICROS = (-62_135_596_800_000_001, 253_402_300_800_000_000)


def parse_timestamp(text: Column, lenient: bool = False) -> Column:
    """Parse ``YYYY-MM-DDThh:mm:ss[.fraction][Z|+hh:mm|-hh:mm]``, or return null if invalid.

    The offset defaults to UTC. ``lenient`` also accepts date-only values, a space instead of the
    T, missing seconds and offsets without a colon.
    """
    for pattern, replacement in _NORMALIZATION_RULES if lenient else ():
        text = F.regexp_replace(text, pattern, replacement)
    with_offset = F.when(text.rlike(_DATE_AND_TIME + _OFFSET + r"\z"), text).when(
        text.rlike(_DATE_AND_TIME + r"\z"), F.concat(text, F.lit("Z"))
    )
    instant = with_offset.try_cast("timestamp")
    # An offset can shift a placeholder such as 0001-01-01 outside the supported date range.
    lower_bound, upper_bound = (
        F.timestamp_micros(F.lit(micros)) for micros in _OUT_OF_RANGE_MICROS
    )
    instant = F.nullif(F.greatest(instant, lower_bound), lower_bound)
    return F.nullif(F.least(instant, upper_bound), upper_bound)


def period_index(instant: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, from 0 at the epoch."""
    return F.floor(F.unix_seconds(instant) / period_seconds)


def utc_date(instant: Column | str) -> Column:
    return F.date_from_unix_date(period_index(instant, SECONDS_PER_DAY).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(period_index(instant, 3600) * 3600)


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of the given date in UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def date_literals(days: Iterable[date]) -> list[Column]:
    """Build sorted literals for dates read from data. ``lit`` rejects dates before year 1000."""
    return [F.expr(f"DATE '{day.isoformat()}'") for day in sorted(days)]


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, unaffected by daylight saving time."""
    return F.unix_micros(end) - F.unix_micros(start)
