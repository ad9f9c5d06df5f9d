"""String formatting for the SQL DATE, TIME, DATETIME and TIMESTAMP types.

Seconds are always included. Fractional seconds drop trailing zeros and are omitted when zero, so
10:15:00.120 becomes ``10:15:00.12``. Null inputs and years outside 1 to 9999 return null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    isnotnull,
    isnull,
    lit,
    raise_error,
    substring_index,
    when,
    year,
)

from changeflow.functions import clock

TEMPORAL_TYPES = ("DATE", "TIME", "DATETIME", "TIMESTAMP")
DEFAULT_ZONE = "Asia/Shanghai"


def format_date(days: Column) -> Column:
    """Format days since 1970-01-01 as ``yyyy-MM-dd`` in the proleptic Gregorian calendar."""
    return clock.date_from_days(days).cast("string")


def format_time(micros: Column, strict: bool = False) -> Column:
    """Format microseconds since midnight as ``HH:mm:ss[.f]``.

    A database TIME can be negative, or 24 hours or more. Such values never wrap around: they
    return null, or raise an error if ``strict`` is set.
    """
    timestamp_ntz = clock.wall_clock_from_micros(clock.time_of_day(micros))
    text = substring_index(timestamp_ntz.cast("string"), " ", -1)
    if not strict:
        return text
    range_error = raise_error(
        concat(lit("TIME outside one day: "), micros.cast("string"))
    )
    return when(is_time_out_of_range(micros), range_error).otherwise(text)


def is_time_out_of_range(micros: Column) -> Column:
    return isnotnull(micros) & isnull(clock.time_of_day(micros))


def format_datetime(timestamp_ntz: Column) -> Column:
    """Format a TIMESTAMP_NTZ as ``yyyy-MM-dd HH:mm:ss[.f]`` without time zone conversion."""
    return when(year(timestamp_ntz).between(1, 9999), timestamp_ntz.cast("string"))


def format_timestamp(micros: Column, time_zone: str) -> Column:
    """Format epoch microseconds as ``yyyy-MM-dd HH:mm:ss[.f]`` in ``time_zone``, with no offset."""
    return clock.to_local_timestamp(micros, time_zone).cast("string")


@dataclass(frozen=True)
class TemporalFormat:
    """Formatting options: the TIMESTAMP time zone, and whether an out-of-range TIME raises."""

    zone: str = DEFAULT_ZONE
    strict: bool = False

    def text(self, sql_type: str, raw_value: Column) -> Column:
        """Format an integer-encoded ``sql_type`` value from the change log."""
        if sql_type == "DATE":
            return format_date(raw_value)
        if sql_type == "TIME":
            return format_time(raw_value, self.strict)
        if sql_type == "DATETIME":
            return clock.wall_clock_from_micros(raw_value).cast("string")
        if sql_type == "TIMESTAMP":
            return format_timestamp(raw_value, self.zone)
        raise ValueError(f"{sql_type} is not one of {', '.join(TEMPORAL_TYPES)}")

    def text_by_type(self, sql_type: Column, raw_value: Column) -> Column:
        """Format a value like ``text``, reading each row's SQL type from a column."""
        return coalesce(
            *[
                when(sql_type == name, self.text(name, raw_value))
                for name in TEMPORAL_TYPES
            ]
        )
