"""Date and timestamp arithmetic that is independent of the system and session time zones.

Epoch offsets convert to dates and timestamps only for years 1 to 9999. Out-of-range values become
null, so a corrupt value in a log cannot overflow or wrap around.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    convert_timezone,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_add,
    timestamp_diff,
    timestamp_micros,
    try_multiply,
    unix_micros,
    when,
)

MICROS_PER_DAY = 86_400_000_000
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MIN_EPOCH_DAY = (date.min - EPOCH.date()).days
MAX_EPOCH_DAY = (date.max - EPOCH.date()).days
MIN_EPOCH_MICROS = MIN_EPOCH_DAY * MICROS_PER_DAY
MAX_EPOCH_MICROS = (MAX_EPOCH_DAY + 1) * MICROS_PER_DAY - 1

_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def timedelta_to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def epoch_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds. The datetime must be timezone-aware."""
    return timedelta_to_micros(dt - EPOCH)


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    divisor_col = lit(divisor)
    return call_function("div", value - pmod(value, divisor_col), divisor_col)


def date_from_days(days: Column) -> Column:
    return when(
        days.between(MIN_EPOCH_DAY, MAX_EPOCH_DAY),
        date_from_unix_date(days.try_cast("int")),
    )


def time_of_day(micros: Column) -> Column:
    """Return microseconds since midnight, or null if the value is not a valid time of day."""
    return when(micros.between(0, MICROS_PER_DAY - 1), micros)


def instant_from_micros(micros: Column) -> Column:
    return when(
        micros.between(MIN_EPOCH_MICROS, MAX_EPOCH_MICROS), timestamp_micros(micros)
    )


def instant_from_millis(millis: Column | str) -> Column:
    return instant_from_micros(try_multiply(millis, lit(1_000)))


def instant_from_seconds(seconds: Column | str) -> Column:
    return instant_from_micros(try_multiply(seconds, lit(1_000_000)))


def wall_clock_from_micros(micros: Column) -> Column:
    """Convert microseconds since 1970-01-01 00:00 to a TIMESTAMP_NTZ."""
    return _micros_to_timestamp_ntz(
        when(micros.between(MIN_EPOCH_MICROS, MAX_EPOCH_MICROS), micros)
    )


def wall_clock_micros(timestamp_ntz: Column | str) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds. Inverse of ``wall_clock_from_micros``."""
    return timestamp_diff("MICROSECOND", expr(_EPOCH_SQL), timestamp_ntz)


def to_local_timestamp(micros: Column, time_zone: str) -> Column:
    """Convert epoch microseconds to a local TIMESTAMP_NTZ in ``time_zone``."""
    local_tz, utc_tz = lit(time_zone), lit("UTC")
    min_micros, max_micros = (
        wall_clock_micros(
            convert_timezone(local_tz, utc_tz, _micros_to_timestamp_ntz(lit(bound)))
        )
        for bound in (MIN_EPOCH_MICROS, MAX_EPOCH_MICROS)
    )
    return convert_timezone(
        utc_tz,
        local_tz,
        _micros_to_timestamp_ntz(when(micros.between(min_micros, max_micros), micros)),
    )


def _micros_to_timestamp_ntz(micros: Column) -> Column:
    return timestamp_add("MICROSECOND", micros, expr(_EPOCH_SQL))


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor_div(unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the fixed-length, epoch-aligned period that contains ``timestamp``."""
    return floor_div(unix_micros(timestamp), timedelta_to_micros(duration))


def period_start(index: Column, duration: timedelta) -> Column:
    return timestamp_micros(index.cast("long") * timedelta_to_micros(duration))
