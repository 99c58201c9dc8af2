"""Time arithmetic on timezone-naive UTC timestamps.

All tables use `timestamp_ntz`. Spark's `unix_micros`, `date_trunc` and `date_format` would interpret
those in the session time zone, so this module uses timezone-independent interval arithmetic.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    pmod,
    substring_index,
    timestamp_micros,
    unix_micros,
)

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

UNIX_EPOCH = datetime(1970, 1, 1)


def _to_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_naive_utc(value: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be UTC already."""
    return value.replace(tzinfo=None) - (value.utcoffset() or timedelta(0))


def timestamp_literal(value: datetime) -> Column:
    """Build a `timestamp_ntz` literal in UTC."""
    return expr(f"TIMESTAMP_NTZ '{to_naive_utc(value).isoformat(' ')}'")


def interval_literal(duration: timedelta) -> Column:
    """Build an interval literal from a timedelta."""
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp column to microseconds since the Unix epoch."""
    return call_function(
        "div",
        _to_column(timestamp) - timestamp_literal(UNIX_EPOCH),
        interval_literal(MICROSECOND),
    )


def epoch_micros_sql(timestamp_expr: str) -> str:
    """Return the SQL expression equivalent to `epoch_micros`."""
    return f"({timestamp_expr} - TIMESTAMP_NTZ '1970-01-01') div INTERVAL 1 MICROSECOND"


def datetime_to_micros(value: datetime) -> int:
    """Convert a Python datetime to microseconds since the Unix epoch."""
    return (to_naive_utc(value) - UNIX_EPOCH) // MICROSECOND


def period_index(
    timestamp: Column | str, duration: timedelta, earlier_by: timedelta = timedelta(0)
) -> Column:
    """Return the index of the epoch-aligned period containing `timestamp - earlier_by`; negative before 1970."""
    elapsed_micros = (
        epoch_micros(timestamp) - earlier_by // MICROSECOND
        if earlier_by
        else epoch_micros(timestamp)
    )
    period_micros = lit(duration // MICROSECOND)
    return call_function(
        "div", elapsed_micros - pmod(elapsed_micros, period_micros), period_micros
    )


def start_of_period(index: Column | str, duration: timedelta) -> Column:
    """Return the start timestamp of the period at `index`. Inverse of `period_index`."""
    return timestamp_literal(UNIX_EPOCH) + interval_literal(duration) * _to_column(
        index
    )


def floor_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Round `timestamp` down to the start of its epoch-aligned period."""
    return start_of_period(period_index(timestamp, duration), duration)


def to_instant(timestamp: Column | str) -> Column:
    """Convert a UTC `timestamp_ntz` to a timezone-aware `timestamp`, the only type that watermarks accept."""
    return timestamp_micros(epoch_micros(timestamp))


def from_instant(instant: Column | str) -> Column:
    """Convert a timezone-aware `timestamp` to a UTC `timestamp_ntz`. Inverse of `to_instant`."""
    return start_of_period(unix_micros(instant), MICROSECOND)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of `timestamp`."""
    return _to_column(timestamp).cast("date")


def format_to_second(timestamp: Column | str) -> Column:
    """Format `timestamp` as yyyy-MM-dd HH:mm:ss."""
    return substring_index(_to_column(timestamp).cast("string"), ".", 1)


def format_to_minute(timestamp: Column | str) -> Column:
    """Format `timestamp` as yyyy-MM-dd HH:mm."""
    return substring_index(_to_column(timestamp).cast("string"), ":", 2)
