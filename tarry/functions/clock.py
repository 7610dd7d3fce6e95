"""Arithmetic on epoch milliseconds, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    lit,
    pmod,
    sequence,
    timestamp_millis,
    unix_millis,
)

SECOND_MS = 1_000
MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def epoch_ms(dt: datetime) -> int:
    """Convert a datetime to epoch milliseconds, treating naive datetimes as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - datetime.fromtimestamp(0, UTC)) // timedelta(milliseconds=1)


def bucket(value: Column | str, width: Column | int) -> Column:
    """Return the bucket index of `value`, using exact integer division by `width`."""
    return call_function("div", value, lit(width))


def floor_to(value: Column | str, width: int) -> Column:
    """Round `value` down to a multiple of `width`."""
    value = col(value) if isinstance(value, str) else value
    return value - pmod(value, lit(width))


def utc_date(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(bucket(floor_to(ms, DAY_MS), DAY_MS).cast("int"))


def overlapping_periods(
    start_ms: Column | str, end_ms: Column | str, width: int
) -> Column:
    """Return the start times of all periods of length `width` that overlap a closed interval."""
    return sequence(floor_to(start_ms, width), floor_to(end_ms, width), lit(width))


def delay_ms() -> Column:
    """Return a ping's arrival time minus its event time; negative if the sender's clock is ahead."""
    return unix_millis("received_at") - col("event_ms")


def received_before(cutoff: datetime) -> Column:
    """Return a `received_at < cutoff` predicate that can be pushed down to the Parquet scan."""
    return col("received_at") < timestamp_millis(lit(epoch_ms(cutoff)))
