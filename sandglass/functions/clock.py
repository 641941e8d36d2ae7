"""Arithmetic on epoch milliseconds, independent of the session time zone."""

from __future__ import annotations

import time
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# Sentinels for unbounded intervals: outside the years 1 to 9999, with room to add durations without overflow.
MIN_TIMESTAMP_MS = -(2**60)
MAX_TIMESTAMP_MS = 2**60
MAX_DURATION_MS = MAX_TIMESTAMP_MS - MIN_TIMESTAMP_MS


def system_clock_ms() -> int:
    """Return the current time in epoch milliseconds."""
    return time.time_ns() // 1_000_000


def parse_epoch_ms(text: str) -> int:
    """Parse an ISO 8601 date or timestamp to epoch milliseconds, assuming UTC if it has no offset."""
    dt = datetime.fromisoformat(text)
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=UTC)
    return (dt - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(milliseconds=1)


def floor_div(ms: Column, unit_ms: int) -> Column:
    """Divide ``ms`` by ``unit_ms``, rounding towards negative infinity. Exact for the years 1 to 9999."""
    return F.floor(ms / unit_ms)


def to_date_from_ms(ms: Column) -> Column:
    """Return the UTC date of an instant, or the local date of a wall-clock time."""
    return F.date_from_unix_date(floor_div(ms, DAY_MS).cast("int"))


def extract_hour(ms: Column) -> Column:
    """Return the hour of the day, 0 to 23."""
    return floor_div(F.pmod(ms, F.lit(DAY_MS)), HOUR_MS).cast("int")


def extract_minute(ms: Column) -> Column:
    """Return the minute of the hour, 0 to 59."""
    return floor_div(F.pmod(ms, F.lit(HOUR_MS)), MINUTE_MS).cast("int")


def week_start(ms: Column) -> Column:
    """Truncate ``ms`` to the start of its week, Monday 00:00 UTC."""
    first_monday_ms = 4 * DAY_MS
    return ms - F.pmod(ms - first_monday_ms, F.lit(WEEK_MS))


def is_in_interval(ms: Column, start_ms: int, end_ms: int) -> Column:
    """Return whether ``ms`` is in the half-open interval ``[start_ms, end_ms)``."""
    return (ms >= start_ms) & (ms < end_ms)


def ceil_to_tick(ms: Column, start_ms: int, period_ms: int) -> Column:
    """Return the first tick ``start_ms + k * period_ms`` at or after ``ms``."""
    if period_ms <= 0:
        raise ValueError(f"The period must be positive, got {period_ms}.")
    return ms + F.pmod(start_ms - ms, F.lit(period_ms))
