"""Conversion between instants and wall-clock times, using a per-row time zone.

A wall-clock time is stored as epoch milliseconds as if it were UTC, so the helpers in
:mod:`sandglass.functions.clock` can extract its date, hour and minute. Spark fails the job on an unknown
zone, so every ``zone`` argument must come from :func:`parse_iana_zone`. A null zone gives a null result.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sandglass.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS

# IANA names missing from the JVM's zone list, mapped to equivalent zones.
JVM_ZONE_ALIASES = {
    "EST": "America/Panama",
    "Factory": "Etc/UTC",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}

UNKNOWN_ZONE = "unknown"


@cache
def jvm_zone_names() -> tuple[str, ...]:
    """Return the IANA zone names supported by the JVM, including aliases."""
    zone_ids = (
        SparkSession.active()
        .sql("SELECT java_method('java.time.ZoneId', 'getAvailableZoneIds')")
        .first()[0]
    )
    return tuple(
        sorted(
            name
            for name in zone_ids.strip("[]").split(", ")
            if not name.startswith("SystemV/")
        )
    )


def parse_iana_zone(column_name: str) -> Column:
    """Resolve a column's value to a JVM zone id, or null if it does not exactly match an IANA name."""
    # A single SQL IN list is much cheaper to build than about 600 literal columns.
    names = ", ".join(f"'{name}'" for name in jvm_zone_names())
    aliases = ", ".join(
        f"'{name}', '{zone}'" for name, zone in JVM_ZONE_ALIASES.items()
    )
    raw_zone = F.col(column_name)
    return F.when(F.expr(f"`{column_name}` IN ({names})"), raw_zone).otherwise(
        F.try_element_at(F.expr(f"map({aliases})"), raw_zone)
    )


def zone_name_or_unknown(zone_name: Column) -> Column:
    """Return the raw zone name for reporting, even if it is invalid, or ``unknown`` if it is null."""
    return F.coalesce(zone_name, F.lit(UNKNOWN_ZONE))


def wall_clock_from_fields(
    year: Column, month: Column, day: Column, hour: Column, minute: Column
) -> Column:
    """Return the wall-clock time at the start of a minute, or null if invalid or outside the years 1 to 9999."""
    local_ts = F.try_make_timestamp_ntz(
        F.when(year.between(1, 9999), year), month, day, hour, minute, F.lit(0)
    )
    days = F.unix_date(local_ts.cast("date")).cast("long")
    return days * DAY_MS + hour.cast("long") * HOUR_MS + minute.cast("long") * MINUTE_MS


def to_wall_clock(instant_ms: Column, zone: Column) -> Column:
    """Convert an instant to wall-clock time in the given zone."""
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(instant_ms), zone))


def to_earlier_instant(wall_ms: Column, zone: Column) -> Column:
    """Convert a wall-clock time to an instant: the earlier if ambiguous, shifted forward by the gap if nonexistent."""
    return F.unix_millis(F.to_utc_timestamp(F.timestamp_millis(wall_ms), zone))


def to_later_instant(wall_ms: Column, zone: Column) -> Column:
    """Convert a wall-clock time to an instant: the later if ambiguous, shifted forward by the gap if nonexistent.

    Spark always resolves an ambiguous time to the earlier instant. To get the later one, first estimate it using
    the offset one day later, since no clock has been set back by more than a day. The estimate falls after an
    offset transition if and only if the time occurs after it, so the offset at the estimate is the correct one.
    """
    estimate_ms = to_earlier_instant(wall_ms + DAY_MS, zone) - DAY_MS
    return wall_ms - (to_wall_clock(estimate_ms, zone) - estimate_ms)
