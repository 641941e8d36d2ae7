"""Timing and delivery modes of deadline alarms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sandglass.functions.clock import MINUTE_MS

# Delay between the target time and the alarm firing. The status still changes at the target time.
ALARM_OFFSET_MS = 500

# Devices refresh their boards at this interval, whether or not an alarm is delivered.
REFRESH_PERIOD_MS = 30 * MINUTE_MS

# Exact alarms require user permission at this API level and above.
PERMISSION_API_LEVEL = 31

EXACT = "exact"
INEXACT = "inexact"
UNKNOWN_MODE = "unknown"


def alarm_mode(api_level: Column, exact_allowed: Column) -> Column:
    """Return a device's alarm delivery mode: ``exact`` (on time), ``inexact`` (may be deferred) or ``unknown``."""
    return (
        F.when((api_level < PERMISSION_API_LEVEL) | exact_allowed, EXACT)
        .when((api_level >= PERMISSION_API_LEVEL) & ~exact_allowed, INEXACT)
        .otherwise(UNKNOWN_MODE)
    )


def fires_before_next_change(fire_ms: Column, next_change_ms: Column) -> Column:
    """Return whether an alarm fires before its id's next change, if any. A simultaneous change cancels the alarm."""
    return next_change_ms.isNull() | (next_change_ms > fire_ms)
