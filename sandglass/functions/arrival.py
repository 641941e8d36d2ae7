"""Detection of late-arriving feed rows."""

from __future__ import annotations

from pyspark.sql import Column

from sandglass.functions.clock import HOUR_MS

# How long streaming jobs wait for a row after its event time.
ALLOWED_LATENESS_MS = HOUR_MS


def is_late(
    event_ms: Column, received_ms: Column, lateness_ms: int = ALLOWED_LATENESS_MS
) -> Column:
    """Return whether a row arrived more than ``lateness_ms`` after its event time."""
    return received_ms - event_ms > lateness_ms
