"""Resolve refresh messages to the deadline ids they apply to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandglass.operators.as_of import Timed
from sandglass.operators.fan_out import fan_out_to_device_ids

# Message kinds, matched exactly. All other kinds are ignored.
ALARM = "target_reached"
BOOT = "boot"
ADDRESSED_KINDS = ("refresh", "update", ALARM)


def filter_id_messages(refreshes: DataFrame) -> DataFrame:
    """Return messages that apply to a single id, whether or not it is in the roster."""
    return refreshes.filter(
        F.col("kind").isin(*ADDRESSED_KINDS) & F.col("deadline_id").isNotNull()
    )


def filter_device_messages(refreshes: DataFrame) -> DataFrame:
    """Return messages that apply to every active id on a device: those with a null id, and all boot messages."""
    is_unaddressed = (
        F.col("kind").isin(*ADDRESSED_KINDS) & F.col("deadline_id").isNull()
    )
    return refreshes.filter(is_unaddressed | (F.col("kind") == BOOT)).drop(
        "deadline_id"
    )


def filter_boot_messages(refreshes: DataFrame) -> DataFrame:
    """Return messages that report a device restart."""
    return refreshes.filter(F.col("kind") == BOOT)


def filter_alarm_messages(refreshes: DataFrame) -> DataFrame:
    """Return messages that report an alarm firing for a specific id."""
    return refreshes.filter((F.col("kind") == ALARM) & F.col("deadline_id").isNotNull())


def expand_to_covered_ids(refreshes: DataFrame, roster: DataFrame) -> Timed:
    """Expand each message to one row per ``deadline_id`` it covers. Single-id messages are not deduplicated."""
    messages = refreshes.drop("received_ms")
    # Deduplicate before the join, which would multiply duplicates by the number of ids on the device.
    fanned_out, skewed_rows = fan_out_to_device_ids(
        filter_device_messages(messages).distinct(), roster
    )
    id_messages = filter_id_messages(messages)
    return Timed(
        id_messages.unionByName(fanned_out),
        "as_of_ms",
        "refresh_id",
        id_messages.unionByName(skewed_rows),
    )
