"""Board display columns for a deadline at a point in time: status, label and remaining time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from sandglass.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    extract_minute,
    floor_div,
)
from sandglass.functions.labels import is_blank

UNCONFIGURED = "UNCONFIGURED"
RUNNING = "RUNNING"
REACHED = "REACHED"

# Defaults that the store returns for an id with no record.
NO_TARGET = -1
NO_LABEL = ""

BOARD_COLUMNS = (
    "deadline_id",
    "as_of_ms",
    "target_ms",
    "status",
    "display_label",
    "remaining_ms",
    "display_text",
)


@dataclass(frozen=True)
class BoardTexts:
    """Static display strings for a board."""

    blank_label: str = "COUNTDOWN"
    unconfigured_label: str = "TAP TO SET"
    reached_text: str = "EVENT REACHED"


DEFAULT_TEXTS = BoardTexts()


def target_or_default(target_ms: Column) -> Column:
    """Return the target, or the store's default of -1 if it is null."""
    return F.coalesce(target_ms, F.lit(NO_TARGET))


def label_or_default(label: Column) -> Column:
    """Return the label, or the store's default of an empty string if it is null."""
    return F.coalesce(label, F.lit(NO_LABEL))


def is_configured(target_ms: Column) -> Column:
    """Return whether a target is set. Zero and negative values mean unset."""
    return target_ms > 0


def is_running(target_ms: Column, as_of_ms: Column) -> Column:
    """Return whether a target is set and later than ``as_of_ms``. A null ``as_of_ms`` precedes every target."""
    return target_ms > F.greatest(as_of_ms, F.lit(0))


def get_status_at(target_ms: Column, as_of_ms: Column) -> Column:
    """Return ``UNCONFIGURED``, ``RUNNING`` or ``REACHED``. A target equal to ``as_of_ms`` counts as reached."""
    return (
        F.when(is_running(target_ms, as_of_ms), RUNNING)
        .when(is_configured(target_ms), REACHED)
        .otherwise(UNCONFIGURED)
    )


def format_display_label(label: Column, texts: BoardTexts = DEFAULT_TEXTS) -> Column:
    """Return a configured deadline's label, falling back to ``texts.blank_label`` if it is blank."""
    return F.when(is_blank(label), texts.blank_label).otherwise(label)


def pad_two_digits(number: Column) -> Column:
    """Zero-pad a number below 100 to two digits."""
    return F.lpad(number.cast("string"), 2, "0")


def format_countdown(remaining_ms: Column) -> Column:
    """Format the remaining time as ``H:MM:SS``, floored to the second. Hours are unpadded and unbounded."""
    hours = floor_div(remaining_ms, HOUR_MS).cast("string")
    seconds = floor_div(remaining_ms % MINUTE_MS, SECOND_MS)
    return F.concat(
        hours,
        F.lit(":"),
        pad_two_digits(extract_minute(remaining_ms)),
        F.lit(":"),
        pad_two_digits(seconds),
    )


def build_board_columns(texts: BoardTexts = DEFAULT_TEXTS) -> list[Column]:
    """Build the board columns from ``deadline_id``, ``as_of_ms``, ``target_ms`` and ``label``."""
    target_ms = F.col("target_ms")
    as_of_ms = F.col("as_of_ms")
    configured = is_configured(target_ms)
    running = is_running(target_ms, as_of_ms)
    remaining_ms = target_ms - as_of_ms
    label = F.when(configured, format_display_label(F.col("label"), texts)).otherwise(
        texts.unconfigured_label
    )
    text = F.when(running, format_countdown(remaining_ms)).when(
        configured, texts.reached_text
    )
    return [
        F.col("deadline_id"),
        as_of_ms,
        target_ms,
        get_status_at(target_ms, as_of_ms).alias("status"),
        label.alias("display_label"),
        F.when(running, remaining_ms).alias("remaining_ms"),
        text.alias("display_text"),
    ]
