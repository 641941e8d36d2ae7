"""Validate form submissions and removal events and convert them to a change feed for the deadline table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandglass.functions.labels import clean_label
from sandglass.functions.zones import (
    parse_iana_zone,
    to_later_instant,
    wall_clock_from_fields,
)
from sandglass.operators.barrier import with_expensive_columns
from sandglass.operators.changes import DELETE, UPSERT

ACCEPTED = "ACCEPTED"
INVALID_ID = "INVALID_ID"
INVALID_TIME = "INVALID_TIME"
NOT_FUTURE = "NOT_FUTURE"

LOCAL_FIELDS = ("local_year", "local_month", "local_day", "local_hour", "local_minute")

# Removals are numbered independently of requests. Their deletes all use the maximum seq, so they
# sort after any upsert in the same millisecond.
REMOVAL_SEQ = 2**63 - 1


def parse_local_time() -> Column:
    """Parse a request's five local fields into a wall-clock time, or null if they are invalid."""
    return wall_clock_from_fields(*map(F.col, LOCAL_FIELDS))


def resolve(requests: DataFrame) -> DataFrame:
    """Add ``target_ms`` and the cleaned ``label`` to each request. An invalid time or zone gives a null target."""
    resolved = with_expensive_columns(
        requests,
        target_ms=to_later_instant(parse_local_time(), parse_iana_zone("zone_name")),
    )
    return resolved.withColumn("label", clean_label(F.col("raw_label")))


def validate(requests: DataFrame) -> DataFrame:
    """Resolve each request and add its ``outcome``: the first applicable rejection reason, or ``ACCEPTED``.

    Validation is stateless, so it works for both batch and streaming input. Targets fall at the start
    of a minute, so the current minute already counts as past.
    """
    outcome = (
        F.when(F.col("deadline_id").isNull(), INVALID_ID)
        .when(F.col("target_ms") > F.col("event_ms"), ACCEPTED)
        .when(F.col("target_ms").isNull(), INVALID_TIME)
        .otherwise(NOT_FUTURE)
    )
    return resolve(requests).withColumn("outcome", outcome)


def is_accepted() -> Column:
    """Return whether a validated request was accepted."""
    return F.col("outcome") == ACCEPTED


def to_upserts(validated: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert accepted requests to change feed upserts, keeping any ``passthrough_cols``."""
    return validated.filter(is_accepted()).select(
        "seq",
        "event_ms",
        "deadline_id",
        F.lit(UPSERT).alias("op"),
        "target_ms",
        "label",
        *passthrough_cols,
    )


def rejected_requests(validated: DataFrame) -> DataFrame:
    """Return rejected requests as submitted, with a rejection ``reason``."""
    return (
        validated.filter(~is_accepted())
        .drop("target_ms", "label")
        .withColumnRenamed("outcome", "reason")
    )


def to_deletes(removals: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert removals with a non-null id to change feed deletes, keeping any ``passthrough_cols``."""
    return removals.filter(F.col("deadline_id").isNotNull()).select(
        F.lit(REMOVAL_SEQ).alias("seq"),
        "event_ms",
        "deadline_id",
        F.lit(DELETE).alias("op"),
        "removal_id",
        *passthrough_cols,
    )


def rejected_removals(removals: DataFrame) -> DataFrame:
    """Return removals that have a null id, with a rejection ``reason``."""
    return removals.filter(F.col("deadline_id").isNull()).withColumn(
        "reason", F.lit(INVALID_ID)
    )


def to_changes(
    validated: DataFrame, removals: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Union accepted requests and removals into one change feed. ``removal_id`` identifies each delete's source."""
    return to_upserts(validated, *passthrough_cols).unionByName(
        to_deletes(removals, *passthrough_cols), allowMissingColumns=True
    )
