"""The change log: all saves (upserts) and deletes, ordered within each id by ``(event_ms, seq)``.

A *log* is a DataFrame with ``deadline_id``, ``event_ms``, ``seq``, ``is_delete``, ``target_ms``
and ``label``. Targets and labels are never null; a delete has target -1 and an empty label.
Records that predate the log can be included with a null ``event_ms`` and ``seq``, which sorts
them before all changes. A log may contain duplicates from redelivery; each operator counts them once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandglass.functions.display import label_or_default, target_or_default
from sandglass.operators.timeline import Timeline, first_after

UPSERT = "upsert"
DELETE = "delete"

CHANGE_ORDER = ("event_ms", "seq")
LOG_COLUMNS = ("deadline_id", "event_ms", "seq", "is_delete", "target_ms", "label")


def to_change_log(changes: DataFrame) -> DataFrame:
    """Convert a change feed's upserts and deletes to a log, preserving any extra columns."""
    is_upsert = F.col("op") == UPSERT
    return (
        changes.filter(F.col("op").isin(UPSERT, DELETE))
        .withColumns(
            {
                "is_delete": ~is_upsert,
                "target_ms": target_or_default(F.when(is_upsert, F.col("target_ms"))),
                "label": label_or_default(F.when(is_upsert, F.col("label"))),
            }
        )
        .drop("op")
    )


def deadlines_to_log(deadlines: DataFrame) -> DataFrame:
    """Convert a deadline table to log rows that sort before all changes."""
    null_long = F.lit(None).cast("long")
    return deadlines.withColumns(
        {"event_ms": null_long, "seq": null_long, "is_delete": F.lit(False)}
    ).select(*LOG_COLUMNS)


def build_full_log(deadlines: DataFrame, changes: DataFrame) -> DataFrame:
    """Union a deadline table and its subsequent change feed into one log."""
    return deadlines_to_log(deadlines).unionByName(
        to_change_log(changes).select(*LOG_COLUMNS)
    )


def filter_as_of(log: DataFrame, as_of_ms: int) -> DataFrame:
    """Return the log rows at or before ``as_of_ms``."""
    return log.filter(is_at_or_before(as_of_ms))


def is_at_or_before(as_of_ms: int) -> Column:
    """Return whether a row predates the log or has an event time at or before ``as_of_ms``."""
    return F.col("event_ms").isNull() | (F.col("event_ms") <= as_of_ms)


def get_latest_per_id(df: DataFrame) -> DataFrame:
    """Return each id's latest row by ``(event_ms, seq)``. Partial aggregation reduces hot ids before the shuffle."""
    value_cols = [
        name for name in df.columns if name not in ("deadline_id", *CHANGE_ORDER)
    ]
    latest = F.max(F.struct(*CHANGE_ORDER, *value_cols)).alias("last")
    return (
        df.groupBy("deadline_id")
        .agg(latest)
        .select("deadline_id", "last.*")
        .select(*df.columns)
    )


def build_id_timeline(log: DataFrame) -> Timeline:
    """Build a timeline that orders the changes within each id."""
    return Timeline.fit(log, ["deadline_id"], CHANGE_ORDER)


def with_next_change(log: DataFrame) -> DataFrame:
    """Deduplicate the log and add ``next_ms``, ``next_is_delete`` and ``next_target_ms`` from the id's next change."""
    next_scans = {
        "next_ms": first_after(F.col("event_ms")),
        "next_is_delete": first_after(F.col("is_delete")),
        "next_target_ms": first_after(F.col("target_ms")),
    }
    return (
        build_id_timeline(log)
        .scan(log, keep="last", **next_scans)
        .select(*log.columns, *next_scans)
    )


def compact(changes: DataFrame, deadlines: DataFrame, cutoff_ms: int) -> DataFrame:
    """Deduplicate the change feed and drop rows not needed by any snapshot at or after ``cutoff_ms``.

    Up to the cutoff, only the latest change per id is kept. If that change is a delete, it is kept
    only as a tombstone for an existing row in ``deadlines``.
    """
    writes = changes.filter(F.col("op").isin(UPSERT, DELETE))
    stored_ids = deadlines.select("deadline_id", F.lit(True).alias("is_stored"))
    compacted = (
        get_latest_per_id(writes.filter(F.col("event_ms") <= cutoff_ms))
        .join(stored_ids, "deadline_id", "left")
        .filter((F.col("op") == UPSERT) | F.col("is_stored"))
        .select(*changes.columns)
    )
    return compacted.unionByName(
        writes.filter(F.col("event_ms") > cutoff_ms).distinct()
    )
