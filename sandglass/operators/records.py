"""Current and point-in-time operations on the deadline table, which holds one target and label per id.

No validation happens here. Targets that are past, negative or not minute-aligned and uncleaned labels
are stored as is; invalid forms are rejected in :mod:`sandglass.operators.intake`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandglass.functions.display import label_or_default, target_or_default
from sandglass.operators.as_of import Timed, join_as_of_backward
from sandglass.operators.changes import (
    CHANGE_ORDER,
    UPSERT,
    build_full_log,
    is_at_or_before,
    get_latest_per_id,
    filter_as_of,
)

RECORD_COLUMNS = ("deadline_id", "target_ms", "label")


def with_store_defaults(df: DataFrame) -> DataFrame:
    """Fill null ``target_ms`` with -1 and null ``label`` with an empty string."""
    return df.withColumns(
        {
            "target_ms": target_or_default(F.col("target_ms")),
            "label": label_or_default(F.col("label")),
        }
    )


def lookup(ids: DataFrame, deadlines: DataFrame) -> DataFrame:
    """Left join ``ids`` to their records. Unmatched rows get the store defaults and a false ``has_record``."""
    joined = ids.join(
        deadlines.select(*RECORD_COLUMNS, F.lit(True).alias("has_record")),
        "deadline_id",
        "left",
    )
    return with_store_defaults(joined).withColumn(
        "has_record", F.col("has_record").isNotNull()
    )


def current(log: DataFrame) -> DataFrame:
    """Return each id's current record, with the ``last_seq`` and ``last_event_ms`` of its latest upsert."""
    # Filter out deletes after aggregating, or an older upsert would restore the deleted record.
    active_records = get_latest_per_id(log).filter(~F.col("is_delete"))
    return active_records.select(
        *RECORD_COLUMNS,
        F.col("seq").alias("last_seq"),
        F.col("event_ms").alias("last_event_ms"),
    )


def snapshot(log: DataFrame, as_of_ms: int) -> DataFrame:
    """Return the records as of ``as_of_ms``, including changes at exactly that timestamp."""
    return current(filter_as_of(log, as_of_ms))


def upsert(deadlines: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the upserts in ``changes`` to the table. Each id's latest upsert sets both its target and label."""
    return current(build_full_log(deadlines, changes.filter(F.col("op") == UPSERT)))


def delete(deadlines: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the table without the records for ``ids``. Null, unknown and duplicate ids are safe to pass."""
    return deadlines.join(
        ids.select("deadline_id").distinct(), "deadline_id", "left_anti"
    )


def lookup_as_of(probes: Timed, log: DataFrame) -> DataFrame:
    """As-of join each distinct probe row to its id's record, adding the same columns as :func:`lookup`."""
    fields = {name: F.col(name) for name in ("target_ms", "label")}
    return with_store_defaults(
        join_as_of_backward(
            probes,
            Timed(log, *CHANGE_ORDER),
            "deadline_id",
            has_record=~F.col("is_delete"),
            **fields,
        )
    ).fillna({"has_record": False})


def record_after_change(change: Column) -> Column:
    """Return the target and label after a change as a struct, or null if the change is a delete or null."""
    return F.when(
        ~change["is_delete"],
        F.struct(
            change["target_ms"].alias("target_ms"), change["label"].alias("label")
        ),
    )


def classify_difference(old: Column, new: Column) -> Column:
    """Classify a record change as ``inserted``, ``deleted``, ``retargeted`` or ``relabelled``; null if unchanged."""
    return (
        F.when(old.isNull() & new.isNotNull(), "inserted")
        .when(old.isNotNull() & new.isNull(), "deleted")
        .when(old["target_ms"] != new["target_ms"], "retargeted")
        .when(old["label"] != new["label"], "relabelled")
    )


def diff(log: DataFrame, old_ms: int, new_ms: int) -> DataFrame:
    """Return the ids whose record differs between two timestamps, computing both snapshots in one pass over the log."""

    def get_latest_change(as_of_ms: int) -> Column:
        return F.max(
            F.when(
                is_at_or_before(as_of_ms),
                F.struct(*CHANGE_ORDER, "is_delete", "target_ms", "label"),
            )
        )

    snapshots = (
        filter_as_of(log, max(old_ms, new_ms))
        .groupBy("deadline_id")
        .agg(
            get_latest_change(old_ms).alias("old"),
            get_latest_change(new_ms).alias("new"),
        )
    )
    old = record_after_change(F.col("old"))
    new = record_after_change(F.col("new"))
    return snapshots.select(
        "deadline_id",
        classify_difference(old, new).alias("difference"),
        old["target_ms"].alias("old_target_ms"),
        old["label"].alias("old_label"),
        new["target_ms"].alias("new_target_ms"),
        new["label"].alias("new_label"),
    ).filter(F.col("difference").isNotNull())


def split_orphans(records: DataFrame, roster: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into ``(active, orphaned)`` by whether their id is still in the roster."""
    return records.join(roster, "deadline_id", "left_semi"), records.join(
        roster, "deadline_id", "left_anti"
    )
