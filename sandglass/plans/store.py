"""Jobs that maintain the deadline table: copies, lookups, merges, deletes, point-in-time queries and cleanup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandglass.functions.display import is_running
from sandglass.operators import changes, history, records
from sandglass.operators.records import RECORD_COLUMNS
from sandglass.period import END_MS, REPORT_MS
from sandglass.plans.inputs import read_change_log, read_full_log
from sandglass.plans.weekly_merge import build_merge_report, merge_weeks
from sandglass.sources.inputs import read_table, read_tables
from sandglass.sources.outputs import OutputFolder, publish
from sandglass.sources.scratch import materialize


def deadline_io(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the deadline table to an output folder unchanged.

    Use this to initialize a folder for other jobs to update, or to take a backup. Writes ``deadlines``,
    overwriting any previous copy, and returns it as read back.
    """
    return publish(read_table(spark, input_dir, "deadlines"), output_dir, "deadlines")


def lookup_deadlines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Look up the stored record for every active id.

    Returns one row per roster id. Missing records default to target -1 and an empty label; ``has_record``
    distinguishes them from a stored -1.
    """
    return records.lookup(*read_tables(spark, input_dir, "roster", "deadlines"))


def upsert_deadlines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change feed's upserts to the deadline table, ignoring deletes.

    Each id takes both its target and label from its latest upsert. Writes ``deadlines`` and returns it.
    """
    merged_df = records.upsert(
        *read_tables(spark, input_dir, "deadlines", "deadline_changes")
    )
    return publish(merged_df.select(*RECORD_COLUMNS), output_dir, "deadlines")


def delete_deadlines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete from the deadline table every id that a host has reported as removed.

    Writes the remaining ``deadlines`` and returns them. Readers see the previously published table until the
    write completes.
    """
    return publish(
        records.delete(*read_tables(spark, input_dir, "deadlines", "removals")),
        output_dir,
        "deadlines",
    )


def snapshot_as_of(
    spark: SparkSession, input_dir: str, *, as_of_ms: int = REPORT_MS
) -> DataFrame:
    """Reconstruct the deadline table as of a given event time.

    Returns one row per record that existed at that time. ``last_seq`` identifies its latest upsert and is null
    if the record predates the feed.
    """
    return records.snapshot(read_full_log(spark, input_dir), as_of_ms).select(
        *RECORD_COLUMNS, "last_seq"
    )


def snapshot_diff(
    spark: SparkSession,
    input_dir: str,
    *,
    old_ms: int = REPORT_MS,
    new_ms: int = END_MS,
) -> DataFrame:
    """Compare two snapshots of the deadline table so that a replica can be updated incrementally.

    Returns one row per id with a net change (inserted, deleted, retargeted or relabelled), with its old and
    new values.
    """
    return records.diff(read_full_log(spark, input_dir), old_ms, new_ms)


def deadline_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history from the change feed, so that a point-in-time query is a simple filter.

    The deadline table itself keeps only the latest values. Writes ``history``, with one row per id and version,
    valid from the change that set its target and label until the change that replaced or deleted them.
    """
    return publish(
        history.build_version_history(read_full_log(spark, input_dir)),
        output_dir,
        "history",
    )


def compact_change_log(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cutoff_ms: int = REPORT_MS,
) -> DataFrame:
    """Compact the change feed by reducing all changes up to a cutoff to their net effect.

    Snapshots at or after the cutoff are unaffected. Writes the retained rows unchanged as ``compacted_changes``
    and does not modify the source feed.
    """
    feed_df, deadlines_df = read_tables(
        spark, input_dir, "deadline_changes", "deadlines"
    )
    return publish(
        changes.compact(feed_df, deadlines_df, cutoff_ms),
        output_dir,
        "compacted_changes",
    )


def purge_orphan_records(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of_ms: int = END_MS,
) -> DataFrame:
    """Remove orphan records, whose ids are missing from the roster but were not deleted.

    Orphans take up space and may still trigger alarms. Writes the remaining ``deadlines`` and the
    ``purged`` records, and returns the latter.
    """
    snapshot_df = materialize(
        records.snapshot(read_full_log(spark, input_dir), as_of_ms), "snapshot"
    )
    retained_df, orphans_df = records.split_orphans(
        snapshot_df, read_table(spark, input_dir, "roster")
    )
    purged_df = orphans_df.select(
        *RECORD_COLUMNS,
        F.col("last_event_ms").alias("last_saved_ms"),
        is_running(F.col("target_ms"), F.lit(as_of_ms)).alias("still_running"),
    )
    with OutputFolder(spark, output_dir).commit() as commit:
        commit.replace("deadlines", retained_df.select(*RECORD_COLUMNS))
        purged_write = commit.replace("purged", purged_df)
    return purged_write.result()


def merge_change_batches(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge changes into the persisted deadline table, in weekly batches by arrival time.

    Each batch is one commit of ``records``, which keeps deleted ids as ``is_delete`` tombstones, and of its rows in
    ``merged_changes``. A rerun skips merged rows and processes the rest, including late arrivals for weeks already
    merged, so any sequence of runs and interruptions gives the same result as one run over the whole feed.
    Returns ``merges``, with one row of counts per week.
    """
    output = OutputFolder(spark, output_dir)
    merge_weeks(
        read_change_log(spark, input_dir),
        read_table(spark, input_dir, "deadlines"),
        output,
    )
    return publish(build_merge_report(output), output.path, "merges")
