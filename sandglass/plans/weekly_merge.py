"""Maintain a persisted deadline table with idempotent weekly merges.

An output folder holds the table (``records``) and the deduplicated changes merged into it (``merged_changes``).
Its manifest metadata stores the counts for each merged week and a checksum of that week's feed rows. A run
processes only weeks whose checksum has changed, and only the changes in those weeks that are not yet merged.

Late changes for an already merged week do not require replaying later weeks. Merging is commutative, so they are
applied directly to the current table, and readers never see it roll back. The counts are additive across ids, so
they are corrected by recomputing only the affected ids. A batch that is small relative to the table shuffles
only the rows matching its ids.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Collection

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from sandglass.functions.clock import MIN_TIMESTAMP_MS, to_date_from_ms, week_start
from sandglass.operators import merging
from sandglass.operators.changes import LOG_COLUMNS, deadlines_to_log
from sandglass.operators.semi_join import rows_of_keys
from sandglass.sources.outputs import Commit, OutputFolder, publish
from sandglass.sources.scratch import materialize

RECORDS = "records"
MERGED = "merged_changes"

# A batch up to this fraction of the table's row count leaves enough rows untouched to justify a second scan.
SMALL_BATCH_SHARE = 0.1

# Keyed by week start timestamp.
Effects = dict[int, Counter[str]]
Checksums = dict[int, str]


def merge_weeks(log: DataFrame, deadlines: DataFrame, output: OutputFolder) -> None:
    """Merge all unmerged log changes into ``output``, using ``deadlines`` as the initial snapshot.

    Each new week of ``received_ms`` is committed separately, and all late changes to earlier weeks share one commit.
    Merged rows are retained even if later removed from the feed. Until the first change, the table is ``deadlines``.
    """
    log, snapshot = log.withColumn(
        "week_ms", week_start(F.col("received_ms"))
    ), deadlines_to_log(deadlines)
    merged_weeks = _read_week_metadata(output)
    checksums = {
        week: checksum
        for week, checksum in _compute_weekly_checksums(log).items()
        if checksum != merged_weeks.get(week, {}).get("checksum")
    }
    if not checksums:
        if not merged_weeks:
            publish(snapshot, output.path, RECORDS)
        return
    candidates = _filter_weeks(
        log.filter(F.col("received_ms") >= min(checksums)), checksums
    )
    new_changes = candidates.select(*LOG_COLUMNS, "week_ms").distinct()
    if merged_weeks:
        new_changes = new_changes.join(
            _filter_weeks(output.read(MERGED), checksums),
            ["week_ms", "seq"],
            "left_anti",
        ).select(*new_changes.columns)
    # Partition by week to avoid rescanning the feed for each week.
    new_changes = materialize(new_changes, "weekly-changes", partition_by="week_ms")

    last_merged_week = max(merged_weeks, default=MIN_TIMESTAMP_MS)
    if backfill_weeks := {
        week: checksum
        for week, checksum in checksums.items()
        if week <= last_merged_week
    }:
        late_changes = _filter_weeks(new_changes, backfill_weeks)
        _commit_merge(
            output,
            snapshot,
            late_changes,
            _compute_corrections(snapshot, output.read(MERGED), late_changes),
            backfill_weeks,
        )
    if new_weeks := sorted(checksums.keys() - backfill_weeks.keys()):
        batches = _filter_weeks(new_changes, new_weeks)
        effects = _count_weekly_effects(
            rows_of_keys(
                output.read(RECORDS) if merged_weeks else snapshot,
                batches,
                "deadline_id",
            ),
            batches,
        )
        for week in new_weeks:
            _commit_merge(
                output,
                snapshot,
                _filter_weeks(new_changes, [week]),
                {week: effects[week]},
                {week: checksums[week]},
            )


def build_merge_report(output: OutputFolder) -> DataFrame:
    """Return ``week_start``, the effect counts and ``n_records`` for each week merged into an output folder."""
    metadata_json = json.dumps(
        [
            {"week_ms": week, **metadata}
            for week, metadata in _read_week_metadata(output).items()
        ]
    )
    count_cols = (*merging.EFFECTS, "n_records")
    fields = ", ".join(f"{name}: bigint" for name in ("week_ms", *count_cols))
    weeks = output.spark.tvf.inline(
        F.from_json(F.lit(metadata_json), f"array<struct<{fields}>>")
    )
    return weeks.select(
        to_date_from_ms(F.col("week_ms")).alias("week_start"), *count_cols
    )


def _commit_merge(
    output: OutputFolder,
    snapshot: DataFrame,
    batch: DataFrame,
    effects: Effects,
    checksums: Checksums,
) -> None:
    """Atomically commit the merged table, the batch itself, and the metadata updated with its ``effects``."""
    weeks = defaultdict(dict, _read_week_metadata(output))
    for week, checksum in checksums.items():
        weeks[week]["checksum"] = checksum
    for week, deltas in effects.items():
        weeks[week] |= {
            name: weeks[week].get(name, 0) + deltas[name] for name in merging.EFFECTS
        }
    with output.commit() as commit:
        commit.append(MERGED, batch)
        # A batch with no effects contained only duplicates, so the table is unchanged.
        if effects:
            n_records = _write_merged(
                commit,
                snapshot,
                batch,
                sum(deltas["n_changes"] for deltas in effects.values()),
            )
            for _, metadata in sorted(weeks.items(), reverse=True):
                metadata["n_records"] = n_records
                n_records -= metadata["n_inserted"] - metadata["n_deleted"]
        commit.notes["weeks"] = dict(weeks)


def _write_merged(
    commit: Commit, snapshot: DataFrame, batch: DataFrame, batch_rows: int
) -> int:
    """Merge a batch into the table, write the result, and return its row count excluding tombstones."""
    table = (
        commit.previous(RECORDS, default=snapshot)
        if "weeks" in commit.notes
        else snapshot
    )
    observation = Observation()
    is_small = batch_rows <= SMALL_BATCH_SHARE * (
        commit.notes.get("table_rows") or table.count()
    )
    merged = (
        merging.merge_small_batch(table, batch, batch_rows)
        if is_small
        else merging.merge(table, batch)
    )
    counts = F.count("*").alias("n_rows"), F.count_if(~F.col("is_delete")).alias(
        "n_records"
    )
    commit.replace(RECORDS, merged.observe(observation, *counts)).result()
    commit.notes["table_rows"] = observation.get["n_rows"]
    return observation.get["n_records"]


def _compute_corrections(
    snapshot: DataFrame, merged_changes: DataFrame, late_changes: DataFrame
) -> Effects:
    """Compute the deltas that correct each week's counts as if ``late_changes`` had been merged in their own weeks."""
    n_late_changes = late_changes.count()
    if not n_late_changes:
        return {}
    table, history = (
        materialize(
            rows_of_keys(df, late_changes, "deadline_id", n_late_changes), "reopened"
        )
        for df in (snapshot, merged_changes)
    )
    corrections = _count_weekly_effects(table, history.unionByName(late_changes))
    for week, previous_counts in _count_weekly_effects(table, history).items():
        corrections[week].subtract(previous_counts)
    return corrections


def _count_weekly_effects(table: DataFrame, changes: DataFrame) -> Effects:
    by_week = merging.count_effects_by_batch(table, changes, "week_ms").collect()
    return {
        row.week_ms: Counter({name: row[name] for name in merging.EFFECTS})
        for row in by_week
    }


def _compute_weekly_checksums(log: DataFrame) -> Checksums:
    """Compute a checksum per week for change detection. Scans three columns and does not shuffle the input rows."""
    checksum = F.sum(F.xxhash64("seq").cast("decimal(28, 0)")).cast("string")
    return dict(log.groupBy("week_ms").agg(checksum).collect())


def _read_week_metadata(output: OutputFolder) -> dict[int, dict]:
    return {
        int(week): metadata
        for week, metadata in output.manifest().notes.get("weeks", {}).items()
    }


def _filter_weeks(df: DataFrame, weeks: Collection[int]) -> DataFrame:
    return df.filter(F.col("week_ms").isin(*weeks))
