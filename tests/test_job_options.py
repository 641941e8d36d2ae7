"""Test that jobs produce consistent results for non-default timestamps and periods."""

import pytest
from pyspark.sql import functions as F

from sandglass.functions.clock import HOUR_MS, MINUTE_MS
from sandglass.period import REPORT_MS
from sandglass.plans import alarms, boards, fleet, store
from tests.support import T, drop, rows_of, save, write_tables

UNALIGNED_TIME_RANGE = {
    "start_ms": REPORT_MS - HOUR_MS + 500,
    "end_ms": REPORT_MS + 2 * HOUR_MS + 7,
}


def test_boards_status_counts_and_intervals_are_consistent(spark, awkward_dir):
    tick_options = {**UNALIGNED_TIME_RANGE, "period_ms": 20 * MINUTE_MS}
    boards_df = boards.periodic_boards(spark, awkward_dir, **tick_options)
    counts_df = (
        boards_df.groupBy("as_of_ms")
        .pivot("status", ["UNCONFIGURED", "REACHED", "RUNNING"])
        .count()
        .fillna(0)
    )
    assert rows_of(
        fleet.status_counts_by_tick(spark, awkward_dir, **tick_options)
    ) == rows_of(counts_df)

    tick_times = range(
        tick_options["start_ms"], tick_options["end_ms"], tick_options["period_ms"]
    )
    rows_from_intervals = [
        (deadline_id, tick_ms, status)
        for deadline_id, from_ms, to_ms, status in rows_of(
            fleet.status_intervals(spark, awkward_dir, **UNALIGNED_TIME_RANGE)
        )
        for tick_ms in tick_times
        if from_ms <= tick_ms < to_ms
    ]
    assert (
        rows_of(boards_df, "deadline_id", "as_of_ms", "status") == rows_from_intervals
    )


def test_history_and_diff_reproduce_the_snapshots(spark, awkward_dir):
    old_ms, new_ms = timestamps = UNALIGNED_TIME_RANGE.values()
    old_rows, new_rows = (
        rows_of(store.snapshot_as_of(spark, awkward_dir, as_of_ms=ms).drop("last_seq"))
        for ms in timestamps
    )

    has_started = F.col("valid_from_ms").isNull() | (F.col("valid_from_ms") <= new_ms)
    has_not_ended = F.col("valid_to_ms").isNull() | (F.col("valid_to_ms") > new_ms)
    versions_df = store.deadline_history(spark, awkward_dir).filter(
        has_started & has_not_ended
    )
    assert rows_of(versions_df, "deadline_id", "target_ms", "label") == new_rows

    diff_df = store.snapshot_diff(spark, awkward_dir, old_ms=old_ms, new_ms=new_ms)
    merged_by_id = {
        row[0]: row
        for row in old_rows
        + rows_of(diff_df, "deadline_id", "new_target_ms", "new_label")
    }
    assert (
        old_rows
        != new_rows
        == sorted(row for row in merged_by_id.values() if row[1] is not None)
    )


def test_alarm_offset_determines_whether_delete_cancels_completion(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, deadline_changes=[save(1, 0, 1_000), drop(2, 1_200)]
    )
    assert rows_of(
        alarms.completion_events(spark, input_dir, alarm_offset_ms=199), "fire_ms"
    ) == [(T + 1_199,)]
    assert alarms.completion_events(spark, input_dir, alarm_offset_ms=200).isEmpty()


@pytest.mark.parametrize("options", [{"period_ms": 0}, {"start_ms": T, "end_ms": T}])
@pytest.mark.parametrize("job", [boards.periodic_boards, fleet.status_counts_by_tick])
def test_rejects_empty_periods(spark, empty_dir, job, options):
    with pytest.raises(ValueError, match="period"):
        job(spark, empty_dir, **options)
