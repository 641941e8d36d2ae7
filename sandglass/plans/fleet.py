"""Fleet-wide deadline reports, at a point in time and over the reporting period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sandglass.functions.alarms import REFRESH_PERIOD_MS
from sandglass.operators import history, records
from sandglass.period import END_MS, REPORT_MS, START_MS
from sandglass.plans.inputs import (
    read_change_log,
    read_full_log,
    read_log_without_labels,
)
from sandglass.reports import fleet
from sandglass.sources.inputs import read_table, read_tables


def status_intervals(
    spark: SparkSession,
    input_dir: str,
    *,
    start_ms: int = START_MS,
    end_ms: int = END_MS,
) -> DataFrame:
    """Split the reporting period into intervals of constant status for each active id.

    Returns one row per id and interval. The intervals cover the period without gaps or overlaps, so summing
    their durations gives the time spent in each status.
    """
    roster = read_table(spark, input_dir, "roster")
    return history.build_status_periods(
        roster, read_log_without_labels(spark, input_dir), start_ms, end_ms
    )


def status_counts_by_tick(
    spark: SparkSession,
    input_dir: str,
    *,
    start_ms: int = START_MS,
    end_ms: int = END_MS,
    period_ms: int = REFRESH_PERIOD_MS,
) -> DataFrame:
    """Build a time series of id counts by status at regular ticks.

    Returns one row per tick, with counts that sum to the roster size.
    """
    roster = read_table(spark, input_dir, "roster")
    return fleet.count_statuses_by_tick(
        roster, read_log_without_labels(spark, input_dir), start_ms, end_ms, period_ms
    )


def peak_running_per_device(
    spark: SparkSession,
    input_dir: str,
    *,
    start_ms: int = START_MS,
    end_ms: int = END_MS,
) -> DataFrame:
    """Measure each device's usage by its number of concurrent countdowns.

    Returns one row per roster device, with its peak number of running deadlines, when the peak was first
    reached, and the total time with at least one running deadline.
    """
    roster = read_table(spark, input_dir, "roster")
    return fleet.peak_running(
        roster, read_log_without_labels(spark, input_dir), start_ms, end_ms
    )


def time_left_report(
    spark: SparkSession, input_dir: str, *, as_of_ms: int = REPORT_MS
) -> DataFrame:
    """Bucket each time zone's active ids by remaining time as of ``as_of_ms``.

    Returns one row per zone name and band (unconfigured, reached, hour, day, week or later), with the id
    count and its share of the zone total.
    """
    roster, devices = read_tables(spark, input_dir, "roster", "devices")
    snapshot = records.snapshot(read_log_without_labels(spark, input_dir), as_of_ms)
    return fleet.summarize_time_left_by_zone(roster, snapshot, devices, as_of_ms)


def due_calendar(
    spark: SparkSession, input_dir: str, *, as_of_ms: int = REPORT_MS
) -> DataFrame:
    """Count running deadlines by due date in each device's local time zone.

    Returns one row per due date, with the deadline count, device count and cumulative deadline count.
    """
    roster, devices = read_tables(spark, input_dir, "roster", "devices")
    snapshot = records.snapshot(read_log_without_labels(spark, input_dir), as_of_ms)
    return fleet.due_dates(roster, snapshot, devices, as_of_ms)


def next_due_per_device(
    spark: SparkSession, input_dir: str, *, as_of_ms: int = REPORT_MS, count: int = 3
) -> DataFrame:
    """List the next ``count`` deadlines due on each device.

    Returns one row per device and rank, with the remaining time and display label.
    """
    snapshot = records.snapshot(read_full_log(spark, input_dir), as_of_ms)
    return fleet.get_next_due_per_device(
        read_table(spark, input_dir, "roster"), snapshot, as_of_ms, count
    )


def top_labels_per_zone(
    spark: SparkSession, input_dir: str, *, count: int = 10
) -> DataFrame:
    """Find the most widely used labels in each time zone.

    Labels are ranked by device count, then by save count, so that a single high-volume script cannot skew the
    ranking. Returns up to ``count`` rows per zone name.
    """
    return fleet.get_top_labels(
        read_change_log(spark, input_dir),
        read_table(spark, input_dir, "devices"),
        count,
    )


def shared_occasion_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group devices that share countdowns, such as those of a family or a class.

    Two devices are linked if they have a deadline with the same target and label, and groups are the
    connected components. Returns one row per roster device, with its group id and group size.
    """
    return fleet.find_occasion_groups(
        *read_tables(spark, input_dir, "roster", "deadlines")
    )
