"""Jobs for alarm scheduling, completion events and alarm delivery reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandglass.functions.alarms import ALARM_OFFSET_MS, REFRESH_PERIOD_MS
from sandglass.functions.arrival import ALLOWED_LATENESS_MS
from sandglass.operators import expiries, records
from sandglass.operators.expiries import COMPLETION_COLUMNS
from sandglass.period import END_MS, REPORT_MS, START_MS
from sandglass.plans.inputs import (
    read_change_log,
    read_full_log,
    read_log_without_labels,
)
from sandglass.reports import alarms as alarm_reports
from sandglass.sources.inputs import read_table, read_tables
from sandglass.sources.outputs import OutputFolder, publish
from sandglass.sources.scratch import materialize


def pending_completions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of_ms: int = START_MS,
    alarm_offset_ms: int = ALARM_OFFSET_MS,
) -> DataFrame:
    """Return the alarms to schedule as of ``as_of_ms``, one per running deadline.

    Each row includes the fire time and the device's alarm mode, which indicates whether on-time delivery is
    guaranteed. Overwrites ``alarms``.
    """
    deadlines, roster, devices = read_tables(
        spark, input_dir, "deadlines", "roster", "devices"
    )
    pending = expiries.pending(deadlines, F.lit(as_of_ms), alarm_offset_ms).join(
        roster, "deadline_id", "left"
    )
    alarms = expiries.with_alarm_mode(pending, devices).select(
        "deadline_id", "target_ms", "fire_ms", "label", "device_id", "alarm_mode"
    )
    return publish(alarms, output_dir, "alarms")


def alarm_ledger(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    stored_ms: int = START_MS,
    alarm_offset_ms: int = ALARM_OFFSET_MS,
) -> DataFrame:
    """List every alarm that devices scheduled and count how often each was armed.

    A device re-arms the alarm whenever it renders a running deadline after a save, message or reboot.
    Returns one row per id and fire time, including superseded alarms, with the number of arming events, the
    first and last arming times, and the device's alarm mode. Overwrites ``ledger``.
    """
    refreshes, roster, devices = read_tables(
        spark, input_dir, "refreshes", "roster", "devices"
    )
    arming_events = expiries.get_arming_events(
        read_log_without_labels(spark, input_dir),
        refreshes,
        roster,
        stored_ms,
        alarm_offset_ms,
    )
    alarms = arming_events.groupBy("deadline_id", "fire_ms").agg(
        F.count("*").alias("n_armings"),
        F.min("as_of_ms").alias("first_armed_ms"),
        F.max("as_of_ms").alias("last_armed_ms"),
    )
    ledger = expiries.with_alarm_mode(
        alarms.join(roster, "deadline_id", "left"), devices
    )
    return publish(
        ledger.select(*alarms.columns, "device_id", "alarm_mode"), output_dir, "ledger"
    )


def completion_events(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    until_ms: int = END_MS,
    alarm_offset_ms: int = ALARM_OFFSET_MS,
) -> DataFrame:
    """Extract completion events from the change feed.

    Returns one row per save that was still current when its alarm fired, up to ``until_ms``. Overwrites
    ``completions``, so reruns do not create duplicates.
    """
    completions = expiries.completions(
        read_change_log(spark, input_dir), until_ms, alarm_offset_ms
    )
    return publish(completions.select(*COMPLETION_COLUMNS), output_dir, "completions")


def expiry_corrections(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    until_ms: int = END_MS,
    lateness_ms: int = ALLOWED_LATENESS_MS,
) -> DataFrame:
    """Reconcile the streaming countdown's output with late-arriving changes.

    Returns one row per expiry to ``add``, or to ``retract`` because a late change cancelled it. Writes
    ``corrections`` and the corrected ``completions``.
    """
    flagged_changes = materialize(
        expiries.with_completion_flags(
            read_change_log(spark, input_dir), until_ms, lateness_ms
        ),
        "verdicts",
    )
    with OutputFolder(spark, output_dir).commit() as commit:
        commit.replace(
            "completions",
            flagged_changes.filter("completes").select(*COMPLETION_COLUMNS),
        )
        corrections = commit.replace(
            "corrections", expiries.corrections(flagged_changes)
        )
    return corrections.result()


def stale_alarms(
    spark: SparkSession, input_dir: str, *, until_ms: int = END_MS
) -> DataFrame:
    """Find stale alarms, which wake a device unnecessarily because deleting a record does not cancel them.

    Returns one row per stale alarm, with the time it became stale and the deadline's status when it fired.
    """
    return expiries.find_stale_alarms(read_change_log(spark, input_dir), until_ms)


def expiry_display_lag(
    spark: SparkSession, input_dir: str, *, until_ms: int = END_MS
) -> DataFrame:
    """Measure the lag between a deadline's expiry and the first refresh that displayed it.

    Returns one row per completion, with the refresh message and its lag from the target time. Both are null
    if the record changed first or no message arrived.
    """
    refreshes, roster = read_tables(spark, input_dir, "refreshes", "roster")
    return expiries.find_first_displays(
        read_change_log(spark, input_dir), refreshes, roster, until_ms
    )


def alarm_delivery_report(
    spark: SparkSession, input_dir: str, *, until_ms: int = END_MS
) -> DataFrame:
    """Report alarm delivery latency by platform version and permission.

    Returns one row per API level and alarm mode, with the number of alarms due, the number delivered within
    the refresh period, and their p50 and p95 delays.
    """
    refreshes, devices = read_tables(spark, input_dir, "refreshes", "devices")
    deliveries = expiries.get_alarm_deliveries(
        read_change_log(spark, input_dir), refreshes, until_ms
    )
    return alarm_reports.summarize_delivery_by_platform(deliveries, devices)


def alarm_message_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each alarm message as ``useful``, ``early``, ``repeated`` or ``orphaned`` (no deadline)."""
    return alarm_reports.classify_alarm_messages(
        read_table(spark, input_dir, "refreshes"), read_full_log(spark, input_dir)
    )


def alarm_load_peaks(
    spark: SparkSession,
    input_dir: str,
    *,
    as_of_ms: int = REPORT_MS,
    window_ms: int = REFRESH_PERIOD_MS,
) -> DataFrame:
    """Compute the daily peak load of pending alarms for capacity planning.

    Returns one row per future UTC date with alarms: the alarm count, the maximum count in any sliding window
    of ``window_ms``, and that window's start time.
    """
    snapshot = records.snapshot(read_log_without_labels(spark, input_dir), as_of_ms)
    return alarm_reports.compute_daily_load_peaks(
        expiries.pending(snapshot, F.lit(as_of_ms)), window_ms
    )


def batch_expiry_wakeups(
    spark: SparkSession,
    input_dir: str,
    *,
    until_ms: int = END_MS,
    max_delay_ms: int = REFRESH_PERIOD_MS,
) -> DataFrame:
    """Compute the minimum set of wake-ups needed if each device batched its alarms.

    Fewer wake-ups save battery. Returns one row per device and batch. No alarm is delayed by more than
    ``max_delay_ms``.
    """
    return alarm_reports.plan_wakeups(
        expiries.completions(read_change_log(spark, input_dir), until_ms), max_delay_ms
    )
