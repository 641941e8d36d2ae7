"""Streaming jobs that monitor devices for missed alarms and long-running edit sessions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from sandglass.functions.alarms import ALARM_OFFSET_MS, REFRESH_PERIOD_MS
from sandglass.functions.clock import MAX_TIMESTAMP_MS, MINUTE_MS, floor_div
from sandglass.operators import expiries
from sandglass.operators.changes import CHANGE_ORDER, to_change_log
from sandglass.operators.messages import ALARM
from sandglass.sources.inputs import create_empty_table
from sandglass.sources.outputs import Commit
from sandglass.streaming.ordering import OrderedJob, Step
from sandglass.streaming.record_log import RecordLog, is_still_armed

# An inactivity gap longer than this closes an edit session.
SESSION_GAP_MS = 30 * MINUTE_MS


@dataclass(kw_only=True)
class MissedAlarms(OrderedJob):
    """Append to ``alerts`` each upsert that expired with no alarm message within the refresh period."""

    feeds = ("deadline_changes", "refreshes")

    until_ms: int = MAX_TIMESTAMP_MS
    alarm_offset_ms: int = ALARM_OFFSET_MS

    def advance(self, step: Step, commit: Commit) -> None:
        is_change_or_alarm = (F.col("feed") == "deadline_changes") | (
            F.col("kind") == ALARM
        )
        step = step.staged(
            commit, only=is_change_or_alarm, unused=("row_key", "received_ms", "label")
        )
        alarm_state = RecordLog(commit, create_empty_table(self.spark, "deadlines"))
        changes = to_change_log(step.settled("deadline_changes")).select(
            "deadline_id", *CHANGE_ORDER, "is_delete", "target_ms", "device_id"
        )
        alarm_state.add(changes, keep=is_still_armed(step, self.alarm_offset_ms))
        expired = alarm_state.expiring(
            step, changes, self.until_ms - REFRESH_PERIOD_MS, self.alarm_offset_ms
        ).select(
            "seq",
            "deadline_id",
            "device_id",
            "fire_ms",
            (F.col("fire_ms") + REFRESH_PERIOD_MS).alias("alert_ms"),
        )
        pending = _union_with_state(commit, "unheard", expired)
        delays = expiries.with_delay(
            pending,
            step.settled("refreshes"),
            spread_like=expiries.with_fire_ms(changes),
        )
        unmatched = delays.filter(F.col("delay_ms").isNull()).drop("delay_ms")
        commit.append(
            "alerts",
            _update_state(
                commit, "unheard", unmatched, until=step.settles(F.col("alert_ms"))
            ),
        )


class EditSessions(OrderedJob):
    """Sessionize each device's changes by inactivity gap and append closed sessions to ``sessions``.

    State is one aggregate row per open session, even if a script keeps the session open indefinitely.
    """

    feeds = ("deadline_changes",)

    def advance(self, step: Step, commit: Commit) -> None:
        partial_sessions = _build_partial_sessions(
            to_change_log(step.arrived("deadline_changes"))
        )
        sessions = _merge_partial_sessions(
            _union_with_state(commit, "open_sessions", partial_sessions)
        )
        is_closed = step.settles(F.col("last_ms"), offset_ms=SESSION_GAP_MS)
        commit.append(
            "sessions",
            _update_state(commit, "open_sessions", sessions, until=is_closed),
        )


def _update_state(
    commit: Commit, table: str, df: DataFrame, until: Column
) -> DataFrame:
    """Return the rows matching ``until`` and keep the rest as state for the next step, evaluating ``df`` once."""
    state_df = commit.replace(table, df.withColumn("released", until)).result()
    return state_df.filter("released").drop("released")


def _union_with_state(commit: Commit, table: str, df: DataFrame) -> DataFrame:
    """Union this step's rows with those retained by :func:`_update_state` in the previous step."""
    new_rows = df.withColumn("released", F.lit(False))
    return (
        commit.previous(table, default=new_rows.limit(0))
        .unionByName(new_rows)
        .filter("NOT released")
        .drop("released")
    )


def _build_partial_sessions(log: DataFrame) -> DataFrame:
    """Aggregate changes per device in tumbling windows of ``SESSION_GAP_MS``. A window never spans two sessions."""
    changes = (
        log.filter(F.col("device_id").isNotNull())
        .select("device_id", *CHANGE_ORDER, "is_delete")
        .distinct()
    )
    events = changes.select(
        "device_id",
        F.col("event_ms").alias("first_ms"),
        F.col("event_ms").alias("last_ms"),
        (~F.col("is_delete")).cast("long").alias("n_upserts"),
        F.col("is_delete").cast("long").alias("n_deletes"),
    )
    return _aggregate_session_totals(
        events.groupBy(
            "device_id", floor_div(F.col("first_ms"), SESSION_GAP_MS).alias("group")
        )
    )


def _merge_partial_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge partial sessions at most ``SESSION_GAP_MS`` apart. Each device adds at most one per tumbling window."""
    window = Window.partitionBy("device_id").orderBy("first_ms", "last_ms")
    previous_end_ms = F.max("last_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = partial_sessions.withColumn(
        "after_pause", F.col("first_ms") - previous_end_ms > SESSION_GAP_MS
    )
    return _aggregate_session_totals(
        flagged.withColumn("group", F.count_if("after_pause").over(window)).groupBy(
            "device_id", "group"
        )
    )


def _aggregate_session_totals(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        F.sum("n_upserts").alias("n_upserts"),
        F.sum("n_deletes").alias("n_deletes"),
    ).drop("group")
