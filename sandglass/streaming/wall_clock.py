"""Emit expiry announcements based on wall-clock (processing) time."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandglass.functions.alarms import ALARM_OFFSET_MS
from sandglass.functions.clock import system_clock_ms
from sandglass.operators.changes import CHANGE_ORDER, LOG_COLUMNS, to_change_log
from sandglass.operators.expiries import COMPLETION_COLUMNS, completes_by, with_fire_ms
from sandglass.operators.timeline import Timeline, first_after
from sandglass.period import START_MS
from sandglass.sources.outputs import Commit
from sandglass.streaming.job import LiveJob
from sandglass.streaming.record_log import RecordLog, union_logs


@dataclass(kw_only=True)
class WallClockExpiries(LiveJob):
    """Appends each expiry to ``announcements`` at the first trigger after the wall clock reaches its alarm time.

    Unlike :class:`~sandglass.streaming.boards.Countdown`, this job does not wait for late data, so a
    cancellation that arrives after the alarm time is too late. Expiries that became due while the
    job was stopped are emitted on restart. ``announced_ms`` is the wall-clock time of the trigger.
    Records in ``deadlines`` that had already expired by the snapshot time, ``stored_ms``, are not emitted.
    """

    feeds = ("deadline_changes",)

    stored_ms: int = START_MS
    alarm_offset_ms: int = ALARM_OFFSET_MS
    clock: Callable[[], int] = system_clock_ms

    def combine(self, streams: dict[str, DataFrame]) -> DataFrame:
        # This source emits a heartbeat row on every trigger, so batches run even when the feed is idle.
        # Heartbeats are not changes, so they are filtered out of the change log.
        heartbeats = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        with_heartbeats = streams["deadline_changes"].unionByName(
            heartbeats, allowMissingColumns=True
        )
        return to_change_log(with_heartbeats).select(*LOG_COLUMNS)

    def process(self, batch: DataFrame, commit: Commit) -> None:
        previous_ms = commit.notes.get(
            "announced_ms", self.stored_ms + self.alarm_offset_ms
        )
        now_ms = max(self.clock(), previous_ms)
        is_due = F.col("target_ms").between(
            previous_ms - self.alarm_offset_ms + 1, now_ms - self.alarm_offset_ms
        )
        table = RecordLog(commit, self.table("deadlines"))
        due = table.rows().filter(is_due)
        if "announced_ms" not in commit.notes or not batch.isEmpty():
            table.add(batch)
        elif due.isEmpty():
            return
        commit.notes["announced_ms"] = now_ms
        expired = _find_newly_expired(
            table.fetch(batch, due), batch, is_due, now_ms, self.alarm_offset_ms
        )
        commit.append(
            "announcements",
            expired.withColumn("announced_ms", F.lit(now_ms).cast("long")),
        )


def _find_newly_expired(
    existing: DataFrame,
    batch: DataFrame,
    is_due: Column,
    now_ms: int,
    alarm_offset_ms: int,
) -> DataFrame:
    """Return the existing records that became due and the batch's new upserts that have already expired."""
    is_existing = F.col("is_held") == 1
    log = union_logs(
        existing.withColumn("is_held", F.lit(1)), batch.withColumn("is_held", F.lit(0))
    )
    # An existing row sorts after its redelivered duplicate, so it supersedes the duplicate like any older change.
    scanned = Timeline.fit(log, ["deadline_id"], [*CHANGE_ORDER, "is_held"]).scan(
        log,
        overtaken=first_after(F.when(is_existing, True)),
        next_ms=first_after(F.col("event_ms")),
    )
    is_candidate = F.col("overtaken").isNull() & (~is_existing | is_due)
    alarms = with_fire_ms(scanned, alarm_offset_ms)
    return alarms.filter(is_candidate & completes_by(now_ms, F.col("next_ms"))).select(
        *COMPLETION_COLUMNS
    )
