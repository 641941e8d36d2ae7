"""Jobs that replay the archived feeds through a streaming job and return its output table.

Each replay splits the feeds into at least ``min_deliveries`` batches and restarts the query from its
checkpoint between batches. The archive is treated as complete, so pending output is flushed at the end.
To backfill and then consume feeds that are still growing, use the classes in :mod:`sandglass.streaming`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sandglass.functions.alarms import ALARM_OFFSET_MS
from sandglass.functions.clock import system_clock_ms
from sandglass.functions.display import DEFAULT_TEXTS, BoardTexts
from sandglass.period import END_MS, START_MS
from sandglass.streaming.boards import Countdown, RefreshAnswers
from sandglass.streaming.monitors import EditSessions, MissedAlarms
from sandglass.streaming.replay import MIN_DELIVERIES, replay
from sandglass.streaming.service import DeadlineService
from sandglass.streaming.tables import DeadlineTable, DueLoad, RequestIntake
from sandglass.streaming.wall_clock import WallClockExpiries


def countdown_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    stored_ms: int = START_MS,
    until_ms: int = END_MS,
    alarm_offset_ms: int = ALARM_OFFSET_MS,
    texts: BoardTexts = DEFAULT_TEXTS,
    min_deliveries: int = MIN_DELIVERIES,
) -> DataFrame:
    """Replay the change feed through the streaming countdown job.

    Returns ``boards``, with one row per upsert, delete and expiry. Changes that arrive too late to be applied
    are written to ``late``.
    """
    options = {"alarm_offset_ms": alarm_offset_ms, "texts": texts}
    job = Countdown(
        spark, input_dir, output_dir, stored_ms=stored_ms, until_ms=until_ms, **options
    )
    replay(job, min_deliveries, is_final=True)
    return job.output.read("boards")


def refresh_answers_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    min_deliveries: int = MIN_DELIVERIES,
) -> DataFrame:
    """Replay messages and changes through the job that looks up the deadline state for each message.

    Returns ``answers``, with the status and remaining time for each message and id it applies to.
    """
    job = RefreshAnswers(spark, input_dir, output_dir)
    replay(job, min_deliveries, is_final=True)
    return job.output.read("answers")


def deadline_service_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    stored_ms: int = START_MS,
    until_ms: int = END_MS,
    alarm_offset_ms: int = ALARM_OFFSET_MS,
    texts: BoardTexts = DEFAULT_TEXTS,
    with_alarm_modes: bool = False,
    min_deliveries: int = MIN_DELIVERIES,
) -> DataFrame:
    """Replay form submissions, removals and messages through the deadline service.

    Writes the deadline table, changes, rejects and alarms, and returns ``boards``. Rows are processed however
    late they arrive. Removals are read from ``removal_feed``, which includes their arrival times.
    ``with_alarm_modes`` looks up in ``devices`` whether exact delivery is allowed for each alarm.
    """
    options = {
        "alarm_offset_ms": alarm_offset_ms,
        "texts": texts,
        "with_alarm_modes": with_alarm_modes,
    }
    job = DeadlineService(
        spark, input_dir, output_dir, stored_ms=stored_ms, until_ms=until_ms, **options
    )
    replay(job, min_deliveries, is_final=True)
    return job.output.read("boards")


def request_intake_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    min_deliveries: int = MIN_DELIVERIES,
) -> DataFrame:
    """Replay form submissions through the streaming validation job.

    Returns ``changes``, with one upsert per accepted form. Rejected forms are written to ``rejects``.
    """
    job = RequestIntake(spark, input_dir, output_dir)
    replay(job, min_deliveries, is_final=True)
    return job.output.read("changes")


def deadline_table_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    min_deliveries: int = MIN_DELIVERIES,
) -> DataFrame:
    """Replay the change feed through the job that maintains the deadline table.

    Writes ``records`` and returns the resulting table with the latest change applied to each record.
    """
    job = DeadlineTable(spark, input_dir, output_dir)
    replay(job, min_deliveries, is_final=True)
    return job.read()


def due_load_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    min_deliveries: int = MIN_DELIVERIES,
) -> DataFrame:
    """Replay the change feed through the job that maintains deadline counts by due date.

    Returns ``due_dates``, with the number of stored deadlines due on each UTC date.
    """
    job = DueLoad(spark, input_dir, output_dir)
    replay(job, min_deliveries, is_final=True)
    return job.output.read("due_dates")


def missed_alarm_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    until_ms: int = END_MS,
    alarm_offset_ms: int = ALARM_OFFSET_MS,
    min_deliveries: int = MIN_DELIVERIES,
) -> DataFrame:
    """Replay changes and messages through the missed alarm monitor.

    Returns ``alerts``, with one row per expiry that its device did not report within the refresh period.
    """
    job = MissedAlarms(
        spark, input_dir, output_dir, until_ms=until_ms, alarm_offset_ms=alarm_offset_ms
    )
    replay(job, min_deliveries, is_final=True)
    return job.output.read("alerts")


def edit_sessions_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    min_deliveries: int = MIN_DELIVERIES,
) -> DataFrame:
    """Replay the change feed through the job that sessionizes edits by device.

    Returns ``sessions``, with each session's time range and counts. A session that never closes indicates a script.
    """
    job = EditSessions(spark, input_dir, output_dir)
    replay(job, min_deliveries, is_final=True)
    return job.output.read("sessions")


def wall_clock_expiry_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    stored_ms: int = START_MS,
    alarm_offset_ms: int = ALARM_OFFSET_MS,
    clock: Callable[[], int] = system_clock_ms,
) -> DataFrame:
    """Emit every expiry that is due by wall-clock time and has not yet been emitted to this output folder.

    The archive is processed as a backlog, as after a long outage, rather than replayed in batches. Writes
    ``announcements``, which also records when each expiry was emitted.
    """
    options = {"alarm_offset_ms": alarm_offset_ms, "clock": clock}
    job = WallClockExpiries(
        spark, input_dir, output_dir, stored_ms=stored_ms, **options
    )
    job.catch_up()
    return job.output.read("announcements").drop("announced_ms")
