"""Streaming jobs that emit board rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandglass.functions.alarms import ALARM_OFFSET_MS
from sandglass.functions.clock import MAX_TIMESTAMP_MS
from sandglass.functions.display import (
    DEFAULT_TEXTS,
    BoardTexts,
    build_board_columns,
    is_running,
)
from sandglass.operators import messages
from sandglass.operators.as_of import Timed
from sandglass.operators.changes import DELETE, LOG_COLUMNS, UPSERT, to_change_log
from sandglass.operators.records import lookup_as_of
from sandglass.operators.semi_join import rows_of_keys
from sandglass.period import START_MS
from sandglass.sources.outputs import Commit
from sandglass.streaming.ordering import OrderedJob, Step
from sandglass.streaming.record_log import RecordLog, union_logs, is_still_armed

EXPIRY = "expiry"

# Sentinel seq for the expiry of a record that comes from the initial snapshot rather than an upsert.
STORED_SEQ = -1


@dataclass(kw_only=True)
class BoardJob(OrderedJob):
    """Shared options for jobs that start from the initial snapshot and emit expiries."""

    stored_ms: int = START_MS
    until_ms: int = MAX_TIMESTAMP_MS
    alarm_offset_ms: int = ALARM_OFFSET_MS
    texts: BoardTexts = DEFAULT_TEXTS


class Countdown(BoardJob):
    """Append a row to ``boards`` for each upsert, delete and expiry.

    Upserts and deletes are emitted on arrival. An expiry is emitted once no on-time change can
    cancel it, even if its ID receives no further events. Records in the ``deadlines`` snapshot
    also expire if they were running at ``stored_ms``. Nothing expires after ``until_ms``.
    """

    feeds = ("deadline_changes",)

    def advance(self, step: Step, commit: Commit) -> None:
        running = self.table("deadlines").filter(
            is_running(F.col("target_ms"), F.lit(self.stored_ms))
        )
        alarm_state = RecordLog(commit, running)
        finalized_changes = to_change_log(step.settled("deadline_changes")).select(
            *LOG_COLUMNS
        )
        alarm_state.add(
            finalized_changes, keep=is_still_armed(step, self.alarm_offset_ms)
        )
        new_changes = (
            to_change_log(step.arrived("deadline_changes"))
            .select(*LOG_COLUMNS)
            .distinct()
        )
        board_rows = new_changes.withColumnRenamed("event_ms", "as_of_ms").select(
            cause_of_change().alias("cause"), "seq", *build_board_columns(self.texts)
        )
        expired = alarm_state.expiring(
            step, finalized_changes, self.until_ms, self.alarm_offset_ms
        )
        seq = F.coalesce("seq", F.lit(STORED_SEQ)).alias("seq")
        commit.append(
            "boards", board_rows.union(build_expiry_rows(expired, self.texts, seq))
        )


class RefreshAnswers(OrderedJob):
    """Append to ``answers`` the status and remaining time of each ID a message covers, as of the message's time.

    Each message is buffered until the watermark passes it, so all earlier on-time changes are included.
    """

    feeds = ("refreshes", "deadline_changes")

    def advance(self, step: Step, commit: Commit) -> None:
        step = step.staged(commit, unused=("row_key", "received_ms"))
        state = RecordLog(commit, self.table("deadlines"))
        finalized_changes = to_change_log(step.settled("deadline_changes")).select(
            *LOG_COLUMNS
        )
        state.add(finalized_changes, keep=~F.col("is_delete"))
        lookups, records = get_covered_ids_and_records(
            step, step.settled("refreshes"), self.table("roster"), state, commit
        )
        answers = lookup_as_of(lookups, union_logs(records, finalized_changes)).select(
            "refresh_id", *build_board_columns()
        )
        commit.append(
            "answers",
            answers.select(
                "refresh_id",
                "deadline_id",
                "as_of_ms",
                "target_ms",
                "status",
                "remaining_ms",
            ),
        )


def get_covered_ids_and_records(
    step: Step,
    refreshes: DataFrame,
    roster: DataFrame,
    state: RecordLog,
    commit: Commit,
    *extra_dfs: DataFrame,
) -> tuple[Timed, DataFrame]:
    """Return the IDs covered by a step's messages, and the state records for those IDs and any in ``extra_dfs``.

    Roster rows for other IDs are not shuffled.
    """
    matched_roster = rows_of_keys(
        roster, messages.filter_device_messages(refreshes), "device_id", step.max_rows
    )
    staged_roster = commit.replace("last_listed_ids", matched_roster).result()
    # The lookup scans its IDs up to three times, so deduplicate and materialize them first.
    ids = union_logs(
        *(
            df.select("deadline_id")
            for df in (
                messages.filter_id_messages(refreshes),
                staged_roster,
                *extra_dfs,
            )
        )
    )
    ids_future = commit.replace("last_asked_ids", ids.distinct())
    records_future = commit.alongside(lambda: state.fetch(ids_future.result()))
    return (
        messages.expand_to_covered_ids(refreshes, staged_roster),
        records_future.result(),
    )


def cause_of_change() -> Column:
    """Return the board ``cause`` for a change log row: delete or upsert."""
    return F.when(F.col("is_delete"), DELETE).otherwise(UPSERT)


def build_expiry_rows(
    completions: DataFrame, texts: BoardTexts, *source_cols: Column
) -> DataFrame:
    """Build each completion's board row as of its alarm time, with ``cause`` and ``source_cols`` as leading columns."""
    fired = completions.withColumnRenamed("fire_ms", "as_of_ms")
    return fired.select(
        F.lit(EXPIRY).alias("cause"), *source_cols, *build_board_columns(texts)
    )
