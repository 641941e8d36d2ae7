"""A single streaming job that handles deadline upserts, deletes, refreshes and expiries."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandglass.functions.clock import HOUR_MS
from sandglass.functions.display import build_board_columns, is_running
from sandglass.operators import expiries, intake
from sandglass.operators.changes import LOG_COLUMNS, to_change_log
from sandglass.operators.records import current, lookup_as_of
from sandglass.operators.semi_join import rows_of_keys
from sandglass.operators.timeline import Timeline, max_before
from sandglass.sources.outputs import Commit
from sandglass.streaming import record_log
from sandglass.streaming.boards import (
    EXPIRY,
    BoardJob,
    get_covered_ids_and_records,
    cause_of_change,
)
from sandglass.streaming.ordering import Step
from sandglass.streaming.record_log import RecordLog, union_logs, get_step_completions

MESSAGE = "message"
STORED = "stored"

MESSAGE_FEEDS = ("refreshes", "host_messages")

_ORIGIN_COLUMNS = ("cause", "feed", "source_id")


@dataclass(kw_only=True)
class DeadlineService(BoardJob):
    """Consumes forms, removals and messages, and maintains all tables derived from them.

    * ``changes``: accepted upserts and deletes, with the ``applied_ms`` at which each took effect.
    * ``rejected_requests`` and ``rejected_removals``: invalid rows, with rejection reasons.
    * ``records``: the deadline table.
    * ``boards``: one row per applied ``upsert`` or ``delete``, per ``expiry``, and per id covered by a ``message``.
      ``cause`` is the event type; ``feed`` and ``source_id`` are the source row's table and first column.
    * ``alarms``: one row each time an alarm is armed, which happens whenever a running deadline is displayed. If
      ``with_alarm_modes`` is set, ``devices`` is also read, and each row gets a ``device_id`` and ``alarm_mode``.

    Late rows are never dropped. A row that arrives more than ``lateness_ms`` after its event time is processed as of
    ``lateness_ms`` before its arrival. If a newer change supersedes it, it is not applied and has a null
    ``applied_ms``. Within a millisecond, the order is forms, removals, expiries, then messages, each sorted by
    ``source_id``. Removals are rare, so the idle feed timeout, ``max_silence_ms``, defaults to only one hour.

    All tables are published atomically, so they always form a consistent snapshot. The deadline table is initialized
    from ``deadlines``, displayed as of ``stored_ms``, and nothing expires after ``until_ms``.
    """

    feeds = ("requests", "removal_feed", *MESSAGE_FEEDS)
    takes_late_rows = True

    max_silence_ms: int = HOUR_MS
    with_alarm_modes: bool = False

    def advance(self, step: Step, commit: Commit) -> None:
        deadlines = self.table("deadlines")
        table = RecordLog(commit, deadlines)
        # Forms are materialized during validation, so only the other feeds need staging.
        future = commit.replace(
            "last_forms",
            intake.validate(step.settled("requests", *_origin_exprs()).distinct()),
        )
        step = step.staged(commit, only=F.col("feed") != "requests")
        forms = future.result()
        removals = step.settled("removal_feed", *_origin_exprs())
        ingested = _ingest_changes(forms, removals, commit)
        # Forms, removals, expiries and messages share a single table scan.
        affected = forms, removals, table.due(step, self.alarm_offset_ms)
        lookups, existing = get_covered_ids_and_records(
            step,
            _get_step_messages(step),
            self.table("roster"),
            table,
            commit,
            *affected,
        )
        changes = commit.append(
            "changes", _mark_superseded_changes(ingested, existing)
        ).result()
        # The deadline table and the boards use a change's effective time as its event time.
        retimed = changes.withColumns(
            {"made_ms": F.col("event_ms"), "event_ms": F.col("applied_ms")}
        )
        applied = retimed.filter(F.col("applied_ms").isNotNull())
        log = applied.select(*LOG_COLUMNS, "made_ms")
        table.add(log)

        was_armed = F.col("seq").isNotNull() | is_running(
            F.col("target_ms"), F.lit(self.stored_ms)
        )
        combined_log = union_logs(existing, log)
        expired = get_step_completions(
            step, combined_log, self.until_ms, self.alarm_offset_ms
        ).filter(was_armed)
        board_rows = commit.append(
            "boards", self._show(applied, expired, lookup_as_of(lookups, combined_log))
        ).result()
        if not commit.had("alarms"):
            origin = {
                "cause": F.lit(STORED),
                "feed": F.lit("deadlines"),
                "source_id": F.col("deadline_id"),
            }
            initial_rows = deadlines.withColumns(
                {**origin, "as_of_ms": F.lit(self.stored_ms)}
            )
            board_rows = board_rows.unionByName(initial_rows, allowMissingColumns=True)
        commit.append("alarms", self._arm(board_rows, commit))

    def read(self) -> DataFrame:
        """Return the deadline table as of the latest step."""
        # Among changes made in the same millisecond, the one applied last must take precedence.
        log = self.output.read(record_log.TABLE).withColumn(
            "seq", F.struct("seq", "made_ms")
        )
        latest = current(log.select(*LOG_COLUMNS))
        return latest.withColumns(
            {
                "last_seq": F.col("last_seq.seq"),
                "last_event_ms": F.col("last_seq.made_ms"),
            }
        )

    def _show(
        self, applied: DataFrame, expired: DataFrame, lookup_results: DataFrame
    ) -> DataFrame:
        expiry_columns = {
            "cause": F.lit(EXPIRY),
            "feed": F.when(F.col("seq").isNull(), "deadlines").otherwise("requests"),
            "source_id": F.coalesce("seq", "deadline_id"),
            "as_of_ms": F.col("fire_ms"),
        }
        sources = (
            applied.withColumns(
                {"cause": cause_of_change(), "as_of_ms": F.col("event_ms")}
            ),
            expired.withColumns(expiry_columns),
            lookup_results.withColumn("cause", F.lit(MESSAGE)),
        )
        projected = (
            df.select(*_ORIGIN_COLUMNS, "deadline_id", "as_of_ms", "target_ms", "label")
            for df in sources
        )
        return reduce(DataFrame.union, projected).select(
            *_ORIGIN_COLUMNS, *build_board_columns(self.texts)
        )

    def _arm(self, board_rows: DataFrame, commit: Commit) -> DataFrame:
        pending = expiries.pending(board_rows, F.col("as_of_ms"), self.alarm_offset_ms)
        alarms = pending.select(*_ORIGIN_COLUMNS, "deadline_id", "as_of_ms", "fire_ms")
        if not self.with_alarm_modes:
            return alarms
        roster = commit.replace(
            "last_armed_ids", rows_of_keys(self.table("roster"), alarms, "deadline_id")
        ).result()
        device_alarms = alarms.join(roster, "deadline_id", "left").select(
            *alarms.columns, "device_id"
        )
        devices = rows_of_keys(self.table("devices"), roster, "device_id")
        return expiries.with_alarm_mode(device_alarms, devices).select(
            *device_alarms.columns, "alarm_mode"
        )


def _origin_exprs() -> tuple[Column, ...]:
    return (
        F.col("feed"),
        F.col("row_key").alias("source_id"),
        F.col("happened_ms").alias("applied_ms"),
    )


def _get_step_messages(step: Step) -> DataFrame:
    """Return a step's messages from both feeds, with their effective time as ``as_of_ms``."""

    def get_feed_messages(feed: str) -> DataFrame:
        return step.settled(feed, *_origin_exprs()).select(
            # The two feeds assign message ids independently, so include the feed in the key.
            F.xxhash64("feed", "source_id").alias("refresh_id"),
            F.col("applied_ms").alias("as_of_ms"),
            *("kind", "device_id", "deadline_id", "feed", "source_id"),
        )

    return reduce(DataFrame.union, map(get_feed_messages, MESSAGE_FEEDS))


def _ingest_changes(forms: DataFrame, removals: DataFrame, commit: Commit) -> DataFrame:
    """Write the forms and removals that failed validation, and return the rest as a change log with ``applied_ms``."""
    passthrough = ("feed", "source_id", "applied_ms")
    commit.append(
        "rejected_requests", intake.rejected_requests(forms).drop(*passthrough)
    )
    commit.append(
        "rejected_removals",
        intake.rejected_removals(removals).distinct().drop(*passthrough),
    )
    return to_change_log(intake.to_changes(forms, removals, *passthrough)).select(
        *LOG_COLUMNS, *passthrough
    )


def _mark_superseded_changes(changes: DataFrame, existing: DataFrame) -> DataFrame:
    """Deduplicate changes and set ``applied_ms`` to null where a newer change to the same id was applied first."""
    log = union_logs(
        existing.withColumnRenamed("event_ms", "applied_ms"),
        changes.withColumn("made_ms", F.col("event_ms")),
    )
    timeline = Timeline.fit(log, ["deadline_id"], ["applied_ms", "seq", "source_id"])
    incoming = timeline.scan(
        log, keep="first", newest_ms=max_before(F.col("made_ms"))
    ).filter(F.col("feed").isNotNull())
    is_superseded = F.coalesce(F.col("newest_ms") > F.col("made_ms"), F.lit(False))
    return incoming.withColumn(
        "applied_ms", F.when(~is_superseded, F.col("applied_ms"))
    ).select(*changes.columns)
