"""Streaming jobs that maintain tables incrementally and accept out-of-order and arbitrarily late rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandglass.functions.clock import MIN_TIMESTAMP_MS, to_date_from_ms
from sandglass.functions.display import is_configured
from sandglass.operators import intake
from sandglass.operators.changes import CHANGE_ORDER, LOG_COLUMNS, to_change_log
from sandglass.operators.merging import get_old_and_new_changes
from sandglass.operators.semi_join import rows_of_keys
from sandglass.sources.outputs import Commit
from sandglass.streaming.job import LiveJob
from sandglass.streaming.record_log import RecordLog, read_records


class RequestIntake(LiveJob):
    """Validates incoming forms and appends each exactly once to ``changes`` or ``rejects``.

    Duplicates are detected with a lookup against those two tables. Spark's streaming deduplication
    would either keep unbounded state or drop requests behind its watermark.
    """

    feeds = ("requests",)

    def combine(self, streams: dict[str, DataFrame]) -> DataFrame:
        return streams["requests"]

    def process(self, batch: DataFrame, commit: Commit) -> None:
        validated = commit.replace(
            "last_batch", intake.validate(self._unseen(batch, commit))
        ).result()
        commit.append("changes", intake.to_upserts(validated))
        commit.append("rejects", intake.rejected_requests(validated))

    def _unseen(self, batch: DataFrame, commit: Commit) -> DataFrame:
        """Deduplicate requests within the batch and against earlier batches."""
        # A duplicate has the same timestamps as its original, so only rows at or below the high-water mark can
        # be duplicates, and the lookup can skip files that end before the earliest event time of those rows.
        high_water_mark_ms = commit.notes.get("newest_ms", MIN_TIMESTAMP_MS)
        may_be_duplicate = F.col("received_ms") <= high_water_mark_ms
        commit.notes["newest_ms"], min_event_ms, n_candidates = batch.agg(
            F.greatest(F.max("received_ms"), F.lit(high_water_mark_ms)),
            F.min(F.when(may_be_duplicate, F.col("event_ms"))),
            F.count_if(may_be_duplicate),
        ).first()
        if min_event_ms is None:
            return batch.distinct()
        changes, rejects = (
            self.output.read(table).select("seq", "event_ms")
            for table in ("changes", "rejects")
        )
        processed = changes.union(rejects).filter(F.col("event_ms") >= min_event_ms)
        originals = rows_of_keys(
            processed, batch.filter(may_be_duplicate), "seq", n_candidates
        )
        return batch.distinct().join(originals, "seq", "left_anti")


class DeadlineTable(LiveJob):
    """Maintains the deadline table from the stream of upserts and deletes.

    Deleted ids remain in the stored table as tombstones, so a late upsert cannot restore them.
    """

    feeds = ("deadline_changes",)

    def combine(self, streams: dict[str, DataFrame]) -> DataFrame:
        return to_change_log(streams["deadline_changes"]).select(*LOG_COLUMNS)

    def process(self, batch: DataFrame, commit: Commit) -> None:
        RecordLog(commit, self.table("deadlines")).add(batch)

    def read(self) -> DataFrame:
        """Return the table as of the latest merged batch."""
        return read_records(self.output)


class DueLoad(LiveJob):
    """Maintains ``due_dates``, the count of stored deadlines per UTC due date, by applying each batch's deltas."""

    feeds = ("deadline_changes",)

    def combine(self, streams: dict[str, DataFrame]) -> DataFrame:
        return to_change_log(streams["deadline_changes"]).select(
            "deadline_id", *CHANGE_ORDER, "target_ms"
        )

    def process(self, batch: DataFrame, commit: Commit) -> None:
        deadlines = self.table("deadlines")
        table = RecordLog(commit, deadlines)
        table.add(batch)
        initial = deadlines.select(
            _due_date(F.col("target_ms")).alias("due_date"),
            F.lit(1).alias("n_deadlines"),
        )
        counts = (
            commit.previous("due_dates", default=initial)
            .unionByName(_compute_due_date_deltas(table.about(batch), batch))
            .filter(F.col("due_date").isNotNull())
            .groupBy("due_date")
            .agg(F.sum("n_deadlines").alias("n_deadlines"))
        )
        commit.replace("due_dates", counts.filter(F.col("n_deadlines") > 0))


def _compute_due_date_deltas(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Emit -1 for each id's due date before the batch and +1 for its due date after. Stale changes net to zero."""
    pairs = get_old_and_new_changes(
        existing, batch, F.struct(*CHANGE_ORDER, "target_ms")
    )
    old_date = _due_date(F.col("old.target_ms"))
    new_date = _due_date(F.col("new.target_ms"))
    return pairs.select(
        F.stack(F.lit(2), old_date, F.lit(-1), new_date, F.lit(1)).alias(
            "due_date", "n_deadlines"
        )
    )


def _due_date(target_ms: Column) -> Column:
    return F.when(is_configured(target_ms), to_date_from_ms(target_ms))
