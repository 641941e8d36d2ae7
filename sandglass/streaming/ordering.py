"""Process out-of-order feeds in event-time order.

Spark's built-in watermark tracks the maximum event time, so one device with a fast clock would cause
other devices' rows to be dropped. This module instead tracks an arrival watermark on ``received_ms``,
the order in which the feeds arrive. Once every feed has reached a given ``received_ms``, all on-time
rows are known up to that time minus the allowed lateness, which is the event-time watermark. Rows are
buffered in a table until it passes them.

Each step covers a half-open interval of arrival time and another of event time. Duplicates have the
same timestamps and fall into the same step, so results do not depend on batch boundaries. Only rows
behind the arrival watermark are checked against previously ingested keys, to distinguish duplicates
from new out-of-order rows.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandglass.functions.arrival import ALLOWED_LATENESS_MS, is_late
from sandglass.functions.clock import (
    MAX_TIMESTAMP_MS,
    MIN_TIMESTAMP_MS,
    MAX_DURATION_MS,
    system_clock_ms,
    is_in_interval,
)
from sandglass.operators.semi_join import rows_of_keys
from sandglass.sources.outputs import Commit
from sandglass.sources.schemas import FEED_COLUMNS, column_names
from sandglass.streaming.job import LiveJob


class OutOfOrderError(RuntimeError):
    """Raised when a new row should have been included in results that are already published."""


@dataclass(frozen=True)
class Step:
    """One advance of a job's arrival watermark, from ``from_received_ms`` up to ``to_received_ms``.

    Returned rows may include duplicates, but no method returns the same row in two different steps.
    ``max_rows`` is an upper bound on the row count, if known, so joins can be sized without another count.
    """

    rows: DataFrame
    from_received_ms: int
    to_received_ms: int
    lateness_ms: int
    max_rows: int | None = None

    @property
    def settled_ms(self) -> int:
        """The event-time watermark after this step. All on-time rows before it have arrived."""
        return self.to_received_ms - self.lateness_ms

    def settles(self, event_ms: Column, offset_ms: int = 0) -> Column:
        """Return whether the event-time watermark passes ``event_ms + offset_ms`` in this step."""
        return is_in_interval(
            event_ms,
            self.from_received_ms - self.lateness_ms - offset_ms,
            self.settled_ms - offset_ms,
        )

    def arrived(self, feed: str) -> DataFrame:
        """Return a feed's on-time rows that arrived in this step, for order-independent processing."""
        return self._of(feed, self._arrives())

    def settled(self, feed: str, *extra_cols: Column) -> DataFrame:
        """Return a feed's rows whose ``happened_ms`` the watermark passes in this step. No earlier row can follow."""
        return self._of(feed, self.settles(F.col("happened_ms")), *extra_cols)

    def late(self) -> DataFrame:
        """Return the late rows that arrived in this step, across all feeds."""
        return self.rows.filter(self._arrives() & F.col("is_late"))

    def waiting(self) -> DataFrame:
        """Return the rows to buffer for a later step, across all feeds."""
        return self.rows.filter(
            (F.col("arrived_ms") >= self.to_received_ms)
            | (F.col("happened_ms") >= self.settled_ms)
        )

    def staged(
        self, commit: Commit, *, only: Column | None = None, unused: Iterable[str] = ()
    ) -> Step:
        """Materialize this step's finalized rows for repeated reads. The returned step supports only :meth:`settled`.

        Filters are not pushed down to a micro-batch's source files, so each use scans all columns of all feeds.
        Staging the rows as Parquet enables predicate pushdown on the feed and column pruning.
        Rows not matching ``only`` are dropped, and ``unused`` columns are written as nulls to save space.
        """
        df = self.rows.filter(~F.col("is_late") & self.settles(F.col("happened_ms")))
        if only is not None:
            df = df.filter(only)
        null_cols = {
            name: F.lit(None).cast(df.schema[name].dataType) for name in unused
        }
        return replace(
            self,
            rows=commit.replace(
                "last_settled", df.withColumns(null_cols).drop("arrived_ms")
            ).result(),
        )

    def _arrives(self) -> Column:
        return is_in_interval(
            F.col("arrived_ms"), self.from_received_ms, self.to_received_ms
        )

    def _of(self, feed: str, condition: Column, *extra_cols: Column) -> DataFrame:
        on_time_rows = self.rows.filter((F.col("feed") == feed) & ~F.col("is_late"))
        return on_time_rows.filter(condition).select(*column_names(feed), *extra_cols)


@dataclass(kw_only=True)
class OrderedJob(LiveJob):
    """A streaming job that processes its feeds in event-time steps.

    In addition to its own tables, it writes rows that arrive more than ``lateness_ms`` after their event
    time to ``late``. Files should arrive in ``received_ms`` order; if multiple writers break that order,
    set ``arrival_slack_ms`` to the maximum expected delay. A new row delayed beyond that is still accepted
    unless it is behind the event-time watermark. In that case the job raises :class:`OutOfOrderError`
    without committing the batch, or routes the row to ``late`` if ``set_aside_overdue`` is set.

    The watermark follows the slowest active feed. A feed with no new rows in a batch holds it back until
    the others are ``max_silence_ms`` ahead, after which the watermark trails them by that amount. If all
    feeds are idle for that long in wall-clock time, :meth:`follow` advances it using the wall clock.
    """

    # If true, keep late rows by clamping their event time to ``lateness_ms`` before their ingestion time.
    takes_late_rows: ClassVar[bool] = False

    lateness_ms: int = ALLOWED_LATENESS_MS
    arrival_slack_ms: int = 0
    max_silence_ms: int = MAX_DURATION_MS
    set_aside_overdue: bool = False
    _promised_ms: int = field(default=MIN_TIMESTAMP_MS, init=False)

    @abstractmethod
    def advance(self, step: Step, commit: Commit) -> None:
        """Process one step and write its results to ``commit``."""

    def advance_to(self, received_ms: int) -> None:
        """Advance the watermark, even on idle feeds, by declaring all rows received before ``received_ms`` processed.

        Pass ``MAX_TIMESTAMP_MS`` to mark the feeds as ended and flush everything still buffered.
        """
        with self._commit() as commit:
            if received_ms > commit.notes.get("received_ms", MIN_TIMESTAMP_MS):
                self._step(self._empty_batch(), received_ms, commit)

    def pass_idle_time(self, polled_ms: int) -> None:
        metadata = self.output.manifest().notes
        excess_idle_ms = (
            polled_ms - metadata.get("heard_ms", polled_ms) - self.max_silence_ms
        )
        if excess_idle_ms > 0:
            self.advance_to(
                max(metadata["newest_ms"].values())
                + excess_idle_ms
                - self.arrival_slack_ms
            )

    def take_delivery(self, sources: dict[str, str], complete_ms: int) -> None:
        # A delivery is one batch, which can advance straight to complete_ms. Only an empty one needs a separate step.
        self._promised_ms = complete_ms
        try:
            super().take_delivery(sources, complete_ms)
        finally:
            self._promised_ms = MIN_TIMESTAMP_MS
        self.advance_to(complete_ms)

    def combine(self, streams: dict[str, DataFrame]) -> DataFrame:
        def add_metadata(feed: str, df: DataFrame) -> DataFrame:
            key, event_ms, arrival_ms = map(F.col, FEED_COLUMNS[feed])
            return df.select(
                F.lit(feed).alias("feed"),
                key.alias("row_key"),
                event_ms.alias("happened_ms"),
                arrival_ms.alias("arrived_ms"),
                (
                    is_late(event_ms, arrival_ms, self.lateness_ms)
                    & (not self.takes_late_rows)
                ).alias("is_late"),
                "*",
            )

        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            map(add_metadata, streams, streams.values()),
        )

    def process(self, batch: DataFrame, commit: Commit) -> None:
        # The batch is not cached because it may not fit in memory. Jobs that read it repeatedly use Step.staged.
        watermark_ms = commit.notes.get("received_ms", MIN_TIMESTAMP_MS)
        arrival_ranges, n_rows = _collect_batch_stats(
            batch, _read_buffered_rows(batch, commit)
        )
        progress_ms = self._reached_ms(
            {feed: last_ms for feed, (_, last_ms) in arrival_ranges.items()}, commit
        )
        if arrival_ranges:
            min_arrival_ms = min(first_ms for first_ms, _ in arrival_ranges.values())
            if min_arrival_ms < watermark_ms:
                out_of_order = self._stragglers(
                    batch, min_arrival_ms, watermark_ms, commit
                )
                batch = batch.filter(F.col("arrived_ms") >= watermark_ms).unionByName(
                    out_of_order
                )
            commit.append("taken", batch.select("feed", "row_key", "arrived_ms"))
        # More rows with the latest timestamp may still arrive, so the step's upper bound is exclusive.
        self._step(
            batch,
            max(watermark_ms, self._promised_ms, progress_ms - self.arrival_slack_ms),
            commit,
            n_rows,
        )

    def _reached_ms(self, last_arrivals: dict[str, int], commit: Commit) -> int:
        """Record each feed's latest arrival time and return the time all feeds are considered to have reached."""
        latest_by_feed = commit.notes.setdefault(
            "newest_ms", dict.fromkeys(self.feeds, MIN_TIMESTAMP_MS)
        )
        active_feeds = {
            feed: last_ms
            for feed, last_ms in last_arrivals.items()
            if last_ms > latest_by_feed[feed]
        }
        if not active_feeds:
            return min(latest_by_feed.values())
        latest_by_feed |= active_feeds
        commit.notes["heard_ms"] = system_clock_ms()
        return max(
            min(latest_by_feed.values()),
            min(active_feeds.values()) - self.max_silence_ms,
        )

    def _stragglers(
        self, batch: DataFrame, min_arrival_ms: int, watermark_ms: int, commit: Commit
    ) -> DataFrame:
        """Return the batch's rows that are behind the arrival watermark and have not been ingested before."""
        # A duplicate has the same arrival time as its original, so the lookup skips files outside this range.
        in_range = is_in_interval(F.col("arrived_ms"), min_arrival_ms, watermark_ms)
        candidates = batch.filter(in_range)
        ingested = commit.previous("taken", default=batch.limit(0)).filter(in_range)
        seen_keys = rows_of_keys(
            ingested.select("feed", "row_key"), candidates, "row_key"
        ).distinct()
        new_rows = candidates.distinct().join(
            seen_keys, ["feed", "row_key"], "left_anti"
        )
        out_of_order = commit.replace("last_stragglers", new_rows).result()
        if self.takes_late_rows and watermark_ms < MAX_TIMESTAMP_MS:
            return out_of_order
        is_overdue = ~F.col("is_late") & (
            F.col("happened_ms") < watermark_ms - self.lateness_ms
        )
        if watermark_ms >= MAX_TIMESTAMP_MS:
            bad_row = out_of_order.first()
            hint = "the feeds were declared ended. Backfill into a new output folder"
        else:
            bad_row = (
                None
                if self.set_aside_overdue
                else out_of_order.filter(is_overdue).first()
            )
            hint = (
                f"the job has passed the arrival time {watermark_ms}. Backfill into a new output folder and allow more "
                "arrival_slack_ms, or start again with set_aside_overdue to go on without such rows"
            )
        if bad_row:
            raise OutOfOrderError(
                f"Row {bad_row.row_key} of {bad_row.feed} ({bad_row.arrived_ms}) is new, but {hint}."
            )
        return out_of_order.withColumn("is_late", F.col("is_late") | is_overdue)

    def _step(
        self,
        batch: DataFrame,
        received_ms: int,
        commit: Commit,
        max_rows: int | None = None,
    ) -> None:
        watermark_ms = commit.notes.get("received_ms", MIN_TIMESTAMP_MS)
        batch = batch.withColumn(
            "arrived_ms", F.greatest("arrived_ms", F.lit(watermark_ms))
        )
        if self.takes_late_rows:
            batch = batch.withColumn(
                "happened_ms",
                F.greatest("happened_ms", F.col("arrived_ms") - self.lateness_ms),
            )
        step = Step(
            _read_buffered_rows(batch, commit).unionByName(batch),
            watermark_ms,
            received_ms,
            self.lateness_ms,
            max_rows,
        )
        commit.notes["received_ms"] = received_ms
        commit.replace("waiting", step.waiting())
        if not self.takes_late_rows:
            commit.append("late", step.late().distinct())
        self.advance(step, commit)


def _read_buffered_rows(batch: DataFrame, commit: Commit) -> DataFrame:
    return commit.previous("waiting", default=batch.limit(0))


def _collect_batch_stats(
    batch: DataFrame, buffered: DataFrame
) -> tuple[dict[str, tuple[int, int]], int]:
    """Compute the batch's arrival time range per feed and the total count of batch and buffered rows in one pass."""
    combined = batch.select("feed", "arrived_ms").unionByName(
        buffered.select(), allowMissingColumns=True
    )
    feed_stats = (
        combined.groupBy("feed")
        .agg(F.min("arrived_ms"), F.max("arrived_ms"), F.count("*"))
        .collect()
    )
    arrival_ranges = {
        feed: (first_ms, last_ms) for feed, first_ms, last_ms, _ in feed_stats if feed
    }
    return arrival_ranges, sum(n_rows for *_, n_rows in feed_stats)
