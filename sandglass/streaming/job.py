"""Base class for streaming jobs that read feed files and publish tables with exactly-once semantics."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sandglass.functions.clock import parse_epoch_ms, system_clock_ms
from sandglass.sources.inputs import (
    feed_pattern,
    create_empty_table,
    read_feed,
    read_table,
)
from sandglass.sources.outputs import Commit, OutputFolder

# A job's persisted state depends on these options, so they cannot change after its first commit.
FIXED_OPTIONS = ("stored_ms", "lateness_ms", "alarm_offset_ms", "with_alarm_modes")

POLL_SECONDS = 5


@dataclass
class LiveJob(ABC):
    """A streaming query over the files that land in the directories of its ``feeds``.

    Each micro-batch is processed with the batch operators, which spread a hot key across tasks, whereas
    per-key state would send it to a single task. Outputs, state and the batch ID are committed atomically.
    This makes replay after a restart idempotent: a batch either had no visible effect or is skipped.
    The checkpoint is stored in the output directory, so a job started there resumes the previous run.
    """

    feeds: ClassVar[tuple[str, ...]]

    spark: SparkSession
    input_dir: str
    output_dir: str | None = None

    def __post_init__(self) -> None:
        self.output = OutputFolder(self.spark, self.output_dir)
        self.sources = {name: feed_pattern(self.input_dir, name) for name in self.feeds}
        self._one_writer = threading.Lock()
        owner = self.output.manifest().notes.get("job", type(self).__name__)
        if owner != type(self).__name__:
            raise ValueError(f"{self.output.path} holds the state of a {owner} job.")

    @abstractmethod
    def combine(self, streams: dict[str, DataFrame]) -> DataFrame:
        """Combine the streams, keyed by feed name, into one whose micro-batches are passed to :meth:`process`."""

    @abstractmethod
    def process(self, batch: DataFrame, commit: Commit) -> None:
        """Process one micro-batch and write its results to ``commit``."""

    def start(
        self, *, every: str | None = None, max_files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the streaming query.

        With a trigger interval such as ``every="5 minutes"``, the query runs until it is stopped.
        Otherwise it processes the currently available files and terminates.
        """
        streams = {
            name: read_feed(self.spark, name, self.sources[name], max_files_per_batch)
            for name in self.feeds
        }
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.combine(streams)
            .writeStream.foreachBatch(self._publish_batch)
            .option("checkpointLocation", f"{self.output.path}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def follow(
        self, *, every: str | None = None, max_files_per_batch: int | None = None
    ) -> None:
        """Run the query from :meth:`start` until it terminates, advancing time while the feeds are idle."""
        started_ms = system_clock_ms()
        query = self.start(every=every, max_files_per_batch=max_files_per_batch)
        try:
            while not query.awaitTermination(POLL_SECONDS):
                # Progress is reported after a trigger, even an idle one, and holds the trigger's start time.
                if progress := query.lastProgress:
                    self.pass_idle_time(parse_epoch_ms(progress["timestamp"]))
        finally:
            query.stop()
        if not every:
            self.pass_idle_time(started_ms)

    def pass_idle_time(self, polled_ms: int) -> None:
        """Notify the job that every file that landed by wall-clock time ``polled_ms`` has been processed.

        This hook is only relevant to jobs that buffer rows.
        """

    def catch_up(self) -> None:
        """Process all available files. The job's tables are created even if there is no input."""
        self.start().awaitTermination()
        with self._commit() as commit:
            if "batch_id" not in commit.notes:
                self.process(self._empty_batch(), commit)

    def take_delivery(self, sources: dict[str, str], complete_ms: int) -> None:
        """Process the files at ``sources``, which complete the feeds up to arrival time ``complete_ms``.

        All earlier deliveries must already be processed. Jobs that wait for out-of-order rows rely on
        this guarantee to advance their watermark.
        """
        original_sources, self.sources = self.sources, sources
        try:
            self.catch_up()
        finally:
            self.sources = original_sources

    def table(self, name: str) -> DataFrame:
        """Read a table from the input directory as a static DataFrame."""
        return read_table(self.spark, self.input_dir, name)

    @contextmanager
    def _commit(self) -> Iterator[Commit]:
        with self._one_writer, self.output.commit() as commit:
            commit.notes["job"] = type(self).__name__
            for name in vars(self).keys() & FIXED_OPTIONS:
                if commit.notes.setdefault(name, getattr(self, name)) != getattr(
                    self, name
                ):
                    raise ValueError(
                        f"{self.output.path} was begun with {name}={commit.notes[name]}."
                    )
            yield commit

    def _empty_batch(self) -> DataFrame:
        return self.combine(
            {name: create_empty_table(self.spark, name) for name in self.feeds}
        )

    def _publish_batch(self, batch: DataFrame, batch_id: int) -> None:
        with self._commit() as commit:
            if batch_id > commit.notes.get("batch_id", -1):
                commit.notes["batch_id"] = batch_id
                self.process(batch, commit)
