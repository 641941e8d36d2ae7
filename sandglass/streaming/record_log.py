"""The deadline table of a streaming job, stored as a compacted change log bucketed by id.

Shuffling or rewriting the whole table would make the cost of every micro-batch scale with the table. Instead, a
batch scans only the buckets containing its ids, filters to those ids, and appends the latest change per id.
A bucket's updates are merged with each other until they are as large as the rest of the bucket, and only then is
the whole bucket compacted. The table is always a valid change log as defined in :mod:`sandglass.operators.changes`,
so the batch operators can read it directly.

Buckets align with shuffle partitions, so the shuffle that finds the latest change per id also distributes the
changes to their buckets. A job that resumes with a different partition count rebuckets its table once.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandglass.operators.changes import LOG_COLUMNS, get_latest_per_id, deadlines_to_log
from sandglass.operators.expiries import arms_alarm, completions
from sandglass.operators.records import current
from sandglass.operators.semi_join import rows_of_keys
from sandglass.session import get_shuffle_partitions
from sandglass.sources.outputs import BUCKET, Commit, OutputFolder
from sandglass.streaming.ordering import Step

TABLE = "records"

# Number of update folders in a bucket that triggers compaction of some of its folders.
UPDATES_PER_FOLD = 8

# A table has one bucket per shuffle partition, capped at this value to bound the manifest size.
MAX_BUCKETS = 8_192

# Commit metadata key that stores the bucketing expression of the published rows.
_DEALT_BY = "records_dealt_by"


class RecordLog:
    """The ``records`` table at the start of a commit, or the ``deadlines`` snapshot in a job's first commit."""

    def __init__(self, commit: Commit, deadlines: DataFrame):
        self._commit = commit
        self._stored = deadlines_to_log(deadlines)
        self._folders = commit.buckets(TABLE)
        self._n_buckets = min(
            get_shuffle_partitions(deadlines.sparkSession), MAX_BUCKETS
        )
        self._dealing = f"pmod(hash(deadline_id), {self._n_buckets})"
        self._bucket = F.expr(self._dealing)
        self._is_dealt = commit.notes.get(_DEALT_BY) == self._dealing

    def rows(self) -> DataFrame:
        """Return the full log. Files are sorted by ``target_ms``, so filtering on it skips most of each file."""
        return self._read(self._folders.values())

    def about(self, *batches: DataFrame) -> DataFrame:
        """Return the log rows whose id appears in any of ``batches``. Other rows are filtered out during the scan."""
        ids = union_logs(*(batch.select("deadline_id") for batch in batches))
        id_counts = dict(ids.groupBy(self._bucket).count().collect())
        log = (
            self._read(self._folders.get(bucket, []) for bucket in id_counts)
            if self._is_dealt
            else self.rows()
        )
        return rows_of_keys(log, ids, "deadline_id", sum(id_counts.values()))

    def fetch(self, *batches: DataFrame) -> DataFrame:
        """Materialize the result of :meth:`about` so it can be reused without rescanning the table."""
        return self._commit.replace("last_held", self.about(*batches)).result()

    def due(self, step: Step, alarm_offset_ms: int) -> DataFrame:
        """Return the rows whose alarm time falls within a step. The filter is pushed down to the Parquet scan."""
        return self.rows().filter(step.settles(F.col("target_ms"), alarm_offset_ms))

    def expiring(
        self, step: Step, step_changes: DataFrame, until_ms: int, alarm_offset_ms: int
    ) -> DataFrame:
        """Return the upserts that complete within a step, given its finalized ``step_changes``."""
        due = self.due(step, alarm_offset_ms)
        # Each folder has one row per id, so a due row can only be superseded by a row in another folder.
        if any(len(folders) > 1 for folders in self._folders.values()):
            due = self.fetch(due)
        return get_step_completions(
            step, union_logs(due, step_changes), until_ms, alarm_offset_ms
        )

    def add(self, changes: DataFrame, keep: Column | None = None) -> None:
        """Merge a change log into the table. On full compaction, drop the ids whose latest row fails ``keep``."""
        to_compact = self._due_for_merging() if self._is_dealt else self._folders
        latest = get_latest_per_id(union_logs(self._read(to_compact.values()), changes))
        if keep is not None:
            # If a bucket retains older folders, an id's latest row must stay to supersede its rows in them.
            uncompacted = [
                bucket
                for bucket, folders in self._folders.items()
                if to_compact.get(bucket) != folders
            ]
            latest = latest.filter(keep | self._bucket.isin(uncompacted))
        # Spark eliminates this shuffle if the aggregation already produced the same partitioning.
        bucketed = latest.repartition(self._n_buckets, "deadline_id").withColumn(
            BUCKET, self._bucket
        )
        sorted_rows = bucketed.sortWithinPartitions(BUCKET, "target_ms")
        self._commit.update_buckets(
            TABLE, sorted_rows, replaced={*chain(*to_compact.values())}
        )
        self._commit.notes[_DEALT_BY] = self._dealing

    def _due_for_merging(self) -> dict[int, list[str]]:
        eligible = {
            bucket: folders
            for bucket, folders in self._folders.items()
            if len(folders) > UPDATES_PER_FOLD
        }
        return {
            bucket: self._commit.worth_merging(folders)
            for bucket, folders in eligible.items()
        }

    def _read(self, bucket_folders: Iterable[list[str]]) -> DataFrame:
        return self._commit.previous(
            TABLE, default=self._stored, folders=[*chain(*bucket_folders)]
        )


def get_step_completions(
    step: Step, log: DataFrame, until_ms: int, alarm_offset_ms: int
) -> DataFrame:
    """Return the upserts that complete within a step. ``log`` only needs to contain the ids due in that step."""
    return completions(log, until_ms, alarm_offset_ms).filter(
        step.settles(F.col("target_ms"), alarm_offset_ms)
    )


def is_still_armed(step: Step, alarm_offset_ms: int) -> Column:
    """Return whether a log row has an alarm that fires after the step."""
    return arms_alarm() & (F.col("target_ms") >= step.settled_ms - alarm_offset_ms)


def read_records(output: OutputFolder) -> DataFrame:
    """Read the latest deadline table published by a streaming job."""
    return current(output.read(TABLE).select(*LOG_COLUMNS))


def union_logs(*logs: DataFrame) -> DataFrame:
    """Union logs by name, keeping the last log's columns. Extra columns are null for stored records."""
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), logs
    ).select(*logs[-1].columns)
