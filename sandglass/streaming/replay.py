"""Replay archived feeds through a streaming job to backfill its tables or to test it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandglass.functions.clock import MAX_TIMESTAMP_MS, MIN_TIMESTAMP_MS, floor_div
from sandglass.session import get_shuffle_partitions
from sandglass.sources.outputs import OutputFolder
from sandglass.sources.schemas import FEED_COLUMNS
from sandglass.streaming.job import LiveJob

MIN_DELIVERIES = 2

# Larger archives are split into more deliveries, so an interruption loses at most a few minutes of work.
DELIVERED_ROWS_PER_PARTITION = 2_000_000
MIN_ROWS_PER_FILE = 40_000


def replay(
    job: LiveJob, min_deliveries: int = MIN_DELIVERIES, *, is_final: bool = False
) -> None:
    """Replay all rows of a job's feeds from the input folder in arrival order.

    The job stops at the last arrival time and can resume streaming from there. With ``is_final``, the feeds
    are marked as ended instead: all output waiting for late data is flushed, and no more rows can follow.

    Archive files are unordered, so a single pass partitions their rows into deliveries that cover equal
    arrival-time intervals. The job receives the next delivery each time it catches up. Its checkpoint
    tracks the files already processed, so an interrupted replay is safe to restart.
    """
    staging = OutputFolder(job.spark, f"{job.output.path}/inbox")
    if not staging.manifest().version:
        _write_delivery_partitions(
            {feed: job.table(feed) for feed in job.feeds}, staging, min_deliveries
        )
    folders = {feed: staging.locate(feed)[0] for feed in job.feeds}
    last_end_ms = MAX_TIMESTAMP_MS if is_final else MIN_TIMESTAMP_MS
    for index, end_ms in enumerate([*staging.manifest().notes["ends_ms"], last_end_ms]):
        # The braces make the path a glob, which is allowed to match nothing if a feed has no rows in this delivery.
        job.take_delivery(
            {
                feed: f"{folder}/delivery={{{index}}}"
                for feed, folder in folders.items()
            },
            end_ms,
        )


def _write_delivery_partitions(
    archives: dict[str, DataFrame], staging: OutputFolder, min_deliveries: int
) -> None:
    """Write each feed partitioned by ``delivery`` and record the arrival-time boundaries between deliveries."""
    arrivals = reduce(
        DataFrame.union,
        (df.select(_arrival_column(feed).alias("ms")) for feed, df in archives.items()),
    )
    first_ms, last_ms, n_rows = (
        arrivals.agg(F.min("ms"), F.max("ms"), F.count("ms")).fillna(0).first()
    )
    rows_per_partition = n_rows // get_shuffle_partitions(staging.spark)
    n_deliveries = max(
        min_deliveries, rows_per_partition // DELIVERED_ROWS_PER_PARTITION + 1
    )
    interval_ms = (last_ms - first_ms) // n_deliveries + 1
    # Size the files so that each delivery is spread across all tasks.
    rows_per_file = max(rows_per_partition // n_deliveries, MIN_ROWS_PER_FILE)
    with staging.commit() as commit:
        commit.notes["ends_ms"] = [
            first_ms + n * interval_ms for n in range(1, n_deliveries)
        ]
        for feed, df in archives.items():
            with_delivery = df.withColumn(
                "delivery", floor_div(_arrival_column(feed) - first_ms, interval_ms)
            )
            commit.replace(
                feed,
                with_delivery,
                partitionBy="delivery",
                maxRecordsPerFile=rows_per_file,
            )


def _arrival_column(feed: str) -> Column:
    return F.col(FEED_COLUMNS[feed].arrival)
