"""Feed health and data quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sandglass.reports import feeds
from sandglass.sources.inputs import read_table
from sandglass.sources.schemas import FEED_COLUMNS

WATCHED_FEEDS = ("deadline_changes", "requests", "refreshes")


def change_feed_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audit the change feed for duplicate deliveries, clock skew and values that bypassed validation.

    Returns one row per UTC arrival date, with a count for each check.
    """
    return feeds.audit_changes_by_day(read_table(spark, input_dir, "deadline_changes"))


def change_disorder_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile out-of-order changes to help tune the allowed lateness of the streaming jobs.

    Returns one row per candidate threshold, from zero to one day, with the count and share of changes that
    exceed it and their distinct id count.
    """
    return feeds.profile_disorder(read_table(spark, input_dir, "deadline_changes"))


def feed_silence_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile how often and how long each feed is idle, to help tune the idle timeout of the streaming jobs.

    Returns one row per feed and candidate ``max_silence_ms``, from one minute to one day. A job with that timeout
    would have advanced without the feed ``n_silences`` times, for a total of ``beyond_ms``. A job with no timeout
    would have stalled for up to ``longest_ms``.
    """
    return feeds.profile_silences(
        {name: read_table(spark, input_dir, name) for name in FEED_COLUMNS}
    )


def active_deadline_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate daily and weekly active ids and devices using cardinality sketches.

    Returns one row per UTC day with changes. Counts are approximate, with a standard error below 1%.
    """
    return feeds.estimate_active_counts(
        read_table(spark, input_dir, "deadline_changes")
    )


def busiest_deadlines(
    spark: SparkSession, input_dir: str, *, min_share: float = feeds.HOT_KEY_MIN_SHARE
) -> DataFrame:
    """Find hot keys: ids with a disproportionate share of traffic, for example from scripts or stuck clients.

    Returns one row per feed and id that accounts for at least ``min_share`` of the feed's rows.
    """
    return feeds.find_hot_ids(
        {name: read_table(spark, input_dir, name) for name in WATCHED_FEEDS}, min_share
    )
