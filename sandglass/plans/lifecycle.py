"""Reports on how deadlines are created, rescheduled, renewed and deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sandglass.operators import expiries
from sandglass.period import END_MS
from sandglass.plans.inputs import read_change_log
from sandglass.reports import lifecycle, series
from sandglass.sources.inputs import read_table, read_tables


def deadline_outcomes(
    spark: SparkSession, input_dir: str, *, until_ms: int = END_MS
) -> DataFrame:
    """Classify the outcome of each upsert to measure how many deadlines complete as scheduled.

    Returns one row per upsert, with its end time and outcome: completed, pending, postponed,
    advanced, resaved, cancelled or never_ran.
    """
    return lifecycle.classify_save_outcomes(read_change_log(spark, input_dir), until_ms)


def reschedule_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize reschedules to identify deadlines that are repeatedly postponed.

    Returns one row per id that was rescheduled while running, with the number of reschedules in each
    direction, the net shift and the longest streak of postponements.
    """
    return lifecycle.compute_reschedule_drift(read_change_log(spark, input_dir))


def rearm_after_expiry(
    spark: SparkSession, input_dir: str, *, until_ms: int = END_MS
) -> DataFrame:
    """Measure retention from the first change made to a deadline after it expires.

    Returns one row per UTC expiry date, with completion counts by type of next change and the median time
    until a new target is set.
    """
    return lifecycle.summarize_next_changes_by_day(
        expiries.completions(read_change_log(spark, input_dir), until_ms)
    )


def recurring_deadline_series(
    spark: SparkSession,
    input_dir: str,
    *,
    until_ms: int = END_MS,
    min_completions: int = series.MIN_COMPLETIONS,
) -> DataFrame:
    """Detect deadlines that are manually renewed at a fixed interval and suggest the next target for each.

    A series is a sequence of an active id's completions at the same local time, evenly spaced in calendar days.
    Returns one row per series, with its first and last target, period and length.
    """
    completions_df = expiries.completions(read_change_log(spark, input_dir), until_ms)
    return series.find_recurring_series(
        completions_df,
        *read_tables(spark, input_dir, "roster", "devices"),
        min_completions,
    )


def deadline_survival(
    spark: SparkSession, input_dir: str, *, until_ms: int = END_MS
) -> DataFrame:
    """Compute the survival curve of newly created ids, from first upsert to first delete.

    Returns one row per age in days, with the number of ids at risk, deleted and censored at that age, and the
    Kaplan-Meier survival estimate.
    """
    return lifecycle.survival(
        read_change_log(spark, input_dir),
        read_table(spark, input_dir, "deadlines"),
        until_ms,
    )


def lead_time_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute quantiles of lead time, the time from an upsert to its target, for each time zone.

    Returns one row per zone name, with the number of upserts with a future target and the approximate 50th,
    90th and 99th percentiles.
    """
    return lifecycle.summarize_lead_times_by_zone(
        read_change_log(spark, input_dir), read_table(spark, input_dir, "devices")
    )
