"""Hourly forecast of deadline expiries for the coming week.

The forecast has two components: alarms already armed at the start of the week, some of which will be
cancelled by edits, and new alarms from future saves. Both are estimated from past weeks, using each
week's state as of its own start. All past weeks contribute, with exponentially decaying weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sandglass.functions.alarms import fires_before_next_change
from sandglass.functions.clock import HOUR_MS, WEEK_MS, floor_div
from sandglass.operators.changes import with_next_change
from sandglass.operators.expiries import arms_alarm, with_fire_ms

# The age at which a week has half the weight of the most recent week.
HALF_LIFE_WEEKS = 2.0

# Week-over-week growth in new alarms is extrapolated, but clamped to this factor in either direction.
MAX_GROWTH = 1.25


def forecast_hourly_load(
    log: DataFrame, start_ms: int, half_life_weeks: float = HALF_LIFE_WEEKS
) -> DataFrame:
    """Return hourly ``n_forecast`` (from earlier changes only) and ``n_actual`` for the week from ``start_ms``."""
    # These windows cover only the 168 hourly rows of one week.
    day_window = Window.partitionBy(floor_div(F.col("hour"), 24))
    week_window = Window.partitionBy()
    completion_rate = (F.sum("past_armed_kept").over(day_window) + 1) / (
        F.sum("past_armed").over(day_window) + 1
    )
    n_last_week = F.sum("new_last_week").over(week_window)
    n_week_before = F.sum("new_week_before").over(week_window)
    growth = F.coalesce(F.try_divide(n_last_week, n_week_before), F.lit(1.0))
    new_total = n_last_week * F.least(
        F.greatest(growth, F.lit(1 / MAX_GROWTH)), F.lit(MAX_GROWTH)
    )
    new_share = F.zeroifnull(
        F.try_divide("past_new", F.sum("past_new").over(week_window))
    )
    return _compute_hourly_counts(log, start_ms, half_life_weeks).select(
        (start_ms + F.col("hour") * HOUR_MS).alias("hour_ms"),
        "n_actual",
        (F.col("armed") * completion_rate + new_total * new_share).alias("n_forecast"),
    )


def _compute_hourly_counts(
    log: DataFrame, start_ms: int, half_life_weeks: float
) -> DataFrame:
    """Return one row per hour of the week, with alarm counts for that hour in the forecast week and past weeks."""
    fire_ms = F.col("fire_ms")
    next_ms = F.col("next_ms")
    week_offset_ms = F.pmod(fire_ms - start_ms, F.lit(WEEK_MS))
    cutoff_ms = fire_ms - week_offset_ms - 1
    alarms = (
        with_fire_ms(with_next_change(log))
        .filter(arms_alarm() & (fire_ms < start_ms + WEEK_MS))
        .select(
            floor_div(week_offset_ms, HOUR_MS).alias("hour"),
            (-floor_div(fire_ms - start_ms, WEEK_MS)).alias("weeks_ago"),
            (
                (F.col("event_ms") <= cutoff_ms)
                & fires_before_next_change(cutoff_ms, next_ms)
            ).alias("was_armed"),
            fires_before_next_change(fire_ms, next_ms).alias("completed"),
        )
    )
    weeks_ago = F.col("weeks_ago")
    was_armed = F.col("was_armed")
    completed = F.col("completed")
    count_filters: dict[str, Column] = {
        "n_actual": (weeks_ago == 0) & completed,
        "armed": (weeks_ago == 0) & was_armed,
        "new_last_week": (weeks_ago == 1) & ~was_armed & completed,
        "new_week_before": (weeks_ago == 2) & ~was_armed & completed,
    }
    weighted_filters = {
        "past_armed": was_armed,
        "past_armed_kept": was_armed & completed,
        "past_new": ~was_armed & completed,
    }
    # Decimal sums are order-independent, which keeps the forecast deterministic across reruns.
    weight = F.when(weeks_ago > 0, 0.5 ** ((weeks_ago - 1) / half_life_weeks)).cast(
        "decimal(18, 17)"
    )
    all_hours = log.sparkSession.range(WEEK_MS // HOUR_MS).toDF("hour")
    return (
        alarms.unionByName(all_hours, allowMissingColumns=True)
        .groupBy("hour")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_filters.items()
            ),
            *(
                F.zeroifnull(F.sum(F.when(c, weight)).cast("double")).alias(name)
                for name, c in weighted_filters.items()
            ),
        )
    )
