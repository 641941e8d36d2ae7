"""Alarm traffic reports: peak load, delivery reliability and wake-up batching."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sandglass.functions.alarms import REFRESH_PERIOD_MS
from sandglass.functions.clock import to_date_from_ms, floor_div
from sandglass.functions.display import is_running, target_or_default
from sandglass.operators.as_of import Timed, join_as_of_backward
from sandglass.operators.bundles import bundle_events
from sandglass.operators.changes import CHANGE_ORDER
from sandglass.operators.expiries import arms_alarm, with_alarm_mode
from sandglass.operators.messages import filter_alarm_messages
from sandglass.operators.percentiles import compute_exact_percentiles
from sandglass.operators.timeline import Timeline, last_before
from sandglass.sources.scratch import materialize

UNKNOWN_API_LEVEL = -1


def compute_daily_load_peaks(
    alarms: DataFrame, window_ms: int = REFRESH_PERIOD_MS
) -> DataFrame:
    """Return each UTC date's alarm count and the busiest sliding window starting at one of its alarms.

    Windows may cross midnight. Time is split into buckets of ``window_ms``. A window covers the rest of its
    own bucket and the next bucket up to the same offset, so each bucket is sorted independently with a copy
    of the next. Each partition has at most one row per millisecond per bucket, regardless of alarm volume.
    """
    bucket = floor_div(F.col("fire_ms"), window_ms)
    count = F.col("count")
    zero = F.lit(0).cast("long")
    copies = F.stack(F.lit(2), bucket, count, zero, bucket - 1, zero, count).alias(
        "cell", "own", "ahead"
    )
    bucketed_counts = alarms.groupBy("fire_ms").count().select("fire_ms", copies)
    bucket_window = Window.partitionBy("cell").orderBy(
        F.pmod("fire_ms", F.lit(window_ms))
    )
    bucket_total = F.sum("own").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    load_delta = F.sum(F.col("ahead") - F.col("own")).over(
        bucket_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    loads = bucketed_counts.withColumn(
        "load", bucket_total + F.zeroifnull(load_delta)
    ).filter(F.col("own") > 0)
    return loads.groupBy(to_date_from_ms(F.col("fire_ms")).alias("fire_date")).agg(
        F.sum("own").alias("n_alarms"),
        F.max("load").alias("peak_load"),
        F.min_by("fire_ms", F.struct(-F.col("load"), "fire_ms")).alias("peak_start_ms"),
    )


def summarize_delivery_by_platform(
    deliveries: DataFrame, devices: DataFrame
) -> DataFrame:
    """Return completion counts, delivery counts and exact delay percentiles per API level and alarm mode."""
    group_cols = ["api_level", "alarm_mode"]
    with_mode = with_alarm_mode(deliveries, devices).fillna(
        {"api_level": UNKNOWN_API_LEVEL}
    )
    delay_histogram = materialize(
        with_mode.groupBy(*group_cols, "delay_ms").count(), "delay-histogram"
    )
    totals = delay_histogram.groupBy(*group_cols).agg(
        F.sum("count").alias("n_completions"),
        F.sum(F.when(F.col("delay_ms").isNotNull(), F.col("count")).otherwise(0)).alias(
            "n_delivered"
        ),
    )
    return totals.join(
        compute_exact_percentiles(
            delay_histogram, group_cols, "delay_ms", p50_ms=50, p95_ms=95
        ),
        group_cols,
        "left",
    )


def plan_wakeups(
    completions: DataFrame, max_delay_ms: int = REFRESH_PERIOD_MS
) -> DataFrame:
    """Batch each device's completions into the fewest wake-ups, delaying none by more than ``max_delay_ms``."""
    return bundle_events(completions, "device_id", "fire_ms", max_delay_ms).toDF(
        "device_id", "first_fire_ms", "wake_ms", "n_completions"
    )


def classify_alarm_messages(refreshes: DataFrame, log: DataFrame) -> DataFrame:
    """Return each alarm message with its as-of ``target_ms`` and a ``verdict`` on whether the wake-up was needed.

    A message is ``orphaned`` if the matched record never needed an alarm because it was deleted, unset or
    already past when saved. Otherwise it is ``early`` if the target was still in the future, ``repeated`` if
    the same target was already reached at the id's previous alarm message, and ``useful`` in all other cases.
    """
    order_cols = ("as_of_ms", "refresh_id")
    alarms = filter_alarm_messages(refreshes).select("deadline_id", *order_cols)
    target_ms = F.col("target_ms")
    as_of_ms = F.col("as_of_ms")
    joined = join_as_of_backward(
        Timed(alarms, *order_cols),
        Timed(log, *CHANGE_ORDER),
        "deadline_id",
        target_ms=target_ms,
        was_armed=arms_alarm(),
    ).withColumn("target_ms", target_or_default(target_ms))
    scanned = Timeline.fit(alarms, ["deadline_id"], order_cols).scan(
        joined.fillna({"was_armed": False}),
        found_before_ms=last_before(target_ms),
        previous_ms=last_before(as_of_ms),
    )
    verdict = (
        F.when(~F.col("was_armed"), "orphaned")
        .when(is_running(target_ms, as_of_ms), "early")
        .when(
            (F.col("found_before_ms") == target_ms)
            & (F.col("previous_ms") >= target_ms),
            "repeated",
        )
        .otherwise("useful")
    )
    return scanned.select(
        "refresh_id", "deadline_id", "as_of_ms", "target_ms", verdict.alias("verdict")
    )
