"""Feed data quality reports: duplicates, late and out-of-order events, arrival gaps, cardinality and hot keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sandglass.functions.arrival import is_late
from sandglass.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    to_date_from_ms,
    floor_div,
)
from sandglass.functions.display import is_configured, target_or_default
from sandglass.functions.labels import is_invalid_label
from sandglass.operators.changes import DELETE, UPSERT
from sandglass.operators.timeline import Timeline, max_before
from sandglass.sources.scratch import materialize

CANDIDATE_WAITS_MS = (0, MINUTE_MS, 10 * MINUTE_MS, HOUR_MS, 6 * HOUR_MS, DAY_MS)
CANDIDATE_SILENCES_MS = CANDIDATE_WAITS_MS[1:]

# Sketches of 2**14 registers have a standard error of about 0.8%.
SKETCH_PRECISION = 14

HOT_KEY_MIN_SHARE = 0.002


def audit_changes_by_day(changes: DataFrame) -> DataFrame:
    """Count rows, distinct changes, late changes and changes that violate the form's rules per arrival date."""
    event_ms = F.col("event_ms")
    received_ms = F.col("received_ms")
    target_ms = target_or_default(F.col("target_ms"))
    is_upsert = F.col("op") == UPSERT
    sets_target = is_upsert & is_configured(target_ms)
    checks = {
        "n_late": is_late(event_ms, received_ms),
        "n_clock_ahead": received_ms < event_ms,
        "n_upserts": is_upsert,
        "n_deletes": F.col("op") == DELETE,
        "n_unset_targets": is_upsert & ~is_configured(target_ms),
        "n_past_targets": sets_target & (target_ms <= event_ms),
        "n_off_minute": sets_target & (target_ms % MINUTE_MS != 0),
        "n_bad_labels": is_upsert & is_invalid_label(F.col("label")),
    }
    flags = [condition.alias(name) for name, condition in checks.items()]
    per_change = changes.groupBy(
        "seq", to_date_from_ms(received_ms).alias("received_date"), *flags
    ).count()
    return per_change.groupBy("received_date").agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_changes"),
        *(F.count_if(name).alias(name) for name in checks),
    )


def profile_disorder(
    changes: DataFrame, watermark_delays_ms: Sequence[int] = CANDIDATE_WAITS_MS
) -> DataFrame:
    """Count the changes and ids that lag the maximum event time seen so far by more than each watermark delay."""
    disorder_ms = F.col("disorder_ms")
    late_count_cols = {
        delay_ms: f"behind_{delay_ms}" for delay_ms in watermark_delays_ms
    }
    with_disorder = _with_disorder(changes)
    # Changes that are on time for every delay only contribute to the total, so they share one group.
    per_id = with_disorder.groupBy(
        F.when(disorder_ms > min(watermark_delays_ms), F.col("deadline_id"))
    ).agg(
        F.count("*").alias("n_changes"),
        *(
            F.count_if(disorder_ms > delay_ms).alias(name)
            for delay_ms, name in late_count_cols.items()
        ),
    )
    summary_structs = [
        F.struct(
            F.lit(delay_ms).cast("long").alias("wait_ms"),
            F.zeroifnull(F.sum(name)).alias("n_behind"),
            F.count_if(F.col(name) > 0).alias("n_ids"),
            (F.sum(name) / F.sum("n_changes")).alias("share_behind"),
        )
        for delay_ms, name in late_count_cols.items()
    ]
    return per_id.agg(F.array(*summary_structs).alias("lines")).select(
        F.inline("lines")
    )


def profile_silences(
    feeds: Mapping[str, DataFrame], limits_ms: Sequence[int] = CANDIDATE_SILENCES_MS
) -> DataFrame:
    """Summarize the arrival gaps longer than the limit for each ``feed`` and positive ``limit_ms``.

    Returns the gap count (``n_silences``), longest gap (``longest_ms``) and total time over the limit (``beyond_ms``).
    The observation period spans the first to the last arrival across all feeds, so an empty feed is one long gap.
    """
    if min(limits_ms) <= 0:
        raise ValueError("A limit of silence must be positive.")
    gap_ms = F.col("pause_ms")
    limit_ms = F.col("limit_ms")
    gaps_by_limit = _find_arrival_gaps(feeds, min(limits_ms)).withColumn(
        "limit_ms", F.explode(F.lit([*limits_ms]).cast("array<long>"))
    )
    long_gap_ms = F.when(gap_ms > limit_ms, gap_ms)
    return gaps_by_limit.groupBy("feed", "limit_ms").agg(
        F.count(long_gap_ms).alias("n_silences"),
        F.zeroifnull(F.max(long_gap_ms)).alias("longest_ms"),
        F.zeroifnull(F.sum(long_gap_ms - limit_ms)).alias("beyond_ms"),
    )


def estimate_active_counts(changes: DataFrame) -> DataFrame:
    """Estimate the distinct ids and devices edited on each date and in the seven-day window ending on it.

    The feed is reduced to one HyperLogLog sketch per day, and weekly estimates use the union of the daily sketches.
    """
    id_cols = {"ids": "deadline_id", "devices": "device_id"}
    daily_sketches = changes.groupBy(
        to_date_from_ms(F.col("event_ms")).alias("day")
    ).agg(
        *(
            F.hll_sketch_agg(column, SKETCH_PRECISION).alias(name)
            for name, column in id_cols.items()
        )
    )
    exploded_sketches = daily_sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(6)))
    )
    is_same_day = F.col("age") == 0
    estimates = exploded_sketches.groupBy(
        F.date_add("day", "age").alias("event_date")
    ).agg(
        *(
            F.max(F.when(is_same_day, F.hll_sketch_estimate(name))).alias(f"{name}_day")
            for name in id_cols
        ),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_week")
            for name in id_cols
        ),
    )
    return estimates.filter(F.col("ids_day").isNotNull())


def find_hot_ids(
    feeds: Mapping[str, DataFrame], min_share: float = HOT_KEY_MIN_SHARE
) -> DataFrame:
    """Find ids with at least ``min_share`` of a feed's non-null-id rows. Counts are exact and include duplicates."""
    hot_ids = (
        _find_hot_ids_in_feed(df, min_share).select(F.lit(name).alias("feed"), "*")
        for name, df in feeds.items()
    )
    return reduce(DataFrame.union, hot_ids)


def _with_disorder(changes: DataFrame) -> DataFrame:
    """Deduplicate changes and compute ``disorder_ms``, the lag behind the maximum event time received earlier."""
    # Rows with the same arrival time are sorted by event time, so they are never out of order with each other.
    order_cols = ["received_ms", "event_ms", "seq"]
    arrivals = changes.select(
        "deadline_id",
        floor_div(F.col("received_ms"), HOUR_MS).alias("hour"),
        *order_cols,
    )
    timeline = Timeline.fit(arrivals, ["hour"], order_cols)
    within_hour = timeline.scan(
        arrivals, keep="first", seen_ms=max_before(F.col("event_ms"))
    )
    prior_hours_window = Window.orderBy("hour").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_hours_max = arrivals.groupBy("hour").agg(
        F.max(F.max("event_ms")).over(prior_hours_window).alias("seen_earlier_ms")
    )
    disorder_ms = F.greatest("seen_ms", "seen_earlier_ms") - F.col("event_ms")
    return within_hour.join(prior_hours_max, "hour").select(
        "deadline_id", disorder_ms.alias("disorder_ms")
    )


def _find_hot_ids_in_feed(feed: DataFrame, min_share: float) -> DataFrame:
    rows_with_id = feed.filter(F.col("deadline_id").isNotNull())
    counts = rows_with_id.groupBy("deadline_id").agg(F.count("*").alias("n_rows"))
    return counts.filter(
        F.try_divide("n_rows", rows_with_id.agg(F.count("*")).scalar()) >= min_share
    )


def _find_arrival_gaps(feeds: Mapping[str, DataFrame], min_gap_ms: int) -> DataFrame:
    """Return each ``feed``'s gaps (``pause_ms``) of at least ``min_gap_ms``. May also return shorter or null gaps."""
    arrivals = (
        df.select(F.lit(name).alias("feed"), "received_ms")
        for name, df in feeds.items()
    )
    # A gap of min_gap_ms cannot fit inside a bucket of that length, so only each bucket's min and max are shuffled.
    buckets = materialize(
        reduce(DataFrame.union, arrivals)
        .groupBy("feed", floor_div(F.col("received_ms"), min_gap_ms))
        .agg(
            F.min("received_ms").alias("first_ms"),
            F.max("received_ms").alias("last_ms"),
        )
        .select("feed", "first_ms", "last_ms"),
        "arrival-stretches",
    )
    global_bounds = buckets.agg(
        F.array(F.min("first_ms"), F.max("last_ms")).alias("ms")
    ).select(F.explode("ms").alias("ms"))
    with_bounds = buckets.union(
        global_bounds.select(F.explode(F.lit([*feeds])), "ms", "ms")
    )
    scanned = Timeline.fit(with_bounds, ["feed"], ["first_ms", "last_ms"]).scan(
        with_bounds, ms=max_before(F.col("last_ms"))
    )
    return scanned.select("feed", (F.col("first_ms") - F.col("ms")).alias("pause_ms"))
