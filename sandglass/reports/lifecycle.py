"""Deadline lifecycle reports: lead times, rescheduling, renewal and deletion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sandglass.functions.alarms import fires_before_next_change
from sandglass.functions.clock import DAY_MS, to_date_from_ms, floor_div
from sandglass.functions.display import is_configured, is_running
from sandglass.operators.changes import (
    CHANGE_ORDER,
    build_id_timeline,
    filter_as_of,
    with_next_change,
)
from sandglass.operators.expiries import arms_alarm, with_fire_ms
from sandglass.operators.percentiles import compute_exact_percentiles
from sandglass.operators.timeline import first_after, last_before, sum_before
from sandglass.reports.fleet import with_device_zone
from sandglass.sources.scratch import materialize

LEAD_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}

# The relative rank error of each quantile is at most 1 / LEAD_ACCURACY.
LEAD_ACCURACY = 1_000


def classify_save_outcomes(log: DataFrame, until_ms: int) -> DataFrame:
    """Return the outcome and end time of each save as of ``until_ms``."""
    target_ms = F.col("target_ms")
    fire_ms = F.col("fire_ms")
    next_ms = F.col("next_ms")
    next_target_ms = F.col("next_target_ms")
    is_superseded = ~fires_before_next_change(fire_ms, next_ms)
    superseded_outcome = (
        F.when(~is_configured(next_target_ms), "cancelled")
        .when(next_target_ms > target_ms, "postponed")
        .when(next_target_ms < target_ms, "advanced")
        .otherwise("resaved")
    )
    outcome = (
        F.when(~arms_alarm(), "never_ran")
        .when(is_superseded, superseded_outcome)
        .when(fire_ms <= until_ms, "completed")
        .otherwise("pending")
    )
    ended_ms = F.when(
        arms_alarm(), F.when(is_superseded, next_ms).when(fire_ms <= until_ms, fire_ms)
    )
    saves = with_fire_ms(with_next_change(filter_as_of(log, until_ms))).filter(
        ~F.col("is_delete")
    )
    return saves.select(
        "seq", "deadline_id", outcome.alias("outcome"), ended_ms.alias("ended_ms")
    )


def compute_reschedule_drift(log: DataFrame) -> DataFrame:
    """Summarize reschedules of running targets per id: counts by direction, net shift and longest postponement streak."""
    timeline = build_id_timeline(log)
    target_ms = F.col("target_ms")
    old_target_ms = F.col("old_ms")
    shift_ms = F.col("shift_ms")
    changes = timeline.scan(
        timeline.for_several_scans(log.drop("label")),
        keep="first",
        old_ms=last_before(target_ms),
    )
    is_reschedule = is_configured(target_ms) & is_running(
        old_target_ms, F.col("event_ms")
    )
    shifts = changes.withColumn(
        "shift_ms", F.when(is_reschedule, target_ms - old_target_ms).otherwise(0)
    )
    # Gaps and islands: postponements preceded by the same number of other changes form one streak.
    streaks = (
        timeline.scan(shifts, streak=sum_before((shift_ms <= 0).cast("long")))
        .filter(shift_ms != 0)
        .groupBy("deadline_id", "streak")
        .agg(
            F.count_if(shift_ms > 0).alias("n_postponed"),
            F.count_if(shift_ms < 0).alias("n_advanced"),
            F.sum(shift_ms).alias("net_shift_ms"),
        )
    )
    return streaks.groupBy("deadline_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_postponed", "n_advanced", "net_shift_ms")
        ),
        F.max("n_postponed").alias("longest_streak"),
    )


def summarize_next_changes_by_day(completions: DataFrame) -> DataFrame:
    """Count completions per expiry date by the type of their next change, with the median time to re-arm."""
    next_change_type = (
        F.when(F.col("next_ms").isNull(), "n_untouched")
        .when(F.col("next_is_delete"), "n_deleted")
        .when(F.col("next_target_ms") > F.col("next_ms"), "n_rearmed")
        .otherwise("n_other")
    )
    classified = completions.select(
        to_date_from_ms(F.col("fire_ms")).alias("fire_date"),
        next_change_type.alias("sequel"),
        F.when(
            next_change_type == "n_rearmed", F.col("next_ms") - F.col("fire_ms")
        ).alias("rearm_ms"),
    )
    rearm_histogram = materialize(
        classified.groupBy(*classified.columns).count(), "rearm-histogram"
    )

    def count_change_type(name: str) -> Column:
        return F.sum(
            F.when(F.col("sequel") == name, F.col("count")).otherwise(0)
        ).alias(name)

    totals = rearm_histogram.groupBy("fire_date").agg(
        F.sum("count").alias("n_completions"),
        *map(count_change_type, ("n_rearmed", "n_deleted", "n_other", "n_untouched")),
    )
    return totals.join(
        compute_exact_percentiles(
            rearm_histogram, ["fire_date"], "rearm_ms", median_rearm_ms=50
        ),
        "fire_date",
        "left",
    )


def survival(log: DataFrame, deadlines: DataFrame, until_ms: int) -> DataFrame:
    """Compute the Kaplan-Meier curve, in whole days, of the time from an id's first save to its next delete.

    Ids in ``deadlines`` are excluded because their first save is unknown. Ids not deleted by
    ``until_ms`` are right-censored at that time.
    """
    changes = filter_as_of(log, until_ms).select(
        "deadline_id", *CHANGE_ORDER, "is_delete"
    )
    deletes = changes.filter("is_delete")
    first_saves = (
        changes.filter(~F.col("is_delete"))
        .groupBy("deadline_id")
        .agg(F.min(F.struct(*CHANGE_ORDER, "is_delete")).alias("first"))
        .select("deadline_id", "first.*")
        .join(deadlines, "deadline_id", "left_anti")
    )
    lifetimes = (
        build_id_timeline(deletes)
        .scan(
            first_saves.unionByName(deletes),
            deleted_ms=first_after(F.when(F.col("is_delete"), F.col("event_ms"))),
        )
        .filter(~F.col("is_delete"))
    )
    age_days = floor_div(
        F.coalesce("deleted_ms", F.lit(until_ms)) - F.col("event_ms"), DAY_MS
    ).cast("int")
    per_age = lifetimes.groupBy(age_days.alias("age_days")).agg(
        F.count("deleted_ms").alias("n_deleted"),
        F.count_if(F.col("deleted_ms").isNull()).alias("n_censored"),
    )
    # Both unpartitioned windows process only one row per day of age.
    n_at_risk = F.sum(F.col("n_deleted") + F.col("n_censored")).over(
        Window.orderBy(F.desc("age_days"))
    )
    survival_probability = F.product(1 - F.col("n_deleted") / F.col("n_at_risk")).over(
        Window.orderBy("age_days")
    )
    return per_age.withColumn("n_at_risk", n_at_risk).select(
        "age_days",
        "n_at_risk",
        "n_deleted",
        "n_censored",
        survival_probability.alias("survival"),
    )


def summarize_lead_times_by_zone(log: DataFrame, devices: DataFrame) -> DataFrame:
    """Return the exact count and approximate lead time quantiles of saves that arm an alarm, per time zone."""
    lead_ms = (F.col("target_ms") - F.col("event_ms")).alias("lead_ms")
    lead_times = log.filter(arms_alarm()).select("seq", "device_id", lead_ms).distinct()
    quantiles = F.percentile_approx(
        "lead_ms", list(LEAD_QUANTILES.values()), LEAD_ACCURACY
    )
    return (
        with_device_zone(lead_times, devices)
        .groupBy("zone_name")
        .agg(
            F.count("*").alias("n_saves"),
            *(quantiles[i].alias(name) for i, name in enumerate(LEAD_QUANTILES)),
        )
    )
