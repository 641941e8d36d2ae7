"""Detect recurring deadlines that users manually reset at a fixed interval of local calendar days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandglass.functions.clock import DAY_MS, MINUTE_MS, floor_div
from sandglass.functions.zones import parse_iana_zone, to_later_instant, to_wall_clock
from sandglass.operators.timeline import Timeline, first_after, last_before
from sandglass.sources.scratch import materialize

MIN_COMPLETIONS = 3


def find_recurring_series(
    completions: DataFrame,
    roster: DataFrame,
    devices: DataFrame,
    min_completions: int = MIN_COMPLETIONS,
) -> DataFrame:
    """Find each live id's maximal runs of completions at the same local hour and minute, a fixed number of days apart.

    Days are calendar days in the device's time zone, or UTC if the zone is invalid, so a series continues
    across clock changes such as DST. The completion that ends one series may begin the next. ``next_target_ms``
    is the start of the minute that would continue the series.
    """
    targets = materialize(
        _localize_targets(completions, roster, devices), "local-completions"
    )
    # A completed target precedes the id's next change, so ordering by target matches the change order.
    timeline = Timeline.fit(targets, ["deadline_id"], ["target_ms"])
    wall_ms = F.col("wall_ms")
    step_ms = F.col("step_ms")
    with_neighbors = timeline.scan(
        timeline.for_several_scans(targets),
        before_ms=last_before(wall_ms),
        after_ms=first_after(wall_ms),
    )
    is_series_boundary = ~step_ms.eqNullSafe(F.col("after_ms") - wall_ms)
    steps = timeline.scan(
        with_neighbors.withColumn("step_ms", wall_ms - F.col("before_ms")),
        first_target_ms=last_before(F.when(is_series_boundary, F.col("target_ms"))),
    )
    runs = (
        steps.filter((step_ms > 0) & (step_ms % DAY_MS == 0))
        .groupBy("deadline_id", "first_target_ms", "step_ms", "zone")
        .agg(
            F.max("target_ms").alias("last_target_ms"),
            F.max(wall_ms).alias("wall_ms"),
            (F.count("*") + 1).alias("n_completions"),
        )
    )
    return runs.filter(F.col("n_completions") >= min_completions).select(
        "deadline_id",
        "first_target_ms",
        "last_target_ms",
        floor_div(step_ms, DAY_MS).cast("int").alias("period_days"),
        "n_completions",
        to_later_instant(wall_ms + step_ms, F.col("zone")).alias("next_target_ms"),
    )


def _localize_targets(
    completions: DataFrame, roster: DataFrame, devices: DataFrame
) -> DataFrame:
    """Return the targets of live ids with their ``zone`` and ``wall_ms``, the local time truncated to the minute."""
    zone = F.coalesce(parse_iana_zone("zone_name"), F.lit("UTC")).alias("zone")
    zones = roster.join(devices, "device_id", "left").select("deadline_id", zone)
    wall_ms = (
        floor_div(to_wall_clock(F.col("target_ms"), F.col("zone")), MINUTE_MS)
        * MINUTE_MS
    )
    return (
        completions.select("deadline_id", "target_ms")
        .join(zones, "deadline_id")
        .withColumn("wall_ms", wall_ms)
    )
