"""Fleet-wide deadline reports: status counts, due dates and labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sandglass.functions.clock import (
    DAY_MS,
    HOUR_MS,
    WEEK_MS,
    to_date_from_ms,
    ceil_to_tick,
)
from sandglass.functions.display import (
    REACHED,
    RUNNING,
    UNCONFIGURED,
    is_configured,
    is_running,
    format_display_label,
)
from sandglass.functions.labels import is_blank
from sandglass.functions.zones import (
    parse_iana_zone,
    to_wall_clock,
    zone_name_or_unknown,
)
from sandglass.operators.components import find_component_roots
from sandglass.operators.history import build_record_spans, split_spans_by_status
from sandglass.operators.records import lookup
from sandglass.operators.timeline import Timeline, first_after, min_before, sum_before
from sandglass.sources.scratch import materialize

STATUS_COUNTS = {
    UNCONFIGURED: "n_unconfigured",
    REACHED: "n_reached",
    RUNNING: "n_running",
}

# Inclusive upper bound on the time left for each band; anything larger is 'later'.
TIME_LEFT_BANDS = {"hour": HOUR_MS, "day": DAY_MS, "week": WEEK_MS}


def count_statuses_by_tick(
    roster: DataFrame, log: DataFrame, start_ms: int, end_ms: int, period_ms: int
) -> DataFrame:
    """Count the live ids in each status at every tick.

    Each status span emits +1 at its first tick and -1 after its last, which avoids a cross join of
    ids and ticks. The final window processes one row per tick.
    """
    status_spans = split_spans_by_status(
        build_record_spans(roster, log, start_ms, end_ms)
    )
    start_tick_ms, end_tick_ms = (
        ceil_to_tick(F.col(bound), start_ms, period_ms)
        for bound in ("from_ms", "to_ms")
    )
    deltas = status_spans.select(
        "status", _interval_deltas(start_tick_ms, end_tick_ms)
    ).filter(F.col("at_ms") < end_ms)
    ticks = roster.sparkSession.range(start_ms, end_ms, period_ms).toDF("at_ms")
    net_deltas = (
        deltas.unionByName(ticks, allowMissingColumns=True)
        .groupBy(F.col("at_ms").alias("as_of_ms"))
        .agg(
            *(
                F.sum(F.when(F.col("status") == status, F.col("step"))).alias(status)
                for status in STATUS_COUNTS
            )
        )
    )
    cumulative_window = Window.orderBy("as_of_ms")
    return net_deltas.select(
        "as_of_ms",
        *(
            F.zeroifnull(F.sum(status).over(cumulative_window)).alias(name)
            for status, name in STATUS_COUNTS.items()
        ),
    )


def peak_running(
    roster: DataFrame, log: DataFrame, start_ms: int, end_ms: int
) -> DataFrame:
    """Return each device's peak concurrent running deadlines, when it first peaked, and total time with any running."""
    running = split_spans_by_status(
        build_record_spans(roster, log, start_ms, end_ms)
    ).filter(F.col("status") == RUNNING)
    deltas = materialize(
        running.select("device_id", _interval_deltas(F.col("from_ms"), F.col("to_ms")))
        .groupBy("device_id", "at_ms")
        .agg(F.sum("step").alias("step"))
        .filter(F.col("step") != 0),
        "running-steps",
    )
    scanned = Timeline.fit(deltas, ["device_id"], ["at_ms"]).scan(
        deltas, before=sum_before(F.col("step")), next_ms=first_after(F.col("at_ms"))
    )
    concurrency = F.col("level")
    by_concurrency = scanned.groupBy(
        "device_id", (F.col("before") + F.col("step")).alias("level")
    ).agg(
        F.min("at_ms").alias("first_ms"),
        F.sum(F.col("next_ms") - F.col("at_ms")).alias("held_ms"),
    )
    zero_baseline = roster.select("device_id", F.lit(0).alias("level"))
    return (
        by_concurrency.filter(concurrency > 0)
        .unionByName(zero_baseline, allowMissingColumns=True)
        .groupBy("device_id")
        .agg(
            F.max(concurrency).alias("peak_running"),
            F.max_by("first_ms", concurrency).alias("peak_ms"),
            F.zeroifnull(F.sum("held_ms")).alias("busy_ms"),
        )
    )


def summarize_time_left_by_zone(
    roster: DataFrame, records: DataFrame, devices: DataFrame, as_of_ms: int
) -> DataFrame:
    """Count live ids per time zone and time-left band, with each band's share of its zone."""
    target_ms = F.col("target_ms")
    band = F.when(~is_configured(target_ms), "unconfigured").when(
        target_ms <= as_of_ms, "reached"
    )
    for name, limit_ms in TIME_LEFT_BANDS.items():
        band = band.when(target_ms <= as_of_ms + limit_ms, name)
    counts = (
        with_device_zone(lookup(roster, records), devices)
        .groupBy("zone_name", band.otherwise("later").alias("band"))
        .agg(F.count("*").alias("n_ids"))
    )
    return counts.withColumn(
        "zone_share",
        F.col("n_ids") / F.sum("n_ids").over(Window.partitionBy("zone_name")),
    )


def due_dates(
    roster: DataFrame, records: DataFrame, devices: DataFrame, as_of_ms: int
) -> DataFrame:
    """Count running deadlines per local due date, with a cumulative total. Devices without a valid zone use UTC."""
    zone = F.coalesce(parse_iana_zone("zone_name"), F.lit("UTC"))
    # Grouping directly by the join key would make the aggregate reuse the join's partitioning, which
    # prevents Spark from splitting the skewed partition of a device with many ids.
    device_key = F.struct("device_id")
    per_date = (
        _get_running_records(roster, records, as_of_ms)
        .join(devices, "device_id", "left")
        .groupBy(
            to_date_from_ms(to_wall_clock(F.col("target_ms"), zone)).alias("due_date")
        )
        .agg(
            F.count("*").alias("n_deadlines"),
            F.count_distinct(device_key).alias("n_devices"),
        )
    )
    # The unpartitioned window processes one row per date, regardless of the number of deadlines.
    return per_date.withColumn(
        "n_due_by", F.sum("n_deadlines").over(Window.orderBy("due_date"))
    )


def get_next_due_per_device(
    roster: DataFrame, records: DataFrame, as_of_ms: int, top_n: int
) -> DataFrame:
    """Return the ``top_n`` running deadlines due soonest on each device, breaking ties by lowest id."""
    order_cols = [F.col("target_ms"), F.col("deadline_id")]
    return _top_n_per_key(
        _get_running_records(roster, records, as_of_ms),
        "device_id",
        order_cols,
        top_n,
        "due_rank",
    ).select(
        "device_id",
        "due_rank",
        "deadline_id",
        "target_ms",
        (F.col("target_ms") - as_of_ms).alias("remaining_ms"),
        format_display_label(F.col("label")).alias("display_label"),
    )


def get_top_labels(log: DataFrame, devices: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` labels per time zone, ranked by device count, then save count, then code point order."""
    saves = log.filter(
        is_configured(F.col("target_ms")) & F.col("device_id").isNotNull()
    )
    per_device = saves.groupBy(
        "device_id", format_display_label(F.col("label")).alias("display_label")
    ).agg(F.count_distinct("seq").alias("n_saves"))
    per_zone = (
        with_device_zone(per_device, devices)
        .groupBy("zone_name", "display_label")
        .agg(F.count("*").alias("n_devices"), F.sum("n_saves").alias("n_saves"))
    )
    order_cols = [F.desc("n_devices"), F.desc("n_saves"), F.col("display_label")]
    return _top_n_per_key(
        per_zone, "zone_name", order_cols, top_n, "label_rank"
    ).select("zone_name", "label_rank", "display_label", "n_devices", "n_saves")


def find_occasion_groups(roster: DataFrame, deadlines: DataFrame) -> DataFrame:
    """Find the connected components of devices linked by a shared occasion (the same target time and label).

    ``group_id`` is the component's smallest device id. Devices sharing an occasion are each linked to the
    smallest among them rather than pairwise, so even a popular occasion has no more edges than devices.
    """
    occasion_cols = ["target_ms", "label"]
    labelled = deadlines.filter(
        is_configured(F.col("target_ms")) & ~is_blank(F.col("label"))
    )
    nodes = labelled.join(roster, "deadline_id").select(
        *occasion_cols, F.col("device_id").alias("node")
    )
    roots = find_component_roots(
        Timeline.fit(nodes, occasion_cols, ["node"]).scan(
            nodes, peer=min_before(F.col("node"))
        )
    )
    # Materialize so the join below reads two plain tables, letting Spark split a large group's skewed partition.
    sizes = materialize(
        roots.groupBy("root").agg((F.count("*") + 1).alias("group_size")), "group-sizes"
    )
    members = roots.join(sizes, "root").unionByName(
        sizes.withColumn("node", F.col("root"))
    )
    return (
        roster.select("device_id")
        .distinct()
        .join(members.withColumnRenamed("node", "device_id"), "device_id", "left")
        .select(
            "device_id",
            F.coalesce("root", "device_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def with_device_zone(df: DataFrame, devices: DataFrame) -> DataFrame:
    """Add the raw ``zone_name`` of each row's device, defaulting to ``unknown``."""
    joined = df.join(devices.select("device_id", "zone_name"), "device_id", "left")
    return joined.withColumn("zone_name", zone_name_or_unknown(F.col("zone_name")))


def _get_running_records(
    roster: DataFrame, records: DataFrame, as_of_ms: int
) -> DataFrame:
    return records.filter(is_running(F.col("target_ms"), F.lit(as_of_ms))).join(
        roster, "deadline_id"
    )


def _top_n_per_key(
    df: DataFrame, key: str, order_cols: list[Column], top_n: int, rank_col: str
) -> DataFrame:
    """Return the first ``top_n`` rows per key. Spark applies the ``row_number`` limit before and after the shuffle."""
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key).orderBy(*order_cols))
    )
    return ranked.filter(F.col(rank_col) <= top_n)


def _interval_deltas(from_ms: Column, to_ms: Column) -> Column:
    """Expand an interval into two (``at_ms``, ``step``) rows: +1 at its start and -1 at its end."""
    return F.stack(F.lit(2), from_ms, F.lit(1), to_ms, F.lit(-1)).alias("at_ms", "step")
