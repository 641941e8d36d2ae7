"""Form usage reports: rejections, retries, abandonment and local time anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandglass.functions.clock import (
    MINUTE_MS,
    to_date_from_ms,
    extract_hour,
    extract_minute,
)
from sandglass.functions.display import is_configured, target_or_default, pad_two_digits
from sandglass.functions.zones import (
    to_earlier_instant,
    parse_iana_zone,
    to_later_instant,
    to_wall_clock,
    zone_name_or_unknown,
)
from sandglass.operators import intake
from sandglass.operators.barrier import with_expensive_columns
from sandglass.operators.changes import (
    CHANGE_ORDER,
    build_id_timeline,
    get_latest_per_id,
)
from sandglass.operators.timeline import Timeline, first_after, last_before

OUTCOME_COUNTS = {
    intake.INVALID_ID: "n_invalid_id",
    intake.INVALID_TIME: "n_invalid_time",
    intake.NOT_FUTURE: "n_not_future",
    intake.ACCEPTED: "n_accepted",
}

# A form that is not saved within this time of being opened counts as abandoned.
SAVE_WINDOW_MS = 30 * MINUTE_MS


def count_outcomes_by_day_and_zone(requests: DataFrame) -> DataFrame:
    """Count distinct requests per day and raw zone name, in total and by validation outcome."""
    validated = intake.validate(requests).select(
        "seq",
        "outcome",
        to_date_from_ms(F.col("event_ms")).alias("event_date"),
        zone_name_or_unknown(F.col("zone_name")).alias("zone_name"),
    )
    return (
        validated.distinct()
        .groupBy("event_date", "zone_name")
        .agg(
            F.count("*").alias("n_requests"),
            *(
                F.count_if(F.col("outcome") == outcome).alias(name)
                for outcome, name in OUTCOME_COUNTS.items()
            ),
        )
    )


def find_retry_runs(requests: DataFrame) -> DataFrame:
    """Find each run of consecutive rejected requests per id, with the accepted request that ended it, if any."""
    requests_with_id = requests.filter(F.col("deadline_id").isNotNull())
    timeline = build_id_timeline(requests_with_id)
    validated = intake.validate(requests_with_id).select(
        "deadline_id", *CHANGE_ORDER, intake.is_accepted().alias("accepted")
    )
    request = F.struct(*CHANGE_ORDER)
    # Rejections belong to the same run if they share the same next accepted request.
    scanned = timeline.scan(
        validated, keep="last", saved=first_after(F.when(F.col("accepted"), request))
    )
    runs = (
        scanned.filter(~F.col("accepted"))
        .groupBy("deadline_id", "saved")
        .agg(F.min(request).alias("first"), F.count("*").alias("n_rejected"))
    )
    return runs.select(
        F.col("first.seq").alias("first_seq"),
        "deadline_id",
        F.col("first.event_ms").alias("first_ms"),
        "n_rejected",
        F.col("saved.seq").alias("accepted_seq"),
        (F.col("saved.event_ms") - F.col("first.event_ms")).alias("recovery_ms"),
    )


def summarize_abandonment(
    form_opens: DataFrame, log: DataFrame, save_window_ms: int = SAVE_WINDOW_MS
) -> DataFrame:
    """Return daily saved and abandoned form counts and the mean time to save, for initial setups and for edits.

    A form open is matched to the id's first upsert strictly after it, unless that upsert falls outside
    ``save_window_ms`` or after the id's next form open.
    """
    event_ms = F.col("event_ms")
    is_opening = F.col("is_opening") == 1
    open_events = form_opens.filter(F.col("deadline_id").isNotNull()).select(
        "deadline_id",
        "event_ms",
        F.lit(1).alias("is_opening"),
        F.col("open_id").alias("seq"),
    )
    events = open_events.unionByName(
        log.drop("label").withColumn("is_opening", F.lit(0)), allowMissingColumns=True
    )
    timeline = Timeline.fit(events, ["deadline_id"], ["event_ms", "is_opening", "seq"])
    scanned = timeline.scan(
        events,
        keep="last",
        held_ms=last_before(F.col("target_ms")),
        saved_ms=first_after(F.when(~F.col("is_delete"), event_ms)),
        reopened_ms=first_after(F.when(is_opening, event_ms)),
    )
    is_saved_in_time = F.col("saved_ms") <= F.least(
        "reopened_ms", event_ms + save_window_ms
    )
    time_to_save_ms = F.when(is_saved_in_time, F.col("saved_ms") - event_ms)
    is_edit = is_configured(target_or_default(F.col("held_ms")))
    return (
        scanned.filter(is_opening)
        .groupBy(to_date_from_ms(event_ms).alias("open_date"), is_edit.alias("is_edit"))
        .agg(
            F.count(time_to_save_ms).alias("n_saved"),
            F.count_if(time_to_save_ms.isNull()).alias("n_abandoned"),
            F.avg(time_to_save_ms).alias("mean_save_ms"),
        )
    )


def find_clock_change_requests(requests: DataFrame) -> DataFrame:
    """Find requests whose local time falls in a clock change gap or overlap (e.g. DST), with both candidate instants.

    ``target_ms`` is the later instant, which a save uses, and ``shown_time`` is how the form would display it.
    """
    wall_ms = intake.parse_local_time()
    zone = parse_iana_zone("zone_name")
    earlier_ms = to_earlier_instant(wall_ms, zone)
    resolved = with_expensive_columns(
        requests,
        typed_ms=wall_ms,
        shown_ms=to_wall_clock(earlier_ms, zone),
        earlier_ms=earlier_ms,
        target_ms=to_later_instant(wall_ms, zone),
    )
    target_ms = F.col("target_ms")
    shown_ms = F.col("shown_ms")
    gap_ms = shown_ms - F.col("typed_ms")
    findings = resolved.filter(
        (gap_ms != 0) | (target_ms != F.col("earlier_ms"))
    ).select(
        "seq",
        "deadline_id",
        "zone_name",
        F.when(gap_ms != 0, "skipped").otherwise("repeated").alias("finding"),
        target_ms,
        (F.col("earlier_ms") - gap_ms).alias("other_ms"),
        F.concat_ws(
            ":",
            pad_two_digits(extract_hour(shown_ms)),
            pad_two_digits(extract_minute(shown_ms)),
        ).alias("shown_time"),
    )
    return findings.distinct()


def find_zone_shifts(
    requests: DataFrame, roster: DataFrame, devices: DataFrame
) -> DataFrame:
    """Find live ids whose latest accepted target has a different local time in their device's current time zone."""
    saves = intake.validate(requests).filter(intake.is_accepted())
    latest_saves = get_latest_per_id(
        saves.select(
            "deadline_id",
            *CHANGE_ORDER,
            "target_ms",
            F.col("zone_name").alias("typed_zone"),
        )
    )
    saves_with_zones = latest_saves.join(roster, "deadline_id").join(
        devices.select("device_id", F.col("zone_name").alias("device_zone")),
        "device_id",
    )
    typed_ms, shown_ms = (
        to_wall_clock(F.col("target_ms"), parse_iana_zone(zone))
        for zone in ("typed_zone", "device_zone")
    )
    return saves_with_zones.select(
        "deadline_id",
        "seq",
        "target_ms",
        "typed_zone",
        "device_zone",
        ((shown_ms - typed_ms) / MINUTE_MS).cast("int").alias("shift_minutes"),
        (to_date_from_ms(shown_ms) != to_date_from_ms(typed_ms)).alias("date_differs"),
    ).filter(F.col("shift_minutes") != 0)
