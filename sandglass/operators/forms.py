"""Compute the values used to prefill the edit form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandglass.functions.clock import to_date_from_ms, extract_hour, extract_minute
from sandglass.functions.display import NO_LABEL, is_configured
from sandglass.functions.zones import parse_iana_zone, to_wall_clock
from sandglass.operators.as_of import Timed
from sandglass.operators.intake import INVALID_ID, LOCAL_FIELDS
from sandglass.operators.records import lookup_as_of, lookup

# The form for an unconfigured id defaults to a date this many calendar days ahead.
PROPOSED_DAYS_AHEAD = 7

FORM_FIELDS = (*LOCAL_FIELDS, "label")


def with_form_fields(records: DataFrame, now_ms: Column) -> DataFrame:
    """Add ``configured`` and the form fields to rows with ``target_ms``, ``label`` and ``zone_name``.

    Configured ids get their label and their target in local time, even if it is in the past. Unconfigured ids
    get a default date with no time or label. The local fields are null if the time zone is missing or invalid.
    """
    configured = F.col("configured")
    wall_ms = F.col("_wall_ms")
    # Add days to the local date, since a week that spans a DST transition is not 168 hours.
    date = F.date_add(
        to_date_from_ms(wall_ms), F.when(configured, 0).otherwise(PROPOSED_DAYS_AHEAD)
    )
    base_ms = F.when(configured, F.col("target_ms")).otherwise(now_ms)
    return (
        records.withColumn("configured", is_configured(F.col("target_ms")))
        .withColumn("_wall_ms", to_wall_clock(base_ms, parse_iana_zone("zone_name")))
        .withColumns(
            {
                "local_year": F.year(date),
                "local_month": F.month(date),
                "local_day": F.dayofmonth(date),
                "local_hour": F.when(configured, extract_hour(wall_ms)),
                "local_minute": F.when(configured, extract_minute(wall_ms)),
                "label": F.when(configured, F.col("label")).otherwise(NO_LABEL),
            }
        )
        .drop("_wall_ms")
    )


def get_defaults_as_of(
    roster: DataFrame, deadlines: DataFrame, devices: DataFrame, as_of_ms: int
) -> DataFrame:
    """Return the form defaults for every active id at ``as_of_ms``, in its device's time zone."""
    records = lookup(roster, deadlines).join(devices, "device_id", "left")
    return with_form_fields(records, F.lit(as_of_ms)).select(
        "deadline_id", *FORM_FIELDS
    )


def prefill_form_opens(form_opens: DataFrame, log: DataFrame) -> DataFrame:
    """Prefill the form for each open event with a non-null id, using the record and time zone as of event time."""
    open_events = Timed(
        form_opens.filter(F.col("deadline_id").isNotNull()), "event_ms", "open_id"
    )
    prefilled = with_form_fields(lookup_as_of(open_events, log), F.col("event_ms"))
    return prefilled.select(
        "open_id", "deadline_id", "event_ms", "configured", *FORM_FIELDS
    )


def get_rejected_form_opens(form_opens: DataFrame) -> DataFrame:
    """Return deduplicated open events that have a null id, with a rejection ``reason``."""
    return (
        form_opens.filter(F.col("deadline_id").isNull())
        .distinct()
        .withColumn("reason", F.lit(INVALID_ID))
    )
