"""Alarm lifecycle: armed alarms, fired alarms and the messages they triggered.

Each id has one alarm. Saving a deadline that is running at save time arms it for ``fire_ms``, shortly
after the target. The save *completes* if the alarm fires before the id's next change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandglass.functions.alarms import (
    ALARM_OFFSET_MS,
    REFRESH_PERIOD_MS,
    alarm_mode,
    fires_before_next_change,
)
from sandglass.functions.arrival import ALLOWED_LATENESS_MS, is_late
from sandglass.functions.display import is_running, get_status_at
from sandglass.operators import messages
from sandglass.operators.as_of import Timed, join_as_of_forward
from sandglass.operators.changes import (
    CHANGE_ORDER,
    build_id_timeline,
    with_next_change,
)
from sandglass.operators.records import lookup_as_of
from sandglass.operators.timeline import first_after, last_before
from sandglass.sources.scratch import materialize

COMPLETION_COLUMNS = ("seq", "deadline_id", "target_ms", "fire_ms", "label")


def arms_alarm() -> Column:
    """Return whether a log row's deadline was running at its event time."""
    return is_running(F.col("target_ms"), F.col("event_ms"))


def with_fire_ms(df: DataFrame, alarm_offset_ms: int = ALARM_OFFSET_MS) -> DataFrame:
    """Add ``fire_ms``, the time at which the alarm for ``target_ms`` fires."""
    return df.withColumn("fire_ms", F.col("target_ms") + alarm_offset_ms)


def pending(
    records: DataFrame, as_of_ms: Column, alarm_offset_ms: int = ALARM_OFFSET_MS
) -> DataFrame:
    """Return the records that are running at ``as_of_ms``, each with its alarm's ``fire_ms``."""
    return with_fire_ms(
        records.filter(is_running(F.col("target_ms"), as_of_ms)), alarm_offset_ms
    )


def get_arming_events(
    log: DataFrame,
    refreshes: DataFrame,
    roster: DataFrame,
    stored_ms: int,
    alarm_offset_ms: int,
) -> DataFrame:
    """Return ``deadline_id``, ``as_of_ms`` and ``fire_ms`` for each time a running deadline is displayed.

    A record is displayed when saved (or at ``stored_ms`` if it predates the log) and by each message that covers it.
    """
    saves = (
        log.filter(arms_alarm())
        .select("deadline_id", *CHANGE_ORDER, "target_ms")
        .distinct()
    )
    save_events = saves.select(
        "deadline_id",
        F.coalesce("event_ms", F.lit(stored_ms)).alias("as_of_ms"),
        "target_ms",
    )
    refresh_events = lookup_as_of(
        messages.expand_to_covered_ids(refreshes, roster), log
    ).select(*save_events.columns)
    return pending(
        save_events.union(refresh_events), F.col("as_of_ms"), alarm_offset_ms
    ).drop("target_ms")


def with_alarm_mode(df: DataFrame, devices: DataFrame) -> DataFrame:
    """Add each row's device columns and ``alarm_mode``, which is ``unknown`` if no device matches."""
    return df.join(devices, "device_id", "left").withColumn(
        "alarm_mode", alarm_mode(F.col("api_level"), F.col("exact_allowed"))
    )


def completes_by(until_ms: int, next_change_ms: Column) -> Column:
    """Return whether a log row with ``fire_ms`` completes at or before ``until_ms``."""
    return (
        arms_alarm()
        & (F.col("fire_ms") <= until_ms)
        & fires_before_next_change(F.col("fire_ms"), next_change_ms)
    )


def get_completed_saves(
    log: DataFrame, until_ms: int, alarm_offset_ms: int = ALARM_OFFSET_MS
) -> DataFrame:
    """Return saves still current at their ``fire_ms``, up to ``until_ms``, with the next change's ``next_`` columns."""
    with_next = with_fire_ms(with_next_change(log), alarm_offset_ms)
    fire_ms = F.col("fire_ms")
    return with_next.filter(
        ~F.col("is_delete")
        & (fire_ms <= until_ms)
        & fires_before_next_change(fire_ms, F.col("next_ms"))
    )


def completions(
    log: DataFrame, until_ms: int, alarm_offset_ms: int = ALARM_OFFSET_MS
) -> DataFrame:
    """Return the saves that completed by ``until_ms``: running at save time and unchanged until ``fire_ms``."""
    return get_completed_saves(log, until_ms, alarm_offset_ms).filter(arms_alarm())


def with_completion_flags(
    log: DataFrame, until_ms: int, lateness_ms: int = ALLOWED_LATENESS_MS
) -> DataFrame:
    """Return the saves that complete in the full log (``completes``), excluding late rows (``announced``), or both."""
    is_on_time = ~is_late(F.col("event_ms"), F.col("received_ms"), lateness_ms)
    with_next = build_id_timeline(log).scan(
        log,
        keep="last",
        next_ms=first_after(F.col("event_ms")),
        next_on_time_ms=first_after(F.when(is_on_time, F.col("event_ms"))),
    )
    flagged_saves = with_fire_ms(with_next).select(
        *COMPLETION_COLUMNS,
        completes_by(until_ms, F.col("next_ms")).alias("completes"),
        (is_on_time & completes_by(until_ms, F.col("next_on_time_ms"))).alias(
            "announced"
        ),
    )
    return flagged_saves.filter(F.col("completes") | F.col("announced"))


def corrections(flagged_saves: DataFrame) -> DataFrame:
    """Return the ``add`` and ``retract`` corrections that reconcile announced expiries with actual ones."""
    correction = F.when(F.col("completes"), "add").otherwise("retract")
    return flagged_saves.filter(F.col("completes") != F.col("announced")).select(
        "seq", "deadline_id", "fire_ms", correction.alias("correction")
    )


def find_stale_alarms(log: DataFrame, until_ms: int) -> DataFrame:
    """Return the alarms that fired after a change had deleted or stopped their record.

    Only another running save replaces an alarm. After a delete, or a save with a past or unset
    target, the alarm still fires, and the device displays ``shown_status`` for the record as of that time.
    """
    scanned = build_id_timeline(log).scan(
        with_fire_ms(log),
        alarm=last_before(F.when(arms_alarm(), F.struct("seq", "fire_ms"))),
        rearmed_ms=first_after(F.when(arms_alarm(), F.col("event_ms"))),
    )
    fire_ms = F.col("alarm.fire_ms")
    invalidating_changes = scanned.filter(
        ~arms_alarm()
        & fire_ms.between(F.col("event_ms"), until_ms)
        & fires_before_next_change(fire_ms, F.col("rearmed_ms"))
    )
    alarms = invalidating_changes.groupBy("deadline_id", "alarm").agg(
        F.min("event_ms").alias("stale_since_ms"),
        F.max_by("target_ms", F.struct(*CHANGE_ORDER)).alias("target_ms"),
    )
    shown_status = get_status_at(F.col("target_ms"), fire_ms)
    return alarms.select(
        "alarm.seq",
        "deadline_id",
        fire_ms,
        "stale_since_ms",
        shown_status.alias("shown_status"),
    )


def with_delay(
    completed_saves: DataFrame,
    refreshes: DataFrame,
    spread_like: DataFrame | None = None,
) -> DataFrame:
    """Add ``delay_ms``, the time from ``fire_ms`` to the id's alarm message, if within the refresh period."""
    matched = join_as_of_forward(
        Timed(completed_saves, "fire_ms", "seq", spread_like),
        Timed(messages.filter_alarm_messages(refreshes), "as_of_ms", "refresh_id"),
        "deadline_id",
        _heard_ms=F.col("as_of_ms"),
    )
    delay_ms = F.col("_heard_ms") - F.col("fire_ms")
    return matched.select(
        *completed_saves.columns,
        F.when(delay_ms <= REFRESH_PERIOD_MS, delay_ms).alias("delay_ms"),
    )


def get_alarm_deliveries(
    log: DataFrame, refreshes: DataFrame, until_ms: int
) -> DataFrame:
    """Return each completion up to ``until_ms`` with its ``delay_ms``, which is null if the alarm was not delivered."""
    return with_delay(
        completions(log, until_ms),
        refreshes,
        spread_like=with_fire_ms(log.filter(arms_alarm())),
    )


def find_first_displays(
    log: DataFrame, refreshes: DataFrame, roster: DataFrame, until_ms: int
) -> DataFrame:
    """For each completion, find the first message that displayed it as reached before the id's next change.

    Id-level and device-level messages are joined separately, by id and by device. Fanning out
    device-level messages to their ids would multiply each device's messages by its roster size.
    """
    message = F.struct("as_of_ms", "refresh_id", "kind")
    by_id = join_as_of_forward(
        Timed(
            completions(log, until_ms),
            "target_ms",
            "seq",
            spread_like=log.filter(arms_alarm()),
        ),
        Timed(messages.filter_id_messages(refreshes), "as_of_ms", "refresh_id"),
        "deadline_id",
        named=message,
    )
    with_device = by_id.select(
        "seq", "deadline_id", "target_ms", "next_ms", "named"
    ).join(roster, "deadline_id", "left")
    by_device = join_as_of_forward(
        Timed(materialize(with_device, "completions"), "target_ms", "seq"),
        Timed(messages.filter_device_messages(refreshes), "as_of_ms", "refresh_id"),
        "device_id",
        general=message,
    )
    first_message = F.least("named", "general")
    first_display = F.when(
        fires_before_next_change(first_message["as_of_ms"], F.col("next_ms")),
        first_message,
    )
    return by_device.select(
        "seq",
        "deadline_id",
        "target_ms",
        first_display["refresh_id"].alias("refresh_id"),
        first_display["kind"].alias("kind"),
        (first_display["as_of_ms"] - F.col("target_ms")).alias("lag_ms"),
    )
