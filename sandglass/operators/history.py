"""Build each id's record, version and status history from the change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandglass.functions.clock import is_in_interval
from sandglass.functions.display import REACHED, RUNNING, UNCONFIGURED, get_status_at
from sandglass.operators.changes import build_id_timeline
from sandglass.operators.records import lookup, record_after_change, snapshot
from sandglass.operators.timeline import Timeline, first_after, last_before, sum_before


def build_version_history(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per id and contiguous period with the same target and label.

    ``valid_from_ms`` is null for records that predate the log. ``valid_to_ms`` is exclusive and is null
    for the current version. No-op upserts do not start a new version, and only the last change
    within a millisecond is applied.
    """
    timeline = build_id_timeline(log)
    event_ms = F.col("event_ms")
    is_upsert = ~F.col("is_delete")
    change = F.struct("is_delete", "target_ms", "label")
    latest_per_ms = timeline.scan(
        timeline.for_several_scans(log), next_ms=first_after(event_ms)
    ).filter(F.col("next_ms").isNull() | ~F.col("next_ms").eqNullSafe(event_ms))
    transitions = timeline.scan(latest_per_ms, previous=last_before(change)).filter(
        ~record_after_change(change).eqNullSafe(record_after_change(F.col("previous")))
    )
    numbered = timeline.scan(
        transitions,
        valid_to_ms=first_after(event_ms),
        n_earlier=sum_before(is_upsert.cast("long")),
    )
    return numbered.filter(is_upsert).select(
        "deadline_id",
        (F.col("n_earlier") + 1).alias("version_no"),
        "target_ms",
        "label",
        event_ms.alias("valid_from_ms"),
        "valid_to_ms",
    )


def build_record_spans(
    roster: DataFrame, log: DataFrame, start_ms: int, end_ms: int
) -> DataFrame:
    """Split ``[start_ms, end_ms)`` into contiguous record spans ``[from_ms, to_ms)`` for each roster id.

    Each span has the id's ``device_id``, ``target_ms`` and ``label``, using the store defaults where
    no record exists. Cost scales with the number of changes, not the length of the period.
    """
    spans = _build_spans(*_build_span_starts(roster, log, start_ms, end_ms), end_ms)
    return spans.select(
        "deadline_id", "device_id", "from_ms", "to_ms", "target_ms", "label"
    )


def split_spans_by_status(spans: DataFrame) -> DataFrame:
    """Add ``status`` to each span, splitting the span in two if its target is reached partway through."""
    target_ms = F.col("target_ms")
    from_ms = F.col("from_ms")
    to_ms = F.col("to_ms")

    def make_interval(start_ms: Column, end_ms: Column) -> Column:
        return F.struct(start_ms.alias("from_ms"), end_ms.alias("to_ms"))

    status_changed = get_status_at(target_ms, from_ms) != get_status_at(
        target_ms, to_ms - 1
    )
    intervals = F.when(
        status_changed,
        F.array(make_interval(from_ms, target_ms), make_interval(target_ms, to_ms)),
    ).otherwise(F.array(make_interval(from_ms, to_ms)))
    other_cols = [name for name in spans.columns if name not in ("from_ms", "to_ms")]
    return spans.select(*other_cols, F.inline(intervals)).withColumn(
        "status", get_status_at(target_ms, from_ms)
    )


def build_status_periods(
    roster: DataFrame, log: DataFrame, start_ms: int, end_ms: int
) -> DataFrame:
    """Split ``[start_ms, end_ms)`` into status periods per roster id, merging adjacent spans with the same status."""
    starts, timeline = _build_span_starts(roster, log, start_ms, end_ms)
    spans = _build_spans(timeline.for_several_scans(starts), timeline, end_ms)
    status = F.col("status")
    # Keep the last span of each period. The period starts where the latest span with a different status ended.
    start_scans = {
        name: last_before(F.when(status != name, F.col("to_ms")))
        for name in (UNCONFIGURED, RUNNING, REACHED)
    }
    scanned = timeline.scan(
        split_spans_by_status(spans), next_status=first_after(status), **start_scans
    )
    from_ms = F.coalesce(
        *(F.when(status == name, F.col(name)) for name in start_scans), F.lit(start_ms)
    )
    return scanned.filter(~status.eqNullSafe(F.col("next_status"))).select(
        "deadline_id", from_ms.alias("from_ms"), "to_ms", "status"
    )


def _build_span_starts(
    roster: DataFrame, log: DataFrame, start_ms: int, end_ms: int
) -> tuple[DataFrame, Timeline]:
    """Return each roster id's initial record unioned with the period's later changes, and their timeline."""
    if end_ms <= start_ms:
        raise ValueError(
            f"The period must end after it starts, got {start_ms} to {end_ms}."
        )
    initial_records = lookup(roster, snapshot(log, start_ms)).select(
        "deadline_id",
        "device_id",
        F.lit(start_ms).cast("long").alias("from_ms"),
        "target_ms",
        "label",
    )
    later_changes = log.filter(
        is_in_interval(F.col("event_ms"), start_ms + 1, end_ms)
    ).select(
        "deadline_id", F.col("event_ms").alias("from_ms"), "seq", "target_ms", "label"
    )
    starts = initial_records.unionByName(later_changes, allowMissingColumns=True)
    return starts, Timeline.fit(later_changes, ["deadline_id"], ["from_ms", "seq"])


def _build_spans(starts: DataFrame, timeline: Timeline, end_ms: int) -> DataFrame:
    # Forward-fill device_id from the initial record. Joining to the roster instead
    # would shuffle the log a second time.
    scanned = timeline.scan(
        starts,
        listed_on=last_before(F.col("device_id")),
        next_ms=first_after(F.col("from_ms")),
    )
    spans = scanned.withColumns(
        {
            "device_id": F.coalesce("device_id", "listed_on"),
            "to_ms": F.coalesce("next_ms", F.lit(end_ms)),
        }
    )
    return spans.filter(
        F.col("device_id").isNotNull() & (F.col("from_ms") < F.col("to_ms"))
    )
