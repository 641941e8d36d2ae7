"""As-of joins: match each probe row to the nearest event in time with the same join key.

An equi-join would pair every probe with every event for that key. Instead, probes and events are
unioned on one :class:`~sandglass.operators.timeline.Timeline` and each probe takes its values from the
adjacent event. This costs one shuffle and one sort, even for hot keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandglass.operators.timeline import Scan, Timeline, first_after, last_before

_ORDER_COLUMNS = ("_time", "_turn", "_row_id")
_FIRST, _SECOND = 0, 1


@dataclass(frozen=True)
class Timed:
    """One side of an as-of join.

    ``row_id`` breaks ties between rows with the same key and ``time``; rows that also share it are duplicates.
    If ``rows`` is expensive to compute, ``spread_like`` can provide a cheaper DataFrame to sample for skew.
    """

    rows: DataFrame
    time: str
    row_id: str
    spread_like: DataFrame | None = None

    def place(self, side_order: int) -> list[Column]:
        """Return the sort columns for the union of both sides; the lower ``side_order`` sorts first on ties."""
        return [
            F.col(self.time).alias("_time"),
            F.lit(side_order).alias("_turn"),
            F.col(self.row_id).alias("_row_id"),
        ]

    def places(self, key: str, side_order: int) -> DataFrame:
        """Select the join key and sort columns to sample for skew."""
        return (self.rows if self.spread_like is None else self.spread_like).select(
            key, *self.place(side_order)
        )


def join_as_of_backward(
    probes: Timed, events: Timed, key: str, **values: Column
) -> DataFrame:
    """Return deduplicated probes, with each column in ``values`` taken from the last event at or before the probe."""
    scans = {name: last_before(value) for name, value in values.items()}
    return _join_as_of(probes, _SECOND, events, _FIRST, key, scans)


def join_as_of_forward(
    probes: Timed, events: Timed, key: str, **values: Column
) -> DataFrame:
    """Return deduplicated probes, with each column in ``values`` taken from the first event at or after the probe."""
    scans = {name: first_after(value) for name, value in values.items()}
    return _join_as_of(probes, _FIRST, events, _SECOND, key, scans)


def _join_as_of(
    probes: Timed,
    probe_order: int,
    events: Timed,
    event_order: int,
    key: str,
    scans: dict[str, Scan],
) -> DataFrame:
    timeline = Timeline.fit(
        probes.places(key, probe_order).union(events.places(key, event_order)),
        [key],
        _ORDER_COLUMNS,
    )
    event_values = events.rows.select(
        key,
        *events.place(event_order),
        *(scan.value.alias(n) for n, scan in scans.items()),
    )
    combined = probes.rows.select("*", *probes.place(probe_order)).unionByName(
        event_values, allowMissingColumns=True
    )
    matched = timeline.scan(
        combined,
        keep="first",
        **{name: scan.of(F.col(name)) for name, scan in scans.items()},
    )
    return matched.filter(F.col("_turn") == probe_order).select(
        *probes.rows.columns, *scans
    )
