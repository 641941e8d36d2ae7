"""Skew-resistant window functions that stay parallel for hot keys.

``Window.partitionBy(key)`` sends all rows for a key to one task, and a single script-driven id can account
for a third of the change log. :class:`Timeline` splits hot keys into slices and runs the window per key
and slice. Values needed from other slices (the previous value, the next value, the running total)
come from one summary row per slice.

Other keys are not sliced and need a single shuffle, as with a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_, or_
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sandglass.operators.slicing import SLICE, Slicing
from sandglass.sources.scratch import materialize

_IS_BOUNDARY = "_is_cut"


@dataclass(frozen=True)
class Scan:
    """A window computation over the other rows with the same key. Create one with the factory functions below.

    ``over`` is the window function, ``summarise`` reduces a slice to a partial aggregate,
    and ``combine`` merges a row's within-slice result with the result from the other slices.
    """

    value: Column
    over: Callable[[str, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]

    def of(self, value: Column) -> Scan:
        """Return a copy of this scan over a different ``value``."""
        return replace(self, value=value)


def last_before(value: Column) -> Scan:
    """Return a scan for the last non-null ``value`` in the preceding rows."""
    return Scan(
        value,
        over=lambda name, window: F.last(name, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summarise=lambda column, order: F.max_by(
            column, F.when(column.isNotNull(), order)
        ),
        combine=F.coalesce,
    )


def first_after(value: Column) -> Scan:
    """Return a scan for the first non-null ``value`` in the following rows."""
    return Scan(
        value,
        # Spark evaluates an unbounded following frame in quadratic time, but lead in linear time.
        over=lambda name, window: F.expr(f"lead(`{name}`) IGNORE NULLS").over(window),
        summarise=lambda column, order: F.min_by(
            column, F.when(column.isNotNull(), order)
        ),
        combine=F.coalesce,
    )


def sum_before(value: Column) -> Scan:
    """Return a scan for the sum of ``value`` over the preceding rows, or 0 if there are none."""
    return Scan(
        value,
        over=lambda name, window: F.zeroifnull(
            F.sum(name).over(_preceding_frame(window))
        ),
        summarise=lambda column, _order: F.sum(column),
        combine=lambda within_slice, cross_slice: within_slice
        + F.zeroifnull(cross_slice),
    )


def max_before(value: Column) -> Scan:
    """Return a scan for the maximum ``value`` in the preceding rows."""
    return _preceding_extremum(value, F.max, F.greatest)


def min_before(value: Column) -> Scan:
    """Return a scan for the minimum ``value`` in the preceding rows."""
    return _preceding_extremum(value, F.min, F.least)


def _preceding_extremum(
    value: Column, agg_fn: Callable[..., Column], combine_fn: Callable[..., Column]
) -> Scan:
    return Scan(
        value,
        over=lambda name, window: agg_fn(name).over(_preceding_frame(window)),
        summarise=lambda column, _order: agg_fn(column),
        combine=combine_fn,
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


class Timeline:
    """A skew-resistant window partitioned by ``key`` and sorted by the integer ``order`` columns, nulls first.

    Rows with the same key and order values must be exact duplicates. Results retain a ``_slice``
    column so that consecutive scans share one shuffle; select the columns you need at the end.
    """

    def __init__(self, slicing: Slicing):
        self.slicing = slicing
        self.key, self.order = slicing.key, slicing.order

    @classmethod
    def fit(
        cls, rows: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Timeline:
        """Detect hot keys in ``rows``. This reads the key and order columns once, unless the input is very small.

        If the actual rows are expensive to compute, pass a cheaper DataFrame with a similar distribution.
        """
        return cls(Slicing.fit(rows, key_cols, order_cols))

    def for_several_scans(self, rows: DataFrame) -> DataFrame:
        """Return ``rows`` with hot-key rows materialized, so scans do not reread the input to build slice summaries."""
        if not self.slicing.cuts:
            return rows
        is_hot_key = self.slicing.is_cut()
        hot_rows = materialize(
            self._sliced(rows.filter(is_hot_key)), "cut-keys"
        ).withColumn(_IS_BOUNDARY, F.lit(True))
        # A filter on this literal is pushed down through the windows and prunes the other side of the union.
        return (
            rows.filter(~is_hot_key)
            .withColumns({SLICE: F.lit(0), _IS_BOUNDARY: F.lit(False)})
            .unionByName(hot_rows)
        )

    def scan(
        self,
        rows: DataFrame,
        *,
        keep: Literal["all", "first", "last"] = "all",
        **scans: Scan,
    ) -> DataFrame:
        """Add a column for each scan, named by its keyword.

        Duplicates are adjacent in the window, so ``keep`` can deduplicate without an extra shuffle. This
        happens after the scans: use ``first`` for backward-looking scans and ``last`` for forward-looking
        ones, and deduplicate in an earlier call before computing sums.
        """
        values = self._sliced(rows).withColumns(
            {name: scan.value for name, scan in scans.items()}
        )
        window = Window.partitionBy(
            *self.key, SLICE, *{_IS_BOUNDARY}.intersection(rows.columns)
        ).orderBy(*self.order)
        window_exprs = {name: scan.over(name, window) for name, scan in scans.items()}
        if keep == "all":
            scanned = values.withColumns(window_exprs)
        else:
            is_duplicate = self._equals_neighbour(window, 1 if keep == "first" else -1)
            scanned = (
                values.withColumns({**window_exprs, "_is_copy": is_duplicate})
                .filter("NOT _is_copy")
                .drop("_is_copy")
            )
        return (
            self._completed_across_slices(scanned, values, scans)
            if self.slicing.cuts
            else scanned
        )

    def _equals_neighbour(self, window: WindowSpec, offset: int) -> Column:
        has_neighbour = F.lag(F.lit(True), offset, False).over(window)
        return reduce(
            and_,
            (F.col(c).eqNullSafe(F.lag(c, offset).over(window)) for c in self.order),
            has_neighbour,
        )

    def _sliced(self, rows: DataFrame) -> DataFrame:
        if SLICE in rows.columns:
            return rows
        # Duplicates of one row cannot be split across slices, but partial aggregation reduces them before the shuffle.
        return self.slicing.assign(
            rows.distinct() if self.slicing.has_crowded_position else rows
        )

    def _completed_across_slices(
        self, scanned: DataFrame, values: DataFrame, scans: dict[str, Scan]
    ) -> DataFrame:
        """Run the same scans over the slice summaries and combine the output with the within-slice results."""
        join_key = F.struct(*self.key, SLICE)
        cross_slice = self._summaries(values, scans).select(
            join_key.alias("_of_slice"),
            *(
                scan.over(name, self._slices_in_order()).alias(f"_outside_{name}")
                for name, scan in scans.items()
            ),
        )
        # The broadcast has one row per boundary plus one per hot key, both capped by slicing.MAX_SLICES.
        joined = scanned.join(
            F.broadcast(cross_slice), join_key == F.col("_of_slice"), "left"
        )
        combined_exprs = {
            name: scan.combine(F.col(name), F.col(f"_outside_{name}"))
            for name, scan in scans.items()
        }
        return joined.withColumns(combined_exprs).drop(*cross_slice.columns)

    def _summaries(self, values: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        """Return one summary row per slice for each hot key with at least one non-null value."""
        # This filter lets the optimizer prune inputs that contribute no values, such as the probe side of a join.
        has_value = reduce(or_, (F.col(name).isNotNull() for name in scans))
        is_hot_key = (
            F.col(_IS_BOUNDARY)
            if _IS_BOUNDARY in values.columns
            else self.slicing.is_cut()
        )
        partial_aggs = (
            values.filter(is_hot_key & has_value)
            .groupBy(*self.key, SLICE)
            .agg(
                *(
                    scan.summarise(F.col(name), F.struct(*self.order)).alias(name)
                    for name, scan in scans.items()
                )
            )
        )
        # Fill gaps: slices with no values still need a row to receive results from other slices.
        slice_window = self._slices_in_order()
        first_slice, last_slice = self.slicing.slice_range()
        fill_range = F.sequence(
            F.when(F.row_number().over(slice_window) == 1, first_slice).otherwise(
                F.col(SLICE)
            ),
            F.coalesce(F.lead(SLICE).over(slice_window) - 1, last_slice),
        )
        filled = partial_aggs.withColumn("_reach", fill_range).withColumn(
            "_reach", F.explode("_reach")
        )
        summary_cols = (
            F.when(F.col("_reach") == F.col(SLICE), F.col(name)).alias(name)
            for name in scans
        )
        return filled.select(*self.key, *summary_cols, F.col("_reach").alias(SLICE))

    def _slices_in_order(self) -> WindowSpec:
        return Window.partitionBy(*self.key).orderBy(SLICE)
