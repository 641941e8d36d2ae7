"""Compute exact percentiles for groups of any size.

Spark's built-in exact percentile holds all of a group's distinct values in a single task's memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandglass.operators.timeline import Timeline, last_before, sum_before


def compute_exact_percentiles(
    histogram: DataFrame, key_cols: Sequence[str], value_col: str, **percentiles: int
) -> DataFrame:
    """Compute nearest-rank percentiles per key. Each keyword maps an output column name to a percentage.

    ``histogram`` has one row per non-null key and integer value, with its ``count``; null values are
    ignored. It is read several times, so it should be materialized.
    """
    value_counts = histogram.filter(F.col(value_col).isNotNull()).select(
        *key_cols, value_col, "count"
    )
    totals = value_counts.groupBy(*key_cols).agg(F.sum("count").alias("total"))
    # Totals have a null value, so they sort first and are forward-filled per key; a skewed join would not be split.
    ranked = Timeline.fit(value_counts, key_cols, [value_col]).scan(
        value_counts.unionByName(totals, allowMissingColumns=True),
        below=sum_before(F.col("count")),
        total=last_before(F.col("total")),
    )
    scaled_rank = (F.col("below") + F.col("count")) * 100
    return ranked.groupBy(*key_cols).agg(
        *(
            F.min(
                F.when(scaled_rank >= F.col("total") * percent, F.col(value_col))
            ).alias(name)
            for name, percent in percentiles.items()
        )
    )
