"""Optimization barrier that prevents repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_expensive_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns, such as time zone conversions, so that downstream filters do not recompute them.

    The optimizer inlines a column's expression into every filter that references it, but it cannot push
    those filters through a generator, even one that yields a single row.
    """
    return df.withColumns(columns).select(
        *df.columns, F.inline(F.array(F.struct(*columns)))
    )
