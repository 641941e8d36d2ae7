"""Range-partition a corpus by ``doc_id``, for operations that depend on global document order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandglass.llm.arrays import array_literal
from sandglass.llm.sampling import lot
from sandglass.session import get_shuffle_partitions

# Range bounds are literals in the query plan, so their number is capped regardless of the session config.
MAX_RANGES = 2**18

# Ids sampled per range to estimate the split points, which affect only load balancing and never the results.
SAMPLED_IDS_PER_RANGE = 100


@dataclass(frozen=True)
class IdRanges:
    """Zero-indexed id ranges, each defined by its first id. Null ids fall into range 0.

    Unlike the bounds of ``repartitionByRange``, which are resampled on every action, these are stable
    for the lifetime of the plan, and a row's range is a column that can be used in windows and joins.
    """

    first_ids: tuple[int, ...]

    @classmethod
    def fit(cls, docs: DataFrame, n_ranges: int | None = None) -> IdRanges:
        """Fit up to ``n_ranges`` ranges of similar row count (default: one per shuffle partition). Reads only ids."""
        n_ranges = min(
            n_ranges or get_shuffle_partitions(docs.sparkSession), MAX_RANGES
        )
        ids = docs.select("doc_id").dropna()
        quantiles = array_literal(
            [index / n_ranges for index in range(n_ranges)], "array<double>"
        )
        sample = ids.filter(lot() * docs.count() < SAMPLED_IDS_PER_RANGE * n_ranges)
        split_points = (
            sample.agg(F.percentile_approx("doc_id", quantiles, 20 * n_ranges)).first()[
                0
            ]
            or []
        )
        # Percentiles are computed in floating point, so split points between very large ids may not be actual ids.
        lower_bounds = ids.groupBy(
            cls(tuple(split_points)).number(F.col("doc_id"))
        ).agg(F.min("doc_id").alias("first_id"))
        return cls(tuple(sorted(row.first_id for row in lower_bounds.collect())))

    def __len__(self) -> int:
        return max(len(self.first_ids), 1)

    def number(self, doc_id: Column) -> Column:
        """Return the index of the range containing ``doc_id``, using binary search."""
        first_ids = array_literal(self.first_ids, "array<bigint>")
        strides = array_literal(
            [2**bit for bit in reversed(range(len(self).bit_length()))], "array<int>"
        )

        def advance(index: Column, stride: Column) -> Column:
            return F.when(
                F.get(first_ids, index + stride) <= doc_id, index + stride
            ).otherwise(index)

        return F.aggregate(strides, F.lit(0), advance)
