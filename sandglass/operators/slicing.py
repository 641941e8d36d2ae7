"""Range-partition hot keys that are too large for one task into slices of roughly equal size.

Slice boundaries are quantiles of a bounded sample, so they adapt to how rows are distributed over time.
They only affect how work is distributed, never the results. They are embedded in the plan as literals,
so a retried task sees the same slices.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandglass.session import estimate_size_bytes, get_shuffle_partitions

SLICE = "_slice"

# Session config for the minimum rows per slice. Smaller slices are not worth the overhead.
MIN_SLICE_ROWS_SETTING = "spark.sandglass.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 25_000

# Inputs below this many bytes times the minimum slice rows (5 MB by default) fit in one task and are not sampled.
UNSAMPLED_BYTES_PER_SLICE_ROW = 200

# Slices are hash-partitioned, so they must be much smaller than a partition to balance the load.
SLICES_PER_PARTITION = 16

# Slicing costs an extra pass over the key's rows, which is not worthwhile for smaller keys.
MIN_SLICES_PER_KEY = 4

# Together these cap the sample size and the number of boundaries, regardless of input size.
MAX_SLICES = 65_536
SAMPLES_PER_SLICE = 16

# Each sampling task returns at most one full sample, regardless of how many tasks read the input.
SAMPLING_TASKS = 4

# Above this many shuffle partitions, count rows first so the sampling tasks receive only one sample's worth of rows.
MAX_UNCOUNTED_PARTITIONS = 1_000

# A row's sort position: the key hash followed by the order column values. Keys with colliding
# hashes simply share boundaries.
Position = tuple[int | None, ...]


@dataclass(frozen=True)
class Slicing:
    """Slice boundaries (``cuts``) for hot keys, sorted by key hash and the integer ``order`` columns, nulls first."""

    key: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[Position, ...] = ()

    @classmethod
    def fit(
        cls, df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Slicing:
        """Compute boundaries for each key in ``df`` that would fill several slices and a whole shuffle partition."""
        unsliced = cls(tuple(key_cols), tuple(order_cols))
        return replace(
            unsliced,
            cuts=_find_boundaries(df.select(F.xxhash64(*key_cols), *order_cols)),
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``: the number of boundaries at or before the row, or 0 if its key is not sliced."""
        if not self.cuts:
            return df.withColumn(SLICE, F.lit(0))
        boundaries = _array_literal(self.cuts, "array<array<bigint>>")
        position = F.col("_position")

        def advance_offset(offset: Column, stride: Column) -> Column:
            return F.when(
                F.get(boundaries, offset + stride - 1) <= position, offset + stride
            ).otherwise(offset)

        # Binary search using aggregate. The optimizer would inline chained projections into an exponential-size plan.
        strides = _array_literal(
            [2**bit for bit in reversed(range(len(self.cuts).bit_length()))],
            "array<int>",
        )
        slice_index = F.when(
            position.isNotNull(), F.aggregate(strides, F.lit(0), advance_offset)
        ).otherwise(0)
        with_position = df.withColumn(
            "_position",
            F.when(self.is_cut(), F.array(F.xxhash64(*self.key), *self.order)),
        )
        return with_position.withColumn(SLICE, slice_index).drop("_position")

    @property
    def has_crowded_position(self) -> bool:
        """Whether rows with identical key and order values, which cannot be split, fill an entire slice."""
        return len(set(self.cuts)) < len(self.cuts)

    def is_cut(self) -> Column:
        """Return whether a row's key is sliced."""
        # A single SQL IN list is much cheaper to build than thousands of literal columns.
        key_sql = ", ".join(f"`{name}`" for name in self.key)
        hashes_sql = ", ".join(f"{key_hash}L" for key_hash in self._cuts_per_key())
        return F.expr(f"xxhash64({key_sql}) IN ({hashes_sql})")

    def slice_range(self) -> tuple[Column, Column]:
        """Return the first and last slice index for a row's key. The key must be sliced."""
        counts = self._cuts_per_key()
        key_index = F.array_position(
            _array_literal(list(counts), "array<bigint>"), F.xxhash64(*self.key)
        )
        offsets = _array_literal(
            list(accumulate(counts.values(), initial=0)), "array<int>"
        )
        return F.get(offsets, key_index - 1), F.get(offsets, key_index)

    def _cuts_per_key(self) -> Counter[int]:
        return Counter(boundary[0] for boundary in self.cuts)


def _array_literal(values: Sequence, data_type: str) -> Column:
    """Build an array literal in a single call, regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def _find_boundaries(positions: DataFrame) -> tuple[Position, ...]:
    spark = positions.sparkSession
    min_slice_rows = int(
        spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
    )
    if estimate_size_bytes(positions) < min_slice_rows * UNSAMPLED_BYTES_PER_SLICE_ROW:
        return ()
    num_partitions = get_shuffle_partitions(spark)
    max_slices = min(SLICES_PER_PARTITION * num_partitions, MAX_SLICES)
    slice_rows = min_slice_rows
    if num_partitions > MAX_UNCOUNTED_PARTITIONS:
        slice_rows = max(slice_rows, positions.count() // max_slices)
    samples_per_slice = min(SAMPLES_PER_SLICE, slice_rows)
    sample = _sample_positions(
        positions,
        fraction=samples_per_slice / slice_rows,
        max_size=samples_per_slice * max_slices,
    )
    boundaries: list[Position] = []
    for _, group in groupby(sample, key=itemgetter(0)):
        key_samples = list(group)
        if len(key_samples) >= max(
            MIN_SLICES_PER_KEY * samples_per_slice, len(sample) / num_partitions
        ):
            boundaries.extend(key_samples[samples_per_slice::samples_per_slice])
    return tuple(boundaries)


def _sample_positions(
    positions: DataFrame, fraction: float, max_size: int
) -> list[Position]:
    """Collect a sorted uniform sample of ``fraction`` of the rows, capped at ``max_size`` rows."""
    sampled_df = positions.sample(fraction, seed=1).repartition(SAMPLING_TASKS)
    sampled_rows = sampled_df.orderBy(F.rand(seed=2)).limit(max_size).collect()
    return sorted(
        map(tuple, sampled_rows),
        key=lambda position: [(value is not None, value) for value in position],
    )
