"""Measure each filter's removals and its overlap with the other filters, for every possible filter order.

Each filter is evaluated once. A row is reduced to a bitmask of the filters it fails, and aggregation leaves at most
one weighted row per part and mask, regardless of the part's size. A given order removes a mask at the earliest
position of any filter the mask fails. Across all masks and orders, this is the min-plus product of the mask matrix
and the matrix of inverse permutations. Counts are computed by scatter-adding the weights by removal step.
Orders are processed in blocks, one group per block, so more filters mean more tasks rather than larger ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import permutations
from math import perm

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandglass.llm.batches import make_list_array, prepare_workers
from sandglass.llm.corpus import null_to_empty
from sandglass.session import get_shuffle_partitions
from sandglass.sources.scratch import materialize

# Orders within a block differ only in this many trailing steps, which caps a block at 5,040 orders.
PERMUTED_STEPS = 7

_COUNT_COLUMNS = ("kept", "removed", "redundant", "unique_fails")


def audit_filters(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    group_column: Column | str,
    loss_conditions: Mapping[str, Column] | None = None,
    permuted_steps: int = PERMUTED_STEPS,
) -> DataFrame:
    """Return counts, including zeros, per ``part``, ``filter_order`` and 1-based ``step``, with the step's ``filter``.

    ``part`` is the value of ``group_column``. ``fail_conditions`` maps each filter name to the condition under
    which it removes a row. The counts are:

    * ``kept``: rows remaining after the step, and ``removed``: rows removed by the step;
    * ``redundant``: rows that fail this filter but were removed earlier;
    * ``unique_fails``: rows that fail only this filter;
    * one per entry in ``loss_conditions``: rows removed by the step that match the entry's condition;
    * ``shapley``: the filter's ``removed`` summed over all orders. Dividing by the number of orders gives its
      Shapley value.

    Null conditions are treated as false, and a null part as the empty string. Rows are not deduplicated, and
    empty input returns no rows. Only the columns referenced by the arguments are read. Output size grows
    factorially with the number of filters: 600 rows per part for five filters, 36 million for ten.
    """
    names = list(fail_conditions)
    loss_conditions = dict(loss_conditions or {})
    if not names:
        raise ValueError("An audit needs at least one filter.")
    count_columns = [*_COUNT_COLUMNS, *loss_conditions]
    n_fixed = max(len(names) - permuted_steps, 0)

    def audit_block(group: pa.Table) -> pa.Table:
        fail_matrix = (
            group["mask"].to_numpy()[:, None] >> np.arange(len(names)) & 1
        ).astype(bool)
        weights = (
            group["weights"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(group), -1)
            .T
        )
        orders = generate_permutation_block(
            len(names), n_fixed, group["block"][0].as_py()
        )
        step_columns = _build_step_columns(orders, names)
        counts = {
            name: matrix.ravel()
            for name, matrix in zip(
                count_columns,
                _compute_step_counts(fail_matrix, orders, *weights),
                strict=True,
            )
        }
        return pa.table(
            {"part": pa.repeat(group["part"][0], orders.size), **step_columns, **counts}
        )

    prepare_workers(df.sparkSession)
    mask = sum(
        F.when(condition, 1 << bit).otherwise(0)
        for bit, condition in enumerate(fail_conditions.values())
    )
    mask_counts = df.groupBy(
        null_to_empty(group_column).alias("part"), mask.alias("mask")
    ).agg(
        F.array(F.count("*"), *map(F.count_if, loss_conditions.values())).alias(
            "weights"
        )
    )
    blocks = mask_counts.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(perm(len(names), n_fixed) - 1)))
    )
    fields = [
        "part string, filter_order array<string>, step int, filter string",
        *(f"`{n}` bigint" for n in count_columns),
    ]
    # Set the partition count explicitly: AQE would size the tasks by the small input, not the much larger output.
    repartitioned = blocks.repartition(
        get_shuffle_partitions(df.sparkSession), "part", "block"
    )
    steps = materialize(
        repartitioned.groupBy("part", "block").applyInArrow(
            audit_block, ", ".join(fields)
        ),
        "filter-steps",
    )
    totals = steps.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return steps.join(totals, ["part", "filter"]).select(
        *(f"`{name}`" for name in steps.columns), "shapley"
    )


def generate_permutation_block(n_filters: int, n_fixed: int, block: int) -> np.ndarray:
    """Return all orders, one per row, whose first ``n_fixed`` filters match the mixed-radix digits of ``block``."""
    prefix, remaining = [], list(range(n_filters))
    for _ in range(n_fixed):
        block, digit = divmod(block, len(remaining))
        prefix.append(remaining.pop(digit))
    return np.array([(*prefix, *suffix) for suffix in permutations(remaining)])


def find_removal_steps(fail_matrix: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the 0-based removal step for each mask and order, or the number of filters if it is never removed.

    ``fail_matrix`` has shape (masks, filters) and ``positions`` has shape (filters, orders).
    """
    n_filters = len(positions)
    # A passed filter costs n_filters, which acts as infinity in the min-plus product.
    costs = np.where(fail_matrix, 0, n_filters).astype(np.int8)
    return reduce(np.minimum, map(np.add.outer, costs.T, positions.astype(np.int8)))


def _compute_step_counts(
    fail_matrix: np.ndarray,
    orders: np.ndarray,
    row_counts: np.ndarray,
    *loss_counts: np.ndarray,
) -> list[np.ndarray]:
    """Compute one matrix of shape (orders, steps) for each count column."""
    n_orders, n_filters = orders.shape
    positions = np.argsort(orders, axis=1).T
    removal_steps = find_removal_steps(fail_matrix, positions)

    def sum_by_step(weights: np.ndarray) -> np.ndarray:
        step_totals = np.zeros((n_orders, n_filters + 1), np.int64)
        np.add.at(step_totals, (np.arange(n_orders), removal_steps), weights[:, None])
        return step_totals[:, :-1]

    removed = sum_by_step(row_counts)
    fail_counts = fail_matrix.T * row_counts
    redundant = np.column_stack(
        [
            counts @ (removal_steps < position)
            for counts, position in zip(fail_counts, positions)
        ]
    )
    return [
        row_counts.sum() - removed.cumsum(axis=1),
        removed,
        np.take_along_axis(redundant, orders, axis=1),
        (fail_counts @ (fail_matrix.sum(axis=1) == 1))[orders],
        *map(sum_by_step, loss_counts),
    ]


def _build_step_columns(
    orders: np.ndarray, names: Sequence[str]
) -> dict[str, pa.Array]:
    """Build the ``filter_order``, ``step`` and ``filter`` columns for every step of every order."""
    n_orders, n_filters = orders.shape
    name_array = pa.array(names, pa.string())
    repeated_orders = np.repeat(orders, n_filters, axis=0)
    return {
        "filter_order": make_list_array(
            np.arange(orders.size + 1) * n_filters,
            name_array.take(repeated_orders.ravel()),
        ),
        "step": pa.array(
            np.tile(np.arange(1, n_filters + 1, dtype=np.int32), n_orders)
        ),
        "filter": name_array.take(orders.ravel()),
    }
