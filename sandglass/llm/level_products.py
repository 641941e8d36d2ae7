"""Pairwise L1 distances between groups, using one matrix product to build contingency tables for many pairs.

A *level* is a distinct term count within a group, and an indicator column marks the terms with that count. The
Gram matrix of the indicators holds the contingency table of every pair of groups: the number of terms at one
level in the first group and another in the second. Each level maps to one value (stored in ``prices``), so the
difference is computed once per cell instead of once per term. Terms of similar frequency have few levels, so
they are batched together.
"""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

import numpy as np

# These limit each operand to 2,048 columns. The product's entries count terms, so float32 holds them exactly.
TERMS_PER_PRODUCT = 128
GROUPS_PER_PRODUCT = 16


class LevelIndicators(NamedTuple):
    """One-hot encoded levels: an indicator column and a value per level, and the first column of each group."""

    indicators: np.ndarray
    prices: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, values: np.ndarray) -> LevelIndicators:
        """Build the indicators from a term-by-group count matrix and the value corresponding to each count."""
        stride = counts.max() + 1
        group_starts = np.arange(counts.shape[1]) * stride
        levels, first_indices, columns = np.unique(
            (counts + group_starts).ravel(), return_index=True, return_inverse=True
        )
        indicators = np.zeros((len(counts), len(levels)), np.float32)
        np.put_along_axis(indicators, columns.reshape(counts.shape), 1, axis=1)
        return cls(
            indicators,
            values.ravel()[first_indices],
            np.searchsorted(levels, group_starts),
        )

    def joint_tables(self, other: LevelIndicators) -> np.ndarray:
        """Count the terms for each pair of levels from ``self`` and ``other``."""
        return (self.indicators.T @ other.indicators).astype(np.int64)

    def distances(self, other: LevelIndicators) -> np.ndarray:
        """Return the L1 distance between the term values of each group in ``self`` and each group in ``other``."""
        weighted_diffs = self.joint_tables(other) * np.abs(
            np.subtract.outer(self.prices, other.prices)
        )
        return np.add.reduceat(
            np.add.reduceat(weighted_diffs, other.firsts, axis=1), self.firsts
        )


def compute_blockwise_distances(
    counts: np.ndarray, values: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute :meth:`LevelIndicators.distances` between columns ``left`` and ``right`` blockwise, for any input size."""
    distances = np.zeros((len(left), len(right)), np.int64)
    frequency_order = np.argsort(counts.sum(axis=1))
    for chunk in _chunk_slices(len(counts), TERMS_PER_PRODUCT):
        terms = frequency_order[chunk]
        panels = (
            _build_panels(counts[np.ix_(terms, groups)], values[np.ix_(terms, groups)])
            for groups in (left, right)
        )
        for (rows, left_panel), (columns, right_panel) in product(*panels):
            distances[rows, columns] += left_panel.distances(right_panel)
    return distances


def _build_panels(
    counts: np.ndarray, values: np.ndarray
) -> list[tuple[slice, LevelIndicators]]:
    return [
        (chunk, LevelIndicators.of(counts[:, chunk], values[:, chunk]))
        for chunk in _chunk_slices(counts.shape[1], GROUPS_PER_PRODUCT)
    ]


def _chunk_slices(length: int, chunk_size: int) -> list[slice]:
    return [slice(start, start + chunk_size) for start in range(0, length, chunk_size)]
