"""Cluster 64-bit values by Hamming distance using a binary trie self-join.

In a sorted array, a trie node is the range of values that share a prefix, and its children are the
subranges where the next bit is 0 or 1. The join traverses pairs of nodes, increments the distance
whenever the two take different branches, and prunes a pair once it exceeds the maximum distance.
Each level is vectorized with numpy across the node pairs of many tries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BITS = 64

# Larger sets of node pairs are processed depth-first in chunks to bound memory usage.
MAX_PAIRS_PER_STEP = 2**14


def group_close_values(
    values: np.ndarray, offsets: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the lowest index in each value's connected component, linking values within ``max_distance`` bits.

    Consecutive offsets delimit independent tries, whose values must be unsigned, distinct and sorted.
    """
    roots = np.arange(len(values))
    for left, right in find_close_pairs(values, offsets, max_distance):
        while (needs_merge := roots[left] != roots[right]).any():
            left = roots[left[needs_merge]]
            right = roots[right[needs_merge]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    return roots


def find_close_pairs(
    values: np.ndarray, offsets: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices, lower first, of all pairs within a trie that differ in at most ``max_distance`` bits."""
    bit_prefix_sums = np.zeros((BITS, len(values) + 1), np.int32)
    for bit in range(BITS):
        bit_prefix_sums[bit, 1:] = np.cumsum((values >> np.uint64(bit)) & np.uint64(1))
    starts = offsets[:-1].astype(np.int32)
    ends = offsets[1:].astype(np.int32)
    stack = [(BITS, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while stack:
        remaining_bits, pairs = stack.pop()
        if not remaining_bits:
            yield pairs[0], pairs[2]
            continue
        children = _expand_node_pairs(
            pairs, bit_prefix_sums[remaining_bits - 1], max_distance
        )
        for start in range(0, children.shape[1], MAX_PAIRS_PER_STEP):
            stack.append(
                (remaining_bits - 1, children[:, start : start + MAX_PAIRS_PER_STEP])
            )


def _expand_node_pairs(
    pairs: np.ndarray, bit_prefix_sums: np.ndarray, max_distance: int
) -> np.ndarray:
    """Expand node pairs into their child pairs. Each column holds two ranges and the accumulated distance."""

    def split_node(
        start: np.ndarray, end: np.ndarray
    ) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
        split = end - (bit_prefix_sums[end] - bit_prefix_sums[start])
        return (start, split), (split, end)

    left = split_node(pairs[0], pairs[1])
    right = split_node(pairs[2], pairs[3])
    candidates = np.hstack(
        [
            np.stack([*left[a], *right[b], pairs[4] + (a != b)])
            for a in (0, 1)
            for b in (0, 1)
        ]
    )
    left_start, left_end, right_start, right_end, distances = candidates
    is_nonempty = (left_start < left_end) & (right_start < right_end)
    # Exclude symmetric duplicates and single values paired with themselves.
    is_unique_pair = (left_start <= right_start) & (right_end - left_start > 1)
    return candidates[:, is_nonempty & is_unique_pair & (distances <= max_distance)]
