"""Batched exact top-k inner product search over sparse vectors with positive weights.

The examples are partitioned into blocks, and each block stores the maximum weight of each posting list (Ding and
Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", SIGIR 2011). This gives an upper bound on the score
of any example in the block. A query first scores the block with the highest bound, then prunes the blocks whose
bound is below its current k-th best score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from sandglass.llm.batches import sizes_to_offsets, split_by_size

BLOCK_SIZE = 512

# Posting lists covering more than this fraction of a block are stored as dense rows and scored by a matrix product.
_DENSE_FRACTION = 1 / 16

# Approximate number of terms and scores per query batch.
_RUN_SIZE = 2**20

# A hit packs the quantized score (high bits) and example index into one integer, so equal vectors tie
# and the lower index wins.
_SCORE_UNIT = 2.0**-34
_EXAMPLE_BITS = 24
_MAX_EXAMPLE_INDEX = 2**_EXAMPLE_BITS - 1


@dataclass(frozen=True)
class SparseVectors:
    """Sparse vectors in CSR format: ``offsets`` delimit each vector's distinct ``terms`` and their ``weights``."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def rows(self) -> np.ndarray:
        """Return the row index of each entry."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-entry ``values`` for each vector."""
        totals = np.zeros(len(self))
        nonempty_rows = np.flatnonzero(np.diff(self.offsets))
        totals[nonempty_rows] = np.add.reduceat(values, self.offsets[nonempty_rows])
        return totals

    def take(self, rows: np.ndarray) -> SparseVectors:
        """Return the vectors at the given row indices, in that order."""
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        offsets = sizes_to_offsets(sizes)
        entries = np.arange(offsets[-1]) + np.repeat(
            self.offsets[rows] - offsets[:-1], sizes
        )
        return SparseVectors(offsets, self.terms[entries], self.weights[entries])


class BlockMaxIndex:
    """An inverted index of up to 2**24 ``examples``. Inner products with a query must be below 32."""

    def __init__(
        self,
        examples: SparseVectors,
        n_terms: int,
        order: np.ndarray,
        block_size: int = BLOCK_SIZE,
    ):
        """Assign examples to blocks in the given ``order``. Placing similar examples together tightens the bounds."""
        block_rows = (
            order[start : start + block_size]
            for start in range(0, len(order), block_size)
        )
        self._blocks = [_PostingBlock(rows, examples.take(rows)) for rows in block_rows]
        self._n_terms = n_terms
        self._block_size = block_size

    def search(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` example indices and their scores, one row per query. Ties go to the lower index.

        If fewer than ``k`` examples share a term with the query, the remaining slots are padding with a score of 0.
        """
        hits = np.zeros((len(queries), k), np.int64)
        if self._blocks:
            for batch in split_by_size(
                np.diff(queries.offsets) + self._block_size, _RUN_SIZE
            ):
                self._collect_hits(
                    queries.take(np.arange(batch.start, batch.stop)), hits[batch]
                )
        hits = np.sort(hits)[:, ::-1]
        scores = _unpack_scores(hits)
        return (
            np.where(scores > 0, _MAX_EXAMPLE_INDEX - (hits & _MAX_EXAMPLE_INDEX), 0),
            scores,
        )

    def _collect_hits(self, queries: SparseVectors, hits: np.ndarray) -> None:
        """Update each row of ``hits`` in place with its query's top hits, keeping the lowest in column 0."""
        queries_by_block = [
            block.by_lists(queries, self._n_terms) for block in self._blocks
        ]
        bounds = np.array(
            [
                block.bounds(mapped)
                for block, mapped in zip(self._blocks, queries_by_block)
            ]
        )
        is_top_block = np.equal.outer(np.arange(len(bounds)), bounds.argmax(axis=0))
        for pass_mask in (is_top_block, ~is_top_block):
            for block, mapped, bound in zip(
                self._blocks, queries_by_block, bounds * pass_mask
            ):
                rows = np.flatnonzero(
                    (bound > 0) & (bound + _SCORE_UNIT >= _unpack_scores(hits[:, 0]))
                )
                if len(rows):
                    quantized = np.rint(
                        block.scores(mapped.take(rows)) / _SCORE_UNIT
                    ).astype(np.int64)
                    candidates = np.hstack(
                        [
                            quantized << _EXAMPLE_BITS
                            | _MAX_EXAMPLE_INDEX - block.examples,
                            hits[rows],
                        ]
                    )
                    candidates.partition(len(block.examples))
                    hits[rows] = candidates[:, len(block.examples) :]


class _PostingBlock:
    """Posting lists for one block of examples, numbered by descending length and followed by an empty sentinel list."""

    def __init__(self, examples: np.ndarray, vectors: SparseVectors):
        self.examples = examples
        terms, inverse, sizes = np.unique(
            vectors.terms, return_inverse=True, return_counts=True
        )
        longest_first = np.argsort(-sizes, kind="stable")
        list_ids = np.argsort(longest_first)[inverse]
        local_ids = vectors.rows().astype(np.int32)
        self._terms = terms[longest_first]
        self._maxima = np.zeros(len(terms) + 1)
        np.maximum.at(self._maxima, list_ids, vectors.weights)
        self._dense = np.zeros(
            (
                np.count_nonzero(sizes > max(_DENSE_FRACTION * len(examples), 1)),
                len(examples),
            )
        )
        is_dense = list_ids < len(self._dense)
        self._dense[list_ids[is_dense], local_ids[is_dense]] = vectors.weights[is_dense]
        sparse_idx = np.argsort(list_ids)[np.count_nonzero(is_dense) :]
        offsets = sizes_to_offsets(
            np.bincount(list_ids[sparse_idx], minlength=len(self._maxima))
        )
        self._sparse = SparseVectors(
            offsets, local_ids[sparse_idx], vectors.weights[sparse_idx]
        )

    def by_lists(self, queries: SparseVectors, n_terms: int) -> SparseVectors:
        """Return the queries with each term mapped to its posting list id in this block."""
        term_to_list_id = np.full(n_terms, len(self._terms), np.int32)
        term_to_list_id[self._terms] = np.arange(len(self._terms))
        return SparseVectors(
            queries.offsets, term_to_list_id.take(queries.terms), queries.weights
        )

    def bounds(self, mapped_queries: SparseVectors) -> np.ndarray:
        """Return an upper bound on each query's score in this block."""
        return mapped_queries.sums(
            self._maxima.take(mapped_queries.terms) * mapped_queries.weights
        )

    def scores(self, mapped_queries: SparseVectors) -> np.ndarray:
        """Return the inner product of each query with each example in this block."""
        rows = mapped_queries.rows()
        list_ids = mapped_queries.terms
        weights = mapped_queries.weights
        dense_idx = np.flatnonzero(list_ids < len(self._dense))
        dense_queries = np.zeros((len(mapped_queries), len(self._dense)))
        dense_queries[rows[dense_idx], list_ids[dense_idx]] = weights[dense_idx]
        scores = dense_queries @ self._dense
        sparse_idx = np.flatnonzero(
            (list_ids >= len(self._dense)) & (list_ids < len(self._terms))
        )
        postings = self._sparse.take(list_ids[sparse_idx])
        sizes = np.diff(postings.offsets)
        flat_idx = (
            np.repeat(rows[sparse_idx] * len(self.examples), sizes) + postings.terms
        )
        np.add.at(
            scores.reshape(-1),
            flat_idx,
            np.repeat(weights[sparse_idx], sizes) * postings.weights,
        )
        return scores


def _unpack_scores(hits: np.ndarray) -> np.ndarray:
    return (hits >> _EXAMPLE_BITS) * _SCORE_UNIT
