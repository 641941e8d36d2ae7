"""Marginalize over all segmentations of words into vocabulary pieces using the forward algorithm.

Lattice nodes are the byte boundaries of a word, and each occurrence of a piece is an edge. Every
segmentation must pass through any boundary that no piece spans, so the lattice splits there into
independent segments whose likelihoods multiply. Segments are short even in text without spaces, and
segments from many words are processed together in log space, one byte of depth at a time. See Kudo,
"Subword Regularization" (ACL 2018), for the unigram model and its training.

A long run of a repeated character has no such split point. Very long words are therefore split into
fixed-size blocks, which are processed in batches and combined by multiplying their transfer matrices.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa

from sandglass.llm.batches import get_value_sizes, split_by_size, get_utf8_buffers

# Words above this size are processed in blocks. Both code paths compute the same likelihood.
LONG_WORD_BYTES = 4_096
BLOCK_BYTES = 256

# Batch size limits in cells (bytes times models). Blocks store several path sums per cell.
_LATTICE_CELLS = 2**22
_BLOCK_CELLS = 2**18


class Vocabulary:
    """Subword vocabulary with byte fallback, so every word has at least one segmentation."""

    def __init__(self, pieces: Sequence[str]):
        self.pieces = sorted(
            {piece.encode() for piece in pieces}
            | {bytes([byte]) for byte in range(256)}
        )
        self.lengths = np.array([len(piece) for piece in self.pieces])
        self._automaton = ahocorasick.Automaton()
        for piece_id, piece in enumerate(self.pieces):
            self._automaton.add_word(piece.decode("latin-1"), piece_id)
        self._automaton.make_automaton()

    def find(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the last byte index and piece ID of every vocabulary match in ``data``."""
        matches = self._automaton.iter(data.tobytes().decode("latin-1"))
        last_indices, piece_ids = (
            np.fromiter(chain.from_iterable(matches), np.int32).reshape(-1, 2).T
        )
        return last_indices, piece_ids


class Lattice:
    """Segmentation lattice for a batch of non-empty words."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, offsets = get_utf8_buffers(words)
        last_indices, piece_ids = vocabulary.find(data)
        first_indices = last_indices + 1 - vocabulary.lengths[piece_ids]
        byte_to_word = np.repeat(np.arange(len(words)), np.diff(offsets))
        in_word = byte_to_word[first_indices] == byte_to_word[last_indices]
        self._pieces = piece_ids[in_word]
        starts = first_indices[in_word]
        ends = last_indices[in_word] + 1
        is_boundary = np.cumsum(np.bincount(starts + 1) - np.bincount(ends)) == 0
        boundaries = np.flatnonzero(is_boundary)
        self._word = byte_to_word[starts]
        self._stretch = np.cumsum(is_boundary)[starts] - 1
        self._first_stretches = np.searchsorted(boundaries, offsets[:-1])
        # A segment of n bytes has n + 1 nodes.
        segment_ids = np.arange(len(boundaries) - 1)
        self._tails, self._heads = starts + self._stretch, ends + self._stretch
        self._first_nodes = boundaries[:-1] + segment_ids
        self._last_nodes = boundaries[1:] + segment_ids
        self._n_nodes = len(data) + len(segment_ids)

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood per model, given log probabilities of shape (n_pieces, n_models)."""
        forward = self._sweep(
            self._tails, self._heads, self._first_nodes, log_probabilities
        )
        return np.add.reduceat(forward[self._last_nodes], self._first_stretches)

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under a single model, weighted by ``word_counts``."""
        weights = log_probabilities[:, None]
        forward = self._sweep(self._tails, self._heads, self._first_nodes, weights)[
            :, 0
        ]
        backward = self._sweep(self._heads, self._tails, self._last_nodes, weights)[
            :, 0
        ]
        edge_log_probs = (
            forward[self._tails]
            + log_probabilities[self._pieces]
            + backward[self._heads]
        )
        posteriors = np.exp(edge_log_probs - forward[self._last_nodes][self._stretch])
        return np.bincount(
            self._pieces, posteriors * word_counts[self._word], len(log_probabilities)
        )

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        origins: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Return, for each node, the log of the total weight of all paths from its segment's origin."""
        depths = np.abs(targets - origins[self._stretch])
        log_sums = np.zeros((self._n_nodes, weights.shape[1]))
        _extend_paths(log_sums, sources, targets, depths, self._pieces, weights)
        return log_sums


def word_log_likelihoods(
    words: pa.Array, vocabulary: Vocabulary, log_probabilities: np.ndarray
) -> np.ndarray:
    """Compute :meth:`Lattice.log_likelihoods` for words of any length in bounded memory."""
    sizes = get_value_sizes(words)
    n_models = log_probabilities.shape[1]
    result = np.empty((len(words), n_models))
    short_idx = np.flatnonzero(sizes <= LONG_WORD_BYTES)
    for batch in split_by_size(sizes[short_idx] * np.int64(n_models), _LATTICE_CELLS):
        result[short_idx[batch]] = Lattice(
            words.take(short_idx[batch]), vocabulary
        ).log_likelihoods(log_probabilities)
    for word_idx in np.flatnonzero(sizes > LONG_WORD_BYTES):
        result[word_idx] = _sum_paths_by_block(
            words[word_idx].as_buffer().to_pybytes(), vocabulary, log_probabilities
        )
    return result


def _sum_paths_by_block(
    word: bytes, vocabulary: Vocabulary, weights: np.ndarray
) -> np.ndarray:
    """Run a blockwise forward pass, carrying the sums of paths ending 0, 1, 2, ... bytes before each boundary."""
    max_piece_len = vocabulary.lengths.max()
    n_models = weights.shape[1]
    log_sums, matrix_cache = np.full((max_piece_len, n_models), -np.inf), {}
    log_sums[0] = 0
    starts = range(0, len(word), BLOCK_BYTES)
    batch_size = max(_BLOCK_CELLS // (BLOCK_BYTES * n_models), 1)
    for offset in range(0, len(starts), batch_size):
        blocks = [
            (word[max(i - max_piece_len, 0) : i], word[i : i + BLOCK_BYTES])
            for i in starts[offset:][:batch_size]
        ]
        # A repeated character produces identical blocks, so compute their matrix once and reuse it.
        matrix_cache = {
            block: matrix_cache[block] for block in matrix_cache.keys() & blocks
        }
        if uncached_blocks := sorted({*blocks} - matrix_cache.keys()):
            matrix_cache |= _build_transfer_matrices(
                uncached_blocks, vocabulary, weights
            )
        for matrix in map(matrix_cache.get, blocks):
            log_sums = np.logaddexp.reduce(matrix + log_sums[: matrix.shape[1]], axis=1)
    return log_sums[0]


def _build_transfer_matrices(
    blocks: Sequence[tuple[bytes, bytes]], vocabulary: Vocabulary, weights: np.ndarray
) -> dict[tuple[bytes, bytes], np.ndarray]:
    """For each (prefix, block) pair, compute the log path sums between nodes near the block's two boundaries.

    Matrix axes are (bytes before the block end, bytes before the block start, model).
    """
    max_piece_len = vocabulary.lengths.max()
    starts = np.arange(len(blocks)) * (max_piece_len + BLOCK_BYTES) + max_piece_len - 1
    edges = []
    for start, (prefix, block) in zip(starts, blocks):
        last_indices, piece_ids = vocabulary.find(
            np.frombuffer(prefix + block, np.uint8)
        )
        depths = last_indices + 1 - len(prefix)
        edges.append(np.stack([start + depths, depths, piece_ids])[:, depths > 0])
    heads, depths, piece_ids = np.hstack(edges)
    entry_offsets = np.arange((vocabulary.lengths[piece_ids] - depths).max() + 1)
    log_sums = np.full(
        (
            len(blocks) * (max_piece_len + BLOCK_BYTES),
            len(entry_offsets),
            weights.shape[1],
        ),
        -np.inf,
    )
    log_sums[starts[:, None] - entry_offsets, entry_offsets] = 0
    _extend_paths(
        log_sums,
        heads - vocabulary.lengths[piece_ids],
        heads,
        depths,
        piece_ids,
        weights[:, None],
    )
    return {
        pair: log_sums[start + len(pair[1]) - np.arange(max_piece_len)]
        for start, pair in zip(starts, blocks)
    }


def _extend_paths(
    sums: np.ndarray,
    tails: np.ndarray,
    heads: np.ndarray,
    depths: np.ndarray,
    pieces: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Update the log-space ``sums`` in place at each edge's head node, one depth level at a time."""
    order = np.argsort(depths * len(sums) + heads)
    tails = tails[order]
    heads = heads[order]
    pieces = pieces[order]
    for start, end in pairwise(np.cumsum(np.bincount(depths))):
        path_scores = sums[tails[start:end]] + weights[pieces[start:end]]
        group_starts = np.flatnonzero(np.diff(heads[start:end], prepend=-1))
        sums[heads[start:end][group_starts]] = np.logaddexp.reduceat(
            path_scores, group_starts
        )
