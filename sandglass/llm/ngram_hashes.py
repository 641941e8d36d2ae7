"""Vectorised feature hashing of token unigrams and bigrams, without creating Python strings."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from sandglass.llm.batches import get_utf8_buffers

_SPACE, _PUNCTUATION, _LETTER = range(3)
_BYTE_CLASS = np.full(256, _LETTER, np.uint8)
_BYTE_CLASS[list(string.punctuation.encode())] = _PUNCTUATION
_BYTE_CLASS[list(string.whitespace.encode())] = _SPACE

# 2**64 divided by the golden ratio: an odd multiplier that mixes every input bit into the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Each byte is weighted by its position in the token; positions wrap around after 256 bytes.
_POSITION_WEIGHTS = np.cumprod(np.full(256, _HASH_MULTIPLIER))


def hash_ngrams(texts: pa.Array, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every token unigram and bigram.

    A token is a run of ASCII punctuation or a run of other non-whitespace characters. Case is preserved
    because all-caps text signals low quality.
    """
    row_indices, token_hashes = _hash_tokens(texts)
    is_same_row = row_indices[1:] == row_indices[:-1]
    bigram_hashes = _mix_bits(
        token_hashes[:-1][is_same_row] * _HASH_MULTIPLIER
        + token_hashes[1:][is_same_row]
    )
    buckets = np.concatenate([token_hashes, bigram_hashes]) >> np.uint64(
        64 - bucket_bits
    )
    return np.concatenate([row_indices, row_indices[1:][is_same_row]]), buckets.view(
        np.int64
    )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_utf8_buffers(texts)
    classes = _BYTE_CLASS[data]
    is_run_start = np.ones(len(data) + 1, bool)
    is_run_start[1:-1] = classes[1:] != classes[:-1]
    is_run_start[offsets] = True
    boundaries = np.flatnonzero(is_run_start)
    starts = boundaries[:-1]
    positions = np.arange(len(data)).astype(np.uint8) - np.repeat(
        starts.astype(np.uint8), np.diff(boundaries)
    )
    run_hashes = np.add.reduceat(_POSITION_WEIGHTS[positions] * data, starts)
    is_token = classes[starts] != _SPACE
    tokens_per_row = np.diff(np.searchsorted(starts[is_token], offsets))
    return np.repeat(np.arange(len(texts)), tokens_per_row), _mix_bits(
        run_hashes[is_token]
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER
