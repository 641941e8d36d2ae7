"""A compact hash table mapping short strings to token counts, with vectorised lookups.

A string of up to 15 bytes is packed with its size into two 64-bit integers. Slots store the packed key rather
than a hash, so there are no false positives. Each slot takes 17 bytes, and the load factor is at most 0.5.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from sandglass.llm.batches import get_utf8_buffers

MAX_KEY_BYTES = 15
MAX_LENGTH = 255

# Bit masks for a string's first and second eight bytes, indexed by size. The last entry is for oversized strings.
_SIZES = range(MAX_KEY_BYTES + 2)
_LOW_MASKS = np.array([256 ** min(size, 8) - 1 for size in _SIZES], np.uint64)
_HIGH_MASKS = np.array(
    [256 ** min(max(size - 8, 0), 7) - 1 for size in _SIZES], np.uint64
)

# 2**64 divided by the golden ratio: an odd multiplier that mixes every input bit into the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class LengthTable:
    """Open-addressing hash table with linear probing. A length of 0 marks an empty slot."""

    def __init__(self, keys: pa.Array, lengths: np.ndarray):
        """Build the table from distinct keys of up to ``MAX_KEY_BYTES`` and lengths from 1 to ``MAX_LENGTH``."""
        self._bits = max(2 * len(keys) - 1, 1).bit_length()
        self._low, self._high = np.zeros((2, 2**self._bits), np.uint64)
        self._lengths = np.zeros(2**self._bits, np.uint8)
        low, high = _pack_keys(keys)
        pending = np.arange(len(keys))
        slots = self._first_slots(low, high)
        while len(pending):
            candidates = np.unique(slots, return_index=True)[1]
            insertable = candidates[self._lengths[slots[candidates]] == 0]
            free_slots = slots[insertable]
            key_indices = pending[insertable]
            self._low[free_slots], self._high[free_slots], self._lengths[free_slots] = (
                low[key_indices],
                high[key_indices],
                lengths[key_indices],
            )
            pending = np.delete(pending, insertable)
            slots = self._next_slots(np.delete(slots, insertable))

    def __len__(self) -> int:
        return np.count_nonzero(self._lengths)

    def look_up(self, strings: pa.Array) -> np.ndarray:
        """Return the stored length for each string, or 0 if it is missing. Strings may be of any size."""
        low, high = _pack_keys(strings)
        result = np.zeros(len(strings), np.int64)
        pending = np.arange(len(strings))
        slots = self._first_slots(low, high)
        while len(pending):
            lengths = self._lengths[slots]
            is_hit = (self._low[slots] == low) & (self._high[slots] == high)
            result[pending] = lengths * is_hit
            collisions = np.flatnonzero(~is_hit & (lengths > 0))
            pending = pending[collisions]
            low = low[collisions]
            high = high[collisions]
            slots = self._next_slots(slots[collisions])
        return result

    def _first_slots(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        mixed = low * _HASH_MULTIPLIER + high
        return (
            (mixed ^ mixed >> np.uint64(32)) * _HASH_MULTIPLIER
            >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def _next_slots(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._lengths) - 1)


def _pack_keys(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pack each string into two uint64s: its first eight bytes, and its next seven with the size in the top byte."""
    data, offsets = get_utf8_buffers(strings)
    starts = offsets[:-1]
    sizes = np.minimum(np.diff(offsets), _SIZES[-1])
    uint64_view = np.ndarray(len(data) + 9, "<u8", np.pad(data, (0, 16)), strides=(1,))
    high = uint64_view[starts + 8] & _HIGH_MASKS[sizes] | sizes.view(
        np.uint64
    ) << np.uint64(56)
    return uint64_view[starts] & _LOW_MASKS[sizes], high
