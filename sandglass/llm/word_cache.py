"""A cache for running expensive computations once per distinct word instead of once per occurrence."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sandglass.llm.batches import get_value_sizes, split_by_size

MAX_CACHE_BYTES = 64 * 2**20

# Cache misses are computed in batches of this many bytes to limit the Python objects allocated at once.
COMPUTE_BATCH_BYTES = 2**16


class WordCache:
    """Size-bounded, Arrow-backed cache of the per-word results of the vectorized function ``compute``.

    When full, it evicts the words with no hits since the previous eviction. This retains frequent words
    and adapts as a worker moves on to files from another language or source.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        value_type: pa.DataType,
        max_bytes: int = MAX_CACHE_BYTES,
    ):
        self._compute = compute
        self._max_bytes = self._free_bytes = max_bytes
        self._words = [pa.array([], pa.string())]
        self._values = [pa.array([], value_type)]
        self._came_again = np.zeros(0, bool)

    def look_up(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the values of the distinct words and, for each of ``words``, the index of its value."""
        encoded = words.dictionary_encode()
        # Probing with the cache builds the hash table on the smaller side.
        dictionary_indices = pc.index_in(
            pa.chunked_array(self._words), value_set=encoded.dictionary
        )
        is_hit = dictionary_indices.is_valid()
        self._came_again |= is_hit.to_numpy()
        cached_values = pa.chunked_array(self._values).filter(is_hit)
        value_indices = np.full(len(encoded.dictionary), -1, np.int32)
        value_indices[dictionary_indices.drop_null().to_numpy()] = np.arange(
            len(cached_values)
        )
        misses = np.flatnonzero(value_indices < 0)
        value_indices[misses] = len(cached_values) + np.arange(len(misses))
        new_values = self._learn(encoded.dictionary.take(misses))
        return (
            pa.concat_arrays([*cached_values.chunks, new_values]),
            value_indices[encoded.indices.to_numpy()],
        )

    def _learn(self, words: pa.Array) -> pa.Array:
        value_chunks = (
            self._compute(words[chunk])
            for chunk in split_by_size(get_value_sizes(words), COMPUTE_BATCH_BYTES)
        )
        values = pa.concat_arrays([self._values[0], *value_chunks])
        if words.nbytes + values.nbytes > self._free_bytes:
            self._forget_rare_words()
        self._remember(words, values)
        return values

    def _forget_rare_words(self) -> None:
        retained_arrays = [
            pa.concat_arrays(chunks).filter(self._came_again)
            for chunks in (self._words, self._values)
        ]
        del self._words[1:], self._values[1:]
        self._free_bytes, self._came_again = self._max_bytes, np.zeros(0, bool)
        self._remember(*retained_arrays)

    def _remember(self, words: pa.Array, values: pa.Array) -> None:
        if len(words) and words.nbytes + values.nbytes <= self._free_bytes:
            self._free_bytes -= words.nbytes + values.nbytes
            self._words.append(words)
            self._values.append(values)
            self._came_again = np.pad(self._came_again, (0, len(words)))
