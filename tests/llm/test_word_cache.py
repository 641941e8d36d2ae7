"""Test that cache eviction favours words that are currently frequent."""

from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc

from sandglass.llm.word_cache import WordCache
from tests.llm.support import to_string_array


def test_full_cache_keeps_frequent_words_and_adapts_to_new_vocabulary():
    miss_counts = Counter()

    def uppercase_and_count_misses(new_words):
        miss_counts.update(new_words.to_pylist())
        return pc.utf8_upper(new_words)

    cache = WordCache(uppercase_and_count_misses, pa.string(), max_bytes=5_000)
    for batch_id in range(100):
        batch = [
            "always",
            "early" if batch_id < 50 else "late",
            *(f"rare-{batch_id}-{n}" for n in range(20)),
        ]
        values, indices = cache.look_up(to_string_array(batch))
        assert values.take(indices).to_pylist() == [word.upper() for word in batch]
    assert set(miss_counts.values()) == {1}
    cache.look_up(to_string_array(["always", "early", "late", "rare-0-0"]))
    assert {word for word, count in miss_counts.items() if count > 1} == {
        "early",
        "rare-0-0",
    }
