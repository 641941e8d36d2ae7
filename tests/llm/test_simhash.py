"""Test SimHash fingerprints, pairs and clusters against brute-force reference implementations."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from sandglass.llm import hamming_trie
from sandglass.llm.corpus import read_corpus
from sandglass.llm.jobs import near_duplicate_groups
from sandglass.llm.simhash import (
    drop_near_duplicates,
    find_simhash_components,
    with_components,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    read_rows,
    words,
)
from tests.support import integers, get_physical_plan, rows_of


def simhash(text):
    lowered = [word.encode().lower() for word in words(text)]
    shingles = (
        [lowered[start : start + 3] for start in range(max(len(lowered) - 2, 1))]
        if lowered
        else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def cluster_by_brute_force(rows, max_distance=2):
    """Return each row's ``doc_id``, fingerprint and the minimum ID in its connected component."""
    components = {value: {value} for _, value in rows}
    for a, b in combinations(components, 2):
        if (a ^ b).bit_count() <= max_distance and components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return [
        (
            doc_id,
            value,
            min(
                (
                    i
                    for i, other in rows
                    if other in components[value] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in rows
    ]


def make_clustered_values(seed, count, bits=range(64)):
    """Generate values by flipping up to three of ``bits`` in earlier values, creating many chains and near misses."""
    rng = random.Random(seed)
    values = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(values) < count:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 3)))
        )
    return values


@pytest.mark.parametrize("max_distance", [0, 1, 2, 5])
def test_trie_join_finds_each_close_pair_once_within_its_trie(
    monkeypatch, max_distance
):
    monkeypatch.setattr(hamming_trie, "MAX_PAIRS_PER_STEP", 200)
    tries = [
        sorted(set(make_clustered_values(seed, size)))
        for seed, size in enumerate((300, 3, 60))
    ]
    values = sum(tries, [])
    offsets = np.cumsum([0, *map(len, tries)])
    pair_batches = hamming_trie.find_close_pairs(
        np.array(values, np.uint64), offsets, max_distance
    )
    assert sorted(
        pair for left, right in pair_batches for pair in zip(left, right)
    ) == [
        (a, b)
        for start, end in zip(offsets, offsets[1:])
        for a, b in combinations(range(start, end), 2)
        if (values[a] ^ values[b]).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    ("max_distance", "max_subtree"), [(2, 10_000), (2, 60), (3, 150), (0, 5)]
)
def test_components_match_brute_force_for_any_subtree_size(
    spark, max_distance, max_subtree
):
    rows = list(
        enumerate(
            [
                *make_clustered_values(1, 250),
                *make_clustered_values(2, 250, bits=range(44, 64)),
            ]
        )
    )
    fingerprints = integers(
        spark,
        "doc_id fingerprint",
        [(doc_id, to_signed_int64(value)) for doc_id, value in rows],
    )
    actual = rows_of(
        with_components(fingerprints, max_distance, max_subtree),
        "doc_id",
        "component_id",
    )
    assert actual == [
        (doc_id, min_id)
        for doc_id, _, min_id in cluster_by_brute_force(rows, max_distance)
    ]


def test_edge_case_components_match_brute_force(odd_docs):
    expected = cluster_by_brute_force(
        [(doc_id, simhash(text)) for doc_id, text in EDGE_CASE_ROWS]
    )
    assert rows_of(find_simhash_components(odd_docs)) == sort_rows(
        (i, to_signed_int64(value), min_id) for i, value, min_id in expected
    )


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    expected = cluster_by_brute_force(
        [(doc["doc_id"], simhash(doc["text"])) for doc in read_rows(sample_dir)]
    )
    assert rows_of(near_duplicate_groups(spark, sample_dir)) == [
        (i, f"{v:016x}", min_id) for i, v, min_id in expected
    ]


def test_deduplication_keeps_one_full_row_per_group(odd_docs):
    groups = cluster_by_brute_force(
        [(doc_id, simhash(text)) for doc_id, text in EDGE_CASE_ROWS]
    )
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert rows_of(deduplicated_df, "doc_id", "row") == sort_rows(
        {(min_id, "my row") for _, _, min_id in groups}
    )


def test_deduplication_distinguishes_null_or_duplicate_ids_by_text(spark):
    a, b, c, d = (generate_text(seed, 3_000) for seed in "abcd")
    rows = [
        (None, a),
        (7, a),
        (8, a.upper() + " more"),
        (None, b),
        (None, b),
        (None, c),
        (7, d),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert rows_of(deduplicated_df, "doc_id", "text") == sort_rows(
        [(7, a), (None, b), (None, c), (7, d)]
    )


def test_rejects_invalid_options(no_docs):
    for options in (
        {"shingle_words": 0},
        {"max_distance": -1},
        {"max_distance": 8},
        {"max_subtree": 3},
    ):
        with pytest.raises(ValueError):
            find_simhash_components(no_docs, **options)


def test_texts_are_shuffled_only_if_duplicates_exceed_broadcast_limit(
    spark, sample_dir, monkeypatch
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        broadcast_df = drop_near_duplicates(read_corpus(spark, sample_dir))
        monkeypatch.setattr("sandglass.llm.simhash.MAX_BROADCAST_ROWS", 0)
        shuffled_df = drop_near_duplicates(read_corpus(spark, sample_dir))
        assert [
            get_physical_plan(df).count("Exchange hashpartitioning")
            for df in (broadcast_df, shuffled_df)
        ] == [0, 2]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert rows_of(broadcast_df) == rows_of(shuffled_df)
