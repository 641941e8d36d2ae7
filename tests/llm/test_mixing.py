"""Tests for source mix targets against an exact-fraction reference allocation, and for sampling guarantees."""

import math
import random
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sandglass.llm.jobs import source_mix
from sandglass.llm.mixing import (
    MAX_BROADCAST_BYTES,
    MixConfig,
    assign_cyclic_weights,
    mix_documents,
    plan_mix,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    PYTHON_OPERATORS,
    documents,
    sort_rows,
    words,
    write_corpus,
)
from tests.support import get_physical_plan, rows_of

# Sorted by code point, so the non-BMP character comes after all other strings.
SOURCES = [
    "",
    "B",
    "a",
    "src10",
    "src2",
    "é",
    "\N{FULLWIDTH TILDE}",
    "\N{PARTY POPPER}",
    None,
]


def make_skewed_rows():
    rng = random.Random(1)
    sources = [
        s
        for s, count in zip(SOURCES, (900, 2, 30, 200, 5, 110, 60, 1, 40))
        for _ in range(count)
    ]
    return [
        (n, "" if s == "\N{PARTY POPPER}" else "w " * rng.randrange(40), None, s)
        for n, s in enumerate(sources)
    ]


def compute_expected_targets(sizes, weights, share=1, epochs=3):
    targets, budget, unclamped = (
        {},
        Fraction(share) * sum(sizes.values()),
        {s for s in sizes if weights.get(s, 0) > 0},
    )
    while unclamped:
        targets |= {
            s: budget * weights[s] / sum(weights[other] for other in unclamped)
            for s in unclamped
        }
        clamped = {
            s: Fraction(epochs) * sizes[s]
            for s in unclamped
            if targets[s] > epochs * sizes[s]
        }
        if not clamped:
            break
        targets, budget, unclamped = (
            targets | clamped,
            budget - sum(clamped.values()),
            unclamped - clamped.keys(),
        )
    return {source: float(targets.get(source, 0)) for source in sizes}


def count_words_by_source(rows):
    return {
        source: sum(len(words(row[1])) for row in rows if row[3] == source)
        for source in SOURCES
    }


def assert_plan_matches_targets(plan_df, rows, targets, copy_limit):
    stats_df = plan_df.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.min("copies"), F.max("copies")
    )
    for (
        source,
        size,
        target,
        sampled_words,
        min_copies,
        max_copies,
    ) in stats_df.collect():
        assert (size, target) == (
            count_words_by_source(rows)[source],
            pytest.approx(targets[source]),
        )
        assert (
            abs(sampled_words - target) <= 20
            and max_copies - min_copies <= 1
            and max_copies <= copy_limit
        )


def create_weights_df(spark, weights):
    return spark.createDataFrame(
        pa.table({"source": list(weights), "weight": list(weights.values())})
    )


def test_source_mix_clamps_iteratively_and_meets_targets_within_half_a_document(
    spark, tmp_path
):
    rows = make_skewed_rows()
    plan_df = source_mix(spark, write_corpus(tmp_path, documents=rows))
    assert not PYTHON_OPERATORS.search(get_physical_plan(plan_df))
    assert rows_of(plan_df, "doc_id", "size") == [
        (row[0], len(words(row[1]))) for row in rows
    ]
    assert_plan_matches_targets(
        plan_df,
        rows,
        compute_expected_targets(
            count_words_by_source(rows), dict(zip(SOURCES, [1, 2, 3] * 3))
        ),
        3,
    )


@pytest.mark.parametrize(
    "mix",
    [
        MixConfig(share=0.25, epochs=1),
        MixConfig(share=1.25, epochs=1.5),
        MixConfig(share=9, epochs=2),
    ],
)
def test_plan_respects_custom_share_epoch_cap_and_weights(spark, mix):
    rows = make_skewed_rows()
    weights = {"": 5, "B": 1, "a": 0, "src10": 2, "src2": -1, None: 7, "unknown": 3}
    plan_df = plan_mix(documents(spark, rows), create_weights_df(spark, weights), mix)
    targets = compute_expected_targets(
        count_words_by_source(rows), weights, mix.share, mix.epochs
    )
    assert_plan_matches_targets(plan_df, rows, targets, math.ceil(mix.epochs))


def test_sample_depends_on_seed_but_not_partitioning(spark, request):
    docs = documents(spark, make_skewed_rows())
    weights = assign_cyclic_weights(docs, [1, 2, 3])
    baseline = rows_of(plan_mix(docs, weights))
    assert rows_of(plan_mix(docs, weights, MixConfig(seed=1))) != baseline
    request.getfixturevalue("tiny_slices")
    assert rows_of(plan_mix(docs.repartition(5), weights)) == baseline


@pytest.mark.parametrize(
    ("max_broadcast_bytes", "is_shuffled"), [(MAX_BROADCAST_BYTES, False), (100, True)]
)
def test_mixed_documents_match_planned_copy_counts(
    spark, max_broadcast_bytes, is_shuffled
):
    docs = documents(spark, make_skewed_rows())
    weights = assign_cyclic_weights(docs, [1, 2, 3])
    mixed_df = mix_documents(docs, weights, max_broadcast_bytes=max_broadcast_bytes)
    assert ("hashpartitioning" in get_physical_plan(mixed_df)) == is_shuffled
    copy_counts = Counter(doc_id for (doc_id,) in rows_of(mixed_df, "doc_id"))
    assert copy_counts == Counter(
        dict(rows_of(plan_mix(docs, weights), "doc_id", "copies"))
    )


def test_sample_cutoff_can_fall_between_duplicate_rows(spark):
    docs = documents(spark, [(1, "the same row", None, "web")] * 10)
    assert (
        mix_documents(
            docs, create_weights_df(spark, {"web": 1}), MixConfig(share=1.3)
        ).count()
        == 13
    )


def test_single_source_edge_case_rows_are_replicated_by_share(odd_docs):
    weights = assign_cyclic_weights(odd_docs, [1])
    actual = rows_of(plan_mix(odd_docs, weights, MixConfig(share=2)), "doc_id", "taken")
    assert actual == sort_rows(
        (doc_id, 2 * len(words(text))) for doc_id, text in EDGE_CASE_ROWS
    )
    assert rows_of(mix_documents(odd_docs, weights)) == rows_of(odd_docs)
