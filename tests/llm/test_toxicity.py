"""Test the index against brute-force search and the scores against held-out labels. The insults are made-up words."""

import math
import random
import zlib
from collections import Counter
from itertools import chain

import numpy as np
import pytest

from sandglass.llm import block_max
from sandglass.llm.batches import sizes_to_offsets
from sandglass.llm.block_max import BlockMaxIndex, SparseVectors
from sandglass.llm.jobs import toxicity_scores
from sandglass.llm.sampling import limit_bytes_per_label
from sandglass.llm.toxicity import NEIGHBOURS, ToxicityModel, score_toxicity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_rows,
    table,
    write_corpus,
)
from tests.support import rows_of

INSULTS = ["zork", "blarghist", "blarghful", "fnord", "qüx"]


def corpus():
    """Generate documents and their labels, making every fifth document toxic."""
    rng = random.Random(1)
    insults = [
        " ".join(rng.choices(INSULTS, k=3)) if n % 5 == 0 else "" for n in range(400)
    ]
    docs = [(n, f"{generate_text(n, 60)} {suffix}") for n, suffix in enumerate(insults)]
    return docs, [(n, 1, int(n % 5 == 0)) for n in range(400)]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def model(spark):
    docs, labels = corpus()
    return ToxicityModel.fit(
        documents(spark, docs), table(spark, "labels", labels[:300])
    )


def to_sparse_vectors(matrix):
    return SparseVectors(
        sizes_to_offsets((matrix > 0).sum(axis=1)),
        matrix.nonzero()[1],
        matrix[matrix.nonzero()],
    )


@pytest.mark.parametrize("block_size", [8, 100])
@pytest.mark.parametrize("k", [1, 7, 2_000])
def test_search_is_exact_with_ties(k, block_size):
    rng = np.random.default_rng(k)
    matrix = rng.integers(1, 4, (1_000, 30)) * (rng.random((1_000, 30)) < 0.05) / 4
    queries = rng.integers(1, 4, (50, 30)) * (rng.random((50, 30)) < 0.1) / 4
    index = BlockMaxIndex(
        to_sparse_vectors(matrix), 31, rng.permutation(1_000), block_size
    )
    for scores, top_ids, top_scores in zip(
        queries @ matrix.T, *index.search(to_sparse_vectors(queries), k), strict=True
    ):
        expected = sorted(
            np.flatnonzero(scores),
            key=lambda example_id, scores=scores: -scores[example_id],
        )[:k]
        assert (list(top_ids[top_scores > 0]), list(top_scores[top_scores > 0])) == (
            expected,
            list(scores[expected]),
        )


def test_search_prunes_blocks_below_top_k_threshold(monkeypatch):
    index = BlockMaxIndex(
        to_sparse_vectors(np.linspace(0.1, 1, 6_400)[:, None]),
        1,
        np.arange(6_400),
        block_size=64,
    )
    score_block = block_max._PostingBlock.scores
    calls = []
    monkeypatch.setattr(
        block_max._PostingBlock,
        "scores",
        lambda *args: calls.append(args) or score_block(*args),
    )
    assert index.search(to_sparse_vectors(np.ones((1, 1))), 2)[0].tolist() == [
        [6_399, 6_398]
    ]
    assert len(calls) == 1


def test_evidence_and_score_match_reference_implementation(spark, model):
    docs, _ = corpus()
    counts = [
        Counter(term for word in text.split() for term in {word, word[:6]})
        for _, text in docs
    ]
    doc_freq, example_freq, toxic_freq = (
        Counter(chain(*subset)) for subset in (counts, counts[:300], counts[:300:5])
    )

    def compute_term_weight(term):
        odds = 1e-3 * 100 ** toxic_freq[term] * (0.2 * 100 + 0.8) ** -example_freq[term]
        return (1 + math.log(401 / (1 + doc_freq[term]))) * (
            1 + 100 * odds / (1 + odds)
        )

    weights = {term: compute_term_weight(term) for term in example_freq}
    matrix = np.array(
        [
            [(1 + math.log(tf[t])) * w if t in tf else 0 for t, w in weights.items()]
            for tf in counts
        ]
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = matrix @ matrix.T

    def find_neighbours(doc_id):
        return sorted(
            (n for n in range(300) if n != doc_id), key=lambda n: -cosines[doc_id, n]
        )[:NEIGHBOURS]

    def compute_weighted_vote(doc_id):
        vote_weights = {
            n: 1 / (1.1 - cosines[doc_id, n]) for n in find_neighbours(doc_id)
        }
        return sum(weight for n, weight in vote_weights.items() if n % 5 == 0) / sum(
            vote_weights.values()
        )

    votes = np.array([*map(compute_weighted_vote, range(400))])
    scores = 1 / (1 + np.exp(-model.slope * votes - model.intercept))
    # At the maximum-likelihood fit, the residuals sum to zero and are uncorrelated with the votes.
    residuals = scores[:300] - np.where(np.arange(300) % 5, 1 / 242, 61 / 62)
    assert (residuals.sum(), residuals @ votes[:300]) == pytest.approx((0, 0), abs=1e-6)
    for doc_id, score, evidence in rows_of(
        score_toxicity(documents(spark, docs[300:]), model)
    ):
        assert evidence == [
            (n, n % 5 == 0, pytest.approx(cosines[doc_id, n]))
            for n in find_neighbours(doc_id)
        ]
        assert score == pytest.approx(scores[doc_id]) and (score > 0.5) == (
            doc_id % 5 == 0
        )


def test_single_insult_variant_flags_long_text(spark, model):
    texts = [
        generate_text(1, 50_000) + suffix
        for suffix in ("", ", ZORK!", " (Blarghing)", " QÜX")
    ]
    scores = [
        score
        for _, score, _ in rows_of(
            score_toxicity(documents(spark, list(enumerate(texts))), model)
        )
    ]
    assert scores[0] < 0.05 and min(scores[1:]) > 0.9


def test_near_duplicate_examples_are_kept_without_rare_word_false_positives(spark):
    docs, labels = corpus()
    near_duplicates = [
        (1_000 + n, f"{generate_text('copied', 300)} innocent zork {n}")
        for n in range(50)
    ]
    all_labels = table(
        spark, "labels", labels + [(doc_id, 1, 1) for doc_id, _ in near_duplicates]
    )
    model = ToxicityModel.fit(documents(spark, docs + near_duplicates), all_labels)
    test_df = documents(
        spark,
        [
            (n, f"{generate_text('new', 60)} {word}")
            for n, word in enumerate(["innocent", "zork"])
        ],
    )
    assert len(model.examples.value.doc_ids) == 450
    assert [score > 0.5 for _, score, _ in rows_of(score_toxicity(test_df, model))] == [
        False,
        True,
    ]


def test_sampling_enforces_byte_limit_by_dropping_whole_documents(spark):
    rows = [(n, "x" * (10_000 if n < 4 else 100), str(n % 2)) for n in range(40)]
    sampled_df = limit_bytes_per_label(
        documents(spark, rows).withColumnRenamed("lang", "label"), 550
    )
    assert (
        rows_of(sampled_df, "label", "n_chars") == [("0", 100)] * 5 + [("1", 100)] * 5
    )


def test_held_out_labels_are_predicted_and_scores_are_calibrated(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in read_rows(input_dir, "labels")
        if is_held_out(row["doc_id"])
    }
    rows = rows_of(toxicity_scores(spark, input_dir))
    for doc_id, held_out, score, predicted, _ in rows:
        assert (held_out, predicted) == (is_held_out(doc_id), score >= 0.5)
    toxic, scores = np.array(
        [(true_labels[row[0]], row[2]) for row in rows if row[0] in true_labels]
    ).T
    assert (
        np.mean(scores[toxic == 1] >= 0.5) >= 0.9
        and np.mean(scores[toxic == 0] >= 0.5) <= 0.01
    )
    assert scores.mean() == pytest.approx(toxic.mean(), abs=0.02)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    docs, labels = corpus()
    flipped = [(n, 1, 1 - toxic if is_held_out(n) else toxic) for n, _, toxic in labels]
    input_dirs = (
        write_corpus(tmp_path_factory.mktemp("corpus"), documents=docs, labels=rows)
        for rows in (labels, flipped)
    )
    original_scores, flipped_scores = (
        rows_of(toxicity_scores(spark, input_dir)) for input_dir in input_dirs
    )
    assert original_scores == flipped_scores


def test_edge_case_rows_score_as_non_toxic(odd_docs, model):
    actual = rows_of(score_toxicity(odd_docs, model))
    assert len(actual) == len(EDGE_CASE_ROWS) and all(
        0 < score < 0.05 for _, score, _ in actual
    )
    assert [
        len(evidence)
        for doc_id, _, evidence in actual
        if doc_id in (-(2**63), 901, 2**63 - 1)
    ] == [0, 15, 0]


@pytest.mark.parametrize(
    ("toxic", "low", "high"), [(None, 0, 0), (7, 0, 0), (0, 0.01, 0.2), (1, 0.8, 0.99)]
)
def test_score_is_constant_with_single_class_or_no_valid_labels(
    spark, odd_docs, toxic, low, high
):
    labels = table(
        spark, "labels", [(doc_id, None, toxic) for doc_id, _ in EDGE_CASE_ROWS]
    )
    [(score,)] = set(
        rows_of(score_toxicity(odd_docs, ToxicityModel.fit(odd_docs, labels)), "score")
    )
    assert low <= score <= high
