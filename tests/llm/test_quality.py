"""Tests for heuristic quality counts against a Python reference, and for predictions against held-out labels."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sandglass.llm.corpus import read_corpus
from sandglass.llm.jobs import quality_verdicts
from sandglass.llm.ngram_hashes import hash_ngrams
from sandglass.llm.quality import (
    PSEUDO_COUNT,
    QualityModel,
    drop_low_quality,
    evaluate_quality,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    read_rows,
    to_string_array,
    words,
    write_corpus,
)
from tests.support import get_physical_plan, rows_of

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
ZERO_WEIGHT_MODEL = QualityModel(np.zeros(16))


def compute_expected_counts(doc_id, text):
    all_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    five_grams = [
        tuple(all_words[start : start + 5]) for start in range(len(all_words) - 4)
    ]
    ngram_counts = Counter(five_grams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(five_grams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        doc_id,
        len(all_words),
        sum(map(len, all_words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(line in lines[:index] for index, line in enumerate(lines)),
        len(repeated_positions),
        len(all_words) < 10 or 100 * len(repeated_positions) > 20 * len(all_words),
    )


def ngrams(text):
    tokens = re.findall(r"[!-/:-@\[-`{-~]+|[^!-/:-@\[-`{-~\x20\x09-\x0D]+", text or "")
    return [*tokens, *zip(tokens, tokens[1:])]


def test_edge_case_counts_match_reference(odd_docs):
    scored_df = evaluate_quality(odd_docs, QualityModel.fit(odd_docs, odd_docs))
    assert rows_of(scored_df, *COUNT_COLUMNS) == sort_rows(
        compute_expected_counts(*row) for row in EDGE_CASE_ROWS
    )
    assert scored_df.filter("kept = base_failed OR score <> 0").isEmpty()


def test_sample_corpus_counts_match_reference_without_shuffle(spark, sample_dir):
    scored_df = quality_verdicts(spark, sample_dir)
    assert rows_of(scored_df, *COUNT_COLUMNS) == [
        compute_expected_counts(d["doc_id"], d["text"]) for d in read_rows(sample_dir)
    ]
    assert "Exchange" not in get_physical_plan(scored_df)


def test_heuristic_rules_at_threshold_boundaries(spark):
    def make_unique_words(count):
        return " ".join(f"w{n}" for n in range(count))

    repeated_prefix = "a b c d e a b c d e "
    texts = [
        make_unique_words(9),
        make_unique_words(10),
        repeated_prefix + make_unique_words(39),
        repeated_prefix + make_unique_words(40),
    ]
    scored_df = evaluate_quality(
        documents(spark, list(enumerate(texts))), ZERO_WEIGHT_MODEL
    )
    assert rows_of(scored_df, "doc_id", "kept") == [
        (0, False),
        (1, True),
        (2, False),
        (3, True),
    ]


def test_62_bit_ngram_hashes_are_consistent_and_collision_free():
    row_indices, hashes = hash_ngrams(to_string_array(EDGE_CASE_TEXTS), 62)
    pairs = {
        pair
        for i, text in enumerate(EDGE_CASE_TEXTS)
        for pair in zip(ngrams(text), hashes[row_indices == i], strict=True)
    }
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


def test_score_is_mean_log_ratio_of_trusted_to_raw_multinomial(spark):
    trusted, low_quality = ["good words here.", "more good words"], ["$$$ good ### ###"]
    raw_counts, trusted_counts = (
        Counter(sum(map(ngrams, texts), []))
        for texts in (trusted + low_quality, trusted)
    )
    scale = trusted_counts.total() / raw_counts.total()

    def compute_score(text):
        ratios = [
            (trusted_counts[g] + PSEUDO_COUNT) / (scale * raw_counts[g] + PSEUDO_COUNT)
            for g in ngrams(text)
        ]
        return np.log(ratios).mean()

    model = QualityModel.fit(
        *(
            documents(spark, list(enumerate(texts)))
            for texts in (trusted + low_quality, trusted)
        )
    )
    assert model.score(to_string_array(trusted + low_quality)) == pytest.approx(
        [*map(compute_score, trusted + low_quality)]
    )


def test_predictions_match_held_out_labels(spark, corpus_dir):
    docs = read_corpus(spark, corpus_dir)
    labels = read_corpus(spark, corpus_dir, "labels")
    trusted_df = docs.join(labels.filter("quality = 1 AND doc_id % 2 = 0"), "doc_id")
    scored_df = evaluate_quality(docs, QualityModel.fit(docs, trusted_df)).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    pass_rates = dict(
        scored_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.expr("avg(int(kept))"))
        .collect()
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.1


def test_filter_preserves_columns_and_threshold_is_inclusive(odd_docs):
    filtered_df = drop_low_quality(odd_docs, ZERO_WEIGHT_MODEL, threshold=0.0)
    assert filtered_df.columns == odd_docs.columns
    assert rows_of(filtered_df, "doc_id", "kept") == sort_rows(
        (doc_id, "my kept")
        for doc_id, text in EDGE_CASE_ROWS
        if not compute_expected_counts(doc_id, text)[-1]
    )


def test_falls_back_to_heuristic_rules_without_labels(spark, tmp_path):
    input_dir = write_corpus(
        tmp_path,
        documents=[(1, generate_text(1, 50)), (2, "short")],
        labels=[(1, None, None)],
    )
    assert rows_of(quality_verdicts(spark, input_dir), "doc_id", "kept") == [
        (1, True),
        (2, False),
    ]
