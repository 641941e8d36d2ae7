"""Tests for the lattice against brute-force segmentation, and for language predictions on held-out documents."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from sandglass.llm import lattice
from sandglass.llm.jobs import predicted_languages
from sandglass.llm.language import LanguageModel, identify_languages
from sandglass.llm.lattice import Lattice, Vocabulary, word_log_likelihoods
from sandglass.llm.pieces import text_pieces
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    read_rows,
    to_string_array,
    write_corpus,
)
from tests.support import rows_of

VOCABULARY = Vocabulary(["ab", "ba", "aba", "abab", "bb", "é", "aé"])
WORDS = ["abab", "a", "babba", "aéb", "z", "abzbaaébb"]

# Two synthetic languages, one in a script that the vocabulary covers only through byte fallback.
SYLLABLES = {"aa": "ka lo mi ra te".split(), "bb": "ᚠᚢ ᚦᚨ ᚱᚲ ᚷᚹ".split()}


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(VOCABULARY.pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


def make_labelled_rows():
    return [
        (n, generate_text(n, 30, SYLLABLES[lang]), lang)
        for n, lang in enumerate(["aa", "bb"] * 20)
    ]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_forward_algorithm_sums_all_segmentations():
    probabilities = (
        np.random.default_rng(1).dirichlet(np.ones(len(VOCABULARY.pieces)), 3).T
    )
    expected = [
        sum(
            probabilities[piece_ids].prod(axis=0)
            for piece_ids in enumerate_segmentations(word.encode())
        )
        for word in WORDS
    ]
    assert Lattice(to_string_array(WORDS), VOCABULARY).log_likelihoods(
        np.log(probabilities)
    ) == pytest.approx(np.log(expected))


def test_likelihood_of_long_unspaced_text_factorizes_over_segments():
    log_probabilities = np.log(
        np.random.default_rng(3).dirichlet(np.ones(len(VOCABULARY.pieces)), 2).T
    )
    single, repeated = Lattice(
        to_string_array(["ababé", "ababé" * 200_000]), VOCABULARY
    ).log_likelihoods(log_probabilities)
    assert repeated == pytest.approx(200_000 * single)


@pytest.mark.parametrize("block_bytes", [1, 3, 256])
def test_blockwise_likelihoods_of_long_words_match_full_lattice(
    monkeypatch, block_bytes
):
    monkeypatch.setattr(lattice, "LONG_WORD_BYTES", 3)
    monkeypatch.setattr(lattice, "BLOCK_BYTES", block_bytes)
    rng = np.random.default_rng(4)
    log_probabilities = np.log(rng.dirichlet(np.ones(len(VOCABULARY.pieces)), 2).T)
    words = to_string_array(
        [*WORDS, "b" * 1_024, "ab" * 700, "".join(rng.choice(list("abbé"), 900))]
    )
    expected = Lattice(words, VOCABULARY).log_likelihoods(log_probabilities)
    assert word_log_likelihoods(words, VOCABULARY, log_probabilities) == pytest.approx(
        expected, rel=1e-12
    )


def test_likelihood_of_million_dashes_matches_closed_form():
    vocabulary = Vocabulary(["-" * length for length in range(1, 17)])
    # Up to a factor of 1 / 2 per dash, this is the probability that rolls of a 16-sided die sum to a given large number.
    log_probabilities = (vocabulary.lengths * np.log(1 / 2) + np.log(1 / 16))[:, None]
    [[actual]] = word_log_likelihoods(
        to_string_array(["-" * 10**6]), vocabulary, log_probabilities
    )
    assert actual == pytest.approx(10**6 * np.log(1 / 2) + np.log(1 / 8.5), abs=1e-4)


def test_prediction_and_score_match_python_reference(spark, piece_model):
    training_rows = [
        (n, generate_text(n, 20), lang)
        for n, lang in enumerate(["aa", "bb", "bb", "cc"])
    ]
    model = LanguageModel.fit(documents(spark, training_rows), piece_model)
    piece_probs = dict(
        zip(
            Vocabulary(text_pieces(model.piece_model)).pieces,
            np.exp(model.log_probabilities.astype(float)),
        )
    )

    def compute_likelihoods(word):
        piece_ends = (
            end for end in range(1, len(word) + 1) if word[:end] in piece_probs
        )
        return (
            sum(
                piece_probs[word[:end]] * compute_likelihoods(word[end:])
                for end in piece_ends
            )
            if word
            else 1
        )

    def predict(text):
        joint = math.prod(
            compute_likelihoods(f" {word}".encode()) for word in text.lower().split()
        ) * [1, 2, 1]
        return ["aa", "bb", "cc"][joint.argmax()], pytest.approx(
            joint.max() / joint.sum(), abs=1e-4
        )

    texts = [generate_text(100 + n, 1 + n % 3).title() for n in range(30)]
    actual = rows_of(
        identify_languages(documents(spark, list(enumerate(texts))), model)
    )
    assert actual == [(n, *predict(text)) for n, text in enumerate(texts)]


def test_fit_handles_many_languages_and_long_runs_and_enforces_size_limit(
    spark, piece_model
):
    rows = [
        (n, f"{chr(0x4E00 + n)}{chr(0x5E00 + 7 * n)} " * 30, f"l{n}")
        for n in range(299)
    ]
    rows.append((299, "-" * 50_000 + "x", "dashes"))
    docs = documents(spark, rows)
    actual = rows_of(
        identify_languages(docs, LanguageModel.fit(docs, piece_model)),
        "doc_id",
        "lang_pred",
    )
    assert actual == [(n, lang) for n, _, lang in rows]
    with pytest.raises(ValueError, match="max_model_bytes"):
        LanguageModel.fit(docs, piece_model, max_model_bytes=10**7)


def test_expected_counts_match_weighted_sum_over_segmentations():
    probabilities = np.random.default_rng(2).dirichlet(np.ones(len(VOCABULARY.pieces)))
    expected = Counter()
    for count, word in enumerate(WORDS, 1):
        segmentations = [
            (piece_ids, probabilities[piece_ids].prod())
            for piece_ids in enumerate_segmentations(word.encode())
        ]
        for piece_ids, weight in segmentations:
            for piece_id in piece_ids:
                expected[piece_id] += (
                    count
                    * weight
                    / math.fsum(other_weight for _, other_weight in segmentations)
                )
    actual = Lattice(to_string_array(WORDS), VOCABULARY).expected_counts(
        np.log(probabilities), np.arange(1, len(WORDS) + 1)
    )
    assert actual == pytest.approx(
        [expected[piece_id] for piece_id in range(len(probabilities))]
    )


def test_accuracy_on_held_out_documents(spark, corpus_dir):
    true_langs = {doc["doc_id"]: doc["lang"] for doc in read_rows(corpus_dir)}
    rows = rows_of(predicted_languages(spark, corpus_dir))
    assert [row[:2] for row in rows] == [
        (doc_id, is_held_out(doc_id)) for doc_id in true_langs
    ]
    assert (
        np.mean(
            [
                lang == true_langs[doc_id]
                for doc_id, held_out, lang, _ in rows
                if held_out
            ]
        )
        >= 0.99
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, text, "zz" if is_held_out(n) else lang)
        for n, text, lang in make_labelled_rows()
    ]
    actual = rows_of(
        predicted_languages(spark, write_corpus(tmp_path, documents=rows)),
        "doc_id",
        "lang_pred",
    )
    assert actual == [(n, lang) for n, _, lang in make_labelled_rows()]


def test_handles_edge_case_rows(spark, odd_docs, piece_model):
    training_rows = [
        *make_labelled_rows(),
        (50, None, "cc"),
        (51, " ", "dd"),
        (52, "words", None),
    ]
    model = LanguageModel.fit(documents(spark, training_rows), piece_model)
    assert model.languages == ("aa", "bb")
    actual = rows_of(identify_languages(odd_docs, model))
    has_letter = sort_rows(
        (doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in EDGE_CASE_ROWS
    )
    assert [(doc_id, lang != "und") for doc_id, lang, _ in actual] == has_letter
    assert all(
        score == 0 if lang == "und" else 0.5 <= score <= 1 for _, lang, score in actual
    )


def test_ties_resolve_to_first_language_alphabetically(spark, piece_model):
    docs = documents(spark, [(1, "same text", "yy"), (2, "same text", "xx")])
    assert rows_of(identify_languages(docs, LanguageModel.fit(docs, piece_model))) == [
        (1, "xx", 0.5),
        (2, "xx", 0.5),
    ]


def test_predicts_undetermined_without_training_labels(odd_docs, piece_model):
    predictions_df = identify_languages(
        odd_docs, LanguageModel.fit(odd_docs, piece_model)
    )
    assert rows_of(predictions_df, "lang_pred", "score") == [("und", 0)] * len(
        EDGE_CASE_ROWS
    )
