"""Test that token counts match the ``sentencepiece`` library at every lookup tier."""

from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from sandglass.llm.jobs import token_counts
from sandglass.llm.length_table import MAX_KEY_BYTES, LengthTable
from sandglass.llm.pieces import split_before_spaces
from sandglass.llm.token_counts import TokenCounter, count_tokens
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    read_rows,
    to_string_array,
    write_corpus,
)
from tests.llm.test_pieces import TEXTS
from tests.support import get_physical_plan, rows_of


@pytest.fixture(scope="module")
def library(piece_model):
    return SentencePieceProcessor(model_file=piece_model)


@pytest.fixture(scope="module")
def counter(odd_docs, piece_model):
    return TokenCounter.fit(odd_docs, piece_model)


@settings(max_examples=200, deadline=None)
@given(
    st.dictionaries(
        st.text("a\0", min_size=1, max_size=MAX_KEY_BYTES),
        st.integers(1, 255),
        max_size=70,
    )
)
def test_length_table_lookup_matches_dict(entries):
    table = LengthTable(to_string_array(entries), np.array(list(entries.values())))
    lookup_keys = [
        "",
        *(
            key + suffix
            for key in entries
            for suffix in ("", "\0", "a", "é" * 9, "\0" * 256)
        ),
    ]
    assert len(table) == len(entries)
    assert table.look_up(to_string_array(lookup_keys)).tolist() == [
        entries.get(key, 0) for key in lookup_keys
    ]


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_counts_match_sentencepiece_for_arbitrary_text(counter, library, texts):
    assert counter.count(to_string_array(texts)).to_pylist() == [
        len(library.encode(text)) for text in texts
    ]


@pytest.mark.parametrize("max_entries", [0, 20, 10**6])
def test_edge_case_counts_are_independent_of_table_size(
    odd_docs, piece_model, library, max_entries
):
    counter = TokenCounter.fit(odd_docs, piece_model, max_entries=max_entries)
    expected = (
        (doc_id, len((text or "").encode()), len(library.encode(text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert len(counter.frequent) <= max_entries
    assert rows_of(count_tokens(odd_docs, counter)) == sort_rows(expected)


def test_length_table_has_high_hit_rate_on_unseen_text(counter):
    pre_tokens, _ = split_before_spaces(
        to_string_array([generate_text("unseen", 2_000)])
    )
    assert np.mean(counter.frequent.look_up(pre_tokens) > 0) > 0.9


def test_counts_long_runs_of_one_character(counter, library):
    texts = [" " * 300_000 + "a", "-" * 300_000, "語" * 100_000]
    assert counter.count(to_string_array(texts)).to_pylist() == [
        len(library.encode(text)) for text in texts
    ]


def test_sample_corpus_is_counted_without_shuffle(spark, corpus_dir, library):
    result = token_counts(spark, corpus_dir)
    docs = read_rows(corpus_dir)
    counts = [len(library.encode(doc["text"])) for doc in docs]
    assert rows_of(result) == [
        (d["doc_id"], len(d["text"].encode()), n, n > 4_096)
        for d, n in zip(docs, counts)
    ]
    assert "Exchange" not in get_physical_plan(result)


def test_token_limit_is_inclusive(spark, tmp_path):
    input_dir = write_corpus(
        tmp_path, documents=[(n, " ".join(["the"] * n)) for n in (4_096, 4_097)]
    )
    assert rows_of(token_counts(spark, input_dir), "n_tokens", "over_limit") == [
        (4_096, False),
        (4_097, True),
    ]


@pytest.mark.parametrize(
    "settings",
    [
        {"normalizer_spec": {"remove_extra_whitespaces": True}},
        {"trainer_spec": {"model_type": "UNIGRAM"}},
    ],
    ids=["merged spaces", "unigrams"],
)
def test_non_additive_models_fall_back_to_full_text_encoding(
    spark, tmp_path, piece_model, settings
):
    model = ModelProto.FromString(Path(piece_model).read_bytes())
    path = tmp_path / "other.model"
    model.MergeFrom(ModelProto(**settings))
    path.write_bytes(model.SerializeToString())
    rows = list(
        enumerate(
            [
                None,
                "",
                "",
                "  a   b ",
                "  a   b ",
                "語 \n",
                generate_text("long", 5_000),
            ]
        )
    )
    docs = documents(spark, rows)
    processor = SentencePieceProcessor(model_file=str(path))
    counter = TokenCounter.fit(docs, path)
    assert not counter.vocabulary.adds_up and len(counter.frequent) <= 1
    expected = [(doc_id, len(processor.encode(text or ""))) for doc_id, text in rows]
    assert rows_of(count_tokens(docs, counter), "doc_id", "n_tokens") == expected
