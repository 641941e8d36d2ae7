"""Tests for encoding and decoding against ``sentencepiece``, and for backtracking against naive BPE merging."""

import hashlib
import tracemalloc
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from sandglass.llm.backtracking import BacktrackingEncoder
from sandglass.llm.jobs import piece_digests
from sandglass.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from tests.llm.support import EDGE_CASE_ROWS, sort_rows, read_rows, to_string_array
from tests.support import get_physical_plan, rows_of

FRAGMENTS = [
    *" \n\r\t\x00.,;)=-_*aeinrst",
    "  ",
    " " * 7,
    "the",
    "ing",
    "tion",
    "é",
    "語",
    "\U0001fae0",
    "▁",
]
TEXTS = st.one_of(
    st.text(max_size=30), st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)
)
RANKS = st.dictionaries(st.text("ab", min_size=2, max_size=5), st.integers(0, 4))
ID_LISTS = st.lists(
    st.one_of(st.integers(0, 300), st.integers(0, 31_999), st.just(28_705)), max_size=8
)


@pytest.fixture(scope="module")
def library(piece_model):
    return SentencePieceProcessor(model_file=piece_model)


@pytest.fixture(scope="module")
def codec(piece_model):
    return PieceCodec(Path(piece_model).read_bytes())


@settings(max_examples=300, deadline=None)
@given(RANKS, st.text("ab", min_size=1, max_size=40))
def test_backtracking_matches_naive_bpe_for_any_ranks_and_ties(ranks, text):
    tokens = list(text)
    while merges := [
        (ranks[a + b], pos)
        for pos, (a, b) in enumerate(pairwise(tokens))
        if a + b in ranks
    ]:
        pos = min(merges)[1]
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    piece_to_id = {piece: piece_id for piece_id, piece in enumerate(["a", "b", *ranks])}
    assert BacktrackingEncoder(piece_to_id, ranks).encode(text) == [
        piece_to_id[token] for token in tokens
    ]


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_encode_matches_sentencepiece_for_any_text(codec, library, texts):
    assert codec.encode(to_string_array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


def test_encode_matches_sentencepiece_for_all_pieces_and_space_runs(codec, library):
    texts = [
        *map(library.id_to_piece, range(len(library))),
        *(" " * n + suffix for n in range(70) for suffix in ("", "the")),
    ]
    assert codec.encode(to_string_array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


@pytest.mark.parametrize("character", " -=")
def test_encode_matches_sentencepiece_for_long_character_run_with_bounded_memory(
    codec, library, character
):
    codec.encode(to_string_array([character * 100]))
    text = character * 40_000 + "a"
    tracemalloc.start()
    ids = codec.encode(to_string_array([text]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert ids.to_pylist() == [library.encode(text)] and peak_bytes < 100 * len(text)


@settings(max_examples=300, deadline=None)
@given(id_lists=st.lists(ID_LISTS, min_size=1, max_size=4))
def test_decode_matches_sentencepiece_for_any_ids(codec, library, id_lists):
    assert codec.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == [
        *map(library.decode, id_lists)
    ]


def test_edge_case_rows_round_trip(odd_docs, piece_model, library):
    round_trip_df = decode_pieces(encode_pieces(odd_docs, piece_model), piece_model)
    assert round_trip_df.columns == odd_docs.columns
    encoded = [(doc_id, library.encode(text or "")) for doc_id, text in EDGE_CASE_ROWS]
    assert rows_of(round_trip_df, "doc_id", "ids", "text") == sort_rows(
        (*row, library.decode(row[1])) for row in encoded
    )


def test_decode_skips_null_ids_and_rejects_out_of_range_ids(
    spark, piece_model, codec, library
):
    ids_df = spark.createDataFrame(
        pa.table({"ids": [None, [None], [None, 272, None, 272]]})
    )
    assert rows_of(decode_pieces(ids_df, piece_model), "text") == [
        ("",),
        ("",),
        (library.decode([272, 272]),),
    ]
    with pytest.raises(ValueError, match="between"):
        codec.decode(pa.array([[32_000]], pa.list_(pa.int32())))


def test_sample_corpus_digests_match_sentencepiece_without_shuffle(
    spark, sample_dir, library
):
    def build_expected_row(doc):
        ids = library.encode(doc["text"])
        texts = ",".join(map(str, ids)), library.decode(ids)
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    result_df = piece_digests(spark, sample_dir)
    assert rows_of(result_df) == [*map(build_expected_row, read_rows(sample_dir))]
    assert "Exchange" not in get_physical_plan(result_df)


def test_rejects_non_bpe_model(piece_model):
    model = ModelProto.FromString(Path(piece_model).read_bytes())
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    with pytest.raises(ValueError, match="BPE"):
        PieceCodec(model.SerializeToString())
