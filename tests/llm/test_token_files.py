"""Test that token files contain exactly the IDs from ``tokenizers``, in order and in the requested layout."""

import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from sandglass.llm.corpus import read_corpus, resolve_tokenizer_path
from sandglass.llm.jobs import WORD_TOKENIZER, token_file_index
from sandglass.llm.token_files import TokenFileLayout, TokenFiles, write_token_files
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows, read_rows
from tests.support import get_physical_plan, rows_of


def build_expected_token_stream(rows, tokenizer_name=WORD_TOKENIZER):
    """Compute ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each row using ``tokenizers`` directly."""
    tokenizer, rows = Tokenizer.from_file(
        resolve_tokenizer_path(tokenizer_name)
    ), sort_rows(rows)
    encoded_docs = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    starts = accumulate(map(len, encoded_docs), initial=0)
    return [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(rows, starts, encoded_docs)
    ]


def open_parquet_files(output_dir):
    return [
        pq.ParquetFile(path)
        for path in sorted(Path(output_dir).glob("tokens/*/*.parquet"))
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_rows_match_reference_tokenizer(odd_docs, name):
    files = write_token_files(odd_docs, resolve_tokenizer_path(name), end_id=2)
    assert rows_of(files.documents()) == build_expected_token_stream(
        EDGE_CASE_ROWS, name
    )


def test_sample_corpus_index_matches_reference(spark, sample_dir):
    stream = build_expected_token_stream(
        (doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir)
    )
    expected = [
        (*row, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))) for *row, ids in stream
    ]
    assert rows_of(token_file_index(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    ("encoding", "in_file"),
    [("dictionary", "DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_files_are_sorted_and_use_requested_layout(
    spark, sample_dir, tmp_path, encoding, in_file
):
    layout = TokenFileLayout(encoding, row_group_bytes=2**16, page_bytes=2**13)
    write_token_files(
        read_corpus(spark, sample_dir),
        resolve_tokenizer_path(WORD_TOKENIZER),
        2,
        tmp_path,
        layout,
        shards=2,
    )
    files = open_parquet_files(tmp_path)
    assert [
        doc_id for file in files for doc_id in file.read(["doc_id"])[0].to_pylist()
    ] == list(range(200))
    assert len(files) == 2 and all(file.num_row_groups > 1 for file in files)
    row_group = files[0].metadata.row_group(0)
    columns = [row_group.column(i) for i in range(row_group.num_columns)]
    assert all(
        column.has_column_index and column.has_offset_index for column in columns
    )
    assert in_file in " ".join(columns[-1].encodings)


def test_reads_prune_columns_and_filter_by_token_range(spark, sample_dir, tmp_path):
    write_token_files(
        read_corpus(spark, sample_dir),
        resolve_tokenizer_path(WORD_TOKENIZER),
        2,
        tmp_path,
    )
    files = TokenFiles(spark, tmp_path)
    assert "ids:array" not in get_physical_plan(
        files.documents().select("doc_id", "start", "n_tokens")
    )
    stream = rows_of(files.documents())
    boundary = stream[25][1]
    for start, end in [
        (0, 1),
        (boundary - 1, boundary),
        (boundary, boundary + 1),
        (5_000, 90_000),
        (7, 7),
        (10**9, 10**10),
    ]:
        expected = [
            row for row in stream if max(row[1], start) < min(row[1] + row[2], end)
        ]
        assert rows_of(files.between(start, end)) == expected
    assert "GreaterThanOrEqual(shard" in get_physical_plan(files.between(5_000, 90_000))


def test_rerun_overwrites_previous_output(spark, no_docs, tmp_path):
    write_token_files(
        documents(spark, [(1, "a text")]),
        resolve_tokenizer_path(WORD_TOKENIZER),
        2,
        tmp_path,
    )
    assert (
        write_token_files(no_docs, resolve_tokenizer_path(WORD_TOKENIZER), 2, tmp_path)
        .documents()
        .isEmpty()
    )
