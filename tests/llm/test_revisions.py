"""Tests for next-document pairing and revision similarity against a Python reference."""

import hashlib

import pytest
from pyspark.sql import functions as F

from sandglass.llm.revisions import compare_revisions, with_next_document
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_syncmers import compute_closed_syncmers
from tests.support import rows_of


@pytest.mark.parametrize(
    "rows",
    [[], [(None, "a"), (None, None)], EDGE_CASE_ROWS],
    ids=["no rows", "no ids", "odd rows"],
)
def test_pairs_each_row_with_next_by_id(spark, rows):
    sorted_rows = sort_rows((doc_id, text or "") for doc_id, text in rows)
    rows_with_id = [row for row in sorted_rows if row[0] is not None]
    expected = [(None, text, text) for doc_id, text in sorted_rows if doc_id is None]
    expected += [
        (*row, next_row[1])
        for row, next_row in zip(rows_with_id, rows_with_id[1:] + rows_with_id[:1])
    ]
    paired_df = with_next_document(with_conflicting_columns(documents(spark, rows)))
    assert rows_of(paired_df, "doc_id", "text", "next_text") == sort_rows(expected)


def test_fingerprints_and_similarity_match_python_reference(spark):
    texts = [
        f"{generate_text(n // 2, 40)} {generate_text(n + 99, 3 * n)}" for n in range(20)
    ] + ["", "one"]

    def compute_fingerprint(text):
        return ",".join(
            f"{pos}:{value % 2**64:X}"
            for pos, value in compute_closed_syncmers(text.split(), 8, 2)
        )

    def compute_jaccard(*pair):
        left, right = (
            {value for _, value in compute_closed_syncmers(text.split(), 8, 2)}
            for text in pair
        )
        return len(left & right) / len(left | right)

    def build_expected_row(n, text):
        edited_text = text[50:]
        next_text = texts[(n + 1) % len(texts)]
        fingerprints = (
            hashlib.sha256(edited_text.encode()).hexdigest(),
            compute_fingerprint(text),
            compute_fingerprint(edited_text),
        )
        return (
            n,
            len(text),
            *fingerprints,
            compute_jaccard(text, edited_text),
            compute_jaccard(text, next_text),
        )

    paired_df = with_next_document(documents(spark, list(enumerate(texts))))
    result_df = compare_revisions(
        paired_df.withColumn(
            "edited_text", F.nullif(F.substr("text", F.lit(51)), F.lit(""))
        )
    )
    assert rows_of(result_df) == [
        build_expected_row(n, text) for n, text in enumerate(texts)
    ]
