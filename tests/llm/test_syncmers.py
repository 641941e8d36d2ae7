"""Test anchors against a reference closed syncmer implementation, and check their density and matching properties."""

import struct

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from sandglass.llm.syncmers import (
    CHARACTER_PATTERN,
    Syncmers,
    fingerprint_documents,
    likeness,
    matching_positions,
)
from tests.llm.support import EDGE_CASE_ROWS, PYTHON_OPERATORS, documents, generate_text
from tests.support import get_physical_plan, rows_of


def spark_hash(*parts):
    """Reproduce Spark's ``xxhash64`` for strings and 64-bit integers."""
    seed = 42
    for part in parts:
        seed = xxhash.xxh64_intdigest(
            part.encode() if isinstance(part, str) else struct.pack("<q", part), seed
        )
    return seed - (seed >> 63 << 64)


def compute_closed_syncmers(symbols, k, s):
    hashes = [spark_hash(*symbols[start : start + s]) for start in range(len(symbols))]
    anchors = []
    for position in range(len(symbols) - k + 1):
        smer_hashes = hashes[position : position + k - s + 1]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            anchors.append((position, spark_hash(*smer_hashes[:-1:s], smer_hashes[-1])))
    return anchors or [(0, spark_hash(*hashes))]


def evaluate_measure(spark, left, right, measure):
    pair_df = spark.createDataFrame(
        pa.table(
            {"a": pa.array([left], pa.string()), "b": pa.array([right], pa.string())}
        )
    )
    anchors_df = pair_df.select(
        *(Syncmers().anchors(column).alias(column) for column in "ab")
    )
    return anchors_df.select(measure(F.col("a"), F.col("b"))).first()[0]


@pytest.mark.parametrize(
    ("syncmers", "split"),
    [(Syncmers(), str.split), (Syncmers(15, 4, CHARACTER_PATTERN), list)],
)
def test_anchors_match_reference_closed_syncmers(spark, syncmers, split):
    texts = [
        *(generate_text(n, n) for n in (*range(16), 400)),
        "tie " * 30,
        "line\n\N{PARTY POPPER} é " * 5,
    ]
    result = fingerprint_documents(documents(spark, list(enumerate(texts))), syncmers)
    expected = [
        (n, compute_closed_syncmers(split(text), syncmers.k, syncmers.s))
        for n, text in enumerate(texts)
    ]
    assert rows_of(result, "doc_id", "anchors") == expected


def test_anchors_are_sparse_with_bounded_gaps(spark):
    [(anchors,)] = rows_of(
        fingerprint_documents(documents(spark, [(1, generate_text(1, 5_000))])),
        "anchors",
    )
    positions = [anchor.position for anchor in anchors]
    assert len(positions) / 5_000 == pytest.approx(2 / 7, abs=0.02)
    assert max(b - a for a, b in zip(positions, positions[1:])) <= 6


def test_moved_passage_matches_at_constant_offset(spark):
    passage = generate_text("passage", 200)
    left = f"{generate_text(1, 50)} {passage} {passage}"
    right = f"{generate_text(2, 333)}\n{passage} {generate_text(3, 9)} {passage}"
    matches = evaluate_measure(spark, left, right, matching_positions)
    assert [m.left - 50 for m in matches] == [
        position for position, _ in compute_closed_syncmers(passage.split(), 8, 2)
    ]
    assert {match.right - match.left for match in matches} == {283}


def test_likeness_approximates_jaccard_similarity(spark):
    text = generate_text(1, 2_000)
    edited = " ".join(text.split()[:1_500]) + " " + generate_text(2, 500)
    assert evaluate_measure(spark, text, edited, likeness) == pytest.approx(
        1_500 / 2_500, abs=0.05
    )
    pairs = [
        (text, text),
        (None, ""),
        (text, generate_text(3, 2_000)),
        (text, None),
        ("a", "b"),
    ]
    assert [evaluate_measure(spark, *pair, likeness) for pair in pairs] == [
        1,
        1,
        0,
        0,
        0,
    ]


def test_edge_case_rows_are_fingerprinted_in_jvm_without_shuffle(odd_docs):
    result = fingerprint_documents(odd_docs)
    assert "Exchange" not in get_physical_plan(result) and not PYTHON_OPERATORS.search(
        get_physical_plan(result)
    )
    rows = rows_of(result, "doc_id", "fingerprint")
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        fingerprint for _, fingerprint in rows
    )
    assert (
        len({fingerprint for doc_id, fingerprint in rows if doc_id in (900, 901)}) == 1
    )


def test_smer_must_be_shorter_than_kmer():
    with pytest.raises(ValueError, match="between"):
        Syncmers(k=3, s=3)
