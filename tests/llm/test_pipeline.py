"""Tests that each pipeline stage applies its changes and feeds the next. The secrets and low-quality text are fake."""

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from sandglass.llm.corpus import read_corpus
from sandglass.sources.scratch import materialize
from tests.llm.support import generate_text, words, write_corpus
from tests.support import rows_of

CLEAN_DOCS = [
    (n, generate_text(n, 200), "xx", "small" if n % 10 == 0 else "large")
    for n in range(100)
]
DOC_WITH_SECRETS = (
    100,
    f"{generate_text('leak', 4_000)} password: hunter22 and Zq8Xv2Lm9Tk4Rw7Yp1Nc5Hb3.",
    "xx",
    "small",
)
DUPLICATE_DOCS = [
    (101, CLEAN_DOCS[3][1], "xx", "large"),
    (102, f"{DOC_WITH_SECRETS[1]} ka", "xx", "large"),
]
LOW_QUALITY_DOCS = [
    (103, None, "xx", "large"),
    (104, "too short", "xx", "large"),
    (105, "round and round it goes " * 30, "xx", "large"),
    *(
        (n, " $$$ ".join(words(generate_text(n, 200))), "xx", "large")
        for n in range(106, 116)
    ),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    labels = [(row[0], 1, 0) for row in CLEAN_DOCS[::2]] + [(106, 0, 0)]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[*CLEAN_DOCS, DOC_WITH_SECRETS, *DUPLICATE_DOCS, *LOW_QUALITY_DOCS],
        labels=labels,
    )


def iter_stage_results(docs, input_dir):
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(docs.sparkSession, docs, input_dir), name)
        yield docs


def test_stages_filter_deduplicate_redact_mix_and_encode(spark, folder, piece_model):
    filtered, deduplicated, redacted, mixed, encoded = map(
        rows_of, iter_stage_results(read_corpus(spark, folder), folder)
    )
    assert [row[:4] for row in filtered] == [
        *CLEAN_DOCS,
        DOC_WITH_SECRETS,
        *DUPLICATE_DOCS,
    ]
    assert [row[:4] for row in deduplicated] == [*CLEAN_DOCS, DOC_WITH_SECRETS]
    redacted_text = (
        f"{generate_text('leak', 4_000)} password: [REDACTED] and [REDACTED]."
    )
    assert redacted == [
        *deduplicated[:-1],
        (100, redacted_text, "xx", "small", len(redacted_text)),
    ]

    word_counts = Counter()
    for _, text, _, source, _ in mixed:
        word_counts[source] += len(words(text))
    assert set(mixed) <= set(redacted) and max(Counter(mixed).values()) == 3
    assert (word_counts["large"], word_counts["small"]) == (
        pytest.approx(8_000, abs=101),
        pytest.approx(16_000, abs=2_003),
    )

    tokenizer = SentencePieceProcessor(model_file=piece_model)
    assert [(row[0], row[3]) for row in encoded] == [
        (row[0], tokenizer.encode(row[1])) for row in mixed
    ]
    assert rows_of(corpus_pipeline.run(spark, folder)) == encoded


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, folder, odd_docs, no_docs, stage
):
    run_stage = dict(corpus_pipeline.STAGES)[stage]
    result_df = materialize(run_stage(spark, odd_docs, folder), stage)
    assert not result_df.isEmpty()
    assert result_df.dtypes == odd_docs.dtypes or stage == corpus_pipeline.STAGES[-1][0]
    assert materialize(run_stage(spark, no_docs, folder), stage).isEmpty()
