"""Tests that each job returns its documented schema and one row per document, even for empty or edge-case input."""

import pytest

from sandglass.cli import discover_jobs, main
from sandglass.llm import jobs
from sandglass.sources.outputs import read_output
from tests.llm.support import write_corpus

EXPECTED_SCHEMAS = {
    jobs.quality_verdicts: (
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
        "base_failed boolean, kept boolean, score double"
    ),
    jobs.token_file_index: "start bigint, n_tokens bigint, ids_crc32 bigint",
    jobs.piece_digests: "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    jobs.secret_findings: (
        "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string, n_random bigint"
    ),
    jobs.near_duplicate_groups: "fingerprint string, component_id bigint",
    jobs.predicted_languages: "held_out boolean, lang_pred string, score double",
    jobs.toxicity_scores: "held_out boolean, score double, predicted int, evidence string",
    jobs.source_mix: "size bigint, source_size bigint, target double, taken bigint, copies bigint, source string",
    jobs.token_counts: "n_bytes bigint, n_tokens bigint, over_limit boolean",
}


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None, "en", "web"), (2, "", "en", "web")]],
    ids=["no rows", "no text"],
)
@pytest.mark.parametrize("job", EXPECTED_SCHEMAS, ids=lambda job: job.__name__)
def test_job_handles_empty_corpus_and_missing_text(spark, tmp_path, job, rows):
    result_df = job(
        spark,
        write_corpus(
            tmp_path, documents=rows, labels=[(row[0], 1, row[0] % 2) for row in rows]
        ),
    )
    assert (
        ", ".join(map(" ".join, result_df.dtypes))
        == f"doc_id bigint, {EXPECTED_SCHEMAS[job]}"
    )
    actual = result_df.collect()
    assert len(actual) == len(rows) and not any(None in row for row in actual)


@pytest.mark.parametrize(
    ("name", "count"), [("document_fingerprints", 200), ("formatted_conversations", 20)]
)
def test_cli_writes_job_output(spark, sample_dir, tmp_path, name, count):
    main([name, "--input", sample_dir, "--output", str(tmp_path)], discover_jobs(jobs))
    assert read_output(spark, tmp_path, name).count() == count
