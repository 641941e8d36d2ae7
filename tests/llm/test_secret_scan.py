"""Tests for secret patterns against Python regexes, and for the models on unseen tokens. All keys here are fake."""

import hashlib
import math
import random
import re
from collections import Counter
from functools import cache
from itertools import pairwise
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sandglass.llm.corpus import read_corpus
from sandglass.llm.jobs import secret_findings
from sandglass.llm.markov import CharacterModel
from sandglass.llm.secret_samples import generate_labelled_tokens
from sandglass.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.support import (
    EDGE_CASE_ROWS,
    PYTHON_OPERATORS,
    documents,
    sort_rows,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import get_physical_plan, rows_of

PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
IDENTIFIERS = """
    internationalization AbstractSingletonProxyFactoryBean getElementsByClassName MAXIMUM_RETRY_ATTEMPTS
    com/example/project/settings state-of-the-art-results Donaudampfschifffahrt test_parse_header_with_quotes
    onDocumentReadyCallback2 4111111111111111 2024-10-01-release-notes counterrevolutionaries XMLHttpRequestUpload
    -------------------- usr/local/lib/python3/dist-packages INCOMPREHENSIBILITY application/x-www-form-urlencoded
""".split()


def find_pattern_spans(text, with_names=False):
    matches = (
        (match.start(0 if with_names else group), rank, kind, match.end(group))
        for rank, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def make_edge_case_texts(count):
    rng = random.Random(1)
    fragments = [
        *(
            "token",
            "Pass",
            "WORD",
            "passwd",
            "API_KEY",
            "apikey",
            "ſecret",
            "to\N{KELVIN SIGN}en",
            "secret",
            "AKIA",
        ),
        *(
            "=",
            "=",
            ":",
            " ",
            " ",
            '"',
            "'",
            "\n",
            "abc",
            "0123456789ab",
            "EXAMPLE1",
            ".",
            "\N{PARTY POPPER}",
            "é",
        ),
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(count)]


def create_tokens_df(spark, tokens, labels):
    return spark.createDataFrame(pa.table({"token": tokens, "is_secret": labels}))


@pytest.fixture(scope="module")
def indifferent(spark):
    return CharacterModel.fit(
        create_tokens_df(spark, [None, "x", "unlabelled"], [True, False, None])
    )


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return CharacterModel.fit(generate_labelled_tokens(read_corpus(spark, sample_dir)))


def test_pattern_spans_match_python_regex(spark, indifferent):
    texts = [
        *make_edge_case_texts(600),
        "token: token: abcdefg",
        "a" * 23,
        "a" * 24,
        "secret=abcdef " * 5_000,
    ]
    actual = rows_of(
        find_secrets(documents(spark, list(enumerate(texts))), indifferent)
    )
    assert actual == [
        (doc_id, find_pattern_spans(text)) for doc_id, text in enumerate(texts)
    ]


def test_reported_assignment_span_covers_name_and_value(spark, tmp_path):
    # These credentials are fake test data.
    cases = [
        ("token=abcdef", (1, 0, 0), "assign:0:12"),
        ("password=abcde", (0, 0, 0), ""),
        ("token: token: abcdefg", (0, 0, 0), ""),
        (
            '\N{PARTY POPPER} "API_KEY" : "abcdef" secret=no passwd=abcdef',
            (2, 0, 0),
            "assign:3:21,assign:33:46",
        ),
        ("secret=AKIA" + "X" * 16, (1, 1, 0), "assign:0:27,access:7:27"),
        ("f" * 23 + "apikey=" + "0" * 24, (1, 0, 2), "hex:0:24,assign:23:54,hex:30:54"),
        (None, (0, 0, 0), ""),
    ]
    input_dir = write_corpus(
        tmp_path, documents=[(doc_id, case[0]) for doc_id, case in enumerate(cases)]
    )
    report = secret_findings(spark, input_dir).orderBy("doc_id").collect()
    for row, (_, expected_counts, expected_spans) in zip(report, cases, strict=True):
        assert (row.n_assign, row.n_access, row.n_hex) == expected_counts
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("random")
            )
            == expected_spans
        )
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()


def test_redaction_merges_overlapping_and_adjacent_spans(spark, indifferent):
    def redact(text):
        secret_positions = {
            pos
            for _, start, end in find_pattern_spans(text)
            for pos in range(start, end)
        }
        return re.sub(
            "\0+",
            "#",
            "".join(
                "\0" if pos in secret_positions else char
                for pos, char in enumerate(text)
            ),
        )

    texts = [*make_edge_case_texts(400), "f" * 30, "f" * 30 + "AKIA" + "X" * 16]
    result_df = redact_secrets(
        documents(spark, list(enumerate(texts))), indifferent, redaction="#"
    )
    assert rows_of(result_df, "doc_id", "text") == [
        (doc_id, redact(text)) for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "others", [ascii_letters + "+/", ascii_letters, "ABCDEF", ascii_lowercase], ids=len
)
def test_model_detects_random_keys_missed_by_patterns(spark, model, others):
    rng, alphabet = random.Random(2), digits + others
    texts = [f"use {''.join(rng.choices(alphabet, k=32))}, please" for _ in range(300)]
    actual = rows_of(
        find_secrets(documents(spark, list(enumerate(texts))), model), "secrets"
    )
    assert sum(("random", 4, 36) in secrets for (secrets,) in actual) >= 0.95 * len(
        texts
    )


def test_models_do_not_flag_ordinary_identifiers(spark, model, no_docs):
    docs = documents(spark, list(enumerate(IDENTIFIERS)))
    for fitted_model in (model, CharacterModel.fit(generate_labelled_tokens(no_docs))):
        assert [
            IDENTIFIERS[doc_id]
            for doc_id, secrets in rows_of(find_secrets(docs, fitted_model))
            if secrets
        ] == []


def test_spans_match_reference_markov_models(spark, tmp_path):
    rng = random.Random(3)
    char_classes = (ascii_lowercase, ascii_uppercase, digits, "+/_-")
    char_to_class = {
        char: char_class for char_class in char_classes for char in char_class
    }
    mixed_tokens = [
        name[:8] + "".join(rng.choices(list(char_to_class), k=n))
        for name in IDENTIFIERS
        for n in range(0, 64, 8)
    ]
    texts = [
        f"é {a}== token: {b} {generate_text(a, 300)}" for a, b in pairwise(mixed_tokens)
    ]
    input_dir = write_corpus(tmp_path, documents=list(enumerate(texts)))
    bigram_counts = {True: Counter(), False: Counter()}
    for token, is_secret in generate_labelled_tokens(
        read_corpus(spark, input_dir)
    ).collect():
        bigram_counts[is_secret].update(pairwise(token.replace("=", "")))

    @cache
    def get_transition_prob(is_secret, from_chars, to_chars):
        count, total = (
            sum(bigram_counts[is_secret][a, b] for a in from_chars for b in chars)
            for chars in (to_chars, char_to_class)
        )
        return (count + len(to_chars)) / (total + len(char_to_class)) / len(to_chars)

    def log_ratio(a, b):
        p_secret, p_ordinary = (
            get_transition_prob(label, a, b)
            + get_transition_prob(label, char_to_class[a], char_to_class[b])
            for label in (True, False)
        )
        return round(math.log(p_secret / p_ordinary), 3)

    def compute_expected_spans(text):
        tokens = re.finditer("([A-Za-z0-9+/_-]{16,})={0,2}", text)
        random_tokens = [
            t
            for t in tokens
            if sum(log_ratio(*pair) for pair in pairwise(t[1])) > 0.4 * (len(t[1]) - 1)
        ]
        pattern_spans = find_pattern_spans(text, with_names=True)
        spans = sorted(
            pattern_spans + [("random", *t.span()) for t in random_tokens],
            key=lambda span: span[1],
        )
        return ",".join(":".join(map(str, span)) for span in spans)

    expected = [*map(compute_expected_spans, texts)]
    assert (
        20
        < sum(serialized_spans.startswith("random") for serialized_spans in expected)
        < len(texts) - 20
    )
    assert rows_of(secret_findings(spark, input_dir), "doc_id", "spans") == list(
        enumerate(expected)
    )


def test_token_sample_is_capped_and_covers_entire_document(spark, no_docs):
    keys = [f"{number:030}" for number in range(1_000)]
    long_doc_df = documents(
        spark, [(1, " ".join([generate_text(1, 5_000), *keys, *["finale"] * 1_000]))]
    )
    added_tokens = rows_of(
        generate_labelled_tokens(long_doc_df, per_document=50).exceptAll(
            generate_labelled_tokens(no_docs, per_document=50)
        )
    )
    identifiers = [token.lower() for token, is_secret in added_tokens if not is_secret]
    assert len(identifiers) == 50 and any("finale" in token for token in identifiers)
    assert [token for token, is_secret in added_tokens if is_secret] == keys[::20]


def test_model_scores_reflect_training_labels(spark):
    tokens_df = create_tokens_df(
        spark, ["abab" * 50, "cdcd" * 50, "", "é"], [True, False, True, True]
    )
    scores = [
        row[0]
        for row in tokens_df.select(
            CharacterModel.fit(tokens_df).score(F.col("token"))
        ).collect()
    ]
    assert scores[0] > 1 and scores[1:] == pytest.approx([-scores[0], 0, 0])


def test_edge_case_rows_are_not_flagged_or_redacted(odd_docs, model):
    assert rows_of(find_secrets(odd_docs, model)) == sort_rows(
        (doc_id, []) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert rows_of(redact_secrets(odd_docs, model)) == rows_of(odd_docs)


def test_corpus_report_matches_reference_without_python_udfs_or_shuffle(
    spark, corpus_dir
):
    def build_expected_row(doc):
        spans = find_pattern_spans(doc["text"], with_names=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind, *_ in PATTERNS)
        return (
            doc["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            bool(spans),
        )

    report_df = secret_findings(spark, corpus_dir)
    assert "Exchange" not in get_physical_plan(
        report_df
    ) and not PYTHON_OPERATORS.search(get_physical_plan(report_df))
    actual = rows_of(
        report_df,
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        F.col("spans") != "",
    )
    assert actual == [*map(build_expected_row, read_rows(corpus_dir))]
