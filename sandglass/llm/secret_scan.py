"""Secret detection and redaction using regex patterns and randomness scoring. Uses only built-in Spark functions.

The patterns match known secret formats. Any other long token is scored by two character-level Markov
models, one for random strings and one for ordinary identifiers, and is flagged if it is substantially
more likely under the first. Each document is processed within its own row, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandglass.llm.arrays import bind_once, running, extract_substrings
from sandglass.llm.corpus import null_to_empty
from sandglass.llm.markov import CharacterModel

# Matches an assignment to a credential-like name and captures the value as the secret.
ASSIGNMENT_PATTERN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 6
ACCESS_KEY_PATTERN = r"(AKIA[A-Z0-9]{16,})"
HEX_KEY_PATTERN = r"([0-9a-f]{24,})"

# Candidate tokens for model scoring, including any base64 padding. The placeholder is the minimum length.
CANDIDATE_PATTERN = r"([A-Za-z0-9+/_-]{%d,}={0,2})"
MIN_CANDIDATE_LENGTH = 16

# In nats per character bigram.
THRESHOLD = 0.4

SECRET_KINDS = ("assign", "access", "hex", "random")
REDACTION = "[REDACTED]"

_SPANS_TYPE = "array<struct<start: int, rank: int, end: int>>"


def find_secrets(
    docs: DataFrame,
    model: CharacterModel,
    threshold: float = THRESHOLD,
    min_length: int = MIN_CANDIDATE_LENGTH,
    with_names: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, an array of ``kind``, ``start`` and ``end`` (code points, end exclusive).

    Spans are sorted by start, then in ``SECRET_KINDS`` order. Each kind is detected independently, so spans may
    overlap. ``random`` covers model-flagged tokens of at least ``min_length`` characters. Null or empty text has no
    secrets. An ``assign`` span covers only the value, or the full match including the name if ``with_names`` is set.
    """
    return docs.select(
        "doc_id",
        _detect_secrets(
            null_to_empty("text"), model, threshold, min_length, with_names
        ).alias("secrets"),
    )


def redact_secrets(
    docs: DataFrame,
    model: CharacterModel,
    threshold: float = THRESHOLD,
    redaction: str = REDACTION,
    min_length: int = MIN_CANDIDATE_LENGTH,
) -> DataFrame:
    """Replace secrets in ``text`` with ``redaction``, merging overlaps. Null or secret-free text is unchanged."""
    text = F.col("text")

    def redact(secrets: Column) -> Column:
        return F.when(F.size(secrets) == 0, text).otherwise(
            _replace_spans(text, secrets, redaction)
        )

    detected_secrets = _detect_secrets(
        null_to_empty(text), model, threshold, min_length, with_names=False
    )
    return docs.withColumn("text", bind_once(detected_secrets, redact))


def _detect_secrets(
    text: Column,
    model: CharacterModel,
    threshold: float,
    min_length: int,
    with_names: bool,
) -> Column:
    detectors = (
        (ASSIGNMENT_PATTERN, lambda value: F.length(value) >= MIN_ASSIGNED_LENGTH),
        (ACCESS_KEY_PATTERN, lambda value: F.lit(True)),
        (HEX_KEY_PATTERN, lambda value: F.lit(True)),
        (CANDIDATE_PATTERN % min_length, lambda value: model.score(value) > threshold),
    )
    spans = F.sort_array(
        F.concat(
            *(
                _find_match_spans(text, rank, *detector, with_names)
                for rank, detector in enumerate(detectors)
            )
        )
    )
    kinds = F.lit(list(SECRET_KINDS))
    return F.transform(
        spans,
        lambda s: F.struct(
            kinds[s["rank"]].alias("kind"),
            s["start"].alias("start"),
            s["end"].alias("end"),
        ),
    )


def _find_match_spans(
    text: Column,
    rank: int,
    pattern: str,
    is_secret: Callable[[Column], Column],
    full_match: bool,
) -> Column:
    """Return the spans of values that satisfy ``is_secret``, or of their entire matches if ``full_match`` is set.

    The pattern must end with its only capture group, which holds the value. Spark does not return match offsets, so
    they are derived from the cumulative lengths of the matches and the gaps between them. Offsets are computed only
    for texts that contain a secret.
    """

    def compute_spans(values: Column, matches: Column) -> Column:
        gaps = F.split(text, pattern)
        segment_lengths = F.zip_with(
            F.slice(gaps, 1, F.size(values)),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        spans = F.zip_with(
            matches if full_match else values,
            running(segment_lengths, add),
            lambda span_text, end: F.struct(
                end - F.length(span_text), F.lit(rank), end
            ),
        )
        secret_spans = F.zip_with(
            values, spans, lambda value, span: F.when(is_secret(value), span)
        )
        return F.array_compact(secret_spans).cast(_SPANS_TYPE)

    def locate_secrets(values: Column) -> Column:
        spans = bind_once(
            F.regexp_extract_all(text, F.lit(pattern), 0),
            lambda matches: compute_spans(values, matches),
        )
        return F.when(F.exists(values, is_secret), spans).otherwise(
            F.array().cast(_SPANS_TYPE)
        )

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 1), locate_secrets)


def _replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each group of overlapping or adjacent spans with one ``replacement``. Spans must be sorted by start."""

    def make_gap(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"))

    def find_gaps(running_max_ends: Column) -> Column:
        def get_gap_before(span: Column, index: Column) -> Column:
            previous_end = F.zeroifnull(F.get(running_max_ends, index - 1))
            return F.when(
                (index == 0) | (span["start"] > previous_end),
                make_gap(previous_end, span["start"]),
            )

        trailing_gap = make_gap(F.element_at(running_max_ends, -1), F.length(text))
        return F.concat(
            F.array_compact(F.transform(spans, get_gap_before)), F.array(trailing_gap)
        )

    gaps = bind_once(
        running(spans["end"], lambda acc, end: F.greatest(acc, end)), find_gaps
    )
    return F.array_join(extract_substrings(text, gaps), replacement)
