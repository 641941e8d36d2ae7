"""Quality filtering using two heuristic rules and the likelihood ratio between trusted and raw text.

Unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the buckets is
fitted on trusted documents and one on the whole corpus, as in Xie, Santurkar, Ma and Liang, "Data
Selection for Language Models via Importance Resampling" (NeurIPS 2023). Instead of being resampled,
a document is kept if its log-likelihood ratio per n-gram reaches a fixed threshold.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from sandglass.llm.batches import (
    prepare_workers,
    get_value_sizes,
    make_sliced_udf,
    split_by_size,
    make_struct_array,
)
from sandglass.llm.corpus import null_to_empty
from sandglass.llm.ngram_hashes import hash_ngrams

BUCKET_BITS = 16

# Additive smoothing per bucket, on the scale of the trusted counts. Keeps the ratio near 1 for sparse buckets.
PSEUDO_COUNT = 5.0

# In nats per n-gram. Text similar to the trusted set scores about 0 or more; the margin allows for noise in short texts.
THRESHOLD = -0.3

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_QUALITY_RESULT_TYPE = (
    ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    + ", base_failed boolean, kept boolean, score double"
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_SLICE_BYTES = 2**20


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log probability ratios of trusted text to raw text."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls, raw_df: DataFrame, trusted_df: DataFrame, bucket_bits: int = BUCKET_BITS
    ) -> QualityModel:
        """Fit on the ``text`` n-gram counts of all rows in both DataFrames. With no trusted text, every ratio is 1."""
        raw_counts = _count_buckets(raw_df, bucket_bits)
        trusted_counts = _count_buckets(trusted_df, bucket_bits)
        # Rescale before smoothing so both multinomials give the same weight to the uniform distribution.
        expected_counts = raw_counts * (trusted_counts.sum() / max(raw_counts.sum(), 1))
        return cls(
            np.log((trusted_counts + PSEUDO_COUNT) / (expected_counts + PSEUDO_COUNT))
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the mean log-likelihood ratio of each text's n-grams, or 0 if it has none."""
        row_indices, buckets = hash_ngrams(texts, len(self.log_ratios).bit_length() - 1)
        totals = np.bincount(row_indices, self.log_ratios[buckets], len(texts))
        return totals / np.maximum(np.bincount(row_indices, minlength=len(texts)), 1)


def evaluate_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each document's ``doc_id``, text statistics, ``score`` and filter flags. No text is shuffled.

    * ``n_words`` and ``word_chars``: number of words and their total length in code points.
    * ``n_symbols``: number of characters in the set ``#*$%&|<>``.
    * ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: number of words covered by a repeated 5-gram.
    * ``base_failed``: fewer than ten words (including null or empty text), or over 20% of words in repeated 5-grams.
    * ``kept``: not ``base_failed``, and the score is at least ``threshold``.
    """
    return docs.select(
        "doc_id", _build_quality_column(docs, model, threshold).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to the rows that :func:`evaluate_quality` flags as ``kept``, preserving all columns."""
    return docs.filter(_build_quality_column(docs, model, threshold)["kept"])


def _build_quality_column(
    docs: DataFrame, model: QualityModel, threshold: float
) -> Column:
    def evaluate_batch(texts: pa.Array) -> pa.StructArray:
        stats = np.array(
            [_compute_text_stats(text) for text in texts.cast(pa.binary()).to_pylist()],
            np.int64,
        )
        counts = dict(zip(_COUNT_COLUMNS, stats.T))
        n_words = counts["n_words"]
        base_failed = (n_words < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        )
        score = model.score(texts)
        return make_struct_array(
            **counts,
            base_failed=base_failed,
            kept=~base_failed & (score >= threshold),
            score=score,
        )

    return make_sliced_udf(
        docs.sparkSession, evaluate_batch, _QUALITY_RESULT_TYPE, _SLICE_BYTES
    )(null_to_empty("text"))


def _compute_text_stats(utf8: bytes) -> tuple[int, ...]:
    words = utf8.split()
    lines = [line for line in utf8.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).translate(None, _CONTINUATION_BYTES)),
        len(utf8) - len(utf8.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    ngram_counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    return REPEAT_WINDOW + int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum())


def _count_buckets(docs: DataFrame, bucket_bits: int) -> np.ndarray:
    """Count n-grams per hash bucket. Each task emits at most one row per bucket, regardless of input size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**bucket_bits, np.int64)
        for batch in batches:
            texts = batch.column(0)
            for row_slice in split_by_size(get_value_sizes(texts), _SLICE_BYTES):
                counts += np.bincount(
                    hash_ngrams(texts[row_slice], bucket_bits)[1], minlength=len(counts)
                )
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}
        )

    prepare_workers(docs.sparkSession)
    partial_counts_df = docs.select(null_to_empty("text")).mapInArrow(
        count_partition, "bucket bigint, count bigint"
    )
    totals = np.zeros(2**bucket_bits)
    for bucket, total in partial_counts_df.groupBy("bucket").sum("count").collect():
        totals[bucket] = total
    return totals
