"""Exact token counting without encoding whole texts or shuffling texts or words.

If no token spans two words, a text's token count is the sum over its pre-tokens (words with their leading
spaces). Each task uses a two-tier lookup: a broadcast table for frequent pre-tokens, then a worker-local cache
for the rest. Only cache misses are passed to the tokenizer library.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandglass.llm.batches import (
    sizes_to_offsets,
    prepare_workers,
    get_value_sizes,
    make_sliced_udf,
    split_by_size,
)
from sandglass.llm.corpus import null_to_empty
from sandglass.llm.length_table import MAX_KEY_BYTES, MAX_LENGTH, LengthTable
from sandglass.llm.pre_tokens import Vocabulary, read_vocabulary
from sandglass.llm.word_cache import WordCache

# Caps the broadcast table at 9 MB.
MAX_ENTRIES = 2**18

SAMPLED_DOCUMENTS = 10_000

# Each task counts one partition of the sample and emits at most enough candidates to fill the table.
_SAMPLING_TASKS = 4


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens using a vocabulary and a lookup table of token counts for ``frequent`` pre-tokens."""

    vocabulary: Vocabulary
    frequent: LengthTable

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        model_path: str,
        sample_size: int = SAMPLED_DOCUMENTS,
        max_entries: int = MAX_ENTRIES,
    ) -> TokenCounter:
        """Build the lookup table from the most frequent pre-tokens in about ``sample_size`` documents.

        The sample affects only performance, never the counts, so a counter can be reused on any other
        corpus. ``model_path`` is a SentencePiece model or a ``.json`` file from the ``tokenizers`` library.
        If its tokens can span words, ``vocabulary.adds_up`` is false and each text is a single pre-token.
        """
        vocabulary = read_vocabulary(model_path)

        def find_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_counts = _count_pre_tokens(pa.array([], pa.string()))
            for batch in batches:
                for chunk in split_by_size(get_value_sizes(batch["text"])):
                    pre_tokens, _ = vocabulary.split(batch["text"][chunk])
                    top_counts = _top_by_count(
                        pa.concat_tables([top_counts, _count_pre_tokens(pre_tokens)]),
                        max_entries,
                    )
            for candidate_batch in top_counts.filter(
                pc.field("count") > 1
            ).to_batches():
                yield candidate_batch.append_column(
                    "length", vocabulary.lengths(candidate_batch["pre_token"])
                )

        prepare_workers(docs.sparkSession)
        sample = docs.select(null_to_empty("text").alias("text")).sample(
            min(sample_size / max(docs.count(), 1), 1.0), 1
        )
        repartitioned_sample = sample.repartition(_SAMPLING_TASKS)
        candidates = repartitioned_sample.mapInArrow(
            find_candidates, "pre_token string, count bigint, length bigint"
        )
        top_entries = _top_by_count(
            candidates.filter(F.col("length").between(1, MAX_LENGTH)).toArrow(),
            max_entries,
        )
        return cls(
            vocabulary,
            LengthTable(
                top_entries["pre_token"].combine_chunks(),
                top_entries["length"].to_numpy(),
            ),
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        pre_tokens, offsets = self.vocabulary.split(texts)
        lengths = self.frequent.look_up(pre_tokens)
        misses = np.flatnonzero(lengths == 0)
        distinct_lengths, indices = self._cache.look_up(pre_tokens.take(misses))
        lengths[misses] = distinct_lengths.to_numpy()[indices]
        return pa.array(np.diff(sizes_to_offsets(lengths)[offsets]))

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self.vocabulary.lengths, pa.int64())


def count_tokens(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row, including duplicates, without a shuffle.

    Counts match the tokenizer library's on the full, untruncated text, excluding BOS and EOS ids. A special token
    string is ordinary text to ``sentencepiece`` and a single token to ``tokenizers``. A null or empty text has zero
    bytes and zero tokens, an empty input returns no rows, and other columns are not read.
    """
    # Workers reuse broadcast values across tasks, which also preserves the counter's cache.
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(replace(counter))
    count_udf = make_sliced_udf(
        docs.sparkSession, lambda texts: broadcast_counter.value.count(texts), "bigint"
    )
    text = null_to_empty("text")
    return docs.select(
        "doc_id",
        F.octet_length(text).cast("bigint").alias("n_bytes"),
        count_udf(text).alias("n_tokens"),
    )


def _count_pre_tokens(pre_tokens: pa.Array) -> pa.Table:
    """Count occurrences of each pre-token that is short enough to be a lookup table key."""
    distinct, counts = pre_tokens.value_counts().flatten()
    return pa.table({"pre_token": distinct, "count": counts}).filter(
        get_value_sizes(distinct) <= MAX_KEY_BYTES
    )


def _top_by_count(counts: pa.Table, limit: int) -> pa.Table:
    """Sum ``count`` grouped by all other columns and return the top ``limit`` rows."""
    keys = counts.drop_columns("count").column_names
    totals = (
        counts.group_by(keys, use_threads=False)
        .aggregate([("count", "sum")])
        .rename_columns([*keys, "count"])
    )
    return totals.sort_by([("count", "descending")])[:limit]
