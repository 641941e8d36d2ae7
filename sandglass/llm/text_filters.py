"""Five cheap quality filters commonly used for corpus cleaning, each applied independently to every document."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sandglass.llm.batches import (
    make_sliced_udf,
    make_struct_array,
    get_utf8_buffers,
    split_words,
)
from sandglass.llm.corpus import null_to_empty
from sandglass.session import get_shuffle_partitions
from sandglass.sources.scratch import materialize

QUALITY_FLAGS = ("is_short", "is_repetitive", "is_shouting", "has_symbols", "is_copy")


@dataclass(frozen=True)
class TextLimits:
    """Thresholds for the quality filters. ``symbols`` lists the disallowed ASCII characters."""

    min_words: int = 200
    min_distinct_percent: int = 50
    max_capital_percent: int = 2
    symbols: str = "#$%&*|"

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Compute the quality flags that depend only on the text itself."""
        (data, offsets), (words, word_offsets) = get_utf8_buffers(texts), split_words(
            texts
        )
        n_words = np.diff(word_offsets)
        n_chars = pc.utf8_length(texts).to_numpy().astype(np.int64)

        def count_occurrences(characters: str) -> np.ndarray:
            is_target_byte = np.isin(np.arange(256), list(characters.encode("ascii")))
            return np.diff(
                np.searchsorted(np.flatnonzero(is_target_byte[data]), offsets)
            )

        return make_struct_array(
            is_short=n_words < self.min_words,
            is_repetitive=100 * _count_distinct(words, n_words)
            < self.min_distinct_percent * n_words,
            is_shouting=100 * count_occurrences(string.ascii_uppercase)
            > self.max_capital_percent * n_chars,
            has_symbols=count_occurrences(self.symbols) > 0,
        )


def flag_quality_issues(
    docs: DataFrame,
    group_col: Column | str = "source",
    limits: TextLimits = TextLimits(),
) -> DataFrame:
    """Return ``doc_id``, ``group_col`` as ``part``, and the ``QUALITY_FLAGS`` for every row.

    Texts are read once, in full, and are not shuffled. ``is_short`` and ``is_repetitive`` use the total and
    case-sensitive distinct word counts. ``is_shouting`` uses the fraction of code points in A-Z.

    ``is_copy`` is set if any row with a smaller ``doc_id`` has the same text, regardless of that row's flags.
    Rows tied for the minimum id are therefore not duplicates, and rows with a null id are excluded from duplicate
    detection. A null text is treated as empty, so it is short and may be a duplicate.
    """
    quality_udf = make_sliced_udf(
        docs.sparkSession,
        limits.judge,
        ", ".join(f"{name} boolean" for name in QUALITY_FLAGS[:-1]),
    )
    text = null_to_empty("text")
    flags_df = docs.select(
        "doc_id", group_col, F.unhex(F.sha2(text, 256)), quality_udf(text)
    )
    materialized_df = materialize(
        flags_df.toDF("doc_id", "part", "digest", "flaws"), "text-flaws"
    )
    return _flag_duplicates(materialized_df).select(
        "doc_id", "part", "flaws.*", "is_copy"
    )


def _count_distinct(words: pa.Array, n_words: np.ndarray) -> np.ndarray:
    row_indices = np.repeat(np.arange(len(n_words)), n_words)
    row_word_keys = np.sort(
        row_indices << 32 | words.dictionary_encode().indices.to_numpy()
    )
    return np.bincount(
        row_indices[np.diff(row_word_keys, prepend=-1) != 0], minlength=len(n_words)
    )


def _flag_duplicates(df: DataFrame) -> DataFrame:
    """Flag exact duplicates. Salting avoids skew: only a digest's per-salt aggregates go to a single task."""
    salted_df = df.withColumn(
        "salt",
        F.pmod(
            F.xxhash64("doc_id"), F.lit(4 * get_shuffle_partitions(df.sparkSession))
        ),
    )
    duplicate_groups = (
        salted_df.groupBy("digest", "salt")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .withColumn("first_id", F.min("first_id").over(Window.partitionBy("digest")))
        .filter(F.col("first_id") < F.col("last_id"))
    )
    is_duplicate = F.coalesce(F.col("first_id") < F.col("doc_id"), F.lit(False))
    return salted_df.join(duplicate_groups, ["digest", "salt"], "left").withColumn(
        "is_copy", is_duplicate
    )
