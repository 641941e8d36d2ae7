"""Term frequency and document frequency for each group of documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandglass.llm.batches import (
    sizes_to_offsets,
    prepare_workers,
    get_value_sizes,
    split_by_size,
    get_utf8_buffers,
    split_words,
)
from sandglass.llm.corpus import null_to_empty

# Lowercases A-Z and replaces every non-letter ASCII character with a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
).lower()


def count_group_terms(docs: DataFrame, *keys: str) -> DataFrame:
    """Return ``count`` and ``n_docs`` grouped by the string columns ``keys`` and by ``term``.

    A term is a sequence of ASCII letters and non-ASCII characters; only A-Z is lowercased. Null keys and texts
    are treated as empty strings. Counts are pre-aggregated within each task, so a frequent term or a large group
    is shuffled once per task.
    """

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_by_size(get_value_sizes(batch["text"])):
                yield _count_batch_terms(
                    batch[chunk].sort_by([(key, "ascending") for key in keys])
                )

    prepare_workers(docs.sparkSession)
    input_df = docs.select(
        *(null_to_empty(name).alias(name) for name in (*keys, "text"))
    )
    fields = [
        *(f"`{name}` string" for name in (*keys, "term")),
        "count bigint",
        "n_docs bigint",
    ]
    partial_counts = input_df.mapInArrow(count_partition_terms, ", ".join(fields))
    return partial_counts.groupBy(*keys, "term").agg(
        F.sum("count").alias("count"), F.sum("n_docs").alias("n_docs")
    )


def _count_batch_terms(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Count terms per group in a batch of documents, which must be sorted by the grouping keys."""
    keys, (data, offsets) = docs.drop_columns("text"), get_utf8_buffers(docs["text"])
    normalized = pa.py_buffer(data.tobytes().translate(_NORMALIZATION_TABLE))
    words, word_offsets = split_words(
        pa.LargeStringArray.from_buffers(len(docs), pa.py_buffer(offsets), normalized)
    )
    encoded = words.dictionary_encode()
    row_indices = np.repeat(np.arange(len(docs)), np.diff(word_offsets))
    occurrences = np.sort(
        encoded.indices.to_numpy().astype(np.int64) << 32 | row_indices
    )
    term_ids = occurrences >> 32
    row_indices = occurrences & 0xFFFFFFFF
    group_ids = np.cumsum(
        _differs_from_previous(
            *(key.dictionary_encode().indices.to_numpy() for key in keys.columns)
        )
    )
    starts = np.flatnonzero(_differs_from_previous(term_ids, group_ids[row_indices]))
    bounds = np.append(starts, len(occurrences))
    return (
        keys.take(row_indices[starts])
        .append_column("term", encoded.dictionary.take(term_ids[starts]))
        .append_column("count", pa.array(np.diff(bounds)))
        .append_column(
            "n_docs",
            pa.array(
                np.diff(sizes_to_offsets(_differs_from_previous(occurrences))[bounds])
            ),
        )
    )


def _differs_from_previous(*columns: np.ndarray) -> np.ndarray:
    return np.logical_or.reduce(
        [np.diff(column, prepend=-1) != 0 for column in columns]
    )
