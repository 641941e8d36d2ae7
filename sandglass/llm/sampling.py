"""Deterministic, bounded-size sampling for model fitting."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sandglass.llm.arrays import array_literal

_SAMPLING_KEY_RANGE = 2**53


def lot() -> Column:
    """Return a pseudorandom sampling key in [0, 1) that depends only on ``doc_id``."""
    return (
        F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLING_KEY_RANGE)) / _SAMPLING_KEY_RANGE
    )


def sample_texts(
    docs: DataFrame, labels_df: DataFrame, max_per_label: int, max_labels: int = 1
) -> DataFrame:
    """Sample up to ``max_per_label`` ids for each of the ``max_labels`` most frequent labels.

    Returns ``doc_id``, ``label`` and ``text``. ``labels_df`` must have ``doc_id`` and ``label``. Rows with a null
    id, label or text are dropped. If an id has multiple labels or texts, the maximum is used. The ids with the lowest
    sampling keys are selected before any text is read, and the two limits bound all collected or broadcast data.
    """
    labels_df = labels_df.select("doc_id", "label").dropna()
    top_label_counts = (
        labels_df.groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .take(max_labels)
    )
    label_count = F.coalesce(
        *(F.when(F.col("label") == label, count) for label, count in top_label_counts),
        F.lit(None).cast("bigint"),
    )
    sampled_ids_df = (
        # Pre-filter so the task ranking a label gets only a few times the sample size, even for very frequent labels.
        labels_df.filter(lot() * label_count < 2 * max_per_label + 100)
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("label").orderBy(lot(), "doc_id")),
        )
        .filter(F.col("place") <= max_per_label)
    )
    sample_df = (
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sampled_ids_df), "doc_id")
    )
    return sample_df.groupBy("doc_id").agg(
        F.max("label").alias("label"), F.max("text").alias("text")
    )


def limit_bytes_per_label(sample_df: DataFrame, bytes_per_label: int) -> DataFrame:
    """Greedily keep rows, in sampling key order, whose text fits the per-label byte budget. Text is never truncated."""
    remaining_bytes: defaultdict[object, int] = defaultdict(lambda: bytes_per_label)
    excluded_ids = []
    for _, doc_id, label, n_bytes in sorted(
        sample_df.select(lot(), "doc_id", "label", F.octet_length("text")).collect()
    ):
        if n_bytes <= remaining_bytes[label]:
            remaining_bytes[label] -= n_bytes
        else:
            excluded_ids.append(doc_id)
    return sample_df.filter(
        ~F.array_contains(array_literal(excluded_ids, "array<bigint>"), F.col("doc_id"))
    )
