"""Mix sources to target weights, with a cap on how often any text is repeated. Uses only built-in Spark functions.

Targets are computed by capped water-filling. Each source contributes all its documents once per full epoch,
plus a seeded sample for the remaining fraction. The sample is a prefix of a random ordering, cut off at
the point closest to the target, so a source misses its target by at most half a document. The ordering
is split into strata by the high bits of its hash, and only per-stratum totals are combined in a single
task, so this scales to sources of any size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sandglass.llm.corpus import WORD, null_to_empty
from sandglass.session import get_shuffle_partitions
from sandglass.sources.scratch import materialize

STRATA_PER_PARTITION = 4

# Size limit for broadcasting the per-source cutoffs. Each cutoff is a source name and a few numbers.
MAX_BROADCAST_BYTES = 16 * 2**20
_BYTES_PER_CUTOFF = 128


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: output size as a ``share`` of all words, maximum ``epochs`` per source, and random ``seed``."""

    share: float = 1.0
    epochs: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.share < 0 or self.epochs < 0:
            raise ValueError("The share and the epochs cannot be negative.")


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute the number of copies of each document in the mix, without shuffling any text.

    ``weights`` has columns ``source`` and ``weight``. The result has ``doc_id``, ``size`` (word count),
    ``source_size``, the source's ``target``, ``taken`` (word count including repeats), ``copies`` and ``source``.
    Null is treated as a regular source. Sources with no words or no positive weight get zero copies, and
    duplicate weights are summed. If the combined caps are below the requested share, every source stops at its cap.
    """
    doc_sizes = materialize(_with_size_and_sort_key(docs, config), "sizes")
    plan = _with_copy_counts(
        doc_sizes, _compute_strata_offsets(doc_sizes, weights, config)
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "copies",
        "origin.source",
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Replicate each row, with all its columns, by the copy count from :func:`plan_mix`.

    Each row only needs its source's cutoff, so a broadcast join avoids shuffling the text. Falls back to a shuffle,
    with the same result, if the cutoffs exceed ``max_broadcast_bytes`` or one falls between duplicate rows.
    """
    doc_sizes = materialize(_with_size_and_sort_key(docs, config), "sizes")
    strata = _compute_strata_offsets(doc_sizes, weights, config)
    cutoffs = materialize(
        _compute_cutoffs(_with_copy_counts(doc_sizes, strata)), "cuts"
    )
    keyed_docs = _with_size_and_sort_key(docs, config, F.struct("*").alias("row"))
    cutoff_bytes = F.octet_length(null_to_empty("origin.source")) + _BYTES_PER_CUTOFF
    n_bytes, n_ties = cutoffs.agg(
        F.zeroifnull(F.sum(cutoff_bytes)), F.count_if("is_tie")
    ).first()
    if n_bytes <= max_broadcast_bytes and not n_ties:
        cutoff_side = F.when(
            F.col("lot") <= F.col("before.lot"), F.col("before")
        ).otherwise(F.col("after"))
        plan = keyed_docs.join(F.broadcast(cutoffs), "origin").withColumn(
            "copies", cutoff_side["copies"]
        )
    else:
        plan = _with_copy_counts(keyed_docs, strata)
    return plan.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with null last."""
    sort_order = F.col("source").asc_nulls_last()
    partitioned = (
        docs.select("source")
        .distinct()
        .repartitionByRange(sort_order)
        .withColumn("range", F.spark_partition_id())
    )
    sources = materialize(partitioned, "sources")
    # The global window sees one row per shuffle partition, regardless of the number of sources.
    partition_offsets = (
        sources.groupBy("range")
        .count()
        .withColumn("before", _exclusive_cumsum("count", Window.orderBy("range")))
    )
    rank = (
        F.col("before")
        + F.row_number().over(Window.partitionBy("range").orderBy(sort_order))
        - 1
    )
    weight = F.get(
        F.lit([float(weight) for weight in weight_cycle]),
        (rank % len(weight_cycle)).cast("int"),
    )
    return sources.join(F.broadcast(partition_offsets), "range").select(
        "source", weight.alias("weight")
    )


def water_fill(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` word count proportional to ``weight`` and capped at ``epochs`` times ``source_size``.

    Each iteration clamps the sources that have reached their cap and redistributes the remaining budget.
    The level (words per unit of weight) only increases, and converges once no further source is clamped.
    """
    cap = config.epochs * F.col("source_size")
    weight = F.col("weight")
    level = 0.0
    while True:
        is_clamped = weight * level >= cap
        sums = (
            F.sum("source_size"),
            F.sum(F.when(is_clamped, cap)),
            F.sum(F.when(~is_clamped, weight)),
        )
        total_words, clamped_words, unclamped_weight = sources.agg(
            *map(F.zeroifnull, sums)
        ).first()
        new_level = (
            (config.share * total_words - clamped_words) / unclamped_weight
            if unclamped_weight
            else level
        )
        if new_level <= level:
            return sources.withColumn(
                "target", F.least(cap, weight * level).cast("double")
            )
        level = new_level


def _with_size_and_sort_key(
    docs: DataFrame, config: MixConfig, *extra_columns: Column
) -> DataFrame:
    """Compute ``size``, the random sort key ``lot`` and ``stratum``. ``origin`` wraps source as a null-safe join key."""
    sort_key = F.xxhash64(F.lit(config.seed).cast("bigint"), "doc_id", "text")
    stratum_bits = (
        STRATA_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    ).bit_length()
    word_count = F.regexp_count(null_to_empty("text"), F.lit(WORD)).cast("bigint")
    doc_sizes = docs.select(
        "doc_id",
        F.struct("source").alias("origin"),
        word_count.alias("size"),
        sort_key.alias("lot"),
        *extra_columns,
    )
    return doc_sizes.withColumn("stratum", F.shiftright("lot", 64 - stratum_bits))


def _compute_strata_offsets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return each source's strata with the source's size and ``target`` and the word offset ``earlier_strata``."""
    strata = materialize(
        doc_sizes.groupBy("origin", "stratum").agg(F.sum("size").alias("stratum_size")),
        "strata",
    )
    source_weights = weights.groupBy(F.struct("source").alias("origin")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = (
        strata.groupBy("origin")
        .agg(F.sum("stratum_size").alias("source_size"))
        .join(source_weights, "origin", "left")
    )
    targets = water_fill(
        materialize(
            sources.withColumn("weight", F.greatest("weight", F.lit(0.0))), "weights"
        ),
        config,
    )
    stratum_offset = _exclusive_cumsum(
        "stratum_size", Window.partitionBy("origin").orderBy("stratum")
    )
    return strata.withColumn("earlier_strata", stratum_offset).join(targets, "origin")


def _with_copy_counts(doc_sizes: DataFrame, strata: DataFrame) -> DataFrame:
    """Add ``copies`` to the result of :func:`_with_size_and_sort_key` by sorting within each stratum."""
    stratum_window = Window.partitionBy("origin", "stratum").orderBy(
        "lot", "doc_id", "size"
    )
    midpoint = (
        F.col("earlier_strata")
        + _exclusive_cumsum("size", stratum_window)
        + F.col("size") / 2
    )
    full_epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    is_selected = midpoint < F.col("target") - full_epochs * F.col("source_size")
    return doc_sizes.join(strata, ["origin", "stratum"]).withColumn(
        "copies", full_epochs + is_selected.cast("int")
    )


def _compute_cutoffs(plan: DataFrame) -> DataFrame:
    """Return the ``copies`` and ``lot`` of the rows just ``before`` and ``after`` each source's sampling cutoff.

    If all rows of a source have the same copy count, ``before`` is its last row.
    """
    cutoff_key = F.struct("copies", "lot")
    cutoffs = plan.groupBy("origin").agg(
        F.max(cutoff_key).alias("before"), F.min(cutoff_key).alias("after")
    )
    return cutoffs.withColumn(
        "is_tie",
        (F.col("before") != F.col("after"))
        & (F.col("before.lot") == F.col("after.lot")),
    )


def _exclusive_cumsum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - F.col(
        column
    )
