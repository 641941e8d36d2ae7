"""Compare the term distributions of the sources in each language, and find each source's most distinctive terms.

Each source has a smoothed distribution over its language's common terms, stored as integer billionths so that all
sums are exact. Sources are compared by L1 distance. A language's count matrix is partitioned into tiles by blocks
of sources and strips of terms, and each task computes distances from the joint tables of one tile at a time; see
:mod:`sandglass.llm.level_products`. Tile size is bounded regardless of language or source size, and the data is
never expanded to one row per term and source pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sandglass.llm.corpus import null_to_empty
from sandglass.llm.level_products import compute_blockwise_distances
from sandglass.llm.term_counts import count_group_terms
from sandglass.session import get_shuffle_partitions
from sandglass.sources.scratch import materialize

MIN_DOCUMENTS = 30
TOP_TERMS = 50

PROBABILITY_SCALE = 10**9
PSEUDO_COUNT = 5

# A tile covers two blocks of sources and roughly one strip of terms: at most about a million counts.
SOURCES_PER_BLOCK = 128
TERMS_PER_STRIP = 4_096

_GROUP_KEYS = ["lang", "source"]
_TILE_KEYS = ["lang", "left", "right", "strip"]


def audit_sources(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    sources_per_block: int = SOURCES_PER_BLOCK,
    terms_per_strip: int = TERMS_PER_STRIP,
) -> DataFrame:
    """Return two rankings (``item``, ``value``, ``rank``) per ``lang`` and ``source``, identified by ``part``.

    * ``pair``: every other source in the language, with the L1 distance between the two term distributions.
    * ``term``: the ``top_terms`` terms in the source whose probability there most exceeds their language-wide
      probability, with the difference.

    Only terms that occur in at least ``min_documents`` documents of a language are included. Ranks start at 1 for
    the highest value, with ties broken by the item's UTF-8 bytes. Null languages, sources and texts are treated as
    empty strings, texts are not truncated, and duplicate rows count as separate documents. A source with no
    qualifying terms has a uniform distribution, and in a language with none all distances are 0. Empty input
    returns no rows. Other columns are not read.
    """
    counts = materialize(count_group_terms(docs, *_GROUP_KEYS), "term-counts")
    lang_counts = counts.groupBy("lang", "term").agg(
        F.sum("count").alias("lang_count"), F.sum("n_docs").alias("n")
    )
    vocabulary = materialize(
        lang_counts.filter(F.col("n") >= min_documents).drop("n"), "vocabulary"
    )
    vocab_counts = materialize(
        counts.drop("n_docs").join(vocabulary, ["lang", "term"]), "kept-counts"
    )
    group_stats = materialize(
        _compute_group_stats(docs, vocab_counts, vocabulary), "source-groups"
    )
    term_probs = vocab_counts.join(group_stats, _GROUP_KEYS).withColumn(
        "share", _smoothed_probability(F.col("count"), F.col("total"))
    )

    prob_diff = F.col("share") - _smoothed_probability(
        F.col("lang_count"), F.col("lang_total")
    )
    terms = term_probs.select(
        *_GROUP_KEYS, F.col("term").alias("item"), prob_diff.alias("value")
    ).filter(F.col("value") > 0)
    pairs = _compute_pairwise_distances(
        term_probs, group_stats, sources_per_block, terms_per_strip
    )
    return _rank_items(pairs, "pair").union(
        _rank_items(terms, "term").filter(F.col("rank") <= top_terms)
    )


def _compute_group_stats(
    docs: DataFrame, vocab_counts: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Compute the in-vocabulary term ``total``, index (``number``) and language-wide totals per language and source."""
    zero_counts = docs.select(
        *(null_to_empty(name).alias(name) for name in _GROUP_KEYS),
        F.lit(0).alias("count"),
    )
    totals = (
        zero_counts.union(vocab_counts.select(*_GROUP_KEYS, "count"))
        .groupBy(*_GROUP_KEYS)
        .agg(F.sum("count").alias("total"))
    )
    # These windows process only one row per source, whereas the output has one row per source pair.
    lang_window = Window.partitionBy("lang")
    return totals.join(vocabulary.groupBy("lang").count(), "lang", "left").select(
        *totals.columns,
        (F.row_number().over(lang_window.orderBy("source")) - 1).alias("number"),
        F.sum("total").over(lang_window).alias("lang_total"),
        F.count("*").over(lang_window).alias("n_sources"),
        F.zeroifnull("count").alias("n_terms"),
    )


def _smoothed_probability(count: Column, total: Column) -> Column:
    """Return ``floor(smoothed probability * PROBABILITY_SCALE) + 1``, using decimals to avoid 64-bit overflow."""
    scaled = (count + PSEUDO_COUNT).cast("decimal(20, 0)") * PROBABILITY_SCALE
    return 1 + F.call_function(
        "div", scaled, F.greatest(total + PSEUDO_COUNT * F.col("n_terms"), F.lit(1))
    )


def _compute_pairwise_distances(
    term_probs: DataFrame,
    group_stats: DataFrame,
    sources_per_block: int,
    terms_per_strip: int,
) -> DataFrame:
    """Compute the L1 distance (``value``) from each source to every other source (``item``) in its language."""
    n_strips = F.greatest(F.ceil(F.col("n_terms") / terms_per_strip), F.lit(1))
    # Add each source's zero-count probability to every strip as a null-term row, even if it has no terms there.
    zero_count_columns = {
        "count": F.lit(0),
        "share": _smoothed_probability(F.lit(0), F.col("total")),
    }
    strip_probs = term_probs.withColumn(
        "strip", F.pmod(F.xxhash64("term"), n_strips)
    ).unionByName(
        group_stats.withColumns(zero_count_columns).withColumn(
            "strip", _explode_range(n_strips)
        ),
        allowMissingColumns=True,
    )
    block = F.floor(F.col("number") / sources_per_block)
    tiles = strip_probs.withColumn(
        "other", _explode_range(F.ceil(F.col("n_sources") / sources_per_block))
    ).select(
        *(*_GROUP_KEYS, "term", "count", "share", "n_terms", "strip"),
        block.alias("block"),
        F.least(block, "other").alias("left"),
        F.greatest(block, "other").alias("right"),
    )
    # An explicit partition count prevents AQE from coalescing the small partitions.
    repartitioned = tiles.repartition(
        get_shuffle_partitions(term_probs.sparkSession), *_TILE_KEYS
    )
    partial_distances = repartitioned.groupBy(*_TILE_KEYS).applyInArrow(
        _compute_tile_distances, "lang string, source string, item string, value bigint"
    )
    return partial_distances.groupBy(*_GROUP_KEYS, "item").agg(
        F.sum("value").alias("value")
    )


def _compute_tile_distances(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
    """Compute one term strip's contribution to the distances between two blocks of sources, in both directions."""
    lang, left_block, right_block, strip = (scalar.as_py() for scalar in key)
    sources = tile.filter(pc.field("term").is_null())
    term_rows = tile.filter(pc.field("term").is_valid())
    terms = term_rows["term"].combine_chunks().dictionary_encode()
    unseen_probs = sources["share"].to_numpy()
    indices = (
        terms.indices.to_numpy(),
        pc.index_in(term_rows["source"], sources["source"]).to_numpy(),
    )
    probs = np.tile(unseen_probs, (len(terms.dictionary), 1))
    counts = np.zeros_like(probs)
    counts[indices], probs[indices] = (
        term_rows["count"].to_numpy(),
        term_rows["share"].to_numpy(),
    )

    left, right = (
        np.flatnonzero(sources["block"].to_numpy() == block)
        for block in (left_block, right_block)
    )
    # Terms absent from both blocks appear in none of their tiles. To account for them, strip 0 counts the whole
    # vocabulary as unseen, and every strip subtracts the terms it contains.
    n_unseen = (sources["n_terms"][0].as_py() if strip == 0 else 0) - len(counts)
    unseen_distances = n_unseen * np.abs(
        np.subtract.outer(unseen_probs[left], unseen_probs[right])
    )
    distances = np.zeros((len(sources), len(sources)), np.int64)
    distances[np.ix_(left, right)] = (
        compute_blockwise_distances(counts, probs, left, right) + unseen_distances
    )
    distances[np.ix_(right, left)] = distances[np.ix_(left, right)].T

    group_ids = (
        np.arange(len(sources))
        if left_block == right_block
        else sources["block"].to_numpy()
    )
    source_indices, item_indices = np.not_equal.outer(group_ids, group_ids).nonzero()
    pairs = {
        "source": sources["source"].take(source_indices),
        "item": sources["source"].take(item_indices),
    }
    return pa.table(
        {
            "lang": pa.repeat(lang, len(source_indices)),
            **pairs,
            "value": distances[source_indices, item_indices],
        }
    )


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP_KEYS).orderBy(F.desc("value"), "item")
    )
    return items.select(
        *_GROUP_KEYS, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
