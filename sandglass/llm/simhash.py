"""Near-duplicate detection using SimHash (Charikar, STOC 2002) and an exact self-join on a binary trie.

Exact duplicates share a fingerprint and map to one leaf. If the bits are split into ``max_distance + 1``
blocks, any two fingerprints within that Hamming distance match on at least one block. With that block as
the trie prefix, they fall in the same subtree, so subtrees can be joined in separate tasks. Subtrees too
large for one task are split recursively on their remaining bits. No matches are missed, and each task
emits only a spanning forest of its matches rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sandglass.llm.batches import (
    sizes_to_offsets,
    prepare_workers,
    get_value_sizes,
    make_sliced_udf,
    split_by_size,
)
from sandglass.llm.corpus import null_to_empty
from sandglass.llm.hamming_trie import BITS, group_close_values
from sandglass.operators.components import find_component_roots
from sandglass.operators.semi_join import MAX_BROADCAST_ROWS
from sandglass.session import get_shuffle_partitions
from sandglass.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

# Maximum number of fingerprints in a subtree processed by a single task.
MAX_SUBTREE_SIZE = 100_000

# Above this distance, blocks have too few bits to be selective.
MAX_SUPPORTED_DISTANCE = 7


def find_simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_subtree: int = MAX_SUBTREE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (signed 64-bit) and ``component_id`` for every row.

    Shingles are n-grams of ``shingle_words`` words with ASCII letters lowercased. A shorter text forms one shingle,
    and a text with no words has fingerprint 0. Fingerprints within Hamming distance ``max_distance`` are connected.
    ``component_id`` is the minimum ``doc_id`` in the connected component, and is null only if all its ids are null.
    """
    fingerprints_df = docs.select(
        "doc_id", _build_fingerprint_column(docs, shingle_words).alias("fingerprint")
    )
    return with_components(fingerprints_df, max_distance, max_subtree).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_subtree: int = MAX_SUBTREE_SIZE,
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each :func:`find_simhash_components` component, with all columns.

    Null ids sort last. Ties on id are broken arbitrarily but deterministically. Duplicates are identified from
    fingerprints alone, so no text is shuffled unless there are too many duplicate keys to broadcast.
    """
    # Use a composite key, since ids may be null or duplicated.
    key_exprs = {
        "lacks_id": F.isnull("doc_id"),
        "id": F.zeroifnull("doc_id"),
        "text_hash": F.xxhash64("text"),
    }
    key_names = list(key_exprs)
    key_columns = [expr.alias(name) for name, expr in key_exprs.items()]
    fingerprints_df = docs.select(
        F.struct(*key_columns).alias("doc_id"),
        _build_fingerprint_column(docs, shingle_words).alias("fingerprint"),
    )
    fingerprints_df = materialize(fingerprints_df, "fingerprints")
    canonical_keys_df = (
        _find_component_roots(fingerprints_df, max_distance, max_subtree)
        .groupBy("root")
        .agg(F.min("first_id").alias("first"))
    )
    flagged_keys_df = fingerprints_df.select(
        "doc_id.*", F.lit(False).alias("is_first")
    ).union(canonical_keys_df.select("first.*", F.lit(True)))
    key_stats_df = flagged_keys_df.groupBy(*key_names).agg(
        F.max("is_first").alias("stays"), F.count_if(~F.col("is_first")).alias("n_rows")
    )
    duplicate_keys_df = materialize(
        key_stats_df.filter(~F.col("stays") | (F.col("n_rows") > 1)), "surplus-rows"
    )
    n_duplicate_keys, n_tied_keys = duplicate_keys_df.agg(
        F.count("*"), F.count_if("stays")
    ).first()
    if n_duplicate_keys <= MAX_BROADCAST_ROWS:
        duplicate_keys_df = F.broadcast(duplicate_keys_df)
    keyed_df = docs.select(*key_columns, F.struct("*").alias("row"))
    deduplicated_df = keyed_df.join(duplicate_keys_df, key_names, "left_anti")
    if n_tied_keys:
        # Spark also applies the rank limit before the shuffle, so a heavily duplicated key cannot overload a task.
        row_number = F.row_number().over(
            Window.partitionBy(*key_names).orderBy(
                F.xxhash64(F.col("row").cast("string"))
            )
        )
        tied_df = keyed_df.join(
            duplicate_keys_df.filter("stays"), key_names, "left_semi"
        ).withColumn("place", row_number)
        deduplicated_df = deduplicated_df.union(
            tied_df.filter(F.col("place") == 1).drop("place")
        )
    return deduplicated_df.select("row.*")


def with_components(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_subtree: int = MAX_SUBTREE_SIZE,
) -> DataFrame:
    """Add ``component_id`` to a DataFrame with ``doc_id`` and a non-null ``fingerprint``."""
    fingerprints_df = materialize(fingerprints_df, "fingerprints")
    leaves_df = _find_component_roots(fingerprints_df, max_distance, max_subtree)
    component_ids_df = leaves_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    lookup_df = _salted_lookup_join(
        leaves_df, component_ids_df, "root", spread_by="fingerprint"
    ).select("fingerprint", "component_id")
    return _salted_lookup_join(
        fingerprints_df, lookup_df, "fingerprint", spread_by="doc_id"
    )


def _build_fingerprint_column(docs: DataFrame, shingle_words: int) -> Column:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _simhash(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return make_sliced_udf(docs.sparkSession, compute_fingerprints, "bigint")(
        null_to_empty("text")
    )


def _simhash(utf8: bytes, shingle_words: int) -> bytes:
    """Return the little-endian SimHash of a text. A bit is set if more than half of the shingle hashes have it set."""
    words = utf8.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.array([xxh64_intdigest(shingle, SEED) for shingle in shingles], "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _find_component_roots(
    fingerprints_df: DataFrame, max_distance: int, max_subtree: int
) -> DataFrame:
    """Return each distinct ``fingerprint``, its minimum id (``first_id``) and its component's ``root`` fingerprint."""
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE or max_subtree < 2**max_distance:
        raise ValueError(
            f"The distance must be 0 to {MAX_SUPPORTED_DISTANCE}, and a subtree must hold 2**distance leaves."
        )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = get_value_sizes(batch["leaves"])
            for row_slice in split_by_size(sizes, MAX_SUBTREE_SIZE):
                values = batch["leaves"][row_slice].flatten().to_numpy()
                subtree_ids = np.repeat(
                    np.arange(len(sizes[row_slice])), sizes[row_slice]
                )
                values = values[np.lexsort((values.view(np.uint64), subtree_ids))]
                peers = values[
                    group_close_values(
                        values.view(np.uint64),
                        sizes_to_offsets(sizes[row_slice]),
                        max_distance,
                    )
                ]
                yield pa.record_batch(
                    {"node": values[values != peers], "peer": peers[values != peers]}
                )

    prepare_workers(fingerprints_df.sparkSession)
    leaves_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "leaves",
    )
    edges_df = _partition_into_subtrees(
        leaves_df, max_distance, max_subtree
    ).mapInArrow(find_edges, "node bigint, peer bigint")
    roots_df = find_component_roots(edges_df).withColumnRenamed("node", "fingerprint")
    return leaves_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _partition_into_subtrees(
    leaves_df: DataFrame, max_distance: int, max_subtree: int
) -> DataFrame:
    """Group fingerprints into lists of 2 to ``max_subtree`` so that every pair within ``max_distance`` shares a list."""
    subtree_keys = ["mask", "stem"]
    pending_df, masks, small_subtree_dfs = (
        leaves_df.select("fingerprint", F.lit(0).cast("bigint").alias("mask")),
        [0],
        [],
    )
    while masks:
        extended_masks = F.create_map(
            *(
                _bigint_literal(item)
                for mask in masks
                for item in (mask, _extend_mask(mask, max_distance + 1))
            )
        )
        pending_df = pending_df.select(
            "fingerprint", F.explode(extended_masks[F.col("mask")]).alias("mask")
        )
        pending_df = pending_df.withColumn(
            "stem", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        oversized_df = materialize(
            pending_df.groupBy(*subtree_keys)
            .count()
            .filter(F.col("count") > max_subtree),
            "crowded-subtrees",
        )
        # Safe to collect: the number of masks is bounded by the distance and depth, not by the data size.
        masks = [row.mask for row in oversized_df.select("mask").distinct().collect()]
        small_subtree_dfs.append(
            pending_df.join(oversized_df, subtree_keys, "left_anti")
            if masks
            else pending_df
        )
        pending_df = pending_df.join(oversized_df, subtree_keys, "left_semi")
    subtrees_df = (
        reduce(DataFrame.unionByName, small_subtree_dfs)
        .groupBy(*subtree_keys)
        .agg(F.collect_list("fingerprint").alias("leaves"))
    )
    return subtrees_df.filter(F.size("leaves") > 1).select("leaves")


def _extend_mask(mask: int, n_blocks: int) -> list[int]:
    """Split the unset bits of ``mask`` evenly into ``n_blocks`` blocks and return the signed mask extended by each."""
    bit_values = np.left_shift(1, np.arange(BITS, dtype=np.int64))
    return [
        mask | int(block.sum())
        for block in np.array_split(bit_values[bit_values & mask == 0], n_blocks)
    ]


def _bigint_literal(value: int | list[int]) -> Column:
    return (
        F.array(*map(_bigint_literal, value))
        if isinstance(value, list)
        else F.lit(value).cast("bigint")
    )


def _salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Join to a lookup table with one row per key, salting the join key to avoid skew.

    Each lookup row is replicated only to the salt values that occur for its key.
    """
    n_salts = 4 * get_shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("salt", F.pmod(F.xxhash64(spread_by), F.lit(n_salts)))
    return salted_df.join(
        salted_df.select(join_key, "salt").distinct().join(lookup_df, join_key),
        [join_key, "salt"],
    ).drop("salt")
