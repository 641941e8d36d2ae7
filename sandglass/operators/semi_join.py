"""Filter a large table to the keys in a batch without shuffling the rest of the table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum rows to broadcast, either keys or 64-bit Bloom filter words. This amounts to tens of MB.
MAX_BROADCAST_ROWS = 2**20

_BITS_PER_KEY = 3


def rows_of_keys(
    table: DataFrame, batch: DataFrame, key: str, batch_rows: int | None = None
) -> DataFrame:
    """Semi-join ``table`` to ``batch`` on the integer column ``key``. Null keys never match.

    The batch is counted unless ``batch_rows`` gives an upper bound on its size. Small batches use a broadcast join.
    Larger ones use a shuffle join, after a fixed-size Bloom filter has dropped most non-matching rows.
    """
    keys = batch.select(key)
    if (batch.count() if batch_rows is None else batch_rows) <= MAX_BROADCAST_ROWS:
        matched = table.join(F.broadcast(keys), key, "left_semi")
    else:
        matched = _join_bloom_filter(table, batch, key).join(
            keys.distinct(), key, "left_semi"
        )
    return matched.select(*table.columns)


def split_by_keys(
    table: DataFrame, batch: DataFrame, key: str, batch_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into ``(matched, unmatched)`` by whether ``key`` is in ``batch``, without shuffling the table.

    If the batch is too large to broadcast, the matched rows also include a few Bloom filter false positives.
    """

    def join_batch_keys(how: str) -> DataFrame:
        if batch_rows > MAX_BROADCAST_ROWS:
            return _join_bloom_filter(table, batch, key, how)
        return table.join(F.broadcast(batch.select(key)), key, how).select(
            *table.columns
        )

    return join_batch_keys("left_semi"), join_batch_keys("left_anti")


def _join_bloom_filter(
    table: DataFrame, batch: DataFrame, key: str, how: str = "left_semi"
) -> DataFrame:
    """Join the table to a blocked Bloom filter of the batch's keys, stored as one row per 64-bit word."""
    word_index = F.pmod(F.xxhash64(key, F.lit(-1)), F.lit(MAX_BROADCAST_ROWS))
    bit_positions = (
        F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(64)).cast("int")
        for seed in range(_BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in bit_positions
        ),
    )
    bloom_filter = batch.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return table.join(F.broadcast(bloom_filter), might_contain, how)
