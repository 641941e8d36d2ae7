"""Fan out device-level rows to every deadline id on the device.

Both join inputs can be small while the output is huge, and adaptive query execution (AQE) only considers
input sizes. For skewed devices, both sides are salted into blocks and each block pair is joined separately.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandglass.session import get_shuffle_partitions
from sandglass.sources.scratch import materialize

# Target rows per block. Joining two blocks yields roughly BLOCK_ROWS ** 2 rows.
BLOCK_ROWS = 256


class FanOut(NamedTuple):
    """All joined ``rows``, plus the subset from skewed devices (``crowded``), the only ones that can create hot keys."""

    rows: DataFrame
    crowded: DataFrame


def fan_out_to_device_ids(
    df: DataFrame, roster: DataFrame, block_rows: int = BLOCK_ROWS
) -> FanOut:
    """Join each row to every roster ``deadline_id`` for its ``device_id``. ``df`` must be deduplicated."""
    ids = roster.select("device_id", "deadline_id")
    both_sides = df.select("device_id", F.lit(True).alias("is_row")).union(
        ids.select("device_id", F.lit(False))
    )
    block_counts = both_sides.groupBy("device_id").agg(
        F.ceil(F.count_if("is_row") / block_rows).alias("row_blocks"),
        F.ceil(F.count_if(~F.col("is_row")) / block_rows).alias("id_blocks"),
    )
    skewed_devices = materialize(
        block_counts.filter(F.col("row_blocks") * F.col("id_blocks") > 1),
        "crowded-devices",
    )
    if skewed_devices.isEmpty():
        pairs = df.join(ids, "device_id")
        return FanOut(pairs, pairs.limit(0))
    join_keys = ["device_id", "row_block", "id_block"]

    def add_salt(side: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = side.join(skewed_devices, "device_id").select(
            *side.columns,
            F.pmod(F.xxhash64(*side.columns), f"{salt_col}s").alias(salt_col),
            F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1)).alias(
                replica_col
            ),
        )
        # An explicit partition count prevents AQE from coalescing the small partitions.
        return salted.repartition(get_shuffle_partitions(df.sparkSession), *join_keys)

    salted_pairs = add_salt(df, "row_block", "id_block").join(
        add_salt(ids, "id_block", "row_block"), join_keys
    )
    skewed_pairs = materialize(
        salted_pairs.drop("row_block", "id_block"), "crowded-pairs"
    )
    non_skewed_pairs = df.join(skewed_devices, "device_id", "left_anti").join(
        ids, "device_id"
    )
    return FanOut(non_skewed_pairs.unionByName(skewed_pairs), skewed_pairs)
