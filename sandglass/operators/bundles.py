"""Group each key's timestamps into the minimum number of fixed-length windows.

The earliest unassigned timestamp starts a bundle, which includes everything up to one window later.
Each bundle depends on the previous one, so this cannot be expressed as a window function. Keys with
few timestamps use a linear sweep in a single expression. For hot keys, which have too many timestamps
for one task, the bundle starts are found by pointer jumping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandglass.operators.as_of import Timed, join_as_of_backward, join_as_of_forward
from sandglass.sources.scratch import materialize

# Maximum number of distinct timestamps per key to collect into an array.
MAX_SWEPT_INSTANTS = 200_000

# Appending to an array copies it, so bundles are built in chunks of this many timestamps and appended per chunk.
_CHUNK_SIZE = 64

_BUNDLE_TYPE = "struct<first_ms: bigint, last_ms: bigint, count: bigint>"


def bundle_events(
    events: DataFrame,
    key: str,
    time_col: str,
    window_ms: int,
    hot_key_threshold: int = MAX_SWEPT_INSTANTS,
) -> DataFrame:
    """Return one row per non-null key and bundle, with ``first_ms``, ``last_ms`` and the event ``count``."""
    keyed_events = events.filter(F.col(key).isNotNull())
    timestamps = materialize(
        keyed_events.groupBy(key, F.col(time_col).alias("at_ms")).count(), "instants"
    )
    hot_keys = (
        timestamps.groupBy(key)
        .agg(F.count("*").alias("n_instants"), F.min("at_ms").alias("earliest_ms"))
        .filter(F.col("n_instants") > hot_key_threshold)
    )
    if hot_keys.isEmpty():
        return _sweep(timestamps, key, window_ms)
    hot_keys = materialize(hot_keys, "crowded-keys")
    regular_bundles = _sweep(
        timestamps.join(hot_keys, key, "left_anti"), key, window_ms
    )
    return regular_bundles.unionByName(
        _bundle_by_pointer_jumping(timestamps.join(hot_keys, key), key, window_ms)
    )


def _sweep(timestamps: DataFrame, key: str, window_ms: int) -> DataFrame:
    def make_bundle(first_ms: Column, last_ms: Column, count: Column) -> Column:
        return F.struct(first_ms, last_ms, count).cast(_BUNDLE_TYPE)

    def make_state(closed: Column, current: Column) -> Column:
        return F.struct(closed.alias("closed"), current.alias("current"))

    def get_all_bundles(acc: Column) -> Column:
        return F.concat(acc["closed"], F.array(acc["current"]))

    def merge_timestamp(acc: Column, element: Column) -> Column:
        current = acc["current"]
        at_ms = element["at_ms"]
        count = element["count"]
        extended = make_state(
            acc["closed"],
            make_bundle(current["first_ms"], at_ms, current["count"] + count),
        )
        with_new_bundle = make_state(
            get_all_bundles(acc), make_bundle(at_ms, at_ms, count)
        )
        return F.when(at_ms - current["first_ms"] <= window_ms, extended).otherwise(
            with_new_bundle
        )

    def merge_chunk(acc: Column, chunk_start: Column) -> Column:
        chunk_state = make_state(
            F.array().cast(f"array<{_BUNDLE_TYPE}>"), acc["current"]
        )
        return F.aggregate(
            F.slice("instants", chunk_start, _CHUNK_SIZE),
            chunk_state,
            merge_timestamp,
            lambda chunk: make_state(
                F.concat(acc["closed"], F.array(chunk["closed"])), chunk["current"]
            ),
        )

    def flatten_chunks(acc: Column) -> Column:
        return get_all_bundles(make_state(F.flatten(acc["closed"]), acc["current"]))

    grouped = timestamps.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("at_ms", "count"))).alias("instants")
    )
    earliest_ms = F.col("instants")[0]["at_ms"]
    initial_state = make_state(
        F.array().cast(f"array<array<{_BUNDLE_TYPE}>>"),
        make_bundle(earliest_ms, earliest_ms, F.lit(0)),
    )
    chunk_starts = F.sequence(F.lit(1), F.size("instants"), F.lit(_CHUNK_SIZE))
    return grouped.select(
        key,
        F.inline_outer(
            F.aggregate(chunk_starts, initial_state, merge_chunk, flatten_chunks)
        ),
    )


def _bundle_by_pointer_jumping(
    timestamps: DataFrame, key: str, window_ms: int
) -> DataFrame:
    bundle_starts = Timed(
        _find_bundle_starts(timestamps, key, window_ms), "at_ms", "at_ms"
    )
    assigned = join_as_of_backward(
        Timed(timestamps, "at_ms", "at_ms"), bundle_starts, key, first_ms=F.col("at_ms")
    )
    return assigned.groupBy(key, "first_ms").agg(
        F.max("at_ms").alias("last_ms"), F.sum("count").alias("count")
    )


def _find_bundle_starts(timestamps: DataFrame, key: str, window_ms: int) -> DataFrame:
    """Find bundle starts by repeatedly hopping to the first timestamp past the window, from each key's earliest.

    After ``n`` iterations, the first ``2**n`` bundle starts are marked and every hop spans ``2**n`` bundles.
    """
    probes = Timed(
        timestamps.withColumn("beyond_ms", F.col("at_ms") + window_ms + 1),
        "beyond_ms",
        "at_ms",
    )
    hops = join_as_of_forward(
        probes, Timed(timestamps, "at_ms", "at_ms"), key, hop_ms=F.col("at_ms")
    ).select(
        key, "at_ms", "hop_ms", (F.col("at_ms") == F.col("earliest_ms")).alias("opens")
    )
    while True:
        hops = materialize(hops, "hops")
        active_hops = hops.filter(F.col("hop_ms").isNotNull())
        new_starts = active_hops.filter("opens").select(
            key, F.col("hop_ms").alias("at_ms"), F.lit(True).alias("reached")
        )
        if new_starts.isEmpty():
            return hops.filter("opens")
        second_hops = active_hops.select(
            key, F.col("at_ms").alias("hop_ms"), F.col("hop_ms").alias("double_hop_ms")
        )
        hops = (
            hops.join(second_hops, [key, "hop_ms"], "left")
            .join(new_starts, [key, "at_ms"], "left")
            .select(
                key,
                "at_ms",
                F.col("double_hop_ms").alias("hop_ms"),
                F.coalesce("reached", "opens").alias("opens"),
            )
        )
