"""Conversion and reconciliation between the deadline table and the entries in a device's key-value store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandglass.functions.store_keys import (
    LABEL_PREFIX,
    TARGET_PREFIX,
    entry_key,
    parse_key_id,
    classify_invalid_key,
)
from sandglass.operators.as_of import Timed
from sandglass.operators.fan_out import fan_out_to_device_ids
from sandglass.operators.records import lookup_as_of, with_store_defaults
from sandglass.sources.scratch import materialize

DUMP_COLUMNS = ("dump_id", "dumped_ms", "device_id")
ENTRY_COLUMNS = ("entry_key", "long_value", "text_value")

# A list must fit in one row, which Spark limits to 2 GiB. The overhead is an entry's size excluding its strings.
MAX_LIST_BYTES = 2**31
ENTRY_OVERHEAD_BYTES = 56


def get_latest_per_device(store_dumps: DataFrame) -> DataFrame:
    """Return the latest dump for each device, even if it is empty."""
    latest = F.max_by(F.struct(*store_dumps.columns), F.struct("dumped_ms", "dump_id"))
    return store_dumps.groupBy("device_id").agg(latest.alias("last")).select("last.*")


def explode_entries(store_dumps: DataFrame) -> DataFrame:
    """Return one row per entry, with its list ``position`` and the ``deadline_id`` parsed from its key, if any."""
    exploded = store_dumps.select(
        *DUMP_COLUMNS, F.posexplode("entries").alias("position", "entry")
    )
    return exploded.select(*DUMP_COLUMNS, "position", "entry.*").withColumn(
        "deadline_id", parse_key_id(F.col("entry_key"))
    )


def decode(entries: DataFrame) -> DataFrame:
    """Return one record per dump and id, keeping the last of duplicate keys and defaulting missing fields."""
    is_target = F.col("entry_key").startswith(TARGET_PREFIX)
    records = (
        entries.filter(F.col("deadline_id").isNotNull())
        .groupBy(*DUMP_COLUMNS, "deadline_id")
        .agg(
            F.max_by("long_value", F.when(is_target, F.col("position"))).alias(
                "target_ms"
            ),
            F.max_by("text_value", F.when(~is_target, F.col("position"))).alias(
                "label"
            ),
        )
    )
    return with_store_defaults(records)


def get_invalid_entries(entries: DataFrame) -> DataFrame:
    """Return the entries whose key does not parse to a deadline id, each with a ``reason``."""
    invalid_entries = entries.filter(F.col("deadline_id").isNull()).drop("deadline_id")
    return invalid_entries.withColumn(
        "reason", classify_invalid_key(F.col("entry_key"))
    )


def encode(deadlines: DataFrame, roster: DataFrame) -> DataFrame:
    """Encode each record as two entries with its ``device_id``, which is null for ids not in the roster."""
    with_device = deadlines.join(roster, "deadline_id", "left")
    return with_device.select(
        "deadline_id",
        "device_id",
        _encode_record_entries(F.col("target_ms"), F.col("label")),
    )


def collect_device_lists(entries: DataFrame) -> DataFrame:
    """Collect encoded entries into one sorted list per device.

    Raises ``ValueError`` with the device id if a list would exceed the row size limit; see :func:`split_device_lists`.
    """
    by_device = entries.filter(F.col("device_id").isNotNull()).groupBy("device_id")
    entry_bytes = (
        F.octet_length("entry_key")
        + F.zeroifnull(F.octet_length("text_value"))
        + ENTRY_OVERHEAD_BYTES
    )
    if (
        oversized := by_device.agg(F.sum(entry_bytes).alias("size"))
        .filter(F.col("size") > MAX_LIST_BYTES)
        .first()
    ):
        raise ValueError(
            f"The store of device {oversized.device_id} does not fit in one row; set records_per_list."
        )
    return by_device.agg(_collect_sorted_entries())


def split_device_lists(
    entries: DataFrame, roster: DataFrame, records_per_list: int
) -> DataFrame:
    """Like :func:`collect_device_lists`, but split the list of a device with over ``records_per_list`` active ids.

    Each list is identified by ``part``, and a record's two entries share a part. Other devices have only part 0.
    """
    part_counts = roster.groupBy("device_id").agg(
        F.ceil(F.count("*") / records_per_list).alias("n_parts")
    )
    # Materialize so that Spark knows this side is small and avoids shuffling the entries by device for the join.
    oversized = materialize(
        part_counts.filter(F.col("n_parts") > 1), "oversized-devices"
    )
    part = F.pmod(F.xxhash64("deadline_id"), F.coalesce("n_parts", F.lit(1)))
    return (
        entries.filter(F.col("device_id").isNotNull())
        .join(oversized, "device_id", "left")
        .groupBy("device_id", part.cast("int").alias("part"))
        .agg(_collect_sorted_entries())
    )


def reconcile(store_dumps: DataFrame, roster: DataFrame, log: DataFrame) -> DataFrame:
    """Return mismatches between each dump and the log as of the dump time, for ids it contains or should contain.

    ``finding`` is ``missing`` if the record is only in the log, ``extra`` if only in the dump, otherwise ``differs``.
    """
    dumps = store_dumps.filter(F.col("entries").isNotNull())
    entries = explode_entries(dumps)
    join_keys = [*DUMP_COLUMNS, "deadline_id"]
    dump_records = decode(entries).select(
        *join_keys, F.struct("target_ms", "label").alias("held")
    )
    expected_ids = fan_out_to_device_ids(dumps.select(*DUMP_COLUMNS).distinct(), roster)
    skew_proxy = entries.select(*join_keys).unionByName(expected_ids.crowded)
    joined = lookup_as_of(
        Timed(
            dump_records.join(expected_ids.rows, join_keys, "full"),
            "dumped_ms",
            "dump_id",
            skew_proxy,
        ),
        log,
    )
    in_dump = F.col("held").isNotNull()
    in_log = F.col("has_record")
    finding = (
        F.when(in_log & ~in_dump, "missing")
        .when(in_dump & ~in_log, "extra")
        .when(F.col("held") != F.struct("target_ms", "label"), "differs")
    )
    return joined.select(
        "dump_id",
        "device_id",
        "deadline_id",
        finding.alias("finding"),
        F.col("held.target_ms").alias("dump_target_ms"),
        F.col("held.label").alias("dump_label"),
        F.when(in_log, F.col("target_ms")).alias("log_target_ms"),
        F.when(in_log, F.col("label")).alias("log_label"),
    ).filter(F.col("finding").isNotNull())


def repairs(
    latest_dumps: DataFrame, roster: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the entries to ``put`` or ``remove`` to bring each device's dumped store in sync with ``records``.

    Covers the ids in the store and those that the roster assigns to its device. Ids that the roster
    assigns to another device are removed. Dumps with null ``entries`` carry no information and are skipped.
    """
    dumps = latest_dumps.filter(F.col("entries").isNotNull())
    record = F.struct("target_ms", "label")
    join_keys = ["device_id", "dump_id", "deadline_id"]
    dump_records = decode(explode_entries(dumps)).select(
        *join_keys, record.alias("held")
    )
    joined = (
        dump_records.join(
            dumps.join(roster, "device_id").select(*join_keys), join_keys, "full"
        )
        .join(roster.withColumnRenamed("device_id", "owner_id"), "deadline_id", "left")
        .join(
            records.select("deadline_id", record.alias("record")), "deadline_id", "left"
        )
    )
    expected = F.when(
        F.coalesce("owner_id", "device_id") == F.col("device_id"), F.col("record")
    )
    action = F.when(expected.isNull(), "remove").otherwise("put")
    return joined.filter(~expected.eqNullSafe(F.col("held"))).select(
        "device_id",
        "dump_id",
        action.alias("action"),
        _encode_record_entries(expected["target_ms"], expected["label"]),
    )


def _collect_sorted_entries() -> Column:
    return F.sort_array(F.collect_list(F.struct(*ENTRY_COLUMNS))).alias("entries")


def _encode_record_entries(target_ms: Column, label: Column) -> Column:
    """Generate the target and label entry rows for the record identified by ``deadline_id``."""
    target_key, label_key = (
        entry_key(prefix, F.col("deadline_id"))
        for prefix in (TARGET_PREFIX, LABEL_PREFIX)
    )
    return F.stack(
        F.lit(2), target_key, target_ms, F.lit(None), label_key, F.lit(None), label
    ).alias(*ENTRY_COLUMNS)
