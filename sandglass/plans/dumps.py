"""Jobs that import, export, reconcile and repair records in device key-value stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandglass.functions.clock import MAX_TIMESTAMP_MS
from sandglass.operators import dumps
from sandglass.operators.records import RECORD_COLUMNS, snapshot
from sandglass.plans.inputs import read_full_log
from sandglass.sources.inputs import read_table, read_tables
from sandglass.sources.outputs import OutputFolder, publish
from sandglass.sources.scratch import materialize


def import_store_dumps(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode deadline records from each device's latest key-value dump.

    Writes and returns ``device_records``, with one row per device and id. Entries with null, unrecognized or
    malformed keys are written to ``quarantine``.
    """
    latest_dumps = dumps.get_latest_per_device(
        read_table(spark, input_dir, "store_dumps")
    )
    entries = materialize(dumps.explode_entries(latest_dumps), "entries")
    with OutputFolder(spark, output_dir).commit() as commit:
        device_records = commit.replace(
            "device_records", dumps.decode(entries).select("device_id", *RECORD_COLUMNS)
        )
        commit.replace("quarantine", dumps.get_invalid_entries(entries))
    return device_records.result()


def export_store_entries(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    records_per_list: int = 0,
) -> DataFrame:
    """Export the deadline table in the device key-value format, for example to restore devices.

    Writes ``device_stores``, with one list of entries per device, and ``unlisted_entries``, for ids not in
    the roster. Returns all written entries, two per record. If ``records_per_list`` is positive, the entries
    of a device with more ids than that are split into numbered lists.
    """
    deadlines, roster = read_tables(spark, input_dir, "deadlines", "roster")
    entries = dumps.encode(deadlines, roster)
    should_split = records_per_list > 0
    device_lists = (
        dumps.split_device_lists(entries, roster, records_per_list)
        if should_split
        else dumps.collect_device_lists(entries)
    )
    output = OutputFolder(spark, output_dir)
    with output.commit() as commit:
        commit.replace("device_stores", device_lists)
        commit.replace(
            "unlisted_entries",
            entries.filter(F.col("device_id").isNull()).select(*dumps.ENTRY_COLUMNS),
        )
    device_entries = output.read("device_stores").select(
        "device_id", F.inline("entries")
    )
    all_entries = device_entries.unionByName(
        output.read("unlisted_entries"), allowMissingColumns=True
    )
    return all_entries.select("entry_key", "device_id", "long_value", "text_value")


def reconcile_store_dumps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile each device store dump against the change feed as of the dump time.

    Returns one row per dump and id whose record is missing, extra or different in the dump, with the values
    from both sides.
    """
    store_dumps, roster = read_tables(spark, input_dir, "store_dumps", "roster")
    return dumps.reconcile(store_dumps, roster, read_full_log(spark, input_dir)).drop(
        "device_id"
    )


def repair_device_stores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of_ms: int = MAX_TIMESTAMP_MS,
) -> DataFrame:
    """Compute the put and remove operations that sync each device's latest dump with the change log.

    The target state is the snapshot as of ``as_of_ms``, by default the end of the log, so repairs do not
    revert changes made since the dump. Ids that belong to another device are removed. Writes ``repairs``.
    """
    store_dumps, roster = read_tables(spark, input_dir, "store_dumps", "roster")
    latest_dumps = materialize(
        dumps.get_latest_per_device(store_dumps.filter(F.col("dumped_ms") <= as_of_ms)),
        "latest-dumps",
    )
    records = snapshot(read_full_log(spark, input_dir), as_of_ms)
    return publish(dumps.repairs(latest_dumps, roster, records), output_dir, "repairs")
