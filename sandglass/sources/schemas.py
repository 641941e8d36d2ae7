"""Fixed schemas for the input tables. Every ``_ms`` column is in epoch milliseconds.

In each feed, the first column is the deduplication key: rows that share it are redelivered duplicates.
``received_ms`` is the time the row first arrived.
"""

from typing import NamedTuple

from pyspark.sql.types import StructType

SCHEMAS = {
    # One row per device, with its latest known state.
    "devices": "device_id bigint, zone_name string, api_level int, exact_allowed boolean",
    # One row per active deadline ID, with the device that displays it.
    "roster": "deadline_id bigint, device_id bigint",
    # Snapshot with one row per stored record, taken before the first row of deadline_changes.
    "deadlines": "deadline_id bigint, target_ms bigint, label string",
    # Change data capture (CDC) feed for the store; op is 'upsert' or 'delete'.
    "deadline_changes": (
        "seq bigint, event_ms bigint, deadline_id bigint, op string, target_ms bigint, label string, "
        "device_id bigint, received_ms bigint"
    ),
    # Feed of unvalidated form submissions.
    "requests": (
        "seq bigint, event_ms bigint, deadline_id bigint, local_year int, local_month int, local_day int, "
        "local_hour int, local_minute int, zone_name string, raw_label string, received_ms bigint"
    ),
    # Feed of deadline IDs that a host reports as removed.
    "removals": "removal_id bigint, event_ms bigint, deadline_id bigint, device_id bigint",
    # The removals feed with the arrival times that streaming jobs require.
    "removal_feed": "removal_id bigint, event_ms bigint, deadline_id bigint, device_id bigint, received_ms bigint",
    # Feed of messages asking a device to refresh its displayed deadlines.
    "refreshes": (
        "refresh_id bigint, as_of_ms bigint, deadline_id bigint, kind string, device_id bigint, received_ms bigint"
    ),
    # Feed of refresh messages on the devices that send requests and removals.
    "host_messages": (
        "message_id bigint, as_of_ms bigint, deadline_id bigint, kind string, device_id bigint, received_ms bigint"
    ),
    # Feed of edit form open events.
    "form_opens": "open_id bigint, event_ms bigint, deadline_id bigint, zone_name string",
    # Feed of per-device key-value store snapshots.
    "store_dumps": (
        "dump_id bigint, dumped_ms bigint, device_id bigint, "
        "entries array<struct<entry_key string, long_value bigint, text_value string>>"
    ),
    # The sales order columns needed to derive a due date. o_orderdate has no time zone, so reading
    # it as a timestamp interprets it as UTC regardless of the session time zone.
    "orders": "o_orderkey bigint, o_orderstatus string, o_orderdate timestamp, o_orderpriority string",
}


def column_names(table: str) -> list[str]:
    """Return an input table's column names in schema order."""
    return StructType.fromDDL(SCHEMAS[table]).names


class FeedColumns(NamedTuple):
    """Names of a feed's key, event time and arrival time columns."""

    key: str
    event: str
    arrival: str = "received_ms"


# Feeds consumed by streaming jobs.
FEED_COLUMNS = {
    "deadline_changes": FeedColumns("seq", "event_ms"),
    "requests": FeedColumns("seq", "event_ms"),
    "removal_feed": FeedColumns("removal_id", "event_ms"),
    "refreshes": FeedColumns("refresh_id", "as_of_ms"),
    "host_messages": FeedColumns("message_id", "as_of_ms"),
}
