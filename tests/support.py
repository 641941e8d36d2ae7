"""Helpers for building small tables and comparing results. All rows built by the tests are synthetic."""

import inspect
import json
import uuid
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from sandglass.cli import JOBS
from sandglass.functions.clock import parse_epoch_ms
from sandglass.plans.live_sql import CLOCK_MS

T = parse_epoch_ms("2024-10-10")

LONG = pa.int64()
INT = pa.int32()
TEXT = pa.string()
ENTRY_TYPE = pa.struct({"entry_key": TEXT, "long_value": LONG, "text_value": TEXT})
LOCAL_FIELDS = ("local_year", "local_month", "local_day", "local_hour", "local_minute")

TABLE_SCHEMAS = {
    "devices": {
        "device_id": LONG,
        "zone_name": TEXT,
        "api_level": INT,
        "exact_allowed": pa.bool_(),
    },
    "roster": {"deadline_id": LONG, "device_id": LONG},
    "deadlines": {"deadline_id": LONG, "target_ms": LONG, "label": TEXT},
    "deadline_changes": {
        **{"seq": LONG, "event_ms": LONG, "deadline_id": LONG, "op": TEXT},
        **{"target_ms": LONG, "label": TEXT, "device_id": LONG, "received_ms": LONG},
    },
    "requests": {
        **{"seq": LONG, "event_ms": LONG, "deadline_id": LONG},
        **dict.fromkeys(LOCAL_FIELDS, INT),
        **{"zone_name": TEXT, "raw_label": TEXT, "received_ms": LONG},
    },
    "removals": {
        "removal_id": LONG,
        "event_ms": LONG,
        "deadline_id": LONG,
        "device_id": LONG,
    },
    "removal_feed": {
        "removal_id": LONG,
        "event_ms": LONG,
        "deadline_id": LONG,
        "device_id": LONG,
        "received_ms": LONG,
    },
    "host_messages": {
        **{"message_id": LONG, "as_of_ms": LONG, "deadline_id": LONG},
        **{"kind": TEXT, "device_id": LONG, "received_ms": LONG},
    },
    "refreshes": {
        **{"refresh_id": LONG, "as_of_ms": LONG, "deadline_id": LONG},
        **{"kind": TEXT, "device_id": LONG, "received_ms": LONG},
    },
    "form_opens": {
        "open_id": LONG,
        "event_ms": LONG,
        "deadline_id": LONG,
        "zone_name": TEXT,
    },
    "store_dumps": {
        "dump_id": LONG,
        "dumped_ms": LONG,
        "device_id": LONG,
        "entries": pa.list_(ENTRY_TYPE),
    },
    "orders": {
        "o_orderkey": LONG,
        "o_orderstatus": TEXT,
        "o_orderdate": pa.timestamp("us"),
        "o_orderpriority": TEXT,
    },
}


def save(seq, at, target, label="TRIP", deadline_id=1, device_id=10, delay=0):
    """Build an upsert row for the change feed. ``at`` and ``target`` are millisecond offsets from ``T``."""
    return (
        seq,
        T + at,
        deadline_id,
        "upsert",
        T + target,
        label,
        device_id,
        T + at + delay,
    )


def drop(seq, at, deadline_id=1, device_id=10, delay=0):
    """Build a delete row for the change feed. ``at`` is a millisecond offset from ``T``."""
    return (seq, T + at, deadline_id, "delete", None, None, device_id, T + at + delay)


def message(refresh_id, at, kind, deadline_id=None, device_id=10, delay=0):
    """Build a message feed row. ``at`` is a millisecond offset from ``T``."""
    return (refresh_id, T + at, deadline_id, kind, device_id, T + at + delay)


def request(seq, local_time, zone="UTC", label="TRIP", deadline_id=1, at=0, delay=0):
    """Build a form request row for ``(year, month, day, hour, minute)``. ``at`` is a millisecond offset from ``T``."""
    return (seq, T + at, deadline_id, *local_time, zone, label, T + at + delay)


def create_arrow_table(columns, rows):
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], pa.schema(columns)
    )


def create_input_df(spark, table, rows):
    """Create a DataFrame from tuples using the schema of the named input table."""
    return spark.createDataFrame(create_arrow_table(TABLE_SCHEMAS[table], rows))


def integers(spark, column_names, rows):
    """Create a DataFrame of bigint columns from tuples."""
    return spark.createDataFrame(
        create_arrow_table(dict.fromkeys(column_names.split(), LONG), rows)
    )


def append_input_file(input_dir, table, rows):
    """Append one Parquet file to an input table."""
    table_dir = Path(input_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(TABLE_SCHEMAS[table], rows),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def write_tables(input_dir, **tables):
    """Write all input tables to ``input_dir``. Omitted tables are written empty."""
    for table in TABLE_SCHEMAS:
        append_input_file(input_dir, table, tables.get(table, []))
    return str(input_dir)


def run_job(name, *args):
    """Run a job with its defaults. If it takes a clock, freeze it at the timestamp its SQL query assumes."""
    has_clock = "clock" in inspect.signature(JOBS[name]).parameters
    return JOBS[name](*args, **({"clock": lambda: CLOCK_MS} if has_clock else {}))


def rows_of(result, *columns):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    selected_df = result.select(*columns) if columns else result
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(spark, log_dir, action):
    """Count the shuffle records written by the Spark jobs in ``action``, using an event log stored in ``log_dir``."""
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in _collect_task_metrics(spark, log_dir, action)
    )


def count_scanned_rows(spark, log_dir, action):
    """Count the rows read from files by the Spark jobs in ``action``. See :func:`count_shuffled_rows`."""
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in _collect_task_metrics(spark, log_dir, action)
    )


def _collect_task_metrics(spark, log_dir, action):
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    log_name = f"events-{uuid.uuid4().hex}"
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), log_uri, conf
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    task_metrics = (
        json.loads(line).get("Task Metrics")
        for line in Path(log_dir, log_name).read_bytes().splitlines()
    )
    return [metrics for metrics in task_metrics if metrics]


def run_duckdb_query(input_dir, sql):
    """Run a DuckDB query against the tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(input_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result, input_dir, sql, may_be_empty=True):
    """Assert that a DataFrame has the same columns, types and rows as the result of a DuckDB query."""
    actual = result.toArrow()
    expected = run_duckdb_query(input_dir, sql)
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert may_be_empty or expected.num_rows
    actual_rows = _count_normalized_rows(actual)
    expected_rows = _count_normalized_rows(expected)
    assert (
        list(actual_rows - expected_rows)[:5],
        list(expected_rows - actual_rows)[:5],
    ) == ([], [])


def _count_normalized_rows(table):
    return Counter(
        tuple(
            f"{value:.10g}" if isinstance(value, float) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    )
