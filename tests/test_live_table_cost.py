"""Test that micro-batch shuffle and rewrite costs scale with the affected rows rather than the table size."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from sandglass.functions.clock import DAY_MS, MAX_TIMESTAMP_MS, HOUR_MS
from sandglass.operators import semi_join
from sandglass.operators.changes import LOG_COLUMNS, to_change_log
from sandglass.period import END_MS
from sandglass.plans import live_sql
from sandglass.sources.outputs import OutputFolder
from sandglass.streaming import record_log
from sandglass.streaming.boards import Countdown, RefreshAnswers
from sandglass.streaming.monitors import MissedAlarms
from sandglass.streaming.service import DeadlineService
from sandglass.streaming.tables import DueLoad, RequestIntake
from sandglass.streaming.wall_clock import WallClockExpiries
from tests.support import (
    T,
    assert_matches_sql,
    append_input_file,
    drop,
    create_input_df,
    message,
    get_physical_plan,
    request,
    rows_of,
    save,
    count_scanned_rows,
    count_shuffled_rows,
    write_tables,
)

N_RECORDS = 200_000
UPDATED_IDS = range(0, N_RECORDS, 400)

# Each ID's rows are shuffled several times: for deduplication, lookup, sorting and the bucketed write.
# The total for a batch is still less than the row count of a single bucket.
SHUFFLED_ROWS_PER_ID = 30


@pytest.fixture
def nothing_is_small(spark):
    """Disable automatic broadcast joins, since production tables would be too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def append_update_batch(input_dir):
    append_input_file(
        input_dir,
        "deadline_changes",
        [save(n, 0, HOUR_MS, deadline_id=n) for n in UPDATED_IDS],
    )
    append_input_file(
        input_dir,
        "requests",
        [request(n, (2024, 10, 10, 1, 0), deadline_id=n) for n in UPDATED_IDS],
    )
    append_input_file(
        input_dir,
        "refreshes",
        [
            message(n, 5, "boot" if n % 800 else "refresh", n, device_id=n)
            for n in UPDATED_IDS
        ],
    )


def add_changes(output, deadlines, *changes):
    log_df = to_change_log(
        create_input_df(output.spark, "deadline_changes", changes)
    ).select(*LOG_COLUMNS)
    with output.commit() as commit:
        record_log.RecordLog(commit, deadlines).add(log_df, keep=~F.col("is_delete"))
    return output.locate("records")


def measure_read_amplification(spark, tmp_path, job, n_rows):
    """Process all feeds as one batch and return the ratio of scanned rows to the ``n_rows`` input rows."""
    return (
        count_scanned_rows(
            spark, tmp_path, lambda: job.take_delivery(job.sources, MAX_TIMESTAMP_MS)
        )
        / n_rows
    )


def make_edge_case_messages():
    """Return duplicated messages covering a null deadline ID, kind or device, and a late arrival."""
    return 2 * [
        message(-1, 5, "update"),
        message(-2, 5, "boot", deadline_id=7),
        message(-3, 5, None, deadline_id=1),
        message(-4, 5, "boot", device_id=None),
        message(-5, 5, "refresh", deadline_id=1, delay=2 * HOUR_MS),
    ]


def make_edge_case_changes():
    """Return duplicated changes: upserts with a null device, label or target, and a late-arriving delete."""
    return 2 * [
        save(-1, 1, 1_000, label=None, deadline_id=11, device_id=None),
        (-2, T + 1, 12, "upsert", None, "TRIP", 10, T + 1),
        drop(-3, 2, deadline_id=11, delay=2 * HOUR_MS),
    ]


def look_up(output, deadlines, deadline_id):
    with output.commit() as commit:
        return record_log.RecordLog(commit, deadlines).about(
            create_input_df(output.spark, "roster", [(deadline_id, 10)])
        )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    ("make_job", "table", "n_rows"),
    [
        (
            partial(DeadlineService, with_alarm_modes=True),
            "boards",
            3 * len(UPDATED_IDS),
        ),
        (RefreshAnswers, "answers", len(UPDATED_IDS)),
        (Countdown, "boards", 2 * len(UPDATED_IDS)),
        (DueLoad, "due_dates", 2),
        (
            partial(WallClockExpiries, clock=lambda: T + DAY_MS),
            "announcements",
            len(UPDATED_IDS),
        ),
    ],
    ids=["service", "answers", "countdown", "due load", "wall clock"],
)
def test_batch_shuffles_only_records_for_affected_ids(
    spark, tmp_path, make_job, table, n_rows
):
    ids = range(N_RECORDS)
    input_dir = write_tables(
        tmp_path,
        deadlines=[(n, T + 9 * DAY_MS, "") for n in ids],
        roster=[(n, n) for n in ids],
    )
    job = make_job(spark, input_dir)
    job.catch_up()
    append_update_batch(input_dir)
    shuffled_rows = count_shuffled_rows(
        spark, tmp_path, lambda: job.take_delivery(job.sources, T + DAY_MS)
    )
    assert len(UPDATED_IDS) <= shuffled_rows <= SHUFFLED_ROWS_PER_ID * len(UPDATED_IDS)
    assert job.output.read(table).count() == n_rows


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize(
    "make_job",
    [
        DeadlineService,
        RefreshAnswers,
        DueLoad,
        partial(WallClockExpiries, clock=lambda: T + DAY_MS),
    ],
    ids=["service", "answers", "due load", "wall clock"],
)
def test_batch_scans_table_once_despite_hot_key_sampling(spark, tmp_path, make_job):
    input_dir = write_tables(
        tmp_path, deadlines=[(n, T + 9 * DAY_MS, "") for n in range(N_RECORDS)]
    )
    job = make_job(spark, input_dir)
    job.catch_up()
    append_update_batch(input_dir)
    scanned_rows = count_scanned_rows(
        spark, tmp_path, lambda: job.take_delivery(job.sources, T + DAY_MS)
    )
    assert N_RECORDS <= scanned_rows < 1.2 * N_RECORDS


def test_service_does_not_rescan_requests_for_other_feeds(spark, tmp_path):
    one_am = (2024, 10, 10, 1, 0)
    invalid_requests = [request(n, one_am, deadline_id=None) for n in range(5_000)]
    input_dir = write_tables(
        tmp_path,
        requests=invalid_requests
        + 2 * [request(-1, one_am, label=None), request(-2, one_am, zone=None)],
        removal_feed=2 * [(1, T + 1, 2, 10, T + 1), (2, T + 1, None, 10, T + 1)],
        refreshes=make_edge_case_messages(),
        host_messages=make_edge_case_messages(),
        roster=[(1, 10), (2, 10)],
    )
    job = DeadlineService(spark, input_dir, until_ms=END_MS)
    assert measure_read_amplification(spark, tmp_path, job, len(invalid_requests)) < 11
    assert_matches_sql(
        job.output.read("boards"),
        input_dir,
        live_sql.DEADLINE_SERVICE_STREAM,
        may_be_empty=False,
    )
    assert job.output.read("rejected_requests").count() == len(invalid_requests) + 1
    assert rows_of(job.output.read("rejected_removals"), "removal_id") == [(2,)]


def test_refresh_answers_does_not_rescan_one_feed_for_the_other(spark, tmp_path):
    changes = [save(n, n, HOUR_MS, deadline_id=n % 10) for n in range(3_000)]
    refreshes = [message(n, n, "refresh", deadline_id=n % 20) for n in range(2_000)]
    input_dir = write_tables(
        tmp_path,
        deadline_changes=changes + make_edge_case_changes(),
        refreshes=refreshes + make_edge_case_messages(),
        roster=[(1, 10), (11, 10), (12, 10)],
    )
    job = RefreshAnswers(spark, input_dir)
    assert (
        measure_read_amplification(spark, tmp_path, job, len(changes) + len(refreshes))
        < 9
    )
    assert_matches_sql(
        job.output.read("answers"),
        input_dir,
        live_sql.REFRESH_ANSWERS_STREAM,
        may_be_empty=False,
    )


def test_missed_alarms_does_not_rescan_non_alarm_messages(spark, tmp_path):
    non_alarm_messages = [
        message(n, 1_500 + n, "refresh", deadline_id=2) for n in range(5_000)
    ]
    alarms = [
        message(-6, 1_500, "target_reached", deadline_id=1),
        message(-7, 1_500, "target_reached"),
        message(-8, 1_500, "target_reached", deadline_id=3, delay=2 * HOUR_MS),
    ]
    input_dir = write_tables(
        tmp_path,
        deadline_changes=[save(n, 0, 1_000, deadline_id=n) for n in (1, 2, 3)]
        + make_edge_case_changes(),
        refreshes=non_alarm_messages + 2 * alarms + make_edge_case_messages(),
    )
    job = MissedAlarms(spark, input_dir, until_ms=END_MS)
    assert measure_read_amplification(spark, tmp_path, job, len(non_alarm_messages)) < 6
    assert rows_of(job.output.read("alerts"), "deadline_id", "device_id") == [
        (2, 10),
        (3, 10),
        (11, None),
    ]
    assert_matches_sql(
        job.output.read("alerts"), input_dir, live_sql.MISSED_ALARM_STREAM
    )
    assert rows_of(job.output.read("late"), "row_key") == [(-8,), (-5,), (-3,)]


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("make_job", [DeadlineService, RequestIntake])
def test_deduplicates_across_batches_without_shuffling_ingested_rows(
    spark, tmp_path, make_job
):
    requests = [request(n, (2024, 12, 1, 1, 0), deadline_id=n) for n in range(20_000)]
    input_dir = write_tables(tmp_path, requests=requests[1:])
    job = make_job(spark, input_dir)
    job.take_delivery(job.sources, T + DAY_MS)
    append_input_file(input_dir, "requests", requests[:3])
    assert (
        count_shuffled_rows(
            spark, tmp_path, lambda: job.take_delivery(job.sources, T + 2 * DAY_MS)
        )
        < 100
    )
    assert sorted(row.seq for row in job.output.read("changes").collect()) == list(
        range(len(requests))
    )


def test_bucket_is_compacted_only_when_updates_reach_base_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(record_log, "MAX_BUCKETS", 1)
    monkeypatch.setattr(record_log, "UPDATES_PER_FOLD", 2)
    output = OutputFolder(spark, tmp_path)
    deadlines = create_input_df(
        spark, "deadlines", [(n, T + n, "") for n in range(5_000)]
    )
    commit_changes = partial(add_changes, output, deadlines)
    [base_folder] = commit_changes()
    for n in range(6):
        folders = commit_changes(drop(n, n, deadline_id=n))
        assert folders[0] == base_folder and len(folders) <= 3
    assert record_log.read_records(output).count() == 4_994
    for first_seq in (10_000, 20_000, 30_000):
        folders = commit_changes(
            *(
                save(first_seq + n, first_seq + n, n, deadline_id=n)
                for n in range(6, 5_000)
            )
        )
    assert base_folder not in folders and output.read("records").count() == 4_994


def test_changes_are_written_with_one_shuffle_and_one_file_per_bucket(spark, tmp_path):
    output = OutputFolder(spark)
    deadlines = create_input_df(spark, "deadlines", [])
    changes = [save(n, 0, HOUR_MS, deadline_id=n) for n in UPDATED_IDS]
    assert count_shuffled_rows(
        spark, tmp_path, lambda: add_changes(output, deadlines, *changes)
    ) == len(changes)
    assert (
        len(output.read("records").inputFiles()) == len(output.locate("records")) == 8
    )


@pytest.mark.parametrize(("before", "after"), [(3, 8), (8, 3)], ids=["more", "fewer"])
def test_table_is_rebucketed_once_when_bucket_count_changes(
    spark, monkeypatch, before, after
):
    output = OutputFolder(spark)
    deadlines = create_input_df(
        spark, "deadlines", [(n, T + n, "") for n in range(100)]
    )
    monkeypatch.setattr(record_log, "MAX_BUCKETS", before)
    add_changes(output, deadlines)
    add_changes(
        output, deadlines, drop(1, 0, deadline_id=0), save(2, 0, 500, deadline_id=1)
    )

    monkeypatch.setattr(record_log, "MAX_BUCKETS", after)
    assert rows_of(look_up(output, deadlines, 1), "target_ms") == [(T + 1,), (T + 500,)]
    rebucketed_folders = add_changes(output, deadlines, drop(3, 0, deadline_id=2))
    assert len(rebucketed_folders) == len(output.read("records").inputFiles()) == after
    expected = [(1, T + 500), *((n, T + n) for n in range(3, 100))]
    assert rows_of(output.read("records"), "deadline_id", "target_ms") == expected
    result_df = look_up(output, deadlines, 1)
    assert (
        rows_of(result_df, "target_ms") == [(T + 500,)]
        and len(result_df.inputFiles()) == 1
    )
    assert (
        add_changes(output, deadlines, drop(4, 0, deadline_id=3))[:-1]
        == rebucketed_folders
    )


def test_buffered_messages_count_towards_broadcast_size(spark, tmp_path, monkeypatch):
    row_bounds = []

    def rows_of_keys_spy(table, batch, key, batch_rows):
        row_bounds.append(batch_rows)
        return semi_join.rows_of_keys(table, batch, key, batch_rows)

    monkeypatch.setattr("sandglass.streaming.boards.rows_of_keys", rows_of_keys_spy)
    monkeypatch.setattr(semi_join, "MAX_BROADCAST_ROWS", 20)
    boot_messages = [message(n, n, "boot", device_id=n) for n in range(30)]
    input_dir = write_tables(
        tmp_path, roster=[(n, n) for n in range(100)], refreshes=boot_messages
    )
    job = RefreshAnswers(spark, input_dir)
    job.catch_up()
    append_input_file(
        input_dir, "refreshes", [message(30, HOUR_MS, "boot", device_id=30)]
    )
    job.take_delivery(job.sources, T + DAY_MS)
    assert row_bounds == [30, 31]
    assert rows_of(job.output.read("answers"), "deadline_id") == [
        (n,) for n in range(31)
    ]


@pytest.mark.usefixtures("nothing_is_small")
def test_batch_too_large_to_broadcast_prefilters_table_before_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(semi_join, "MAX_BROADCAST_ROWS", 200)
    table_df = spark.range(-50_000, 50_000).select(
        F.lit("kept").alias("value"), F.nullif("id", F.lit(0)).alias("key")
    )
    result_df = semi_join.rows_of_keys(
        table_df, table_df.filter("key % 100 = 0 OR key IS NULL"), "key"
    )
    assert get_physical_plan(result_df).count(
        "BroadcastExchange"
    ) == 1 and "SortMergeJoin" in get_physical_plan(result_df)
    assert count_shuffled_rows(spark, tmp_path, result_df.collect) < 6_000
    assert rows_of(result_df) == [
        ("kept", key) for key in range(-50_000, 50_000, 100) if key
    ]
