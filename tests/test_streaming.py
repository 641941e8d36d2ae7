"""Tests for streaming jobs across arbitrary micro-batch boundaries, restarts and idle sources."""

import inspect
import time
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from sandglass.functions.clock import (
    DAY_MS,
    MAX_TIMESTAMP_MS,
    HOUR_MS,
    MINUTE_MS,
    system_clock_ms,
)
from sandglass.functions.display import BoardTexts
from sandglass.operators import intake, records
from sandglass.operators.changes import build_full_log
from sandglass.period import END_MS
from sandglass.plans import live, live_sql
from sandglass.sources import outputs
from sandglass.sources.files import SharedFiles
from sandglass.sources.inputs import read_tables
from sandglass.streaming import record_log
from sandglass.streaming.boards import Countdown, RefreshAnswers
from sandglass.streaming.monitors import EditSessions, MissedAlarms
from sandglass.streaming.ordering import OutOfOrderError
from sandglass.streaming.replay import replay
from sandglass.streaming.service import DeadlineService
from sandglass.streaming.tables import DeadlineTable, DueLoad, RequestIntake
from sandglass.streaming.wall_clock import WallClockExpiries
from tests.awkward import generate_edge_case_tables
from tests.support import (
    T,
    assert_matches_sql,
    append_input_file,
    drop,
    create_input_df,
    message,
    request,
    rows_of,
    run_job,
    save,
    write_tables,
)

REPLAYS = [
    name
    for name, job in inspect.getmembers(live, inspect.isfunction)
    if job.__module__ == live.__name__
]

ONE_AM = (2024, 10, 10, 1, 0)


@pytest.fixture
def eager_housekeeping(monkeypatch):
    """Compact buckets and output folders every other batch to simulate a long-running job's periodic compaction."""
    monkeypatch.setattr(record_log, "UPDATES_PER_FOLD", 1)
    monkeypatch.setattr(outputs, "MAX_FOLDERS", 2)


def feed(job, **tables):
    for name, rows in tables.items():
        append_input_file(job.input_dir, name, rows)
    job.catch_up()


@pytest.mark.parametrize("name", REPLAYS)
def test_replay_recovers_from_failures_before_and_after_commit(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    create_text = SharedFiles.create_text
    last_commit = (
        "_commits/0000000001.json"
        if name == "wall_clock_expiry_stream"
        else "_commits/0000000002.json"
    )

    for is_committed in (False, True):

        def fail_on_last_commit(files, file_name, text, is_committed=is_committed):
            if file_name != last_commit or is_committed:
                create_text(files, file_name, text)
            if file_name == last_commit:
                raise OSError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(SharedFiles, "create_text", fail_on_last_commit)
            run_job(name, spark, awkward_dir, tmp_path)

    assert_matches_sql(
        run_job(name, spark, awkward_dir, tmp_path),
        awkward_dir,
        getattr(live_sql, name.upper()),
    )


@pytest.mark.usefixtures("eager_housekeeping")
@pytest.mark.parametrize(
    ("make_job", "table", "sql"),
    [
        (partial(Countdown, until_ms=END_MS), "boards", live_sql.COUNTDOWN_STREAM),
        (RefreshAnswers, "answers", live_sql.REFRESH_ANSWERS_STREAM),
        (
            partial(DeadlineService, until_ms=END_MS),
            "boards",
            live_sql.DEADLINE_SERVICE_STREAM,
        ),
        (
            partial(MissedAlarms, until_ms=END_MS),
            "alerts",
            live_sql.MISSED_ALARM_STREAM,
        ),
        (EditSessions, "sessions", live_sql.EDIT_SESSIONS_STREAM),
    ],
    ids=["countdown", "answers", "service", "missed alarms", "sessions"],
)
def test_output_is_independent_of_batch_boundaries_and_source_lag(
    spark, tmp_path, make_job, table, sql
):
    tables = generate_edge_case_tables(seed=11)
    input_dir = write_tables(
        tmp_path, roster=tables["roster"], deadlines=tables["deadlines"]
    )
    job = make_job(spark, input_dir)
    percent_delivered = [
        (0, 12, 31, 70, 100),
        (0, 28, 29, 88, 100),
        (0, 50, 50, 75, 100),
        (0, 9, 60, 95, 100),
    ]
    for batch in range(4):
        batch_rows = {}
        for name, percents in zip(job.feeds, percent_delivered, strict=False):
            rows = sorted(tables[name], key=lambda row: row[-1])
            batch_rows[name] = rows[
                len(rows)
                * percents[batch]
                // 100 : len(rows)
                * percents[batch + 1]
                // 100
            ]
        feed(job, **batch_rows)
    assert not job.output.read(table).isEmpty()
    job.advance_to(MAX_TIMESTAMP_MS)
    assert_matches_sql(job.output.read(table), input_dir, sql)


def test_countdown_accepts_rows_within_allowed_lateness_and_quarantines_the_rest(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path, deadlines=[(8, T + 9, "running"), (9, T, "reached")]
    )
    job = Countdown(spark, input_dir, stored_ms=T)
    clock_skewed = save(3, DAY_MS, 0, deadline_id=3, delay=HOUR_MS - DAY_MS)
    feed(
        job,
        deadline_changes=[
            save(1, 0, 1_000),
            save(2, 0, 1_000, deadline_id=2),
            clock_skewed,
        ],
    )
    assert rows_of(job.output.read("boards"), "cause", "seq") == [
        ("upsert", 1),
        ("upsert", 2),
    ]

    at_lateness_limit = drop(4, 1_500, delay=HOUR_MS)
    too_late = drop(5, 1_500, deadline_id=2, delay=HOUR_MS + 1)
    feed(
        job, deadline_changes=[save(1, 0, 1_000), at_lateness_limit, too_late, too_late]
    )
    job.advance_to(T + 2 * HOUR_MS)
    assert rows_of(job.output.read("boards"), "cause", "seq") == [
        ("delete", 4),
        ("expiry", -1),
        ("expiry", 2),
        *(("upsert", seq) for seq in (1, 2, 3)),
    ]
    assert rows_of(job.output.read("late"), "seq") == [(5,)]


def test_out_of_order_row_is_processed_once(spark, tmp_path):
    job = Countdown(spark, write_tables(tmp_path))
    feed(
        job, deadline_changes=[save(1, 0, MINUTE_MS), save(3, 2_000, 0, deadline_id=2)]
    )
    for _ in range(2):
        feed(job, deadline_changes=[drop(2, 1_000), save(1, 0, MINUTE_MS)])
    job.advance_to(MAX_TIMESTAMP_MS)
    assert rows_of(job.output.read("boards"), "cause", "seq") == [
        ("delete", 2),
        ("upsert", 1),
        ("upsert", 3),
    ]


def test_row_behind_watermark_fails_job_unless_quarantine_is_enabled(spark, tmp_path):
    job = Countdown(spark, write_tables(tmp_path))
    feed(job, deadline_changes=[save(2, DAY_MS, 0)])
    manifest_before = job.output.manifest()
    with pytest.raises(
        StreamingQueryException,
        match=f"{OutOfOrderError.__name__}: Row 1 of deadline_changes",
    ):
        feed(job, deadline_changes=[save(1, 0, 0)])
    assert job.output.manifest() == manifest_before
    Countdown(spark, job.input_dir, job.output.path, set_aside_overdue=True).catch_up()
    job.advance_to(MAX_TIMESTAMP_MS)
    assert (
        rows_of(job.output.read("boards"), "seq"),
        rows_of(job.output.read("late"), "seq"),
    ) == ([(2,)], [(1,)])


def test_unsorted_files_fail_incrementally_but_can_be_backfilled_before_streaming(
    spark, tmp_path
):
    changes = sorted(
        generate_edge_case_tables(seed=11)["deadline_changes"], key=lambda row: row[-1]
    )
    backfill_rows = changes[: len(changes) * 3 // 4]
    input_dir = write_tables(tmp_path)
    for offset in range(4):
        append_input_file(input_dir, "deadline_changes", backfill_rows[offset::4])
    with pytest.raises(StreamingQueryException, match=OutOfOrderError.__name__):
        Countdown(spark, input_dir).start(max_files_per_batch=1).awaitTermination()

    job = Countdown(spark, input_dir, until_ms=END_MS)
    replay(job)
    feed(job, deadline_changes=changes[len(backfill_rows) :])
    job.advance_to(MAX_TIMESTAMP_MS)
    assert_matches_sql(job.output.read("boards"), input_dir, live_sql.COUNTDOWN_STREAM)
    with pytest.raises(StreamingQueryException, match="declared ended"):
        feed(job, deadline_changes=[save(10**6, 400 * DAY_MS, 0)])


def test_alarm_offset_and_texts_are_configurable(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, deadline_changes=[save(1, 0, 1_000), drop(2, 1_200)]
    )
    boards_df = live.countdown_stream(
        spark, input_dir, alarm_offset_ms=199, texts=BoardTexts(reached_text="DONE")
    )
    assert rows_of(
        boards_df.filter("cause = 'expiry'"), "as_of_ms", "display_text"
    ) == [(T + 1_199, "DONE")]
    for job in (live.missed_alarm_stream, live.wall_clock_expiry_stream):
        assert rows_of(job(spark, input_dir, alarm_offset_ms=199), "fire_ms") == [
            (T + 1_199,)
        ]


def test_single_key_batch_reads_and_writes_one_bucket(spark, tmp_path):
    job = DueLoad(
        spark, write_tables(tmp_path, deadlines=[(n, T, "") for n in range(200)])
    )
    job.catch_up()
    initial_dirs = set(job.output.locate("records"))
    for seq in range(record_log.UPDATES_PER_FOLD + 1):
        feed(job, deadline_changes=[save(seq, seq, DAY_MS)])
    current_dirs = set(job.output.locate("records"))
    assert (
        len(current_dirs) == len(initial_dirs) == 8
        and len(current_dirs - initial_dirs) == 1
    )
    assert rows_of(job.output.read("due_dates"), "n_deadlines") == [(1,), (199,)]
    with job.output.commit() as commit:
        deadlines_df = job.table("deadlines")
        assert (
            len(
                record_log.RecordLog(commit, deadlines_df)
                .about(create_input_df(spark, "roster", [(1, 10)]))
                .inputFiles()
            )
            == 1
        )


def test_allowed_lateness_cannot_change_on_restart(spark, tmp_path):
    job = EditSessions(spark, write_tables(tmp_path))
    job.advance_to(T)
    with pytest.raises(ValueError, match="lateness"):
        EditSessions(spark, job.input_dir, job.output.path, lateness_ms=0).advance_to(
            T + 1
        )


def test_job_rejects_output_dir_owned_by_another_job(spark, tmp_path):
    job = DeadlineTable(spark, write_tables(tmp_path))
    job.catch_up()
    with pytest.raises(ValueError, match="DeadlineTable"):
        DueLoad(spark, job.input_dir, job.output.path)


def test_out_of_order_files_are_accepted_within_arrival_slack(spark, tmp_path):
    job = EditSessions(spark, write_tables(tmp_path), arrival_slack_ms=MINUTE_MS)
    feed(job, deadline_changes=[save(2, MINUTE_MS, 0)])
    feed(job, deadline_changes=[save(1, 0, 0), save(2, MINUTE_MS, 0)])
    job.advance_to(MAX_TIMESTAMP_MS)
    assert rows_of(job.output.read("sessions")) == [(10, T, T + MINUTE_MS, 2, 0)]


def test_late_row_merges_sessions_and_only_closed_sessions_are_written(spark, tmp_path):
    job = EditSessions(spark, write_tables(tmp_path))
    feed(
        job,
        deadline_changes=[
            save(1, 0, 0),
            save(2, HOUR_MS, 0),
            save(3, HOUR_MS + 1, 0, device_id=11),
        ],
    )
    feed(job, deadline_changes=[drop(4, 30 * MINUTE_MS, delay=HOUR_MS)])
    assert job.output.read("sessions").isEmpty()
    job.advance_to(T + 150 * MINUTE_MS + 1)
    assert rows_of(job.output.read("sessions")) == [(10, T, T + HOUR_MS, 2, 1)]


def test_intake_processes_each_request_once_regardless_of_lateness(spark, tmp_path):
    job = RequestIntake(spark, write_tables(tmp_path))
    on_time = [request(1, ONE_AM), request(2, ONE_AM, zone=None)]
    month_late = request(3, ONE_AM, delay=30 * DAY_MS)
    out_of_order = request(4, ONE_AM, at=-DAY_MS)
    for rows in (on_time, [*on_time, month_late], [*on_time, month_late, out_of_order]):
        feed(job, requests=rows)
    assert rows_of(job.output.read("changes"), "seq", "op") == [
        (1, "upsert"),
        (3, "upsert"),
        (4, "upsert"),
    ]
    assert rows_of(job.output.read("rejects"), "seq", "reason") == [(2, "INVALID_TIME")]


@pytest.mark.usefixtures("eager_housekeeping")
def test_stale_upsert_does_not_override_newer_upsert_or_delete(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, deadlines=[(1, T, "stored"), (3, T + DAY_MS, "stored")]
    )
    table_job = DeadlineTable(spark, input_dir)
    due_load_job = DueLoad(spark, input_dir)
    latest = [drop(5, 50), save(6, 50, DAY_MS, "new", deadline_id=2)]
    for rows in (
        latest,
        [save(1, 10, 99)],
        [save(2, 10, 99, deadline_id=2)],
        [save(3, 20, 99), *latest],
    ):
        feed(table_job, deadline_changes=rows)
        due_load_job.catch_up()
        assert rows_of(table_job.read(), "deadline_id", "label", "last_seq") == [
            (2, "new", 6),
            (3, "stored", None),
        ]
        assert [
            (str(day), count)
            for day, count in rows_of(due_load_job.output.read("due_dates"))
        ] == [("2024-10-11", 2)]


def test_service_writes_table_rejects_and_alarms(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        roster=[(1, 10), (2, 10), (3, 10)],
        deadlines=[(2, T + DAY_MS, "A"), (3, 5, "B")],
    )
    job = DeadlineService(spark, input_dir, stored_ms=T)
    feed(
        job,
        requests=[request(1, ONE_AM), request(2, ONE_AM, at=HOUR_MS)],
        removal_feed=[(3, T + 5, 2, 10, T + 5), (4, T + 5, None, 10, T + 5)],
        host_messages=[message(7, 9, "refresh", deadline_id=1)],
        refreshes=[message(7, 9, "boot")],
    )
    job.advance_to(T + DAY_MS)
    assert rows_of(job.read(), "deadline_id", "target_ms") == [(1, T + HOUR_MS), (3, 5)]
    scheduled_alarms = rows_of(
        job.output.read("alarms"), "cause", "source_id", "deadline_id"
    )
    assert scheduled_alarms == [
        ("message", 7, 1),
        ("message", 7, 1),
        ("stored", 2, 2),
        ("upsert", 1, 1),
    ]
    assert rows_of(job.output.read("rejected_requests"), "seq", "reason") == [
        (2, "NOT_FUTURE")
    ]
    assert rows_of(job.output.read("rejected_removals"), "removal_id", "reason") == [
        (4, "INVALID_ID")
    ]


def test_service_optionally_reports_alarm_modes(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "input",
        devices=[(10, "UTC", 30, None), (11, "UTC", 31, False), (12, "UTC", 31, None)],
        roster=[(1, 10), (2, 11), (3, 12)],
        deadlines=[(deadline_id, T + DAY_MS, "") for deadline_id in (2, 3, 4)],
        requests=[request(1, ONE_AM)],
    )
    live.deadline_service_stream(
        spark, input_dir, tmp_path / "output", with_alarm_modes=True, min_deliveries=1
    )
    alarms_df = outputs.read_output(spark, tmp_path / "output", "alarms")
    modes = rows_of(alarms_df, "deadline_id", "device_id", "alarm_mode")
    assert modes == [
        (1, 10, "exact"),
        (2, 11, "inexact"),
        (3, 12, "unknown"),
        (4, None, "unknown"),
    ]


def test_service_accounts_for_every_request_and_schedules_alarm_for_every_expiry(
    spark, data_root
):
    job = DeadlineService(spark, str(data_root / "sf0.01"), until_ms=END_MS)
    replay(job, is_final=True)
    requests_df, removals_df, deadlines_df = read_tables(
        spark, job.input_dir, "requests", "removals", "deadlines"
    )
    accepted_df = job.output.read("changes").filter("NOT is_delete")
    rejected_df = job.output.read("rejected_requests")
    assert sorted(rows_of(accepted_df, "seq") + rows_of(rejected_df, "seq")) == rows_of(
        requests_df.select("seq").distinct()
    )
    expected_df = records.current(
        build_full_log(
            deadlines_df, intake.to_changes(intake.validate(requests_df), removals_df)
        )
    )
    assert rows_of(job.read()) == rows_of(expected_df)
    expiries = set(
        rows_of(
            job.output.read("boards").filter("cause = 'expiry'"),
            "deadline_id",
            "as_of_ms",
        )
    )
    assert expiries and expiries <= set(
        rows_of(job.output.read("alarms"), "deadline_id", "fire_ms")
    )


@pytest.mark.usefixtures("eager_housekeeping")
def test_service_accepts_late_and_out_of_order_rows(spark, tmp_path):
    job = DeadlineService(spark, write_tables(tmp_path))
    feed(job, requests=[request(1, ONE_AM)])
    job.advance_to(T + 2_000)
    feed(job, removal_feed=[(5, T + 1_000, 1, 10, T + 1_000)])
    job.advance_to(T + DAY_MS)
    stale_request = request(2, ONE_AM, at=500)
    other_id_request = request(3, ONE_AM, deadline_id=2)
    feed(job, requests=[stale_request, other_id_request])
    job.advance_to(MAX_TIMESTAMP_MS)
    assert rows_of(job.read(), "deadline_id", "last_seq", "last_event_ms") == [
        (2, 3, T)
    ]
    assert rows_of(
        job.output.read("boards"), "as_of_ms", "cause", "source_id", "status"
    ) == [
        (T, "upsert", 1, "RUNNING"),
        (T + 1_000, "delete", 5, "UNCONFIGURED"),
        (T + DAY_MS - HOUR_MS, "upsert", 3, "REACHED"),
    ]
    assert rows_of(job.output.read("changes").filter("applied_ms IS NULL"), "seq") == [
        (2,)
    ]


def test_service_breaks_event_time_ties_by_arrival_order(spark, tmp_path):
    tomorrow = (2024, 10, 11, 0, 0)
    requests = [
        request(2, ONE_AM),
        request(1, tomorrow, label="LATE", delay=3 * HOUR_MS),
    ]
    removals = [(8, T, 1, 10, T), (7, T, 1, 10, T)]
    deadlines = [(5, T + 9, "STORED")]
    job = DeadlineService(
        spark,
        write_tables(
            tmp_path, requests=requests, removal_feed=removals, deadlines=deadlines
        ),
    )
    replay(job, is_final=True)
    assert rows_of(
        job.output.read("boards"), "as_of_ms", "cause", "feed", "source_id"
    ) == [
        (T, "delete", "removal_feed", 7),
        (T, "delete", "removal_feed", 8),
        (T, "upsert", "requests", 2),
        (T + 509, "expiry", "deadlines", 5),
        (T + 2 * HOUR_MS, "upsert", "requests", 1),
        (T + DAY_MS + 500, "expiry", "requests", 1),
    ]
    assert rows_of(job.read(), "label", "last_seq", "last_event_ms") == [
        ("LATE", 1, T),
        ("STORED", None, None),
    ]


@pytest.mark.usefixtures("eager_housekeeping")
def test_wall_clock_emits_each_expiry_once_across_restarts(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "input", deadlines=[(8, T + 5_000, "running"), (9, T, "reached")]
    )

    def run_at(elapsed_ms, *changes):
        job = WallClockExpiries(
            spark,
            input_dir,
            tmp_path / "output",
            stored_ms=T,
            clock=lambda: T + elapsed_ms,
        )
        feed(job, **({"deadline_changes": changes} if changes else {}))
        return [
            (key, ts - T)
            for key, ts in rows_of(
                job.output.read("announcements"), "deadline_id", "announced_ms"
            )
        ]

    first_upsert = save(1, 0, 1_000)
    assert run_at(100, first_upsert, save(2, 0, 1_000, deadline_id=2)) == []
    assert run_at(1_499, drop(3, 900, deadline_id=2)) == []
    assert run_at(1_500) == [(1, 1_500)]
    overdue_upsert = save(4, 0, 200, deadline_id=3)
    assert run_at(DAY_MS, first_upsert, overdue_upsert) == [
        (1, 1_500),
        (3, DAY_MS),
        (8, DAY_MS),
    ]


def test_wall_clock_fires_when_source_is_idle(spark, tmp_path):
    target_ms = system_clock_ms() + 6_000
    job = WallClockExpiries(
        spark, write_tables(tmp_path, deadlines=[(1, target_ms, "soon")])
    )
    job.catch_up()
    query = job.start(every="200 milliseconds")
    try:
        while (
            job.output.read("announcements").isEmpty()
            and system_clock_ms() < target_ms + MINUTE_MS
        ):
            time.sleep(0.2)
    finally:
        query.stop()
    [(fire_ms, announced_ms)] = rows_of(
        job.output.read("announcements"), "fire_ms", "announced_ms"
    )
    assert announced_ms >= fire_ms == target_ms + 500


def test_restart_rejects_options_incompatible_with_saved_state(
    spark, empty_dir, tmp_path
):
    Countdown(spark, empty_dir, tmp_path).advance_to(T)
    for option in ("stored_ms", "lateness_ms", "alarm_offset_ms"):
        with pytest.raises(ValueError, match=f"was begun with {option}"):
            Countdown(spark, empty_dir, tmp_path, **{option: 1}).advance_to(T + 1)
