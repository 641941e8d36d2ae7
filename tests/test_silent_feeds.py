"""Test that streaming jobs keep publishing while some or all of their feeds are idle."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from sandglass.cli import main
from sandglass.functions.clock import (
    DAY_MS,
    MAX_TIMESTAMP_MS,
    HOUR_MS,
    MINUTE_MS,
    system_clock_ms,
)
from sandglass.period import END_MS
from sandglass.plans import live_sql
from sandglass.reports.feeds import profile_silences
from sandglass.streaming import job as live_job
from sandglass.streaming.boards import Countdown, RefreshAnswers
from sandglass.streaming.monitors import MissedAlarms
from sandglass.streaming.service import DeadlineService
from tests.support import (
    T,
    assert_matches_sql,
    append_input_file,
    integers,
    message,
    request,
    rows_of,
    save,
    write_tables,
)

NEW_YEAR = (2025, 1, 1, 0, 0)


def removal(removal_id, offset_ms, deadline_id, delay=0):
    return (removal_id, T + offset_ms, deadline_id, 10, T + offset_ms + delay)


def test_service_publishes_with_idle_removal_feed_and_applies_removals_on_arrival(
    spark, tmp_path
):
    input_dir = write_tables(tmp_path / "input")
    job = DeadlineService(spark, input_dir, tmp_path / "output", until_ms=END_MS)

    def ingest_day(day):
        append_input_file(
            input_dir,
            "requests",
            [request(day, NEW_YEAR, deadline_id=day, at=day * DAY_MS)],
        )
        append_input_file(
            input_dir,
            "host_messages",
            [message(day, day * DAY_MS + 5, "refresh", deadline_id=day)],
        )
        main(
            [
                "follow",
                "deadline_service",
                "--input",
                input_dir,
                "--output",
                job.output.path,
                "--until-ms",
                str(END_MS),
            ]
        )

    for day in range(3):
        ingest_day(day)
        assert job.output.read("waiting").count() == 2
    expected = [("message", 0), ("message", 1), ("upsert", 0), ("upsert", 1)]
    assert rows_of(job.output.read("boards"), "cause", "deadline_id") == expected
    assert rows_of(job.output.read("alarms"), "cause", "deadline_id") == expected

    append_input_file(
        input_dir,
        "removal_feed",
        [removal(1, HOUR_MS, deadline_id=0, delay=2 * DAY_MS)],
    )
    ingest_day(3)
    job.advance_to(MAX_TIMESTAMP_MS)
    assert rows_of(job.read(), "deadline_id") == [(1,), (2,), (3,)]
    assert_matches_sql(
        job.output.read("boards"), input_dir, live_sql.DEADLINE_SERVICE_STREAM
    )


def test_removal_delayed_during_idle_period_is_applied_on_delivery(spark, tmp_path):
    requests = [request(1, NEW_YEAR), request(2, NEW_YEAR, deadline_id=2, at=DAY_MS)]
    job = DeadlineService(
        spark, write_tables(tmp_path, requests=requests), until_ms=END_MS
    )
    job.catch_up()
    append_input_file(
        job.input_dir, "removal_feed", [removal(1, MINUTE_MS, deadline_id=1)] * 2
    )
    job.catch_up()
    manifest_before = job.output.manifest()
    job.pass_idle_time(system_clock_ms() + 30 * MINUTE_MS)
    assert job.output.manifest() == manifest_before
    job.pass_idle_time(system_clock_ms() + 3 * HOUR_MS)
    assert rows_of(job.output.read("boards"), "as_of_ms", "cause", "deadline_id") == [
        (T, "upsert", 1),
        (T + DAY_MS - 2 * HOUR_MS, "delete", 1),
        (T + DAY_MS, "upsert", 2),
    ]
    assert job.output.read("waiting").isEmpty()


@pytest.mark.parametrize(
    ("make_job", "feed", "rows", "table"),
    [
        (
            MissedAlarms,
            "deadline_changes",
            [save(1, 0, 1_000), save(2, DAY_MS, 0)],
            "alerts",
        ),
        (
            RefreshAnswers,
            "refreshes",
            [message(1, 0, "update", 1), message(2, DAY_MS, "update", 1)],
            "answers",
        ),
    ],
    ids=["missed alarms", "answers"],
)
def test_other_jobs_wait_for_idle_feed_unless_timeout_is_set(
    spark, tmp_path, make_job, feed, rows, table
):
    input_dir = write_tables(tmp_path, **{feed: rows})
    default_job = make_job(spark, input_dir)
    job_with_timeout = make_job(spark, input_dir, max_silence_ms=HOUR_MS)
    for job in (default_job, job_with_timeout):
        job.follow()
    assert (
        default_job.output.read(table).count(),
        job_with_timeout.output.read(table).count(),
    ) == (0, 1)


def test_wall_clock_triggers_expiry_when_all_feeds_stay_idle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(live_job, "POLL_SECONDS", 0.2)
    input_dir = write_tables(tmp_path, deadline_changes=[save(1, 0, 1_000)])
    job = Countdown(spark, input_dir, lateness_ms=0, max_silence_ms=100)
    timeout_at = time.monotonic() + 90
    job.catch_up()
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(job.follow, every="200 milliseconds")
        while (
            job.output.read("boards").count() < 2
            and not future.done()
            and time.monotonic() < timeout_at
        ):
            time.sleep(0.2)
        for query in spark.streams.active:
            query.stop()
        future.result()
    assert rows_of(job.output.read("boards"), "cause", "as_of_ms") == [
        ("expiry", T + 1_500),
        ("upsert", T),
    ]


def test_idle_periods_include_leading_and_trailing_gaps_and_exclude_gaps_at_threshold(
    spark,
):
    arrivals = {"steady": [-10, 0, 0, 10, 21, 30], "brief": [5, 6], "empty": []}
    feeds = {
        name: integers(spark, "received_ms", [(ms,) for ms in times])
        for name, times in arrivals.items()
    }
    assert rows_of(profile_silences(feeds, [10, 20])) == [
        ("brief", 10, 2, 24, 19),
        ("brief", 20, 1, 24, 4),
        ("empty", 10, 1, 40, 30),
        ("empty", 20, 1, 40, 20),
        ("steady", 10, 1, 11, 1),
        ("steady", 20, 0, 0, 0),
    ]
    with pytest.raises(ValueError, match="positive"):
        profile_silences(feeds, [0])
