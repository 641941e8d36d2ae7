"""Test conversion between user-entered local times and epoch timestamps."""

from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo, reset_tzpath

import pytest
from pyspark.sql import functions as F

from sandglass.functions.clock import parse_epoch_ms
from sandglass.functions.zones import JVM_ZONE_ALIASES, jvm_zone_names
from sandglass.operators import forms, intake
from sandglass.reports.forms import find_clock_change_requests
from tests.support import LOCAL_FIELDS, T, create_input_df, request, rows_of

NEW_YORK = "America/New_York"

# (local time, time zone, expected UTC target, expected outcome) for requests made at 2024-10-10T00:00Z.
TIME_CASES = [
    ((2024, 10, 10, 5, 30), "Asia/Kolkata", "2024-10-10T00:00", "NOT_FUTURE"),
    ((2024, 10, 10, 5, 31), "Asia/Calcutta", "2024-10-10T00:01", "ACCEPTED"),
    ((2028, 2, 29, 0, 0), "UTC", "2028-02-29T00:00", "ACCEPTED"),
    ((2025, 7, 1, 0, 0), "EST", "2025-07-01T05:00", "ACCEPTED"),
    ((2025, 3, 9, 2, 30), NEW_YORK, "2025-03-09T07:30", "ACCEPTED"),
    ((2024, 11, 3, 1, 30), NEW_YORK, "2024-11-03T06:30", "ACCEPTED"),
    ((2011, 12, 30, 12, 0), "Pacific/Apia", "2011-12-30T22:00", "NOT_FUTURE"),
    ((1969, 9, 30, 1, 0), "Pacific/Kwajalein", "1969-09-30T13:00", "NOT_FUTURE"),
    ((1, 1, 1, 0, 0), "UTC", "0001-01-01T00:00", "NOT_FUTURE"),
    ((9999, 12, 31, 23, 59), "UTC", "9999-12-31T23:59", "ACCEPTED"),
    ((2025, 2, 29, 0, 0), "UTC", None, "INVALID_TIME"),
    ((2025, 1, 1, 24, 0), "UTC", None, "INVALID_TIME"),
    ((2025, 1, 1, 0, 60), "UTC", None, "INVALID_TIME"),
    ((2025, 0, 1, 0, 0), "UTC", None, "INVALID_TIME"),
    ((10_000, 1, 1, 0, 0), "UTC", None, "INVALID_TIME"),
    ((2025, 1, None, 0, 0), "UTC", None, "INVALID_TIME"),
    *(
        ((2025, 1, 1, 0, 0), zone, None, "INVALID_TIME")
        for zone in (
            None,
            "",
            "Mars/Base",
            "utc",
            "UTC ",
            "Z",
            "+01:00",
            "GMT+1",
            "PST",
            "SystemV/EST5",
        )
    ),
]

LABEL_CASES = [
    (None, ""),
    (" \t\N{EM SPACE}", ""),
    ("\tTrip\n", "Trip"),
    ("\xa0A B\N{IDEOGRAPHIC SPACE}", "A B"),
    ("A \x85", "A \x85"),
    ("  ABCDEFGHIJKLMNOPQRSTUVWXYZ", "ABCDEFGHIJKLMNOPQRSTUV"),
    ("\N{PARTY POPPER}" * 25, "\N{PARTY POPPER}" * 24),
]


def test_targets_and_outcomes(spark):
    requests = create_input_df(
        spark,
        "requests",
        [
            request(i, local_time, zone)
            for i, (local_time, zone, *_) in enumerate(TIME_CASES)
        ],
    )
    expected = [
        (i, target and parse_epoch_ms(target), outcome)
        for i, (*_, target, outcome) in enumerate(TIME_CASES)
    ]
    assert rows_of(intake.validate(requests), "seq", "target_ms", "outcome") == expected


def test_null_id_error_takes_precedence_and_zero_id_is_valid(spark):
    rows = [
        request(1, (0, 0, 0, 0, 0), deadline_id=None),
        request(2, (2030, 1, 1, 0, 0), deadline_id=0),
    ]
    assert rows_of(
        intake.validate(create_input_df(spark, "requests", rows)), "seq", "outcome"
    ) == [
        (1, "INVALID_ID"),
        (2, "ACCEPTED"),
    ]


def test_labels_are_truncated_then_trimmed(spark):
    rows = [
        request(i, (0, 0, 0, 0, 0), label=raw_label)
        for i, (raw_label, _) in enumerate(LABEL_CASES)
    ]
    labels = rows_of(
        intake.resolve(create_input_df(spark, "requests", rows)), "seq", "label"
    )
    assert labels == [(i, expected) for i, (_, expected) in enumerate(LABEL_CASES)]


@pytest.fixture(scope="module")
def around_clock_changes(spark):
    """Build requests around every zone's 2024 offset transitions, with Python's timestamps for both ``fold`` values."""
    # Read the rules from the tzdata package: those of the operating system may be older than the JVM's.
    reset_tzpath([])
    days = [datetime(2024, 1, 1) + timedelta(days=n) for n in range(366)]
    cases = []
    for name in (*jvm_zone_names(), *JVM_ZONE_ALIASES):
        zone = ZoneInfo(name)
        transition_days = [
            day
            for day in days
            if zone.utcoffset(day) != zone.utcoffset(day + timedelta(days=1))
        ]
        for local_time in [
            days[0],
            *(
                day + timedelta(minutes=m)
                for day in transition_days
                for m in range(-1500, 1500, 30)
            ),
        ]:
            timestamps = sorted(
                int(local_time.replace(tzinfo=zone, fold=fold).timestamp()) * 1000
                for fold in (0, 1)
            )
            cases.append((local_time.timetuple()[:5], name, *timestamps))
    return (
        create_input_df(
            spark, "requests", [request(i, *case[:2]) for i, case in enumerate(cases)]
        ),
        cases,
    )


def test_every_zone_resolves_to_the_later_timestamp(around_clock_changes):
    requests, cases = around_clock_changes
    assert rows_of(intake.resolve(requests), "seq", "target_ms") == [
        (i, case[3]) for i, case in enumerate(cases)
    ]


def test_audit_finds_exactly_the_ambiguous_and_nonexistent_times(around_clock_changes):
    requests, cases = around_clock_changes
    expected = [(i, *case[2:]) for i, case in enumerate(cases) if case[2] != case[3]]
    assert (
        rows_of(find_clock_change_requests(requests), "seq", "other_ms", "target_ms")
        == expected
    )


def test_form_shows_saved_timestamp_in_local_time(around_clock_changes):
    requests, cases = around_clock_changes
    expected = [
        (
            i,
            *datetime.fromtimestamp(target_ms // 1000, UTC)
            .astimezone(ZoneInfo(zone))
            .timetuple()[:5],
        )
        for i, (_, zone, _, target_ms) in enumerate(cases)
    ]
    assert (
        rows_of(
            forms.with_form_fields(intake.resolve(requests), F.lit(T)),
            "seq",
            *LOCAL_FIELDS,
        )
        == expected
    )


def test_form_defaults(spark):
    roster = create_input_df(spark, "roster", [(1, 10), (2, 10), (3, 11), (4, 12)])
    deadlines = create_input_df(
        spark,
        "deadlines",
        [(1, parse_epoch_ms("2024-01-01T00:01:59"), " a"), (2, 0, "b"), (3, 5, "c")],
    )
    devices = create_input_df(
        spark, "devices", [(10, NEW_YORK, 30, None), (11, "Mars/Base", 30, None)]
    )
    # DST starts within the week, so 168 hours later it is already 11 March.
    as_of_ms = parse_epoch_ms("2024-03-03T23:30-05:00")
    assert rows_of(forms.get_defaults_as_of(roster, deadlines, devices, as_of_ms)) == [
        (1, 2023, 12, 31, 19, 1, " a"),
        (2, 2024, 3, 10, None, None, ""),
        (3, None, None, None, None, None, "c"),
        (4, None, None, None, None, None, ""),
    ]
