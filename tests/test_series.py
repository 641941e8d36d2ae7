"""Test recurring series detection on hand-computed cases and random recurrence intervals."""

import random

import pytest

from sandglass.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, parse_epoch_ms
from sandglass.period import END_MS
from sandglass.plans.lifecycle import recurring_deadline_series
from sandglass.plans.lifecycle_sql import RECURRING_DEADLINE_SERIES
from tests.support import T, assert_matches_sql, drop, rows_of, save, write_tables


def make_renewals(targets, deadline_id=1):
    """Return one upsert per target, timestamped ten minutes before that target."""
    return [
        save(
            deadline_id * 10_000 + n,
            target_ms - T - 10 * MINUTE_MS,
            target_ms - T,
            f"no. {n}",
            deadline_id,
        )
        for n, target_ms in enumerate(targets)
    ]


def compute_series(spark, tmp_path, changes, zone="UTC"):
    input_dir = write_tables(
        tmp_path,
        deadline_changes=changes,
        roster=[(1, 10)],
        devices=[(10, zone, None, None)],
    )
    return [row[1:] for row in rows_of(recurring_deadline_series(spark, input_dir))]


def test_adjacent_series_share_a_completion_and_ignore_cancelled_upserts(
    spark, tmp_path
):
    targets = [T + day * DAY_MS for day in (0, 1, 2, 4, 6, 8, 11)]
    cancelled = [
        save(1, 3 * DAY_MS, 3 * DAY_MS + HOUR_MS),
        drop(2, 3 * DAY_MS + HOUR_MS + 500),
    ]
    assert compute_series(
        spark,
        tmp_path,
        make_renewals(targets) * 2 + cancelled + make_renewals(targets, deadline_id=2),
    ) == [
        (targets[0], targets[2], 1, 3, T + 3 * DAY_MS),
        (targets[2], targets[5], 2, 4, T + 10 * DAY_MS),
    ]


@pytest.mark.parametrize(
    ("zone", "targets", "next_target"),
    [
        (
            "Europe/Berlin",
            ["10-26T09:00:05+02", "10-27T09:00+01", "10-28T09:00:59+01"],
            "10-29T09:00+01",
        ),
        ("europe/berlin", ["10-26T09:00+02", "10-27T09:00+01", "10-28T09:00+01"], None),
        (
            "America/New_York",
            ["10-13T01:30-04", "10-20T01:30-04", "10-27T01:30-04"],
            "11-03T01:30-05",
        ),
        (
            "Australia/Sydney",
            ["10-03T02:30+10", "10-04T02:30+10", "10-05T02:30+10"],
            "10-06T03:30+11",
        ),
    ],
    ids=["across a clock change", "invalid zone", "repeated time", "skipped time"],
)
def test_recurrence_follows_local_calendar(spark, tmp_path, zone, targets, next_target):
    series_rows = compute_series(
        spark,
        tmp_path,
        make_renewals([parse_epoch_ms(f"2024-{target}") for target in targets]),
        zone,
    )
    assert [row[-1] for row in series_rows] == (
        [parse_epoch_ms(f"2024-{next_target}")] if next_target else []
    )


@pytest.mark.usefixtures("tiny_slices")
def test_hot_key_series_span_slice_boundaries(spark, tmp_path):
    rng, changes = random.Random(5), []
    for deadline_id, n_runs in enumerate([120, *[12] * 20]):
        targets = [END_MS - 5_000 * DAY_MS]
        for _ in range(n_runs):
            step_ms = rng.choice(
                [DAY_MS, DAY_MS, 2 * DAY_MS, 7 * DAY_MS, DAY_MS + MINUTE_MS, HOUR_MS]
            )
            targets += [
                targets[-1] + n * step_ms
                for n in range(1, rng.choice([2, 2, 3, 4, 30]))
            ]
        changes += make_renewals(targets, deadline_id)
    devices = [
        (n, zone, None, None)
        for n, zone in enumerate(["Europe/Berlin", "Australia/Lord_Howe", None])
    ]
    input_dir = write_tables(
        tmp_path,
        deadline_changes=changes,
        devices=devices,
        roster=[(n, n % 4) for n in range(20)],
    )
    assert_matches_sql(
        recurring_deadline_series(spark, input_dir),
        input_dir,
        RECURRING_DEADLINE_SERIES,
        may_be_empty=False,
    )
