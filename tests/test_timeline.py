"""Test that timeline scans match a reference loop for any slice boundaries and spread skewed keys across tasks."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sandglass.operators.as_of import Timed, join_as_of_backward, join_as_of_forward
from sandglass.operators.slicing import MAX_SLICES, SLICE, Slicing
from sandglass.operators.timeline import (
    Timeline,
    first_after,
    last_before,
    max_before,
    min_before,
    sum_before,
)
from tests.support import integers, rows_of

few_examples = settings(max_examples=12, deadline=None, database=None, derandomize=True)

keys = st.sampled_from([None, 1, 2])
times = st.none() | st.integers(-3, 12)


def nulls_first(values):
    return [(value is not None, value) for value in values]


def make_sliced_timeline(spark, boundaries):
    hashed_boundaries = rows_of(
        integers(spark, "key time", boundaries), F.xxhash64("key"), "time"
    )
    return Timeline(Slicing(("key",), ("time",), tuple(hashed_boundaries)))


@few_examples
@given(
    values=st.dictionaries(
        st.tuples(keys, times), st.none() | st.integers(-9, 9), min_size=10
    ),
    boundaries=st.lists(st.tuples(keys, times), min_size=1, max_size=20),
)
def test_scans_match_reference_loop_for_any_slice_boundaries(spark, values, boundaries):
    rows = sorted(
        ((*key_time, value) for key_time, value in values.items()), key=nulls_first
    )
    expected = []
    for i, (key, time, _) in enumerate(rows):
        before, after = (
            [v for k, _, v in frame if k == key and v is not None]
            for frame in (rows[:i], rows[i + 1 :])
        )
        nearest = (before[-1] if before else None, after[0] if after else None)
        expected.append(
            (
                key,
                time,
                *nearest,
                sum(before),
                max(before, default=None),
                min(before, default=None),
            )
        )

    scans = {
        scan_fn.__name__: scan_fn(F.col("value"))
        for scan_fn in (last_before, first_after, sum_before)
    }
    scans |= {
        scan_fn.__name__: scan_fn(F.col("value"))
        for scan_fn in (max_before, min_before)
    }
    scanned_df = make_sliced_timeline(spark, boundaries).scan(
        integers(spark, "key time value", rows[::-1]), **scans
    )
    assert rows_of(scanned_df, "key", "time", *scans) == expected


def test_scan_excludes_duplicates_of_retained_row(spark):
    df = integers(spark, "key time value", [(1, None, 0), (1, 1, 10), (1, 2, 20)] * 3)
    for timeline in (
        make_sliced_timeline(spark, []),
        make_sliced_timeline(spark, [(1, 1)]),
    ):
        backward_df = timeline.scan(df, keep="first", seen=last_before(F.col("value")))
        forward_df = timeline.scan(df, keep="last", seen=first_after(F.col("value")))
        assert rows_of(backward_df, "time", "seen") == [(None, None), (1, 0), (2, 10)]
        assert rows_of(forward_df, "time", "seen") == [(None, 10), (1, 20), (2, None)]


def create_skewed_df(spark, time):
    """Create 1.5 million rows, a third of which have the hot key -1."""
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 100_000)
    return spark.range(1_500_000).select(key.alias("key"), time.alias("time"), "id")


def get_max_slice_size(scanned_df):
    return scanned_df.groupBy("key", SLICE).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("partitions", [8, 20_000])
def test_skewed_key_is_split_even_with_identical_timestamps(spark, partitions):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    timeline = Timeline.fit(
        create_skewed_df(session, time=F.lit(0)), ["key"], ["time", "id"]
    )
    scanned_df = timeline.scan(
        create_skewed_df(spark, time=F.lit(0)), next_id=first_after(F.col("id"))
    )
    assert get_max_slice_size(scanned_df) < 60_000
    mismatched_df = scanned_df.filter(
        (F.col("key") == -1) & ~F.col("next_id").eqNullSafe(F.col("id") + 3)
    )
    assert rows_of(mismatched_df, "id", "next_id") == [(1_499_997, None)]


def test_scan_supports_max_slices(spark):
    df = create_skewed_df(spark, time=F.col("id")).filter(F.col("key") == -1)
    scanned_df = make_sliced_timeline(
        spark, [(-1, 20 * n) for n in range(MAX_SLICES)]
    ).scan(df, n_earlier=sum_before(F.lit(1)))
    assert scanned_df.filter(F.col("n_earlier") * 3 == F.col("id")).count() == 500_000


def test_skewed_duplicates_are_removed_before_window(spark):
    df = create_skewed_df(
        spark, time=F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    ).drop("id")
    scanned_df = Timeline.fit(df, ["key"], ["time"]).scan(
        df, next_time=first_after(F.col("time"))
    )
    assert get_max_slice_size(scanned_df) == 10


def test_non_skewed_keys_are_not_split(spark):
    df = create_skewed_df(spark, time=F.col("id")).filter(F.col("key") != -1)
    assert Slicing.fit(df, ["key"], ["time"]).cuts == ()


def test_as_of_joins_include_ties_and_return_one_row_per_probe(spark):
    probe_rows = [(1, 4, 1), (1, 5, 2), (1, 5, 2), (1, 6, 3), (2, 5, 4)]
    probes = Timed(integers(spark, "key at probe", probe_rows), "at", "probe")
    events = Timed(
        integers(
            spark, "key at event", [(1, 5, 71), (1, 5, 70), (1, 5, 70), (3, 5, 72)]
        ),
        "at",
        "event",
    )
    backward_df = join_as_of_backward(probes, events, "key", found=F.col("event"))
    forward_df = join_as_of_forward(probes, events, "key", found=F.col("event"))
    assert rows_of(backward_df, "probe", "found") == [
        (1, None),
        (2, 71),
        (3, 71),
        (4, None),
    ]
    assert rows_of(forward_df, "probe", "found") == [
        (1, 70),
        (2, 70),
        (3, None),
        (4, None),
    ]
