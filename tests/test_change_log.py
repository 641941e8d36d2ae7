"""Test change log operators against reference store and alarm models that apply changes sequentially."""

from hypothesis import given, settings
from hypothesis import strategies as st

from sandglass.operators import changes, expiries, records
from sandglass.operators.records import RECORD_COLUMNS
from tests.support import T, drop, create_input_df, rows_of, save

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)

STORED = [(1, T + 700, "stored"), (2, -1, ""), (9, T, "untouched")]

moments = st.integers(0, 12).map(lambda n: n * 250)


@st.composite
def feeds(draw):
    """Generate out-of-order changes for a few IDs, including timestamp ties and duplicates."""
    events = draw(
        st.lists(
            st.tuples(st.integers(1, 4), moments, st.none() | moments),
            min_size=12,
            max_size=30,
        )
    )
    rows = [
        (
            drop(seq, at, deadline_id)
            if target is None
            else save(seq, at, target, f"v{seq}", deadline_id)
        )
        for seq, (deadline_id, at, target) in enumerate(events)
    ]
    return draw(st.permutations(rows + rows[:3]))


def deduplicate_and_sort(feed):
    return sorted(set(feed), key=lambda change: (change[1], change[0]))


def replay_changes(feed, as_of_ms):
    table = {
        deadline_id: (target_ms, label) for deadline_id, target_ms, label in STORED
    }
    for _, event_ms, deadline_id, op, target_ms, label, *_ in deduplicate_and_sort(
        feed
    ):
        if event_ms <= as_of_ms:
            table[deadline_id] = (target_ms, label) if op == "upsert" else None
    return sorted(
        (deadline_id, *record) for deadline_id, record in table.items() if record
    )


@few_examples
@given(feed=feeds(), at=moments)
def test_snapshot_matches_sequential_replay(spark, feed, at):
    log = changes.build_full_log(
        create_input_df(spark, "deadlines", STORED),
        create_input_df(spark, "deadline_changes", feed),
    )
    assert rows_of(records.snapshot(log, T + at), *RECORD_COLUMNS) == replay_changes(
        feed, T + at
    )


@few_examples
@given(feed=feeds(), cutoff=moments)
def test_compaction_preserves_later_snapshots_and_is_idempotent(spark, feed, cutoff):
    def compact_rows(rows):
        changes_df = create_input_df(spark, "deadline_changes", rows)
        return rows_of(
            changes.compact(
                changes_df, create_input_df(spark, "deadlines", STORED), T + cutoff
            )
        )

    compacted = compact_rows(feed)
    assert all(
        replay_changes(compacted, T + at) == replay_changes(feed, T + at)
        for at in range(cutoff, 3_500, 250)
    )
    assert compact_rows(compacted) == compacted


@few_examples
@given(feed=feeds())
def test_every_fired_alarm_is_completed_or_stale(spark, feed):
    scheduled = {}
    latest_seq = {}
    completed = []
    stale = []
    for now in range(T, T + 4_000, 250):
        for seq, event_ms, deadline_id, _, target_ms, *_ in deduplicate_and_sort(feed):
            if event_ms == now:
                latest_seq[deadline_id] = seq
                if target_ms and target_ms > now:
                    scheduled[deadline_id] = (seq, target_ms + 500)
        for deadline_id, (seq, fire_ms) in scheduled.items():
            if fire_ms == now:
                (completed if latest_seq[deadline_id] == seq else stale).append(
                    (seq, fire_ms)
                )

    log = changes.to_change_log(create_input_df(spark, "deadline_changes", feed))
    assert rows_of(expiries.completions(log, T + 4_000), "seq", "fire_ms") == sorted(
        completed
    )
    assert rows_of(
        expiries.find_stale_alarms(log, T + 4_000), "seq", "fire_ms"
    ) == sorted(stale)


def test_completion_depends_on_changes_after_upsert(spark):
    later_changes = {
        1: [],
        2: [save(102, 30_000, 120_000, deadline_id=2)],
        3: [save(103, 30_000, 60_000, "renamed", deadline_id=3)],
        4: [drop(104, 30_000, deadline_id=4)],
        5: [drop(105, 60_500, deadline_id=5)],
        6: [drop(106, 60_501, deadline_id=6)],
        7: [save(107, 90_000, 120_000, deadline_id=7)],
        8: [save(108, 0, 120_000, deadline_id=8)],
        9: [save(109, 60_000, 60_000, deadline_id=9)],
    }
    feed = [
        change
        for i, rows in later_changes.items()
        for change in (save(i, 0, 60_000, deadline_id=i), *rows)
    ]
    completed = expiries.completions(
        changes.to_change_log(create_input_df(spark, "deadline_changes", feed)),
        T + 120_500,
    )
    assert rows_of(completed, "deadline_id", "fire_ms", "label") == [
        (1, T + 60_500, "TRIP"),
        (2, T + 120_500, "TRIP"),
        (3, T + 60_500, "renamed"),
        (6, T + 60_500, "TRIP"),
        (7, T + 60_500, "TRIP"),
        (7, T + 120_500, "TRIP"),
        (8, T + 120_500, "TRIP"),
    ]


def test_upsert_does_not_fill_nulls_from_older_values(spark):
    feed = [save(1, 0, 500), (2, T + 1, 1, "upsert", None, None, 10, T), drop(3, 2)]
    merged = records.upsert(
        create_input_df(spark, "deadlines", STORED[:1]),
        create_input_df(spark, "deadline_changes", feed),
    )
    assert rows_of(merged, *RECORD_COLUMNS) == [(1, -1, "")]
