"""Test that incremental weekly merges match a full recompute regardless of delivery order or interruptions."""

import random
from pathlib import Path

import pytest

from sandglass.functions.clock import DAY_MS, WEEK_MS
from sandglass.operators import semi_join
from sandglass.plans import store_sql
from sandglass.plans.store import merge_change_batches
from sandglass.sources.files import SharedFiles
from sandglass.sources.outputs import OutputFolder
from tests.awkward import generate_edge_case_tables
from tests.support import (
    T,
    assert_matches_sql,
    append_input_file,
    drop,
    rows_of,
    save,
    count_shuffled_rows,
    write_tables,
)


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, tmp_path / "output")


def assert_matches_full_recompute(spark, input_dir, output):
    recomputed = OutputFolder(spark)
    assert_matches_sql(
        merge_change_batches(spark, input_dir, recomputed.path),
        input_dir,
        store_sql.MERGE_CHANGE_BATCHES,
    )
    for table in ("records", "merged_changes", "merges"):
        assert rows_of(output.read(table)) == rows_of(recomputed.read(table))


def test_merges_rows_arriving_before_at_and_after_last_merged_arrival_time(
    spark, tmp_path, output
):
    input_dir = write_tables(tmp_path, deadline_changes=[save(1, 0, 50)])
    merge_change_batches(spark, input_dir, output.path)
    new_changes = [
        save(seq, offset_ms, 50, deadline_id=seq)
        for seq, offset_ms in ((2, -1), (3, 0), (4, 1))
    ]
    append_input_file(
        input_dir,
        "deadline_changes",
        [save(1, 0, 50), *new_changes, save(5, DAY_MS, 60)],
    )
    assert [
        row[1:] for row in rows_of(merge_change_batches(spark, input_dir, output.path))
    ] == [(5, 0, 4, 0, 0, 4)]
    assert_matches_full_recompute(spark, input_dir, output)


def test_table_is_published_before_first_change_arrives(spark, tmp_path, output):
    input_dir = write_tables(tmp_path, deadlines=[(7, T, "stored")])
    assert merge_change_batches(spark, input_dir, output.path).isEmpty()
    assert rows_of(output.read("records"), "deadline_id", "label") == [(7, "stored")]
    append_input_file(input_dir, "deadlines", [(8, T, "stored later")])
    append_input_file(input_dir, "deadline_changes", [save(1, 0, 50)])
    merge_change_batches(spark, input_dir, output.path)
    assert_matches_full_recompute(spark, input_dir, output)


def test_late_row_for_empty_week_restates_subsequent_weeks(spark, tmp_path, output):
    changes = [save(1, 0, 50), save(2, 10, 60, delay=2 * WEEK_MS)]
    input_dir = write_tables(
        tmp_path, deadlines=[(7, T, "untouched")], deadline_changes=changes
    )
    counts = [
        row[1:] for row in rows_of(merge_change_batches(spark, input_dir, output.path))
    ]
    assert counts == [(1, 0, 1, 0, 0, 2), (1, 0, 0, 1, 0, 2)]
    append_input_file(input_dir, "deadline_changes", [drop(3, WEEK_MS)])
    counts = [
        row[1:] for row in rows_of(merge_change_batches(spark, input_dir, output.path))
    ]
    assert counts == [(1, 0, 1, 0, 0, 2), (1, 0, 0, 0, 1, 1), (1, 1, 0, 0, 0, 1)]


def test_out_of_order_batches_with_failures_match_full_recompute(
    spark, tmp_path, output, monkeypatch
):
    tables = generate_edge_case_tables(seed=3)
    create_text = SharedFiles.create_text
    changes = tables["deadline_changes"]
    input_dir = write_tables(tmp_path, deadlines=tables["deadlines"])
    changes.sort(
        key=lambda row: row[-1]
        + random.Random(row[0]).choice([0, 0, 3 * WEEK_MS, 9 * WEEK_MS])
    )

    for batch, is_committed in (
        (changes[:150], True),
        (changes[100:400], False),
        (changes[400:], True),
    ):

        def fail_on_commit(files, name, text, is_committed=is_committed):
            if is_committed:
                create_text(files, name, text)
            raise InterruptedError

        append_input_file(input_dir, "deadline_changes", batch)
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(SharedFiles, "create_text", fail_on_commit)
            merge_change_batches(spark, input_dir, output.path)
        assert_matches_sql(
            merge_change_batches(spark, input_dir, output.path),
            input_dir,
            store_sql.MERGE_CHANGE_BATCHES,
        )
    assert_matches_full_recompute(spark, input_dir, output)


def test_duplicates_and_expired_source_files_do_not_rewrite_table(
    spark, tmp_path, output
):
    changes = [save(1, 0, 50), save(2, 1, 50, deadline_id=2), drop(3, WEEK_MS)]
    report = rows_of(
        merge_change_batches(
            spark,
            write_tables(tmp_path / "once", deadline_changes=changes),
            output.path,
        )
    )
    initial_dirs = output.locate("records")
    for name, rows in (("twice", changes * 2), ("shortened", changes[1:])):
        input_dir = write_tables(tmp_path / name, deadline_changes=rows)
        assert rows_of(merge_change_batches(spark, input_dir, output.path)) == report
    assert (
        output.locate("records") == initial_dirs
        and output.read("merged_changes").count() == 3
    )


def test_late_row_triggers_one_merge_without_shuffling_other_weeks(
    spark, tmp_path, output
):
    later_changes = [
        save(n, (1 + n % 3) * WEEK_MS + n, 0, deadline_id=n % 1_000)
        for n in range(1, 60_000)
    ]
    input_dir = write_tables(
        tmp_path, deadline_changes=[save(0, 0, 50), *later_changes]
    )
    merge_change_batches(spark, input_dir, output.path)
    append_input_file(input_dir, "deadline_changes", [drop(-1, 1)])
    assert (
        count_shuffled_rows(
            spark, tmp_path, lambda: merge_change_batches(spark, input_dir, output.path)
        )
        < 2_000
    )
    assert len(list(Path(output.path, "records").iterdir())) == 5


@pytest.mark.parametrize(
    "max_broadcast_rows", [1_000, 200], ids=["keys", "filter of keys"]
)
def test_small_batches_shuffle_only_records_with_matching_keys(
    spark, tmp_path, output, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(semi_join, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    input_dir = write_tables(
        tmp_path, deadlines=[(n, T + n, "") for n in range(100_000)]
    )
    upserts = [save(n, WEEK_MS, 50, deadline_id=n) for n in range(0, 120_000, 400)]
    late_deletes = [drop(-n, 0, deadline_id=n) for n in range(200, 60_200, 200)]
    for name, batch in (("saves", upserts), ("deletes", late_deletes)):
        append_input_file(input_dir, "deadline_changes", batch)
        (tmp_path / name).mkdir()
        assert (
            count_shuffled_rows(
                spark,
                tmp_path / name,
                lambda: merge_change_batches(spark, input_dir, output.path),
            )
            < 8_000
        )
    assert_matches_sql(output.read("merges"), input_dir, store_sql.MERGE_CHANGE_BATCHES)
    records_df = output.read("records")
    assert (
        records_df.count()
        == records_df.select("deadline_id").distinct().count()
        == 100_050
    )
