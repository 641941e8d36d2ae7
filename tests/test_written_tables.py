"""Tests for the side outputs of batch jobs and their idempotency on rerun."""

import inspect

import pytest
from pyspark.sql import functions as F

from sandglass.cli import JOBS
from sandglass.functions.clock import DAY_MS, HOUR_MS, WEEK_MS
from sandglass.operators import dumps as dump_operators
from sandglass.operators import merging
from sandglass.plans import alarms, boards, dumps, forms, live, store
from sandglass.sources.inputs import read_table
from sandglass.sources.outputs import OutputFolder
from tests.awkward import generate_edge_case_tables
from tests.support import (
    T,
    append_input_file,
    drop,
    message,
    request,
    rows_of,
    save,
    write_tables,
)

ONE_AM = (2024, 10, 10, 1, 0)
TWO_AM = (2024, 10, 10, 2, 0)

WRITING_JOBS = [
    name
    for name, job in JOBS.items()
    if "output_dir" in inspect.signature(job).parameters
    and job.__module__ != live.__name__
]


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, tmp_path / "output")


@pytest.mark.parametrize("name", WRITING_JOBS)
def test_rerun_is_idempotent(spark, awkward_dir, output, name):
    def run_and_collect():
        JOBS[name](spark, awkward_dir, output.path)
        return {
            table: sorted(map(str, output.read(table).collect()))
            for table in output.manifest().folders
        }

    first_result = run_and_collect()
    assert first_result and run_and_collect() == first_result


def test_save_writes_table_rejects_board_and_alarms(spark, tmp_path, output):
    requests = [
        request(1, ONE_AM),
        request(2, TWO_AM, label=" Exam ", at=1_000),
        request(3, ONE_AM, at=HOUR_MS),
        request(4, ONE_AM, zone="Mars/Base", deadline_id=2),
        request(5, ONE_AM, deadline_id=None),
    ]
    input_dir = write_tables(
        tmp_path, requests=requests * 2, deadlines=[(1, 5, "old"), (2, 6, "kept")]
    )
    target_ms = T + 2 * HOUR_MS
    deadlines_df = forms.save_deadlines(spark, input_dir, output.path)
    assert rows_of(deadlines_df) == [(1, target_ms, "Exam", 2), (2, 6, "kept", None)]
    assert rows_of(output.read("rejects")) == [
        (*requests[2], "NOT_FUTURE"),
        (*requests[3], "INVALID_TIME"),
        (*requests[4], "INVALID_ID"),
    ]
    assert rows_of(output.read("board")) == [
        (1, T + 1_000, target_ms, "RUNNING", "Exam", 7_199_000, "1:59:59")
    ]
    assert rows_of(output.read("alarms"), "deadline_id", "fire_ms") == [
        (1, target_ms + 500)
    ]


def test_jobs_read_table_published_to_their_input_dir(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        roster=[(1, 10), (2, 10)],
        deadlines=[(2, 5, "old")],
        requests=[request(1, ONE_AM)],
        removals=[(1, T, 2, 10)],
    )
    for job in (forms.save_deadlines, store.delete_deadlines) * 2:
        job(spark, input_dir, input_dir)
    board_df = boards.countdown_board(spark, input_dir, as_of_ms=T)
    assert rows_of(board_df, "display_label", "display_text") == [
        ("TAP TO SET", None),
        ("TRIP", "1:00:00"),
    ]


def test_each_distinct_request_is_either_accepted_or_rejected(
    spark, awkward_dir, output
):
    forms.validate_requests(spark, awkward_dir, output.path)
    written_seqs = rows_of(output.read("changes"), "seq") + rows_of(
        output.read("rejects"), "seq"
    )
    assert sorted(written_seqs) == rows_of(
        read_table(spark, awkward_dir, "requests").select("seq").distinct()
    )


def test_delete_overrides_upsert_with_same_timestamp(spark, tmp_path, output):
    requests = [
        request(50, ONE_AM),
        request(51, ONE_AM, deadline_id=2),
        request(52, ONE_AM, None, deadline_id=2, at=9),
    ]
    input_dir = write_tables(
        tmp_path, requests=requests, removals=[(1, T, 1, 10), (2, T, None, 10)] * 2
    )
    assert rows_of(forms.replay_raw_intake(spark, input_dir, output.path), "seq") == [
        (51,)
    ]
    assert rows_of(output.read("changes"), "deadline_id", "op") == [
        (1, "delete"),
        (1, "upsert"),
        (2, "upsert"),
    ]
    assert rows_of(output.read("rejected_requests"), "seq", "reason") == [
        (52, "INVALID_TIME")
    ]
    assert rows_of(output.read("rejected_removals"), "removal_id", "reason") == [
        (2, "INVALID_ID")
    ]


def test_form_opens_with_null_deadline_id_are_rejected(spark, tmp_path, output):
    input_dir = write_tables(
        tmp_path, form_opens=[(1, T, None, "UTC"), (2, T, 5, "UTC")] * 2
    )
    prefilled_df = forms.prefill_opened_forms(spark, input_dir, output.path)
    assert rows_of(prefilled_df) == [(2, 5, T, False, 2024, 10, 17, None, None, "")]
    assert rows_of(output.read("refused"), "open_id", "reason") == [(1, "INVALID_ID")]


def test_boot_resync_rebuilds_all_boards_and_schedules_alarms_only_for_running_deadlines(
    spark, tmp_path, output
):
    input_dir = write_tables(
        tmp_path,
        roster=[(1, 10), (2, 10), (3, 10)],
        deadlines=[(1, T + 9, "A"), (2, T, "B")],
        refreshes=[
            message(7, 0, "boot", deadline_id=2),
            message(8, 0, "boot", device_id=11),
        ],
    )
    assert rows_of(boards.boot_resync(spark, input_dir, output.path)) == [
        (7, 10, T, 1, 1, 1, T + 509),
        (8, 11, T, 0, 0, 0, None),
    ]
    statuses = rows_of(output.read("boards"), "deadline_id", "status")
    assert statuses == [(1, "RUNNING"), (2, "REACHED"), (3, "UNCONFIGURED")]
    assert rows_of(output.read("alarms"), "refresh_id", "deadline_id", "fire_ms") == [
        (7, 1, T + 509)
    ]


def test_corrected_completions_match_full_recompute(spark, awkward_dir, output):
    alarms.expiry_corrections(spark, awkward_dir, output.path)
    assert rows_of(output.read("completions")) == rows_of(
        alarms.completion_events(spark, awkward_dir)
    )


def test_union_of_purged_and_retained_records_matches_snapshot(
    spark, awkward_dir, output
):
    purged_df = store.purge_orphan_records(spark, awkward_dir, output.path, as_of_ms=T)
    combined_df = output.read("deadlines").union(
        purged_df.select("deadline_id", "target_ms", "label")
    )
    assert rows_of(combined_df) == rows_of(
        store.snapshot_as_of(spark, awkward_dir, as_of_ms=T).drop("last_seq")
    )


def test_import_quarantines_invalid_keys(spark, tmp_path, output):
    valid_entries = [
        ("label_-7", None, "old"),
        ("label_-7", 3, "new"),
        ("target_millis_0", None, "12"),
    ]
    invalid_entries = [
        None,
        ("tint_1", 1, None),
        ("label_01", None, "x"),
        (f"target_millis_{2**63}", 1, None),
    ]
    input_dir = write_tables(
        tmp_path, store_dumps=[(1, T, 10, valid_entries + invalid_entries)] * 2
    )
    assert rows_of(dumps.import_store_dumps(spark, input_dir, output.path)) == [
        (10, -7, -1, "new"),
        (10, 0, -1, ""),
    ]
    reasons = rows_of(output.read("quarantine"), "position", "reason")
    assert reasons == [
        (3, "NULL_KEY"),
        (4, "FOREIGN_KEY"),
        (5, "MALFORMED_KEY"),
        (6, "MALFORMED_KEY"),
    ]


def test_exported_entries_round_trip_to_source_table(spark, awkward_dir, output):
    dumps.export_store_entries(spark, awkward_dir, output.path)
    stores_df = output.read("device_stores")
    assert stores_df.count() == stores_df.select("device_id").distinct().count()
    unlisted_df = output.read("unlisted_entries").agg(
        F.collect_list(F.struct("*")).alias("entries")
    )
    dumps_df = stores_df.unionByName(unlisted_df, allowMissingColumns=True).withColumns(
        {"dump_id": F.lit(1), "dumped_ms": F.lit(T)}
    )
    decoded_df = dump_operators.decode(dump_operators.explode_entries(dumps_df)).select(
        "deadline_id", "target_ms", "label"
    )
    assert rows_of(decoded_df) == rows_of(read_table(spark, awkward_dir, "deadlines"))


def make_deadline_entries(deadline_id, target_offset_ms, label):
    return [
        (f"label_{deadline_id}", None, label),
        (f"target_millis_{deadline_id}", T + target_offset_ms, None),
    ]


def test_repairs_preserve_later_changes_and_remove_ids_owned_by_other_devices(
    spark, tmp_path
):
    stale = make_deadline_entries(1, 10, "lost write")
    other_device = make_deadline_entries(2, 20, "TRIP")
    valid = make_deadline_entries(3, 30, "TRIP")
    input_dir = write_tables(
        tmp_path,
        roster=[(1, 10), (2, 11), (3, 10)],
        deadline_changes=[
            save(1, 0, 11),
            save(2, 0, 20, deadline_id=2),
            save(3, 0, 30, deadline_id=3),
            save(4, 9, 12),
        ],
        store_dumps=[(7, T + 5, 10, stale + other_device + valid)],
    )
    expected_removals = [
        (10, 7, "remove", key, None, None) for key, _, _ in other_device
    ]
    for options, target_offset_ms in (({}, 12), ({"as_of_ms": T + 8}, 11)):
        expected_puts = [
            (10, 7, "put", *entry)
            for entry in make_deadline_entries(1, target_offset_ms, "TRIP")
        ]
        assert (
            rows_of(dumps.repair_device_stores(spark, input_dir, **options))
            == expected_puts + expected_removals
        )


def test_repaired_stores_match_final_change_log_state(spark, tmp_path):
    tables = generate_edge_case_tables(seed=7)
    input_dir = write_tables(tmp_path / "before", **tables)
    repaired_dumps = {}
    for device_id, dump_id, action, *entry in dumps.repair_device_stores(
        spark, input_dir
    ).collect():
        *_, entries = repaired_dumps.get(dump_id) or next(
            row for row in tables["store_dumps"] if row[0] == dump_id
        )
        other_entries = [other for other in entries if other and other[0] != entry[0]]
        repaired_entries = (
            [*other_entries, tuple(entry)] if action == "put" else other_entries
        )
        repaired_dumps[dump_id] = (
            dump_id,
            T + 52 * WEEK_MS,
            device_id,
            repaired_entries,
        )
    repaired_dir = write_tables(
        tmp_path / "after", **tables | {"store_dumps": list(repaired_dumps.values())}
    )
    assert repaired_dumps and dumps.reconcile_store_dumps(spark, repaired_dir).isEmpty()


def write_single_device_tables(input_dir, n_ids):
    return write_tables(
        input_dir,
        deadlines=[(i, i, "") for i in range(n_ids)],
        roster=[(i, 10) for i in range(n_ids)],
    )


def test_large_device_exports_single_list_or_raises_with_device_id(
    spark, tmp_path, output, monkeypatch
):
    input_dir = write_single_device_tables(tmp_path, 60_000)
    dumps.export_store_entries(spark, input_dir, output.path)
    assert output.read("device_stores").columns == ["device_id", "entries"]
    assert rows_of(output.read("device_stores"), "device_id", F.size("entries")) == [
        (10, 120_000)
    ]
    monkeypatch.setattr(dump_operators, "MAX_LIST_BYTES", 10**6)
    with pytest.raises(ValueError, match="device 10"):
        dumps.export_store_entries(spark, input_dir)


def test_records_per_list_chunks_export_without_splitting_records(
    spark, tmp_path, output
):
    dumps.export_store_entries(
        spark,
        write_single_device_tables(tmp_path, 60),
        output.path,
        records_per_list=20,
    )
    chunks = output.read("device_stores").collect()
    ids_per_chunk = [
        {entry.entry_key.rpartition("_")[2] for entry in row.entries} for row in chunks
    ]
    assert len(chunks) == 3 and sum(map(len, ids_per_chunk)) == 60
    assert [len(row.entries) for row in chunks] == [
        2 * len(ids) for ids in ids_per_chunk
    ]


def test_ledger_counts_each_render_of_a_running_deadline(spark, tmp_path):
    refreshes = [
        message(1, 10, "boot"),
        message(2, 30, "update", 1),
        message(3, 40, "refresh"),
        message(4, 5, "BOOT"),
    ]
    input_dir = write_tables(
        tmp_path,
        devices=[(10, "UTC", 33, False)],
        roster=[(1, 10)],
        deadlines=[(1, T + 50, "stored"), (2, T + 70, "unlisted"), (3, T, "reached")],
        deadline_changes=[save(1, 10, 90), save(2, 20, 50), drop(3, 40)] * 2,
        refreshes=refreshes * 2,
    )
    assert rows_of(
        alarms.alarm_ledger(spark, input_dir, stored_ms=T, alarm_offset_ms=1)
    ) == [
        (1, T + 51, 3, T, T + 30, 10, "inexact"),
        (1, T + 91, 2, T + 10, T + 10, 10, "inexact"),
        (2, T + 71, 1, T, T, None, "unknown"),
    ]


def test_alarm_is_orphaned_when_deadline_is_overwritten_with_past_target(
    spark, tmp_path
):
    changes = [
        save(1, 0, 60_000),
        save(2, 30_000, 10_000),
        save(3, 0, 60_000, deadline_id=2),
    ]
    fired_alarms = [(60_500, 1), (59_000, 2), (60_500, 2), (61_000, 2), (60_500, 3)]
    refreshes = [
        message(n, offset_ms, "target_reached", deadline_id)
        for n, (offset_ms, deadline_id) in enumerate(fired_alarms)
    ]
    audit_df = alarms.alarm_message_audit(
        spark, write_tables(tmp_path, deadline_changes=changes, refreshes=refreshes)
    )
    verdicts = [verdict for _, verdict in rows_of(audit_df, "refresh_id", "verdict")]
    assert verdicts == ["orphaned", "early", "useful", "repeated", "orphaned"]


WEEKLY_FEED = [
    save(1, 0, 50),
    save(2, 0, 50, deadline_id=2),
    drop(3, WEEK_MS),
    save(4, 1, 60, delay=2 * WEEK_MS),
    save(5, 2 * WEEK_MS, 70, deadline_id=2),
]
# Expected counts per week: (changes, outdated, inserted, updated, deleted, records after the merge).
WEEKLY_COUNTS = [(2, 0, 2, 0, 0, 2), (1, 0, 0, 0, 1, 1), (2, 1, 0, 1, 0, 1)]


def test_weekly_merge_resumes_after_failure(spark, tmp_path, output, monkeypatch):
    input_dir = write_tables(tmp_path, deadline_changes=WEEKLY_FEED * 2)
    merge = merging.merge

    def fail_on_second_week(*args):
        if output.manifest().version == 1:
            raise InterruptedError
        return merge(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(merging, "merge", fail_on_second_week)
        store.merge_change_batches(spark, input_dir, output.path)
    assert rows_of(output.read("records"), "deadline_id", "seq") == [(1, 1), (2, 2)]

    assert [
        row[1:]
        for row in rows_of(store.merge_change_batches(spark, input_dir, output.path))
    ] == WEEKLY_COUNTS
    assert rows_of(output.read("records"), "deadline_id", "seq", "is_delete") == [
        (1, 3, True),
        (2, 5, False),
    ]


def test_weekly_merge_processes_new_rows_for_partially_merged_week(
    spark, tmp_path, output
):
    input_dir = write_tables(tmp_path, deadline_changes=[save(1, 0, 50)])
    store.merge_change_batches(spark, input_dir, output.path)
    append_input_file(
        input_dir, "deadline_changes", [save(1, 0, 50), save(2, DAY_MS, 60)]
    )
    merges_df = store.merge_change_batches(spark, input_dir, output.path)
    assert rows_of(merges_df, "n_changes", "n_inserted", "n_updated") == [(2, 1, 0)]
    assert rows_of(merges_df) == rows_of(store.merge_change_batches(spark, input_dir))
