"""Test the command-line interface."""

import pytest

from sandglass.cli import main
from sandglass.sources.outputs import read_output
from tests.support import T, append_input_file, rows_of, save, write_tables


@pytest.fixture
def folders(tmp_path):
    tables = {
        "roster": [(1, 10)],
        "deadlines": [(1, T + 61_000, "A")],
        "deadline_changes": [save(1, 5, 9)],
    }
    return [
        "--input",
        write_tables(tmp_path / "input", **tables),
        "--output",
        str(tmp_path / "output"),
    ]


def test_job_accepts_iso_timestamp_and_lists_output_tables(spark, folders, capsys):
    main(["countdown_board", *folders, "--as-of-ms", "2024-10-10T02:00+02:00"])
    table, location = capsys.readouterr().out.split()
    assert table == "board"
    assert rows_of(spark.read.parquet(location), "as_of_ms", "display_text") == [
        (T, "0:01:01")
    ]


def test_report_is_published_under_its_name(spark, folders):
    main(["snapshot_as_of", *folders, "--as-of-ms", str(T)])
    assert rows_of(read_output(spark, folders[-1], "snapshot_as_of")) == [
        (1, T + 61_000, "A", None)
    ]


def test_follow_processes_feed_backlog(spark, folders):
    main(["follow", "due_load", *folders, "--max-files-per-batch", "1"])
    assert rows_of(read_output(spark, folders[-1], "due_dates"), "n_deadlines") == [
        (1,)
    ]


def test_follow_backfills_and_accepts_custom_board_texts(spark, folders):
    append_input_file(folders[1], "deadline_changes", [save(2, 0, 9, label="")])
    main(
        [
            "follow",
            "countdown",
            *folders,
            "--backfill",
            "--set-aside-overdue",
            "--texts",
            '{"blank_label": "?"}',
        ]
    )
    assert rows_of(
        read_output(spark, folders[-1], "boards"), "seq", "display_label"
    ) == [(2, "?")]


def test_invalid_timestamp_is_a_usage_error(folders, capsys):
    with pytest.raises(SystemExit):
        main(["countdown_board", *folders, "--as-of-ms", "tomorrow"])
    assert "--as-of-ms" in capsys.readouterr().err
