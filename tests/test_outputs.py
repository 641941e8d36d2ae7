"""Test that published tables are replaced atomically and that no files are deleted."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sandglass.sources.outputs import MAX_FOLDERS, OutputFolder, publish, read_output
from sandglass.sources.scratch import CHECKPOINT_SETTING, materialize, new_scratch_path
from tests.support import rows_of


def list_files(folder):
    return {path for path in Path(folder).rglob("*") if path.is_file()}


def test_second_write_replaces_the_first_and_deletes_nothing(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's file")
    first_df = publish(spark.range(2), tmp_path, "numbers")
    files_before = list_files(tmp_path)
    publish(spark.range(5, 6), tmp_path, "numbers")
    assert rows_of(read_output(spark, tmp_path, "numbers")) == [(5,)]
    assert rows_of(first_df) == [(0,), (1,)]
    assert files_before < list_files(tmp_path)


def test_failed_write_publishes_none_of_the_tables(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    publish(spark.range(1), tmp_path, "good")
    with pytest.raises(Exception, match="disk on fire"), output.commit() as commit:
        commit.notes["done"] = True
        commit.replace("good", spark.range(7, 9))
        commit.replace(
            "bad",
            spark.range(3).filter(
                F.assert_true(F.col("id") < 2, "disk on fire").isNull()
            ),
        )
    assert rows_of(output.read("good")) == [(0,)]
    assert output.manifest().notes == {}
    with pytest.raises(LookupError):
        output.read("bad")


def test_readers_see_the_old_table_until_the_commit_ends(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    publish(spark.range(1), tmp_path, "numbers")
    with output.commit() as commit:
        commit.append("numbers", spark.range(1, 2)).result()
        assert rows_of(output.read("numbers")) == [(0,)]
    assert rows_of(output.read("numbers")) == [(0,), (1,)]


def test_manifest_is_bounded_and_omits_empty_appends(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    peak_folder_count = 0
    for number in range(50):
        with output.commit() as commit:
            commit.append("numbers", spark.range(number, number + 1, numPartitions=1))
            commit.append("nothing", spark.range(0))
        assert output.manifest().version == number + 1
        peak_folder_count = max(peak_folder_count, len(output.locate("numbers")))
    assert peak_folder_count == MAX_FOLDERS and rows_of(output.read("numbers")) == [
        (number,) for number in range(50)
    ]
    assert (
        output.locate("nothing") == [] and rows_of(output.read("nothing"), "id") == []
    )


def test_table_can_be_rewritten_from_itself(spark, tmp_path):
    publish(
        publish(spark.range(3), tmp_path, "numbers").filter("id > 0"),
        tmp_path,
        "numbers",
    )
    assert rows_of(read_output(spark, tmp_path, "numbers")) == [(1,), (2,)]


def test_commit_fails_on_concurrent_write_conflict(spark, tmp_path):
    with pytest.raises(FileExistsError), OutputFolder(
        spark, tmp_path
    ).commit() as commit:
        commit.replace("numbers", spark.range(1))
        publish(spark.range(5, 6), tmp_path, "numbers")
    assert rows_of(read_output(spark, tmp_path, "numbers")) == [(5,)]


def test_only_superseded_folders_are_listed_for_cleanup(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    publish(spark.range(1), tmp_path, "numbers")
    old_folders = output.locate("numbers")
    publish(spark.range(2), tmp_path, "numbers")
    (tmp_path / "numbers" / "not-ours").mkdir()
    with output.commit() as commit:
        commit.replace("numbers", spark.range(3)).result()
        assert output.superseded() == old_folders


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "example").inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_rejects_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "example")
