"""Test physical plans for shuffle count, scan pruning and map-side processing."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from sandglass.functions.clock import WEEK_MS
from sandglass.operators import expiries, history, messages
from sandglass.period import END_MS, REPORT_MS
from sandglass.plans import alarms, fleet, lifecycle, predictions, store
from sandglass.plans.inputs import read_change_log, read_full_log
from tests.support import (
    create_input_df,
    message,
    get_physical_plan,
    save,
    write_tables,
)


@pytest.fixture
def plans_of_job(spark, monkeypatch):
    """Yield a function that runs a job and returns the physical plans of its result and all its writes."""
    plans, original_save = [], DataFrameWriter.save

    def capture_plan_and_save(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", capture_plan_and_save)
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    yield lambda job, input_dir: get_physical_plan(job(spark, input_dir)) + "".join(
        plans
    )
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize(
    ("job", "most_scans"),
    [
        (alarms.completion_events, 2),
        (store.deadline_history, 2),
        (lifecycle.reschedule_drift, 2),
        (predictions.predict_completion, 2),
        (fleet.status_intervals, 4),
    ],
)
def test_splitting_hot_keys_at_most_doubles_change_log_scans(
    plans_of_job, sample_dir, job, most_scans
):
    plans = plans_of_job(job, sample_dir)
    assert (
        "_outside_" in plans
        and 0 < plans.count("deadline_changes.parquet") <= most_scans
    )


@pytest.mark.parametrize("weeks", [1, 4])
def test_weekly_merge_reads_the_feed_once(plans_of_job, tmp_path, weeks):
    input_dir = write_tables(
        tmp_path,
        deadline_changes=[save(week, week * WEEK_MS, 0) for week in range(weeks)],
    )
    plans = plans_of_job(store.merge_change_batches, input_dir)
    assert plans.count("deadline_changes.parquet") == 1
    assert (
        len(
            set(
                re.findall(
                    r"PartitionFilters: \[isnotnull\(week_ms\S+ \(week_ms\S+ = (\d+)",
                    plans,
                )
            )
        )
        == weeks
    )


def test_windows_over_change_log_share_one_shuffle(spark, sample_dir):
    assert (
        get_physical_plan(
            expiries.completions(read_change_log(spark, sample_dir), END_MS)
        ).count("Exchange")
        == 1
    )
    assert (
        get_physical_plan(
            history.build_version_history(read_full_log(spark, sample_dir))
        ).count("Exchange")
        == 1
    )


def test_snapshot_uses_predicate_pushdown_and_partial_aggregation(
    spark, sample_dir, capsys
):
    store.snapshot_as_of(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert f"LessThanOrEqual(event_ms,{REPORT_MS})" in plan and "partial_max" in plan
    assert "received_ms" not in plan


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(fleet.next_due_per_device(spark, sample_dir)),
    )


def test_duplicate_messages_are_not_multiplied_by_roster_join(spark):
    refreshes_df = create_input_df(spark, "refreshes", [message(1, 0, "boot")] * 50)
    assert (
        messages.expand_to_covered_ids(
            refreshes_df, create_input_df(spark, "roster", [(i, 10) for i in range(30)])
        ).rows.count()
        == 30
    )
