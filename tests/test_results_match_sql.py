"""Test that every job with an exact result matches its DuckDB reference query."""

import importlib
import re

import pytest
from pyspark.sql import DataFrameWriter

from sandglass.cli import JOBS
from tests.support import assert_matches_sql, get_physical_plan, run_job

SQL_BY_JOB = {
    name: sql
    for name, job in JOBS.items()
    if (
        sql := getattr(
            importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
        )
    )
}

UNWANTED_OPERATORS = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
)

parametrize_jobs = pytest.mark.parametrize("name", SQL_BY_JOB)


def test_only_estimates_and_models_lack_reference_sql():
    assert JOBS.keys() - SQL_BY_JOB.keys() == {
        "active_deadline_counts",
        "lead_time_quantiles",
        "forecast_expiry_load",
        "predict_alarm_delay",
        "predict_completion",
        "score_running_deadlines",
    }


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_sample_data_without_python_udfs_or_non_equi_joins(
    spark, sample_dir, monkeypatch, name
):
    plans, original_save = [], DataFrameWriter.save

    def capture_plan_and_save(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", capture_plan_and_save)
    result_df = run_job(name, spark, sample_dir)
    assert not UNWANTED_OPERATORS.findall(
        "".join([*plans, get_physical_plan(result_df)])
    )
    if name in SQL_BY_JOB:
        assert_matches_sql(result_df, sample_dir, SQL_BY_JOB[name])


@parametrize_jobs
@pytest.mark.usefixtures("tiny_slices")
def test_matches_sql_on_edge_cases_with_hot_key_splitting(spark, awkward_dir, name):
    result_df = run_job(name, spark, awkward_dir)
    assert_matches_sql(result_df, awkward_dir, SQL_BY_JOB[name], may_be_empty=False)


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(run_job(name, spark, empty_dir), empty_dir, SQL_BY_JOB[name])
