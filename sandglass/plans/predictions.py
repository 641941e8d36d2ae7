"""Jobs that train models on the earlier part of the log and compare their predictions with later outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandglass.functions.clock import WEEK_MS
from sandglass.models import alarm_delay, completion, expiry_load
from sandglass.operators import expiries
from sandglass.operators.changes import filter_as_of
from sandglass.period import END_MS, REPORT_MS, START_MS
from sandglass.plans.inputs import read_change_log, read_log_without_labels
from sandglass.sources.inputs import read_tables
from sandglass.sources.outputs import OutputFolder, publish, read_output
from sandglass.sources.scratch import materialize


def predict_completion(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cutoff_ms: int = REPORT_MS,
    until_ms: int = END_MS,
) -> DataFrame:
    """Train and backtest a model that predicts whether a newly saved deadline will expire unchanged.

    Trains on upserts whose fire time is before the cutoff. Returns one row per holdout upsert, with its
    predicted probability and actual outcome. Writes ``model``.
    """
    labeled_df = completion.cases(read_change_log(spark, input_dir)).filter(
        F.col("fire_ms") <= until_ms
    )
    examples_df = materialize(labeled_df, "cases")
    model = completion.CompletionModel.fit(
        examples_df.filter(F.col("fire_ms") < cutoff_ms)
    )
    publish(model.to_table(spark), output_dir, "model")
    holdout_df = examples_df.filter(F.col("event_ms") >= cutoff_ms)
    return holdout_df.select(
        "seq", "deadline_id", "completed", model.probability().alias("probability")
    )


def score_running_deadlines(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    as_of_ms: int = END_MS,
    stored_ms: int = START_MS,
    landmarks: int = completion.LANDMARKS,
    model_dir: str = "",
) -> DataFrame:
    """Predict the probability that each running deadline expires unchanged, given its current age.

    Trains on the records that were running at ``landmarks`` earlier points in time, or loads the model that a
    previous run published in ``model_dir``. Writes ``running_model`` and ``scores``, where ``seq`` is null for a
    record that has not changed since the ``deadlines`` snapshot was taken at ``stored_ms``.
    """
    log_df = filter_as_of(read_log_without_labels(spark, input_dir), as_of_ms)
    examples_df = materialize(
        completion.build_landmark_dataset(log_df, stored_ms, as_of_ms, landmarks),
        "cases",
    )
    if model_dir:
        model = completion.CompletionModel.from_table(
            read_output(spark, model_dir, "running_model")
        )
    else:
        model = completion.CompletionModel.fit(
            examples_df.filter(F.col("at_ms") < as_of_ms), completion.RUNNING_FEATURES
        )
    scored_df = examples_df.filter(F.col("at_ms") == as_of_ms).withColumn(
        "probability", model.probability()
    )
    with OutputFolder(spark, output_dir).commit() as commit:
        commit.replace("running_model", model.to_table(spark))
        scores_write = commit.replace(
            "scores", scored_df.select("deadline_id", "seq", "fire_ms", "probability")
        )
    return scores_write.result()


def predict_alarm_delay(
    spark: SparkSession,
    input_dir: str,
    *,
    cutoff_ms: int = REPORT_MS,
    until_ms: int = END_MS,
) -> DataFrame:
    """Train and backtest a model of the delay between an alarm's fire time and its delivery to the app.

    Trains on messages before the cutoff. Returns one row per later completion, with the predicted and
    actual delay.
    """
    refreshes_df, devices_df = read_tables(spark, input_dir, "refreshes", "devices")
    deliveries_df = expiries.get_alarm_deliveries(
        read_change_log(spark, input_dir), refreshes_df, until_ms
    )
    return alarm_delay.predict(
        alarm_delay.with_factors(deliveries_df, devices_df), cutoff_ms
    )


def forecast_expiry_load(
    spark: SparkSession,
    input_dir: str,
    *,
    start_ms: int = END_MS - WEEK_MS,
    half_life_weeks: float = expiry_load.HALF_LIFE_WEEKS,
) -> DataFrame:
    """Forecast hourly expiry counts for the week starting at ``start_ms``, using only earlier data.

    Returns one row per hour, with the forecast and the actual count from the log for evaluation. All earlier
    weeks contribute, with weights that decay exponentially with a half-life of ``half_life_weeks``.
    """
    return expiry_load.forecast_hourly_load(
        read_change_log(spark, input_dir), start_ms, half_life_weeks
    )
