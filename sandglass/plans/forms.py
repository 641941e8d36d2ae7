"""Jobs that prefill the edit form, validate and save submissions, and report on form usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandglass.functions.clock import parse_epoch_ms
from sandglass.functions.display import build_board_columns
from sandglass.operators import expiries, forms, intake, records
from sandglass.operators.changes import to_change_log
from sandglass.operators.expiries import COMPLETION_COLUMNS
from sandglass.operators.records import RECORD_COLUMNS
from sandglass.period import END_MS
from sandglass.plans.inputs import read_full_log
from sandglass.reports import forms as form_reports
from sandglass.sources.inputs import read_table, read_tables
from sandglass.sources.outputs import OutputFolder
from sandglass.sources.scratch import materialize

FORMS_AS_OF_MS = parse_epoch_ms("2024-10-01T13:30")


def edit_defaults(
    spark: SparkSession, input_dir: str, *, as_of_ms: int = FORMS_AS_OF_MS
) -> DataFrame:
    """Compute the default form values for each active id as of ``as_of_ms``.

    Returns one row per roster id, with the label and the local date and time fields. These fields use the
    device's time zone and are null if it is invalid. An id without a target defaults to next week's date.
    """
    return forms.get_defaults_as_of(
        *read_tables(spark, input_dir, "roster", "deadlines", "devices"), as_of_ms
    )


def prefill_opened_forms(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconstruct the prefilled values that users saw when they opened the form.

    Returns one row per form-open event, using the record and time zone as of that event. Writes ``forms``,
    and ``refused`` for events with no id.
    """
    form_opens = read_table(spark, input_dir, "form_opens")
    with OutputFolder(spark, output_dir).commit() as commit:
        commit.replace("refused", forms.get_rejected_form_opens(form_opens))
        prefilled_forms = commit.replace(
            "forms",
            forms.prefill_form_opens(form_opens, read_full_log(spark, input_dir)),
        )
    return prefilled_forms.result()


def resolve_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each submitted form to a target timestamp and a normalized label.

    Returns one row per request. Nothing is rejected at this stage: an invalid time or zone gives a null target.
    """
    resolved = intake.resolve(read_table(spark, input_dir, "requests").distinct())
    return resolved.select("seq", "event_ms", "deadline_id", "target_ms", "label")


def validate_requests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each submitted form and record the reason for any rejection.

    Returns one row per request with its target and outcome. Writes ``changes``, with an upsert per accepted
    form, and ``rejects``, with the raw fields and the rejection reason.
    """
    validated = _materialize_validated_requests(spark, input_dir)
    with OutputFolder(spark, output_dir).commit() as commit:
        commit.replace("changes", intake.to_upserts(validated))
        commit.replace("rejects", intake.rejected_requests(validated))
    return validated.select("seq", "event_ms", "deadline_id", "target_ms", "outcome")


def save_deadlines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate submitted forms, upsert the accepted ones into the deadline table and derive the new alarms.

    Returns the updated table, where ``saved_seq`` identifies the request behind each changed record. Writes
    ``deadlines``, ``rejects``, and the ``board`` row and ``alarms`` of each saved id as of its latest save.
    All outputs are published in one commit, so an interrupted run is safe to retry.
    """
    validated = _materialize_validated_requests(spark, input_dir)
    merged = records.upsert(
        read_table(spark, input_dir, "deadlines"), intake.to_upserts(validated)
    ).withColumnsRenamed({"last_seq": "saved_seq", "last_event_ms": "saved_ms"})
    with OutputFolder(spark, output_dir).commit() as commit:
        commit.replace("rejects", intake.rejected_requests(validated))
        deadlines = commit.replace("deadlines", merged).result()
        upserted = deadlines.filter(F.col("saved_seq").isNotNull()).withColumnRenamed(
            "saved_ms", "as_of_ms"
        )
        commit.replace(
            "alarms", expiries.with_fire_ms(upserted.select(*RECORD_COLUMNS))
        )
        commit.replace("board", upserted.select(*build_board_columns()))
    return deadlines.drop("saved_ms")


def replay_raw_intake(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    until_ms: int = END_MS,
) -> DataFrame:
    """Derive completions for devices that send raw forms and removals instead of change events.

    Returns one row per accepted form whose deadline expired before being superseded or removed. Writes
    ``rejected_requests``, ``rejected_removals``, ``changes`` and ``completions`` in one commit.
    """
    validated = _materialize_validated_requests(spark, input_dir)
    removals = read_table(spark, input_dir, "removals").distinct()
    with OutputFolder(spark, output_dir).commit() as commit:
        changes = commit.replace("changes", intake.to_changes(validated, removals))
        commit.replace("rejected_requests", intake.rejected_requests(validated))
        commit.replace("rejected_removals", intake.rejected_removals(removals))
        # Validation has already rejected targets that were not in the future.
        completed_saves = expiries.get_completed_saves(
            to_change_log(changes.result()), until_ms
        )
        completions = commit.replace(
            "completions", completed_saves.select(*COMPLETION_COLUMNS)
        )
    return completions.result()


def rejection_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count submitted forms by validation outcome to help detect faulty clients or time zones.

    Returns one row per UTC day and raw zone name, with a count for each outcome.
    """
    return form_reports.count_outcomes_by_day_and_zone(
        read_table(spark, input_dir, "requests")
    )


def request_retry_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how long users and stuck clients retry before a form is accepted.

    Returns one row per run of consecutive rejections for an id, with the run length. Runs that end in a save
    also include that save and the time to reach it.
    """
    return form_reports.find_retry_runs(read_table(spark, input_dir, "requests"))


def form_abandonment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how often users open the form and leave without saving.

    Returns one row per UTC day and form-open type (initial setup or edit), with the saved and abandoned
    counts and the mean time to save.
    """
    return form_reports.summarize_abandonment(
        read_table(spark, input_dir, "form_opens"), read_full_log(spark, input_dir)
    )


def clock_change_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag forms whose local time is ambiguous or nonexistent due to an offset transition such as DST.

    These deadlines may not expire when the user expects. Returns one row per affected request, with the saved
    timestamp, the alternative interpretation, and the local time that the form would show afterwards.
    """
    return form_reports.find_clock_change_requests(
        read_table(spark, input_dir, "requests")
    )


def zone_shift_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag deadlines whose local time shifted because their device changed time zone.

    Records store only the timestamp, not the zone it was entered in. Returns one row per affected roster id,
    with both zones, the shift in minutes and whether the local date also changed.
    """
    return form_reports.find_zone_shifts(
        *read_tables(spark, input_dir, "requests", "roster", "devices")
    )


def _materialize_validated_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate and validate requests, then materialize the result for reuse across output tables."""
    return materialize(
        intake.validate(read_table(spark, input_dir, "requests").distinct()),
        "validated",
    )
