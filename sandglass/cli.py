"""Command-line interface: one subcommand per job, with the job's keyword-only arguments as options."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from sandglass.functions.clock import parse_epoch_ms
from sandglass.functions.display import BoardTexts
from sandglass.plans import (
    alarms,
    boards,
    dumps,
    feeds,
    fleet,
    forms,
    lifecycle,
    live,
    predictions,
    store,
)
from sandglass.session import build_session
from sandglass.sources.outputs import OutputFolder, publish
from sandglass.streaming.boards import Countdown, RefreshAnswers
from sandglass.streaming.monitors import EditSessions, MissedAlarms
from sandglass.streaming.replay import replay
from sandglass.streaming.service import DeadlineService
from sandglass.streaming.tables import DeadlineTable, DueLoad, RequestIntake
from sandglass.streaming.wall_clock import WallClockExpiries

JobRegistry = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> JobRegistry:
    """Return the modules' public functions whose first parameters are ``spark`` and ``input_dir``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "input_dir"]
    }


JOBS = discover_jobs(
    boards, forms, store, dumps, alarms, fleet, lifecycle, feeds, predictions, live
)

LIVE_JOBS = {
    "countdown": Countdown,
    "refresh_answers": RefreshAnswers,
    "deadline_service": DeadlineService,
    "request_intake": RequestIntake,
    "deadline_table": DeadlineTable,
    "due_load": DueLoad,
    "missed_alarms": MissedAlarms,
    "edit_sessions": EditSessions,
    "wall_clock_expiries": WallClockExpiries,
}


def main(argv: Sequence[str] | None = None, jobs: JobRegistry = JOBS) -> None:
    """Run the job from ``jobs`` named on the command line, then list the tables in its output directory."""
    options = vars(build_parser(jobs).parse_args(argv))
    action = options.pop("action")
    spark = build_session()
    action(spark, **options)
    output = OutputFolder(spark, options["output_dir"])
    for table in output.manifest().folders:
        print(table, *output.locate(table), sep="\n  ")


def build_parser(jobs: JobRegistry = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="sandglass", description="Run a job on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        _add_command(subparsers, name, job).set_defaults(action=run, name=name)
    if jobs is JOBS:
        _add_live_commands(subparsers)
    return parser


def _add_live_commands(subparsers: argparse._SubParsersAction) -> None:
    live_subparsers = subparsers.add_parser(
        "follow", help="Run a live job on growing feeds."
    ).add_subparsers(required=True, metavar="LIVE_JOB")
    for name, job in LIVE_JOBS.items():
        command = _add_command(live_subparsers, name, job)
        command.add_argument(
            "--every",
            help="trigger interval, such as '5 minutes'; without it, catch up and end",
        )
        command.add_argument("--max-files-per-batch", type=int)
        command.add_argument(
            "--backfill",
            action="store_true",
            help="first take the files there in order of arrival",
        )
        command.set_defaults(action=follow)


def run(
    spark: SparkSession,
    name: str,
    job: Callable[..., DataFrame],
    input_dir: str,
    output_dir: str,
    **options: object,
) -> None:
    """Run a job to completion. If it takes no ``output_dir``, publish its result under the job's name."""
    if "output_dir" in inspect.signature(job).parameters:
        job(spark, input_dir, output_dir, **options)
    else:
        publish(job(spark, input_dir, **options), output_dir, name)


def follow(
    spark: SparkSession,
    job: type,
    input_dir: str,
    output_dir: str,
    every: str | None,
    max_files_per_batch: int | None,
    backfill: bool,
    **options: object,
) -> None:
    """Run a streaming job on the feeds in the input directory."""
    live_job = job(spark, input_dir, output_dir, **options)
    if backfill:
        replay(live_job)
    live_job.follow(every=every, max_files_per_batch=max_files_per_batch)


def milliseconds(text: str) -> int:
    """Parse an integer number of milliseconds, or an ISO 8601 timestamp as epoch milliseconds."""
    return int(text) if text.lstrip("-").isdigit() else parse_epoch_ms(text)


def board_texts(text: str) -> BoardTexts:
    """Parse a board's display strings from a JSON object, such as ``{"reached_text": "DONE"}``."""
    return BoardTexts(**json.loads(text))


def _add_command(
    subparsers: argparse._SubParsersAction, name: str, job: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(job)
    command = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    command.add_argument(
        "--input", dest="input_dir", required=True, help="folder of the input tables"
    )
    command.add_argument(
        "--output", dest="output_dir", required=True, help="folder to publish tables in"
    )
    for param in inspect.signature(job).parameters.values():
        if param.kind is not param.KEYWORD_ONLY:
            continue
        flag = "--" + param.name.replace("_", "-")
        kwargs = {"default": param.default, "help": "default: %(default)s"}
        if isinstance(param.default, bool):
            command.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
        elif isinstance(param.default, BoardTexts):
            command.add_argument(flag, type=board_texts, metavar="JSON", **kwargs)
        elif isinstance(param.default, int | float | str):
            arg_type = (
                milliseconds if param.name.endswith("_ms") else type(param.default)
            )
            command.add_argument(flag, type=arg_type, **kwargs)
    command.set_defaults(job=job)
    return command
