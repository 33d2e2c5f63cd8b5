"""Command-line interface to list jobs, run a job on an archive, or stream from a landing folder."""

import argparse
import importlib
import inspect
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import fields, is_dataclass, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickloom import models, plans, streaming
from tickloom.schemas import TABLES
from tickloom.session import build_session
from tickloom.sources.archive import read_tables
from tickloom.sources.delivery import HttpSender
from tickloom.sources.landing import LandingZone, read_event_lines
from tickloom.streaming.chains import FeedToSubscribers

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return the public functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    jobs = {}
    for package in (plans, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                is_public_definition = (
                    function.__module__ == module.name and not name.startswith("_")
                )
                if is_public_definition and list(
                    inspect.signature(function).parameters
                )[:2] == ["spark", "data_dir"]:
                    jobs[name] = function
    return jobs


def _parse_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_PARSERS = {
    str: str,
    int: int,
    float: float,
    bool: lambda text: ("false", "true").index(text.lower()) == 1,
    datetime: _parse_time,
    timedelta: lambda text: timedelta(seconds=float(text)),
}


def _apply_setting(
    values: Mapping[str, object], types: Mapping[str, type], name: str, text: str
) -> dict[str, object]:
    """Return a copy of ``values`` with ``name`` parsed from ``text``. Dotted names set nested dataclass fields."""
    key, _, nested_path = name.partition(".")
    current = values.get(key)
    if nested_path and is_dataclass(current):
        field_types = {field.name: field.type for field in fields(current)}
        return {
            **values,
            key: replace(
                current, **_apply_setting(vars(current), field_types, nested_path, text)
            ),
        }
    value_type, *_ = typing.get_args(types.get(key)) or [types.get(key)]
    if (
        nested_path
        or key not in values
        or not isinstance(value_type, type)
        or value_type not in _PARSERS
    ):
        raise ValueError(
            f"cannot set {name}; the settings here are: {', '.join(values) or 'none'}"
        )
    parse = _PARSERS[value_type]
    return {
        **values,
        key: (
            tuple(map(parse, text.split(",")))
            if isinstance(current, tuple)
            else parse(text)
        ),
    }


def parse_job_arguments(job: Job, settings: Sequence[str]) -> dict[str, object]:
    """Parse settings such as 'hours=4' or 'strategy.rules.overbought=80' into a job's keyword arguments."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    job_kwargs = {parameter.name: parameter.default for parameter in parameters}
    for setting in settings:
        name, _, text = setting.partition("=")
        job_kwargs = _apply_setting(job_kwargs, typing.get_type_hints(job), name, text)
    return job_kwargs


def follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the end-to-end streaming pipeline on a landing folder until it is interrupted or any query terminates."""
    lookups = read_tables(
        spark, options.data_dir, "listed_symbols", "subscriber_sessions"
    )
    job = FeedToSubscribers(
        *lookups,
        options.output,
        sender=HttpSender(options.post_to) if options.post_to else None,
    )
    if options.bare_events:
        requests = read_event_lines(spark.readStream, options.landing)
    else:
        requests = LandingZone(
            spark, options.landing, TABLES["feed_requests"], "json"
        ).stream()
    queries = job.start_both(requests, processingTime=f"{options.every} seconds")
    try:
        with suppress(KeyboardInterrupt):
            while not any(query.awaitTermination(1) for query in queries):
                pass
    finally:
        for query in queries:
            query.stop()


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Market feeds to trading signals, on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser(
        "run", help="run a job and show or save its result"
    )
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument("data_dir", help="the archive folder")
    run_parser.add_argument(
        "settings",
        nargs="*",
        metavar="NAME=VALUE",
        help="the job's parameters; durations in seconds",
    )
    run_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result as Parquet into this new folder",
    )
    follow_parser = subparsers.add_parser(
        "follow",
        help="turn requests into delivered signals as they land, until stopped",
    )
    follow_parser.add_argument(
        "landing",
        help="the folder into which files of requests are dropped, as JSON lines",
    )
    follow_parser.add_argument(
        "data_dir",
        help="the archive folder with listed_symbols and subscriber_sessions",
    )
    follow_parser.add_argument(
        "output",
        help="the folder for the topic, tables and checkpoints; give it again to resume",
    )
    follow_parser.add_argument(
        "--bare-events",
        action="store_true",
        help="the lines are events, not stamped requests",
    )
    follow_parser.add_argument(
        "--every",
        type=int,
        default=10,
        metavar="SECONDS",
        help="how often to look for new files",
    )
    follow_parser.add_argument(
        "--post-to",
        metavar="URL",
        help="post each message there, besides filing it in the outbox",
    )
    for subparser in (run_parser, follow_parser):
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit does not set it"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected command."""
    jobs = find_jobs()
    parser = _build_parser(jobs)
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, job in jobs.items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return
    if options.command == "follow":
        follow(build_session(options.master), options)
        return
    try:
        job_kwargs = parse_job_arguments(jobs[options.job], options.settings)
    except ValueError as error:
        parser.error(str(error))
    result = jobs[options.job](
        build_session(options.master), options.data_dir, **job_kwargs
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=40)
