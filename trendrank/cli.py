"""Command-line interface. Options are generated from each job's keyword arguments and settings."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from trendrank.catalog import JOBS, STREAM_JOBS
from trendrank.schemas import TABLE_SCHEMAS
from trendrank.session import build_session
from trendrank.settings import DEFAULT_WEIGHTS, TRIGGER_INTERVAL
from trendrank.sources.inputs import read_parquet_stream, read_table
from trendrank.sources.topics import open_topic

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}
_ATTRIBUTE_LINE = re.compile(r"^ +(\w+): (.*)$", re.MULTILINE)
_COMMON_OPTIONS = {
    "output": "folder of the tables that the job keeps; without it they are temporary.",
    "checkpoint": "folder of offsets and state; without it, _checkpoint in the output.",
    "topic": "folder or kafka://host:port/name to publish to.",
    "loads": "least number of consecutive parts in which the input is taken.",
}


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def parse_timestamp_or_now(text: str) -> datetime | None:
    """Return None for ``now``; otherwise parse the text with ``parse_timestamp``."""
    return None if text == "now" else parse_timestamp(text)


def span(text: str) -> timedelta:
    """Parse a duration such as ``90s``, ``5m``, ``24h`` or ``2d``."""
    if text[-1:] not in _DURATION_UNITS:
        raise ValueError(text)
    return timedelta(**{_DURATION_UNITS[text[-1]]: float(text[:-1])})


def weights(text: str) -> dict[str, float]:
    """Parse overrides such as ``view=0.1,share=2`` and merge them with the default weights."""
    overrides = (pair.split("=") for pair in text.split(","))
    return DEFAULT_WEIGHTS | {counter: float(weight) for counter, weight in overrides}


_PARSERS = {
    int: int,
    float: float,
    str: str,
    str | None: str,
    datetime: parse_timestamp,
    datetime | None: parse_timestamp_or_now,
    timedelta: span,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("trendrank").setLevel(logging.INFO)
    try:
        keywords = _build_kwargs(options.target, options)
    except ValueError as exc:
        parser.error(str(exc))
    options.action(build_session(options.master), options, keywords)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trendrank", description="Trending-video analytics."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser("run", help="run a job once over stored tables")
    job_subparsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for name, job_func in JOBS.items():
        job_parser = _add_job(job_subparsers.add_parser, name, job_func, _run_batch_job)
        job_parser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        job_parser.add_argument(
            "--result", help="new folder for the result as Parquet; else it is shown"
        )
        job_parser.add_argument("--rows", type=int, default=20, help="rows to show")

    follow_parser = subparsers.add_parser(
        "follow", help="run a streaming job on live sources"
    )
    job_subparsers = follow_parser.add_subparsers(required=True, metavar="JOB")
    for name, job_class in STREAM_JOBS.items():
        job_parser = _add_job(
            job_subparsers.add_parser, name, job_class, _run_stream_job
        )
        source_tables = tuple(feed.table for feed in job_class.feeds)
        job_parser.add_argument(
            "--source",
            required=True,
            nargs=len(source_tables),
            metavar=source_tables,
            help="folder in which rows land; for messages also kafka://host:port/topic",
        )
        if static_tables := _static_tables(job_class):
            job_parser.add_argument(
                "--data", required=True, help=f"folder with {', '.join(static_tables)}"
            )
        job_parser.add_argument(
            "--trigger", type=span, default=TRIGGER_INTERVAL, help="batch interval"
        )
        job_parser.add_argument(
            "--batch-bytes", type=int, help="limit per batch, for files in row order"
        )
        job_parser.add_argument(
            "--once", action="store_true", help="process what is there, then stop"
        )
        job_parser.add_argument(
            "--finish", action="store_true", help="as --once, and the input has ended"
        )
        job_parser.set_defaults(as_of=None)
    return parser


def _run_batch_job(
    spark: SparkSession, options: argparse.Namespace, keywords: dict[str, object]
) -> None:
    if "scoring" in keywords and options.as_of is None:
        keywords["scoring"] = replace(
            keywords["scoring"], as_of=datetime.now(timezone.utc)
        )
    result_df = options.target(spark, options.data, **keywords)
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show(options.rows, truncate=False)


def _run_stream_job(
    spark: SparkSession, options: argparse.Namespace, keywords: dict[str, object]
) -> None:
    static_tables = _static_tables(options.target)
    static_dfs = {name: read_table(spark, options.data, name) for name in static_tables}
    job = options.target(spark, **keywords, **static_dfs)
    streams = [
        (
            open_topic(spark, source_uri).follow(feed.needs_total_order)
            if source_uri.startswith("kafka://")
            else read_parquet_stream(
                spark, source_uri, TABLE_SCHEMAS[feed.table], options.batch_bytes
            )
        )
        for feed, source_uri in zip(job.feeds, options.source)
    ]
    trigger_seconds = (
        None if options.once or options.finish else options.trigger.total_seconds()
    )
    job.start(*streams, trigger_seconds=trigger_seconds).awaitTermination()
    if options.finish:
        job.finish()


def _add_job(
    add_parser: Callable[..., argparse.ArgumentParser],
    name: str,
    target: Callable,
    action: Callable,
) -> argparse.ArgumentParser:
    help_text = inspect.getdoc(target)
    summary = help_text.partition("\n\n")[0].replace("%", "%%")
    parser = add_parser(name, help=summary, description=help_text)
    parser.set_defaults(target=target, action=action)
    for parameter in _optional_parameters(target):
        if is_dataclass(parameter.default):
            group = parser.add_argument_group(f"{parameter.name} settings")
            field_docs = dict(
                _ATTRIBUTE_LINE.findall(inspect.getdoc(parameter.default))
            )
            for field in fields(parameter.default):
                default = getattr(parameter.default, field.name)
                _add_option(
                    group, field.name, field.type, default, field_docs[field.name]
                )
        elif parameter.name == "output" and action is _run_stream_job:
            parser.add_argument(
                "--output", required=True, help="folder of the result tables"
            )
        else:
            help_text = _COMMON_OPTIONS.get(parameter.name, "")
            _add_option(
                parser,
                parameter.name,
                parameter.annotation,
                parameter.default,
                help_text,
            )
    return parser


def _add_option(
    parser: argparse.ArgumentParser,
    name: str,
    annotation: object,
    default: object,
    help_text: str,
) -> None:
    flag = f"--{name.replace('_', '-')}"
    common_kwargs = {"default": default, "help": f"{help_text} Default: %(default)s"}
    if annotation is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, **common_kwargs
        )
    elif name == "weights":
        parser.add_argument(
            flag, type=weights, metavar="COUNTER=WEIGHT,...", **common_kwargs
        )
    elif annotation in _PARSERS:
        parser.add_argument(flag, type=_PARSERS[annotation], **common_kwargs)


def _build_kwargs(target: Callable, options: argparse.Namespace) -> dict[str, object]:
    parsed_args, keywords = vars(options), {}
    for parameter in _optional_parameters(target):
        if is_dataclass(parameter.default):
            field_values = {
                field.name: parsed_args[field.name]
                for field in fields(parameter.default)
            }
            keywords[parameter.name] = replace(parameter.default, **field_values)
        elif parameter.name in parsed_args:
            keywords[parameter.name] = parsed_args[parameter.name]
    return keywords


def _optional_parameters(target: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(target).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.default is not parameter.empty
    ]


def _static_tables(job_class: type) -> list[str]:
    """Return a streaming job's static input table names, taken from its DataFrame parameters."""
    parameters = inspect.signature(job_class).parameters.values()
    return [
        parameter.name for parameter in parameters if parameter.annotation is DataFrame
    ]
