"""Command line: `python -m orderflow JOB SOURCE [options]`. Options mirror the job's arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import SparkSession

from orderflow.catalog import Job, discover_all_jobs
from orderflow.session import build_session
from orderflow.streaming.runner import StreamOptions


def _parse_timestamp(text: str) -> datetime:
    return (
        datetime.now(UTC).replace(tzinfo=None)
        if text == "now"
        else datetime.fromisoformat(text)
    )


def _optional_converter(converter: Callable[[str], Any]) -> Callable[[str], Any]:
    def parse_optional(text: str) -> Any:
        return None if text == "none" else converter(text)

    return parse_optional


def _add_option(
    parser: argparse.ArgumentParser, name: str, arg_type: Any, default: Any
) -> None:
    is_nullable = get_origin(arg_type) is UnionType
    if is_nullable:
        (arg_type,) = set(get_args(arg_type)) - {NoneType}
    is_sequence = get_origin(arg_type) is Sequence
    if is_sequence:
        (arg_type,) = get_args(arg_type)
    converter = {datetime: _parse_timestamp, date: date.fromisoformat}.get(
        arg_type, arg_type
    )
    required = default is inspect.Parameter.empty
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=_optional_converter(converter) if is_nullable else converter,
        nargs="*" if is_sequence else None,
        required=required,
        default=default,
        help=None if required else "default: %(default)s",
    )


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. `jobs` defaults to the full catalog."""
    parser = argparse.ArgumentParser(
        prog="orderflow", description="Run a job on a table folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or discover_all_jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("source", help="where the input tables are")
        for param in _get_job_parameters(job):
            if param.annotation is StreamOptions:
                for field in fields(StreamOptions):
                    _add_option(subparser, field.name, field.type, field.default)
            else:
                _add_option(subparser, param.name, param.annotation, param.default)
        subparser.add_argument(
            "--result", help="write the returned rows to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="else print this many of them"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Job] | None = None,
) -> None:
    """Parse the command line and run the selected job."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("orderflow").setLevel(logging.INFO)

    def resolve_argument(param: inspect.Parameter) -> Any:
        if param.annotation is StreamOptions:
            return StreamOptions(
                **{
                    field.name: getattr(args, field.name)
                    for field in fields(StreamOptions)
                }
            )
        return getattr(args, param.name)

    job_kwargs = {
        param.name: resolve_argument(param) for param in _get_job_parameters(args.job)
    }
    result = args.job(spark or build_session(), args.source, **job_kwargs)
    if args.result:
        result.write.parquet(args.result)
    elif args.show:
        result.show(args.show, truncate=60)
