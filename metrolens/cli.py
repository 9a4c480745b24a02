"""Command-line interface with one subcommand per job, exposing the job's keyword arguments as options."""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from metrolens.catalog import JOBS, JOBS_BY_TOPIC
from metrolens.periods import Periods
from metrolens.session import build_session
from metrolens.sinks.database import JdbcStore
from metrolens.sinks.layout import FILE_FORMATS
from metrolens.sinks.outputs import Outputs
from metrolens.sinks.stores import CatalogStore, TableStore


class _Pairs(argparse.Action):
    """Parse ``KEY=VALUE`` arguments into a dict, converting values to the type given in ``const``."""

    def __call__(self, parser, args, pairs, flag=None) -> None:
        try:
            setattr(
                args,
                self.dest,
                {
                    key: self.const(value)
                    for key, value in (pair.split("=") for pair in pairs)
                },
            )
        except ValueError:
            parser.error(f"{flag} takes pairs of the form {self.metavar}")


# Maps a keyword parameter's type annotation to its argparse settings.
_OPTION_TYPES = {
    "str": {},
    "int": {"type": int},
    "int | None": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "dt.date": {"type": dt.date.fromisoformat},
    "Sequence[dt.date]": {"type": dt.date.fromisoformat, "nargs": "*"},
    "Collection[str] | None": {"nargs": "+"},
    "Mapping[str, int] | None": {
        "nargs": "+",
        "action": _Pairs,
        "const": int,
        "metavar": "NAME=NUMBER",
    },
}


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _get_keyword_params(job: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: str, default: object
) -> None:
    parser.add_argument(
        _to_flag(name),
        default=default,
        help="default: %(default)s",
        **_OPTION_TYPES[annotation],
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    output_param = inspect.signature(job).parameters.get("output_dir")
    output_required = (
        output_param is not None and output_param.default is output_param.empty
    )
    parser.add_argument("input", help="the folder to read")
    parser.add_argument(
        "--output", required=output_required, help="the folder to write to"
    )
    parser.add_argument(
        "--save",
        choices=FILE_FORMATS,
        help="also write the result to OUTPUT/reports/JOB",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    for param in _get_keyword_params(job):
        if param.annotation == "Periods":
            for field in dataclasses.fields(Periods):
                _add_option(parser, field.name, field.type, field.default)
        elif param.annotation.startswith("TableStore"):
            group = parser.add_mutually_exclusive_group(
                required=param.default is param.empty
            )
            group.add_argument(
                "--jdbc",
                metavar="FILE",
                help="a JSON file with the database's url and JDBC options",
            )
            group.add_argument(
                "--catalog-database",
                metavar="NAME",
                help="a database of the Spark catalog",
            )
            mapping_kwargs = {
                "nargs": "+",
                "action": _Pairs,
                "const": str,
                "metavar": "NAME=OWN",
            }
            parser.add_argument(
                "--names",
                help="the store's own name for any TABLE or TABLE.COLUMN",
                **mapping_kwargs,
            )
        else:
            _add_option(parser, param.name, param.annotation, param.default)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the ``list`` command and all jobs."""
    parser = argparse.ArgumentParser(
        prog="metrolens", description="Run a job; 'list' names them all."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    subparsers.add_parser("list")
    for name, job in JOBS.items():
        _add_job_options(
            subparsers.add_parser(name, description=inspect.getdoc(job)), job
        )
    return parser


def _create_table_store(
    spark: SparkSession, args: argparse.Namespace
) -> TableStore | None:
    if args.jdbc:
        jdbc_options = json.loads(Path(args.jdbc).read_text(encoding="utf-8"))
        return JdbcStore(spark, jdbc_options.pop("url"), jdbc_options, names=args.names)
    return (
        CatalogStore(spark, args.catalog_database, args.names)
        if args.catalog_database
        else None
    )


def _resolve_argument(
    spark: SparkSession, param: inspect.Parameter, args: argparse.Namespace
) -> object:
    if param.annotation == "Periods":
        return Periods(
            **{
                field.name: getattr(args, field.name)
                for field in dataclasses.fields(Periods)
            }
        )
    if param.annotation.startswith("TableStore"):
        return _create_table_store(spark, args)
    return getattr(args, param.name)


def _format_job_list() -> str:
    lines = []
    for topic, jobs in JOBS_BY_TOPIC.items():
        lines += [
            topic,
            *(
                f"  {job.__name__:34}{inspect.getdoc(job).splitlines()[0]}"
                for job in jobs
            ),
        ]
    return "".join(f"{line}\n" for line in lines).replace("``", "")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.job == "list":
        print(_format_job_list(), end="")
        return
    if args.save and not args.output:
        parser.error("--save needs --output")

    logging.basicConfig(format="%(levelname)s %(message)s")
    spark_conf = {
        key: value
        for key, _, value in (setting.partition("=") for setting in args.conf)
    }
    spark = build_session(settings=spark_conf)
    job = JOBS[args.job]
    job_kwargs = {
        param.name: _resolve_argument(spark, param, args)
        for param in _get_keyword_params(job)
    }
    if "output_dir" in inspect.signature(job).parameters:
        job_kwargs["output_dir"] = args.output
    result_df = job(spark, args.input, **job_kwargs)
    if args.save:
        result_df = Outputs(spark, args.output).write_report(
            args.job, result_df, args.save
        )
    if args.show:
        result_df.show(args.show, truncate=40)
