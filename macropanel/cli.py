"""Command-line interface with one subcommand per job, exposing keyword arguments as options."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from macropanel.plans.catalogue import JOBS
from macropanel.session import build_session
from macropanel.sources.starter import write_seed_tables
from macropanel.sources.store import Store
from macropanel.streaming import landing


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Parse the arguments and run the selected command."""
    arguments = vars(build_parser(jobs).parse_args(argv))
    command = arguments.pop("command")
    handler = arguments.pop("run")
    handler(
        SparkSession.getActiveSession() or build_session(f"macropanel {command}"),
        **arguments,
    )


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(prog="macropanel")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, doc_source: Callable, handler: Callable
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(doc_source).split("\n\n")[0]
        subparser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        subparser.add_argument("data_dir", help="folder of input tables")
        subparser.set_defaults(run=handler)
        return subparser

    if jobs is JOBS:
        add_command("starter", _starter, _starter)
        add_command("ingest", _ingest, _ingest).add_argument(
            "landing_dir",
            help="folder with the subfolders fx and indicator of JSON-lines files",
        )
    for name, job in jobs.items():
        subparser = add_command(name, job, _run_job)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--show", metavar="N", type=int, default=20, help="rows to print"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type = (
        get_args(parameter.annotation)[0]
        if parameter.default is None
        else parameter.annotation
    )
    if get_origin(arg_type) is Sequence:
        kwargs = {"nargs": "+"}
    else:
        kwargs = {"type": datetime.fromisoformat if arg_type is datetime else arg_type}
    required = parameter.default is parameter.empty
    help_text = (
        None if required or parameter.default is None else "default: %(default)s"
    )
    flag = "--" + parameter.name.replace("_", "-")
    parser.add_argument(
        flag, default=parameter.default, required=required, help=help_text, **kwargs
    )


def _run_job(
    spark: SparkSession,
    job: Callable,
    data_dir: str,
    save: str | None,
    show: int,
    **options,
) -> None:
    result = job(spark, data_dir, **options)
    if save:
        result.write.parquet(save)
    else:
        result.show(show, truncate=40)


def _starter(spark: SparkSession, data_dir: str) -> None:
    """Seed the input directory with a registry, indicator catalogue and override table."""
    write_seed_tables(spark, data_dir)


def _ingest(spark: SparkSession, data_dir: str, landing_dir: str) -> None:
    """Ingest newly landed response files into the response tables in the input directory."""
    feed_dirs = {feed: f"{landing_dir}/{feed}" for feed in landing.RESPONSE_TABLES}
    store = Store(spark, data_dir)
    landing.ingest(feed_dirs, store)
    for table in (*landing.RESPONSE_TABLES.values(), landing.CORRUPT_RECORDS):
        print(f"{table.name}: {store.read(table).count()} rows")
