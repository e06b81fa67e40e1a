"""Command-line interface: ``seatwright <command> ...`` runs a report, batch or streaming job."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from seatwright.plans import (
    counting,
    districts,
    estimates,
    filings,
    intake,
    maintenance,
    maps,
    migration,
    parliament,
    publishing,
    roll,
    seats,
    sheets,
    workflows,
)
from seatwright.rules import Rules
from seatwright.session import build_session
from seatwright.sources.scratch import scratch_scope
from seatwright.sources.store import Store
from seatwright.streaming import polling, results
from seatwright.streaming.runner import read_inbox_stream

PLAN_MODULES = [
    filings,
    sheets,
    roll,
    intake,
    counting,
    seats,
    parliament,
    districts,
    maps,
]
PLAN_MODULES += [publishing, estimates, maintenance, migration, workflows]
STREAM_MODULES = [results, polling]

OUTPUT_DIR_PARAMS = ("store_dir", "output_dir")


def _get_parameters(func: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(func).parameters.values())


def _discover_commands(
    modules: Sequence[ModuleType], is_command: Callable
) -> dict[str, Callable]:
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
        and is_command(func)
    }


# A plan is a function whose first parameter is the Spark session. A streaming job's first
# parameter is named after its source table.
PLANS = _discover_commands(
    PLAN_MODULES, lambda func: _get_parameters(func)[0].name == "spark"
)
STREAMS = _discover_commands(
    STREAM_MODULES, lambda func: func.__name__.startswith("stream_")
)


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: object, default: object
) -> None:
    flag = f"--{name.replace('_', '-')}"
    if annotation is Rules:
        for rule in fields(Rules):
            _add_option(parser, rule.name, rule.type, rule.default)
    elif annotation is bool:
        parser.add_argument(flag, action="store_true")
    else:
        arg_type = int if annotation in (int, int | None) else str
        if default is inspect.Parameter.empty:
            parser.add_argument(name, type=arg_type)
        else:
            # Require output directories so that omitting one cannot cause a silent dry run.
            parser.add_argument(
                flag, type=arg_type, default=default, required=name in OUTPUT_DIR_PARAMS
            )


def _get_command_options(command: str) -> list[inspect.Parameter]:
    if command in STREAMS:
        return _get_parameters(STREAMS[command])[2:]
    return _get_parameters(PLANS[command])[1:]


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per plan and streaming job, based on its signature."""
    parser = argparse.ArgumentParser(
        prog="seatwright", description="Election jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, func in (PLANS | STREAMS).items():
        description = inspect.getdoc(func).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        if name in STREAMS:
            for dir_arg in ("data_dir", "inbox_dir", "store_dir"):
                subparser.add_argument(dir_arg)
            subparser.add_argument("--files-per-batch", type=int)
        else:
            subparser.add_argument(
                "--output", help="write the result as Parquet to this new folder"
            )
            subparser.add_argument(
                "--show", type=int, default=50, help="else print this many rows"
            )
        for option in _get_command_options(name):
            _add_option(subparser, option.name, option.annotation, option.default)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command to completion."""
    arg_values = vars(args)
    rules = Rules(
        **{
            rule.name: arg_values[rule.name]
            for rule in fields(Rules)
            if rule.name in arg_values
        }
    )
    options = {
        o.name: (arg_values | {"rules": rules})[o.name]
        for o in _get_command_options(args.command)
    }
    if args.command in STREAMS:
        job = STREAMS[args.command]
        table_name = _get_parameters(job)[0].name
        stream_df = read_inbox_stream(
            spark, args.inbox_dir, table_name, args.files_per_batch
        )
        store = Store(spark, args.data_dir).branch(args.store_dir)
        job(stream_df, store, **options).awaitTermination()
        return
    result_df: DataFrame | None = PLANS[args.command](spark, **options)
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(args.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse arguments, run the command with default settings and clean up scratch tables."""
    args = build_parser().parse_args(argv)
    # Stopping the session closes a stream's state stores before the JVM exits.
    with build_session() as spark, scratch_scope(spark):
        run(spark, args)
