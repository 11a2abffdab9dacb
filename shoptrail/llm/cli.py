"""CLI for corpus processing jobs. Run ``python -m shoptrail.llm --help`` to list the commands."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptrail.cli import key_and_value
from shoptrail.llm.commands import COMMANDS
from shoptrail.llm.frames import read_and_repartition
from shoptrail.session import create_session
from shoptrail.storage.files import Location
from shoptrail.storage.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and clean up its scratch directories. Fail fast if the output path already exists."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    spark = create_session(settings=dict(args.conf))
    if args.output and Location(spark, args.output).exists():
        raise FileExistsError(f"{args.output} exists already")

    def resolve_argument(parameter: inspect.Parameter) -> object:
        if parameter.annotation is SparkSession:
            return spark
        value = getattr(args, parameter.name)
        return (
            read_and_repartition(spark, value)
            if parameter.annotation is DataFrame
            else value
        )

    with scratch_scope():
        result = args.command(
            *map(resolve_argument, inspect.signature(args.command).parameters.values())
        )
        if args.output:
            result.write.parquet(args.output)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m shoptrail.llm")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        _add_options(
            subparsers.add_parser(
                name, help=command.__doc__, description=command.__doc__
            ),
            command,
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    signature = inspect.signature(command)
    parser.set_defaults(command=command, output=None)
    for name, parameter in signature.parameters.items():
        flag = "--" + name.replace("_", "-")
        if parameter.annotation is DataFrame:
            parser.add_argument(flag, required=True, help="a Parquet table")
        elif parameter.default is not parameter.empty:
            parser.add_argument(
                flag,
                type=parameter.annotation,
                default=parameter.default,
                help="default: %(default)r",
            )
        elif parameter.annotation is not SparkSession:
            parser.add_argument(flag, type=parameter.annotation, required=True)
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output", required=True, help="a new folder for the result as Parquet"
        )
    parser.add_argument(
        "--conf",
        type=key_and_value,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
