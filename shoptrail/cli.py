"""Command-line interface. Run ``python -m shoptrail --help`` to list the commands."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from shoptrail import commands
from shoptrail.queries import all_queries
from shoptrail.session import create_session
from shoptrail.sources.catalog import ALL_SOURCES, Source
from shoptrail.storage.dated import TARGET_FILE_BYTES
from shoptrail.storage.scratch import scratch_scope

_SOURCES = {source.export_folder: source for source in ALL_SOURCES}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command with its options as keyword arguments, then clean up its scratch directories."""
    options = vars(_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    command = options.pop("command")
    if "conf" in options:
        options["spark"] = create_session(settings=dict(options.pop("conf")))
    with scratch_scope():
        command(**options)


def _parser() -> argparse.ArgumentParser:
    conf = _shared_option_parser(
        "--conf",
        type=key_and_value,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    rows = _shared_option_parser(
        "--rows", type=int, default=10, help="rows to show (default: 10)"
    )
    data = _shared_option_parser(
        "--data", required=True, help="the folder with the input"
    )
    output = _shared_option_parser(
        "--output", required=True, help="the folder for the tables"
    )
    exports = _shared_option_parser(
        "--exports",
        required=True,
        help="the folder with one folder of CSV files per source",
    )
    snapshot_date = _shared_option_parser(
        "--snapshot-date", type=date.fromisoformat, help="default: today in UTC"
    )
    lenient = _shared_option_parser(
        "--lenient-times",
        type=_parse_source,
        nargs="+",
        default=[],
        help="sources that may have ISO times",
    )

    parser = argparse.ArgumentParser(prog="shoptrail")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        summary = command.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    load_parser = add_command(
        "load", commands.load, conf, exports, output, snapshot_date, lenient, rows
    )
    load_parser.add_argument(
        "--store-facts", action="store_true", help="also save both fact tables by date"
    )
    load_parser.add_argument(
        "--path",
        dest="paths",
        type=_parse_source_path,
        action="append",
        default=[],
        help="SOURCE=PATH: a file, folder or pattern to read instead; may be relative to --exports",
    )
    add_command("check", commands.check, conf, exports, rows)
    add_command("files", commands.files, conf, data, rows).add_argument(
        "--prefix", default=""
    )
    add_command("show", commands.show, conf, data, rows)
    add_command("upload", commands.upload, conf, data, output).add_argument(
        "--prefix", default=""
    )
    add_command("read", commands.read, conf, data, rows).add_argument(
        "name", help="the object's name in the store"
    )
    add_command(
        "build", commands.build, conf, data, output, snapshot_date, lenient
    ).add_argument(
        "--load-id", help="repeat it to resume a stopped run (default: a new run)"
    )
    add_command(
        "backfill", commands.backfill, conf, data, output, lenient
    ).add_argument("dates", type=date.fromisoformat, nargs="+")
    add_command("export", commands.export, conf, data, output, snapshot_date)

    merge_parser = add_command(
        "merge", commands.merge, conf, data, output, lenient, rows
    )
    merge_parser.add_argument("table", choices=commands.INCREMENTAL_TABLES)
    merge_parser.add_argument(
        "--batch", type=int, required=True, help="the number of this delivery"
    )
    add_command("compact", commands.compact, conf, data).add_argument(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="the file size to aim for",
    )
    add_command("erase", commands.erase, conf, data).add_argument(
        "--requests", required=True, help="a Parquet table with user_id and email"
    )
    add_command("share", commands.share, conf, data, output).add_argument(
        "--secret-file",
        type=Path,
        required=True,
        help="a local file with the secret behind the tokens",
    )

    stream_parser = add_command("stream", commands.stream, conf, data, output, rows)
    stream_parser.add_argument("job", choices=commands.STREAMING_JOBS)
    stream_parser.add_argument(
        "--checkpoint", required=True, help="the folder for the job's progress"
    )
    stream_parser.add_argument(
        "--interval", help='such as "1 minute" (default: take what is there and stop)'
    )

    query_parser = add_command("query", commands.query, conf, data, rows)
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.add_argument("--output", help="a new folder for the result as Parquet")
    query_parser.add_argument(
        "--with",
        dest="parameters",
        type=key_and_value,
        action="append",
        default=[],
        help="a parameter, as KEY=VALUE",
    )
    add_command("list", commands.list_queries)
    return parser


def _shared_option_parser(flag: str, **kwargs) -> argparse.ArgumentParser:
    """Create a parent parser for an option shared by several commands."""
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(flag, **kwargs)
    return parser


def key_and_value(text: str) -> tuple[str, str]:
    """Parse a ``KEY=VALUE`` argument into a ``(key, value)`` tuple."""
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _parse_source(name: str) -> Source:
    if name not in _SOURCES:
        raise argparse.ArgumentTypeError(
            f"expected one of {', '.join(_SOURCES)}, not {name!r}"
        )
    return _SOURCES[name]


def _parse_source_path(text: str) -> tuple[Source, str]:
    name, path = key_and_value(text)
    return _parse_source(name), path
