"""Irrigation models and crop photo classifiers for many farm sites."""

import argparse
import logging
from collections.abc import Callable, Iterable, Sequence

from furrowcast.cli import irrigation, photos, queries, streams, weather
from furrowcast.cli.command import Commands
from furrowcast.session import build_session
from furrowcast.sources.scratch import scratch_scope


def build_parser(
    register_fns: Iterable[Callable[[Commands], None]], name: str, description: str
) -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand stores its handler in `args.run`."""
    parser = argparse.ArgumentParser(prog=name, description=description)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for register in register_fns:
        register(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the furrowcast CLI."""
    modules = (weather, irrigation, photos, streams, queries)
    run_command(
        build_parser([module.register for module in modules], "furrowcast", __doc__),
        argv,
    )


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Run the selected command, exiting with an error message on invalid input or settings."""
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("furrowcast").setLevel(logging.INFO)
    spark = build_session(args.master, dict(pair.split("=", 1) for pair in args.conf))
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
