"""Shared helpers for CLI commands."""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession

from furrowcast.sources.host_policy import HostPolicy
from furrowcast.sources.transport import MAX_RESPONSE_BYTES, HttpTransport, http_get

Arguments = argparse.Namespace
Commands = argparse._SubParsersAction


def add_command(
    subparsers: Commands, handler: Callable[[SparkSession, Arguments], None]
) -> argparse.ArgumentParser:
    """Add a subcommand with the handler's name and docstring and a required `--output` option."""
    name = handler.__name__.replace("_", "-")
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.add_argument("--output", required=True, help="folder for the results")
    parser.set_defaults(run=handler)
    return parser


def add_transport_arguments(parser: argparse.ArgumentParser) -> None:
    """Add the HTTP options used by `transport`."""
    parser.add_argument(
        "--tasks", type=int, help="fetching tasks (default: one per core)"
    )
    parser.add_argument(
        "--tasks-per-host", type=int, default=HttpTransport.tasks_per_host
    )
    parser.add_argument(
        "--requests-per-task",
        type=int,
        default=HttpTransport.requests_per_task,
        help="the most that a task requests before its answers are stored",
    )
    parser.add_argument(
        "--attempts",
        type=int,
        default=HostPolicy.attempts,
        help="how often to make a request that times out, is throttled or meets a server error",
    )
    parser.add_argument(
        "--requests-per-second",
        type=float,
        default=HostPolicy.requests_per_second,
        help="the most that all tasks together ask of one host",
    )
    parser.add_argument(
        "--down-after",
        type=int,
        help="failures in a row after which a commit skips a host",
    )
    parser.add_argument(
        "--max-answer-mb",
        type=int,
        default=MAX_RESPONSE_BYTES >> 20,
        help="a larger answer fails its request",
    )


def add_download_arguments(parser: argparse.ArgumentParser) -> None:
    """Add the options shared by all photo download commands."""
    add_transport_arguments(parser)
    parser.add_argument(
        "--whole-photos",
        action="store_true",
        help="from now on, empty files, error pages and cut photos do not count as downloaded",
    )


def transport(args: Arguments) -> HttpTransport:
    """Build an HTTP transport from the CLI arguments."""
    return HttpTransport(
        args.tasks,
        get=partial(http_get, max_bytes=args.max_answer_mb << 20),
        tasks_per_host=args.tasks_per_host,
        requests_per_task=args.requests_per_task,
        policy=HostPolicy(
            args.attempts,
            requests_per_second=args.requests_per_second,
            down_after=args.down_after,
        ),
    )
