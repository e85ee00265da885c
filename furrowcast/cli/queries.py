"""Command for running the predefined queries in `furrowcast.plans`."""

import pkgutil

from pyspark.sql import SparkSession

from furrowcast.cli.command import Arguments, Commands, add_command
from furrowcast.sources.tables import table_path, write_parquet


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a data folder and write the result as Parquet."""
    module, _, name = args.name.rpartition(".")
    try:
        query_fn = pkgutil.resolve_name(f"furrowcast.plans.{module}:{name}")
    except (ImportError, AttributeError, ValueError):
        raise ValueError(f"There is no query {args.name} in furrowcast.plans") from None
    write_parquet(query_fn(spark, args.data), table_path(args.output, name)).show()


def register(subparsers: Commands) -> None:
    """Register the query subcommand."""
    parser = add_command(subparsers, query)
    parser.add_argument(
        "name", help="module and function, such as weather.daily_rollup"
    )
    parser.add_argument("--data", required=True, help="folder with the standard tables")
