"""Command for running named queries."""

import inspect
from argparse import Namespace, RawDescriptionHelpFormatter

from pyspark.sql import DataFrame, SparkSession

from replygate.commands import options
from replygate.queries.catalog import all_queries


def run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query against a directory of Parquet tables."""
    return all_queries()[args.name](spark, args.data_dir)


def add_commands(commands: options.Subcommands) -> None:
    parser = commands.add("query", run_query, options.add_output)
    parser.add_argument(
        "name", metavar="NAME", choices=all_queries(), help="one of the queries below"
    )
    parser.add_argument(
        "data_dir", help="the folder that holds corpus.parquet and the other tables"
    )

    summaries = [
        f"  {name:<27}{inspect.getdoc(query).splitlines()[0]}"
        for name, query in all_queries().items()
    ]
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(["queries:", *summaries])
