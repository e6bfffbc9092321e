"""Command-line entry point: ``python -m replygate COMMAND``, or ``spark-submit`` with ``replygate/__main__.py``."""

import logging
import signal
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from replygate.commands import batch, reports, streams, tables
from replygate.commands.options import Subcommands
from replygate.session import build_session
from replygate.sources.workspace import scratch_scope


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="replygate",
        description="Generate, score, gate and store language-model answers.",
    )
    commands = Subcommands(parser)
    for module in (batch, streams, tables, reports):
        module.add_commands(commands)
    return parser


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command, and write or show its result if it has one."""
    with scratch_scope():
        result_df = args.action(spark, args)
        if args.output:
            result_df.write.parquet(args.output)
        elif result_df is not None:
            result_df.show(truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("replygate").setLevel(logging.INFO)
    # Raise SystemExit on SIGTERM so streaming queries have time to finish their current micro-batches.
    signal.signal(signal.SIGTERM, lambda signum, _: sys.exit(128 + signum))
    with build_session(settings=dict(args.conf)) as spark:
        run(spark, args)
