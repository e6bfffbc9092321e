"""Commands that run streaming queries, either until the backlog is drained or indefinitely."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from replygate.commands import options
from replygate.sources.deployment import Deployment
from replygate.sources.files import Location
from replygate.streaming.gate import QualityGate
from replygate.streaming.monitors import MONITORS, build_monitor
from replygate.streaming.service import AnswerService, FeedbackLoop, Service


def _add_trigger_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--forever",
        action="store_true",
        help="keep running instead of stopping when caught up",
    )
    parser.add_argument(
        "--every",
        default="10 seconds",
        help="with --forever, how often to look for new messages",
    )


def _build_deployment(spark: SparkSession, args: Namespace) -> Deployment:
    return options.site(
        spark, args, options.database(spark, args) if args.jdbc else None
    )


def _run_service(service: Service, args: Namespace) -> None:
    if args.forever:
        service.serve(processingTime=args.every)
    else:
        service.catch_up()


def run_loop(spark: SparkSession, args: Namespace) -> None:
    """Run the worker, quality gate and persisters as chained streams until the backlog is drained."""
    deployment = _build_deployment(spark, args)
    model = options.build_model(spark, args)
    _run_service(
        FeedbackLoop(
            deployment,
            model,
            options.rules(args),
            args.skip_answered,
            args.drop_redelivered,
        ),
        args,
    )


def run_service(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the worker and both persisters, then reconcile message counts."""
    service = AnswerService(
        _build_deployment(spark, args),
        options.build_model(spark, args),
        from_start=not args.skip_backlog,
    )
    _run_service(service, args)
    return service.account()


def run_gate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the quality gate, then reconcile message counts."""
    gate = QualityGate(options.site(spark, args), options.rules(args))
    _run_service(Service([gate]), args)
    return gate.tally()


def run_monitor(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh a monitor's table and show it."""
    feed_dir = Location(spark, args.feed) if args.feed else None
    monitor = build_monitor(
        args.name, options.site(spark, args), feed_dir, options.rules(args)
    )
    _run_service(Service([monitor]), args)
    return monitor.read()


def add_commands(commands: options.Subcommands) -> None:
    common_options = (options.add_site, _add_trigger_options)

    parser = commands.add(
        "loop",
        run_loop,
        *common_options,
        options.add_model,
        options.add_rules,
        options.add_database
    )
    parser.add_argument(
        "--skip-answered",
        action="store_true",
        help="check the store again just before the worker",
    )
    parser.add_argument(
        "--drop-redelivered",
        action="store_true",
        help="let each generation reach the gate only once",
    )

    parser = commands.add(
        "service",
        run_service,
        *common_options,
        options.add_model,
        options.add_database,
        options.add_output
    )
    parser.add_argument(
        "--skip-backlog",
        action="store_true",
        help="new persisters start at their topic's end",
    )

    commands.add(
        "gate", run_gate, *common_options, options.add_rules, options.add_output
    )

    parser = commands.add(
        "monitor", run_monitor, *common_options, options.add_rules, options.add_output
    )
    parser.add_argument("name", choices=MONITORS)
    parser.add_argument(
        "--feed",
        metavar="FOLDER",
        help="where new Parquet files of replies or of calls appear",
    )
