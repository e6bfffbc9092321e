"""Shared CLI option groups and factories for the objects they configure."""

import os
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from replygate import schemas
from replygate.inference.client import ModelClient
from replygate.inference.hosted import HostedClient
from replygate.inference.model import Model
from replygate.inference.policy import RetryPolicy
from replygate.inference.replay import replay_model
from replygate.inference.stand_in import StandInClient
from replygate.operators.gate import GateRules
from replygate.sources.deployment import Deployment
from replygate.sources.files import Location
from replygate.sources.jdbc import Database

CommandHandler = Callable[[SparkSession, Namespace], DataFrame | None]


def setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


class Subcommands:
    """Registry of subcommands for an argument parser."""

    def __init__(self, root_parser: ArgumentParser):
        self._parsers = root_parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        self,
        name: str,
        handler: CommandHandler,
        *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        """Register a command with the handler's docstring as help text, and return its parser for further options."""
        parser = self._parsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        parser.set_defaults(action=handler, output=None)
        for add_options in option_groups:
            add_options(parser)
        parser.add_argument(
            "--conf",
            metavar="KEY=VALUE",
            type=setting,
            action="append",
            default=[],
            help="a Spark setting",
        )
        return parser


def add_output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        metavar="PATH",
        help="write the whole result to a new Parquet folder",
    )


def add_site(parser: ArgumentParser) -> None:
    parser.add_argument(
        "home",
        help="the shared folder that holds the installation's tables, topics and positions",
    )
    parser.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="keep the topics on these Kafka servers instead",
    )
    parser.add_argument(
        "--kafka-option",
        metavar="KEY=VALUE",
        type=setting,
        action="append",
        default=[],
        help="an option of Spark's Kafka source and sink, such as maxOffsetsPerTrigger=1000000",
    )


def site(
    spark: SparkSession, args: Namespace, store: Database | None = None
) -> Deployment:
    return Deployment(
        Location(spark, args.home), args.kafka, dict(args.kafka_option), store
    )


def add_rules(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("quality gate")
    group.add_argument(
        "--threshold",
        type=float,
        default=GateRules.threshold,
        help="the lowest passing score",
    )
    group.add_argument(
        "--retry-limit",
        type=int,
        default=GateRules.retry_limit,
        help="regenerations per draw",
    )


def rules(args: Namespace) -> GateRules:
    return GateRules(args.threshold, args.retry_limit)


def add_model(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("model")
    client_group = group.add_mutually_exclusive_group(required=True)
    client_group.add_argument(
        "--endpoint", metavar="URL", help="a hosted chat-completions endpoint"
    )
    client_group.add_argument(
        "--client", metavar="MODULE:NAME", help="your own ModelClient class or factory"
    )
    client_group.add_argument(
        "--replay", metavar="PATH", help="a Parquet call log to play back"
    )
    client_group.add_argument(
        "--stand-in",
        action="store_true",
        help="a free, deterministic client for trial runs",
    )
    group.add_argument(
        "--key-variable",
        help="the executors' environment variable that holds the endpoint's key",
    )
    group.add_argument("--model-name", default=Model.name)
    group.add_argument(
        "--max-tokens", type=int, default=Model.max_tokens, help="the reply limit"
    )
    group.add_argument(
        "--max-calls",
        type=int,
        default=RetryPolicy.max_calls,
        help="calls per generation",
    )
    group.add_argument(
        "--first-wait-ms",
        type=int,
        default=RetryPolicy.first_wait_ms,
        help="doubles with each failure",
    )
    group.add_argument(
        "--quota-wait-ms",
        type=int,
        default=RetryPolicy.quota_wait_ms,
        help="after a quota error",
    )
    group.add_argument(
        "--max-concurrent-calls", type=int, help="calls in flight across the cluster"
    )
    group.add_argument(
        "--calls-per-task",
        type=int,
        default=Model.calls_per_task,
        help="calls in flight per core",
    )
    group.add_argument(
        "--wave-size",
        type=int,
        help="requests that are saved together, and that a crash can lose",
    )


def _build_client(
    spark: SparkSession, args: Namespace, policy: RetryPolicy
) -> ModelClient:
    if args.endpoint:
        return HostedClient(args.endpoint, args.key_variable)
    if args.replay:
        return replay_model(
            spark.read.schema(schemas.MODEL_CALLS).parquet(args.replay), policy
        ).client
    return pkgutil.resolve_name(args.client)() if args.client else StandInClient()


def build_model(spark: SparkSession, args: Namespace) -> Model:
    policy = RetryPolicy(
        args.max_calls, args.first_wait_ms, quota_wait_ms=args.quota_wait_ms
    )
    return Model(
        _build_client(spark, args, policy),
        name=args.model_name,
        max_tokens=args.max_tokens,
        policy=policy,
        max_concurrent_calls=args.max_concurrent_calls,
        calls_per_task=args.calls_per_task,
        wave_size=args.wave_size,
    )


def add_database(parser: ArgumentParser, required: bool = False) -> None:
    group = parser.add_argument_group("database")
    group.add_argument(
        "--jdbc",
        metavar="URL",
        required=required,
        help="its JDBC jar must be on the class path",
    )
    group.add_argument("--user")
    group.add_argument(
        "--password-variable", help="the environment variable that holds the password"
    )
    group.add_argument("--connections", type=int, default=Database.connections)


def database(spark: SparkSession, args: Namespace) -> Database:
    credentials = {
        "user": args.user,
        "password": args.password_variable and os.environ[args.password_variable],
    }
    return Database(
        spark,
        args.jdbc,
        {key: value for key, value in credentials.items() if value},
        args.connections,
    )
