"""Commands for importing, exporting and maintaining a deployment's tables."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from replygate import schemas
from replygate.commands import options
from replygate.plans import export, upkeep
from replygate.sources.deployment import TABLE_NAMES
from replygate.sources.files import Location
from replygate.streaming.worker import reply_archive


def import_table(spark: SparkSession, args: Namespace) -> None:
    """Initialize a table in a new deployment from Parquet data or a database table."""
    if args.jdbc:
        source_df = options.database(spark, args).read(args.source, args.split_column)
    else:
        source_df = spark.read.parquet(args.source)
    upkeep.validate_and_import(
        source_df.withColumnsRenamed(dict(args.rename)),
        options.site(spark, args),
        args.table,
    )


def read_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the current contents of a table."""
    deployment = options.site(spark, args)
    df = (
        reply_archive(deployment)
        if args.table == "generations"
        else deployment.table(args.table).read()
    )
    return df.filter(args.where)


def export_site(spark: SparkSession, args: Namespace) -> None:
    """Export the tables, topics and replies to a new directory that the named queries can run against."""
    export.export_to_dataset(options.site(spark, args), Location(spark, args.folder))


def sync_table(spark: SparkSession, args: Namespace) -> None:
    """Upsert the answers or call metrics into a database, or append the corpus or the score log to it."""
    deployment = options.site(spark, args)
    database = options.database(spark, args)
    export.export_to_database(
        deployment, args.table, database, args.target or args.table, args.where
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Merge archived replies into the answer store, or a call log into the call metrics."""
    deployment = options.site(spark, args)
    if args.generations:
        replies_df = spark.read.schema(schemas.GENERATIONS).parquet(args.generations)
        upkeep.backfill_answers(replies_df, deployment, options.rules(args))
    if args.calls:
        upkeep.backfill_call_metrics(
            spark.read.schema(schemas.MODEL_CALLS).parquet(args.calls), deployment
        )


def rescore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recompute the stored scores against the current corpus and list the answers that no longer pass."""
    deployment = options.site(spark, args)
    return upkeep.rescore_store(
        deployment.corpus.read(), deployment, options.rules(args)
    ).filter("status != 'passes'")


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact all upserts into the answers and call metrics tables to avoid merge-on-read."""
    deployment = options.site(spark, args)
    deployment.answers.compact()
    deployment.call_metrics.compact()


def add_commands(commands: options.Subcommands) -> None:
    parser = commands.add("read", read_table, options.add_site, options.add_output)
    parser.add_argument("table", choices=[*TABLE_NAMES, "generations"])
    parser.add_argument(
        "--where",
        default="true",
        metavar="CONDITION",
        help="such as \"question_id = '42'\"",
    )

    parser = commands.add(
        "import", import_table, options.add_site, options.add_database
    )
    parser.add_argument("table", choices=TABLE_NAMES)
    parser.add_argument(
        "source", help="a Parquet path or, with --jdbc, a table or an aliased subquery"
    )
    parser.add_argument(
        "--split-column",
        default="id",
        help="the number or time by which connections share the table",
    )
    parser.add_argument(
        "--rename", metavar="OLD=NEW", type=options.setting, action="append", default=[]
    )

    parser = commands.add("export", export_site, options.add_site)
    parser.add_argument("folder")

    parser = commands.add("sync", sync_table, options.add_site)
    options.add_database(parser, required=True)
    parser.add_argument("table", choices=TABLE_NAMES)
    parser.add_argument("--target", help="the database table, if it has another name")
    parser.add_argument(
        "--where",
        default="true",
        metavar="CONDITION",
        help="send only the rows that meet it",
    )

    parser = commands.add("backfill", backfill, options.add_site, options.add_rules)
    parser.add_argument(
        "--generations", metavar="PATH", help="a Parquet archive of replies"
    )
    parser.add_argument("--calls", metavar="PATH", help="a Parquet call log")

    commands.add(
        "rescore", rescore, options.add_site, options.add_rules, options.add_output
    )
    commands.add("compact", compact, options.add_site)
