"""Batch commands for ingesting questions and generating answers."""

from argparse import Namespace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from replygate import schemas
from replygate.commands import options
from replygate.operators.questions import get_unanswered_questions
from replygate.plans import answering, daily, dispatch, loading, purging
from replygate.sources.files import Location
from replygate.streaming.worker import resend_failures


def load_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load new CSV files from a directory into the corpus and list the rejected files."""
    ledger_df = loading.load_csv_folder(
        Location(spark, args.folder), options.site(spark, args).corpus
    )
    return ledger_df.dropna(subset=["problem"]).select(
        "file", "first_bad_record", "problem"
    )


def dispatch_questions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Randomly sample questions and publish the unanswered ones as requests."""
    deployment = options.site(spark, args)
    topic = deployment.topic(args.topic)
    job_dir = deployment.job_folder("dispatch")
    draws_df = dispatch.dispatch(
        deployment.corpus.read(),
        deployment.answers.read(),
        topic,
        job_dir,
        args.seed,
        args.draws,
    )
    return draws_df.groupBy("status").count()


def redrive_questions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish one new request for each rejected question that is still unanswered."""
    deployment = options.site(spark, args)
    rejections_df = deployment.topic(schemas.REJECTED_TOPIC).read()
    pending_topic = deployment.topic(schemas.PENDING_TOPIC)
    job_dir = deployment.job_folder("redrive")
    return dispatch.redrive(
        rejections_df,
        deployment.corpus.read(),
        deployment.answers.keys(),
        pending_topic,
        job_dir,
        args.campaign,
    )


def resend_requests(spark: SparkSession, args: Namespace) -> None:
    """Republish the requests for which the worker failed to get a reply."""
    resend_failures(options.site(spark, args))


def ask_model(spark: SparkSession, args: Namespace) -> DataFrame:
    """Generate one reply per unanswered question, skipping the quality gate; reruns request only missing replies."""
    deployment = options.site(spark, args)
    unanswered_df = get_unanswered_questions(
        deployment.corpus.read(), deployment.answers.keys()
    )
    return answering.generate_missing_answers(
        unanswered_df,
        options.build_model(spark, args),
        deployment.job_folder(f"ask-{args.run}"),
    )


def answer_questions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Process all unanswered questions in batch, with regeneration, and store the accepted answers."""
    deployment = options.site(spark, args)
    if args.deliveries:
        loading.load_csv_folder(Location(spark, args.deliveries), deployment.corpus)
    attempts_df = answering.answer_open_questions(
        deployment, options.build_model(spark, args), args.run, options.rules(args)
    )
    return answering.get_final_outcomes(attempts_df).groupBy("outcome").count()


def answer_by_day(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer requests from the pending topic in batch, with one run per outstanding date."""
    deployment = options.site(spark, args)
    pending_df = (
        deployment.topic(schemas.PENDING_TOPIC)
        .read()
        .filter(col("sent_at").cast("date") < args.before)
    )
    outcomes_df = daily.run_pending_dates(
        pending_df, deployment, options.build_model(spark, args), options.rules(args)
    )
    return outcomes_df.groupBy("run_date", "outcome").count()


def purge_questions(spark: SparkSession, args: Namespace) -> None:
    """Quarantine the answers, call metrics and scores of questions that are no longer in the corpus."""
    deployment = options.site(spark, args)
    for table in (deployment.answers, deployment.call_metrics, deployment.retry_scores):
        purging.purge_orphans(table, deployment.corpus.read())


def add_commands(commands: options.Subcommands) -> None:
    common_options = (options.add_site, options.add_output)

    parser = commands.add("load", load_files, *common_options)
    parser.add_argument(
        "folder",
        help="holds CSV files with a header line, then class, title, content and answer",
    )

    parser = commands.add(
        "answer",
        answer_questions,
        *common_options,
        options.add_model,
        options.add_rules,
    )
    parser.add_argument(
        "--run",
        required=True,
        help="a name; give it again to complete a run that stopped",
    )
    parser.add_argument(
        "--deliveries", metavar="FOLDER", help="load this folder's CSV files first"
    )

    parser = commands.add("ask", ask_model, *common_options, options.add_model)
    parser.add_argument(
        "--run",
        required=True,
        help="a name; give it again to complete a run that stopped",
    )

    parser = commands.add("dispatch", dispatch_questions, *common_options)
    parser.add_argument(
        "--seed",
        type=int,
        required=True,
        help="the same seed repeats, or continues, the same draws",
    )
    parser.add_argument(
        "--draws", type=int, help="by default, as many as the corpus has questions"
    )
    parser.add_argument("--topic", default=schemas.PENDING_TOPIC)

    parser = commands.add("redrive", redrive_questions, *common_options)
    parser.add_argument(
        "--campaign",
        default="first",
        help="a name; a campaign draws each question at most once",
    )

    parser = commands.add(
        "daily", answer_by_day, *common_options, options.add_model, options.add_rules
    )
    today = datetime.now(timezone.utc).date()
    parser.add_argument(
        "--before",
        type=date.fromisoformat,
        default=today,
        help="the first date not to run yet",
    )

    commands.add("purge", purge_questions, options.add_site)
    commands.add("resend", resend_requests, options.add_site)
