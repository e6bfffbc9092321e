"""Process draws in daily batches, so that a question accepted on one day needs no model call on the next."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, max_by, struct

from replygate.inference.model import Model, failed
from replygate.operators.gate import GateRules
from replygate.operators.skew import lookup_join
from replygate.operators.upserts import answer_changes
from replygate.plans.answering import (
    get_final_outcomes,
    get_first_requests,
    record_attempts,
    generate_with_retries,
)
from replygate.session import run_concurrently
from replygate.sources.deployment import Deployment
from replygate.sources.tables import LogTable
from replygate.sources.workspace import materialize, new_scratch_location, scratch_scope

OUTCOMES_SCHEMA = (
    "trace_id string, question_id string, run_date date, outcome string, retry_count int, replies int, score double, "
    "stored boolean"
)
FAILED_DRAWS_SCHEMA = "trace_id string, question_id string, retry_count int, calls int, last_error string, cause string"

_JOB_NAME = "daily-runs"


def daily_outcomes_table(deployment: Deployment) -> LogTable:
    return LogTable(deployment.job_folder(_JOB_NAME) / "outcomes", OUTCOMES_SCHEMA)


def failed_draws_table(deployment: Deployment) -> LogTable:
    return LogTable(deployment.job_folder(_JOB_NAME) / "failures", FAILED_DRAWS_SCHEMA)


def _daily_run_label(day: date) -> str:
    return f"day-{day}"


def _run_single_day(
    draws: DataFrame, deployment: Deployment, model: Model, rules: GateRules, label: str
) -> None:
    """Process one day's draws. The answer store is updated last, so a resumed run sees the same initial state."""
    answered_ids = (
        deployment.answers.keys()
        .join(draws.select("question_id").distinct(), "question_id", "left_semi")
        .distinct()
    )
    draws = lookup_join(
        draws,
        answered_ids.withColumn("skipped", lit(True)),
        ["question_id"],
        "left",
        "trace_id",
    )
    draws = materialize(draws, "draws")
    attempts = generate_with_retries(
        draws.filter(isnull("skipped")),
        model,
        deployment.job_folder(_JOB_NAME) / label,
        rules,
    )

    accepted = attempts.filter(col("outcome") == "accepted").join(
        draws.select("trace_id", "msg_offset"), "trace_id"
    )
    latest = max_by(
        struct("trace_id", "msg_offset", "question_text", "answer_llm", "score", "ts"),
        "msg_offset",
    )
    latest_accepted = (
        accepted.groupBy("question_id")
        .agg(latest.alias("last"))
        .select("question_id", "last.*")
    )
    latest_accepted = materialize(latest_accepted, "winners")
    outcomes = (
        draws.select("trace_id", "question_id", "run_date")
        .join(get_final_outcomes(attempts).drop("question_id"), "trace_id", "left")
        .join(
            latest_accepted.select("trace_id", lit(True).alias("stored")),
            "trace_id",
            "left",
        )
        .fillna({"outcome": "skipped", "replies": 0, "stored": False})
    )
    run_concurrently(
        deployment.spark,
        lambda: record_attempts(attempts, deployment, label),
        lambda: failed_draws_table(deployment).append(failed(attempts), label),
        lambda: daily_outcomes_table(deployment).append(outcomes, label),
    )
    deployment.answers.upsert(
        answer_changes(latest_accepted, "msg_offset", "ts"), label
    )


def run_pending_dates(
    pending: DataFrame,
    deployment: Deployment,
    model: Model,
    rules: GateRules = GateRules(),
) -> DataFrame:
    """Run each unprocessed UTC request date in order, and return the outcomes of all runs so far.

    A draw is assigned to the date its first request was sent. It is 'skipped' if its question already has a stored
    answer when the run starts. If a question has several accepted draws in a run, the last to arrive is ``stored``.
    """
    draws = get_first_requests(pending, "msg_offset", "sent_at").withColumn(
        "run_date", col("sent_at").cast("date")
    )
    with scratch_scope():
        draws = LogTable(
            new_scratch_location(deployment.spark, "days"),
            draws.schema,
            partition_by=["run_date"],
        ).save(draws, "draws")
        days = sorted(day for (day,) in draws.select("run_date").distinct().collect())
        if pending_days := [
            day for day in days if not deployment.answers.holds(_daily_run_label(day))
        ]:
            get_client = model.client.for_groups(
                draws.filter(col("run_date").isin(pending_days)), "run_date"
            )
            for day in pending_days:
                with scratch_scope():
                    daily_model = replace(model, client=get_client(day))
                    _run_single_day(
                        draws.filter(col("run_date") == day),
                        deployment,
                        daily_model,
                        rules,
                        _daily_run_label(day),
                    )
    return daily_outcomes_table(deployment).read()
