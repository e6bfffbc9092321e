"""Batch answer generation, either in a single pass or with retries until replies pass the quality gate."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, min_by, struct, when

from replygate.inference.model import OUTCOME, Model, answered
from replygate.operators import messages, questions
from replygate.operators.gate import LOW_QUALITY, GateRules, retry_count
from replygate.operators.scoring import with_score
from replygate.operators.upserts import answer_changes, metric_changes, score_log_rows
from replygate.plans.loading import load_csv_folder
from replygate.session import run_concurrently
from replygate.sources.deployment import Deployment
from replygate.sources.files import Location
from replygate.sources.sizing import repartition_if_small
from replygate.sources.tables import LogTable, unique_label

DRAW_SCHEMA = "trace_id string, question_id string, question_text string, answer_ref string, retry_count int"
ATTEMPTS_SCHEMA = (
    f"{DRAW_SCHEMA}, {OUTCOME}, attempt_no int, score double, outcome string"
)
REJECTIONS_SCHEMA = "question_id string, trace_id string, retry_count int, score double, reason string, ts timestamp_ntz"

_DRAW_COLUMNS = ("question_id", "question_text", "answer_ref", "retry_count")


def generate_missing_answers(
    prepared_questions: DataFrame, model: Model, folder: Location
) -> DataFrame:
    """Call the model for each prepared question with no saved reply in the folder, and return all saved outcomes.

    Failed questions are retried on the next run, so a question can have several rows, at most one of them answered.
    """
    table = LogTable(folder, f"question_id string, model_name string, {OUTCOME}")
    unanswered = prepared_questions.join(
        answered(table.read()).select("question_id"), "question_id", "left_anti"
    )
    requests = questions.to_initial_requests(unanswered, folder.path, "question_id")
    requests = requests.withColumn("model_name", lit(model.name))
    model.generate_saved(requests, "question_id", table, unique_label("ask"))
    return table.read()


def get_first_requests(pending: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the first valid request of each draw on the pending topic, including any ``extra_columns``."""
    requests = messages.filter_valid_messages(pending, messages.request_guard).dropna(
        subset=["trace_id"]
    )
    first_request = min_by(struct(*_DRAW_COLUMNS, *extra_columns), "msg_offset")
    return (
        requests.groupBy("trace_id")
        .agg(first_request.alias("first"))
        .select("trace_id", "first.*")
    )


def _build_retry_requests(attempts: DataFrame) -> DataFrame:
    """Return the attempts marked for retry, with ``retry_count`` incremented."""
    return attempts.filter(col("outcome") == "retried").withColumn(
        "retry_count", col("retry_count") + 1
    )


def generate_with_retries(
    draws: DataFrame, model: Model, folder: Location, rules: GateRules = GateRules()
) -> DataFrame:
    """Generate and score replies for each draw until one passes or its retries are exhausted.

    Returns every attempt with its ``outcome``: 'accepted', 'retried', 'rejected' or 'failed'. Each pass processes only
    the draws that are still pending and is saved, partitioned by outcome, before the next pass reads it. Rerunning
    on the same folder does not repeat model calls whose results were saved.
    """
    table = LogTable(folder, ATTEMPTS_SCHEMA, partition_by=["outcome"])

    def score_and_classify(generated: DataFrame) -> DataFrame:
        has_reply = col("status") == "answered"
        outcome = when(has_reply, rules.verdict()).otherwise("failed")
        result_columns = {"outcome": outcome, "score": when(has_reply, col("score"))}
        return with_score(generated).withColumns(result_columns)

    attempt_dfs, pending_count = [], None
    requests = draws.withColumn("retry_count", retry_count())
    for attempt_no in count(1):
        requests = requests.select(
            "trace_id", *_DRAW_COLUMNS, lit(attempt_no).alias("attempt_no")
        )
        attempt_dfs.append(
            model.generate_saved(
                requests,
                "trace_id",
                table,
                f"attempt-{attempt_no}",
                score_and_classify,
                pending_count,
            )
        )
        requests = _build_retry_requests(attempt_dfs[-1])
        if not (pending_count := requests.count()):
            return reduce(DataFrame.unionByName, attempt_dfs)


def get_final_outcomes(attempts: DataFrame) -> DataFrame:
    """Return each draw's final outcome and its number of scored replies."""
    reply_count = col("attempt_no") - (col("outcome") == "failed").cast("int")
    return attempts.filter(col("outcome") != "retried").select(
        "trace_id",
        "question_id",
        "outcome",
        "retry_count",
        reply_count.alias("replies"),
        "answer_llm",
        "score",
    )


def rejected_questions_table(deployment: Deployment) -> LogTable:
    return LogTable(deployment.home / "rejected_questions", REJECTIONS_SCHEMA)


def record_attempts(attempts: DataFrame, deployment: Deployment, label: str) -> None:
    """Append retried attempts to the score log and rejected attempts to the rejected questions table."""
    rejected = attempts.filter(col("outcome") == "rejected").withColumn(
        "reason", lit(LOW_QUALITY)
    )
    run_concurrently(
        deployment.spark,
        lambda: deployment.retry_scores.append(
            score_log_rows(_build_retry_requests(attempts), "ts"), label
        ),
        lambda: rejected_questions_table(deployment).append(rejected, label),
    )


def answer_open_questions(
    deployment: Deployment, model: Model, run_id: str, rules: GateRules = GateRules()
) -> DataFrame:
    """Run one draw, with retries, for every unanswered question, record the results and return the attempts.

    Accepted replies go to the answer store, retried scores to the score log, and the latest generation's metrics to
    the call metrics table. Reusing a ``run_id`` resumes that run; a new one redraws the questions still unanswered.
    """
    unanswered = questions.get_unanswered_questions(
        repartition_if_small(deployment.corpus.read()), deployment.answers.keys()
    )
    draws = questions.to_initial_requests(unanswered, f"run-{run_id}", "question_id")
    attempts = generate_with_retries(
        draws, model, deployment.job_folder(f"answer-{run_id}"), rules
    )

    accepted = attempts.filter(col("outcome") == "accepted")
    label = f"answer-{run_id}"
    run_concurrently(
        deployment.spark,
        lambda: deployment.answers.upsert(
            answer_changes(accepted, "attempt_no", "ts"), label
        ),
        lambda: deployment.call_metrics.upsert(
            metric_changes(answered(attempts), "attempt_no", "ts"), label
        ),
        lambda: record_attempts(attempts, deployment, label),
    )
    return attempts


def load_and_answer_questions(
    folder: Location,
    deployment: Deployment,
    model: Model,
    run_id: str,
    rules: GateRules = GateRules(),
) -> DataFrame:
    """Load a folder of CSV files and generate answers for all unanswered questions.

    Returns the answer store, with the ``retry_count`` of each answer accepted in this run.
    """
    load_csv_folder(folder, deployment.corpus)
    attempts = answer_open_questions(deployment, model, run_id, rules)
    accepted = attempts.filter(col("outcome") == "accepted").select(
        "question_id", "retry_count"
    )
    return deployment.answers.read().join(accepted, "question_id", "left")
