"""Table imports, backfills and repairs. Each is applied atomically."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, when

from replygate import schemas
from replygate.functions.times import utc_now
from replygate.inference.model import answered
from replygate.inference.policy import RetryPolicy
from replygate.inference.replay import replay_timings
from replygate.operators import messages, questions
from replygate.operators.gate import GateRules
from replygate.operators.scoring import with_score
from replygate.operators.skew import lookup_join
from replygate.operators.upserts import answer_changes, metric_changes, with_violation
from replygate.session import run_concurrently
from replygate.sources.deployment import Deployment
from replygate.sources.sizing import repartition_if_small
from replygate.sources.tables import LogTable, unique_label
from replygate.sources.workspace import materialize

BACKFILL_QUARANTINE_SCHEMA = "gen_id bigint, question_id string, answer_llm string, score double, ts timestamp_ntz"
CONSTRAINT_VIOLATIONS_SCHEMA = (
    "msg_offset bigint, question_id string, violation string, holder_offset bigint"
)


def validate_and_import(df: DataFrame, deployment: Deployment, table_name: str) -> None:
    """Initialize a table from external data, raising ValueError on duplicate keys or nulls in required columns.

    If the input has no created_at column, it is set to the current time.
    """
    if required_columns := schemas.REQUIRED.get(table_name):
        duplicate_count = (
            F.count(required_columns[0]) - count_distinct(required_columns[0])
        ).alias("duplicate_key")
        null_counts = [
            count_if(col(name).isNull()).alias(f"null_{name}")
            for name in required_columns
        ]
        if violations := {
            rule: count
            for rule, count in df.agg(duplicate_count, *null_counts)
            .first()
            .asDict()
            .items()
            if count
        }:
            raise ValueError(f"The rows break the rules of {table_name}: {violations}")
    deployment.import_table(
        table_name,
        df if "created_at" in df.columns else df.withColumn("created_at", utc_now()),
    )


def backfill_quarantine_table(deployment: Deployment) -> LogTable:
    """Return the table of passing replies that could not be stored because their question text is null."""
    return LogTable(
        deployment.job_folder("backfill") / "quarantine", BACKFILL_QUARANTINE_SCHEMA
    )


def backfill_answers(
    generations: DataFrame, deployment: Deployment, rules: GateRules = GateRules()
) -> None:
    """Score archived replies and upsert the passing ones into the answer store in gen_id order."""
    columns = ["gen_id", "question_id", "question_text", "answer_llm", "score", "ts"]
    passing = materialize(
        with_score(generations).filter(rules.passes()).select(columns), "passing"
    )
    quarantine = backfill_quarantine_table(deployment)
    to_quarantine = passing.filter(col("question_text").isNull()).join(
        quarantine.read(), "gen_id", "left_anti"
    )
    changes = answer_changes(passing.dropna(subset=["question_text"]), "gen_id", "ts")
    label = unique_label("backfill")
    run_concurrently(
        deployment.spark,
        lambda: deployment.answers.upsert(changes, label),
        lambda: quarantine.append(to_quarantine, label),
    )


def backfill_call_metrics(
    calls: DataFrame, deployment: Deployment, policy: RetryPolicy = RetryPolicy()
) -> None:
    """Upsert metrics for the answered generations in a call log, in the order of their successful calls."""
    changes = metric_changes(
        answered(replay_timings(calls, policy)), "call_id", "started_at"
    )
    deployment.call_metrics.upsert(changes, unique_label("backfill"))


def insert_answers(
    accepted: DataFrame, deployment: Deployment, run_id: str
) -> DataFrame:
    """Insert accepted messages into the answer store without updating existing rows, and return constraint violations.

    Violations are saved first: after the insert, a rerun with the same ``run_id`` would see every key as a duplicate.
    """
    version = deployment.answers.log.version()
    label = f"insert-{run_id}"
    inserts = messages.decode(accepted).select(
        "msg_offset",
        "question_id",
        "question_text",
        "answer_llm",
        col("score").alias("quality_score"),
    )
    validated = with_violation(
        materialize(inserts, "inserts"), deployment.answers.keys()
    )
    violation_log = LogTable(
        deployment.job_folder("insert") / "refusals", CONSTRAINT_VIOLATIONS_SCHEMA
    )
    violations = violation_log.save(validated.dropna(subset=["violation"]), label)
    deployment.answers.upsert(
        validated.filter(col("violation").isNull()).withColumn("created_at", utc_now()),
        label,
        version,
    )
    return violations


def rescore_store(
    corpus: DataFrame, deployment: Deployment, rules: GateRules = GateRules()
) -> DataFrame:
    """Rescore every stored answer against the current corpus and update the scores that differ.

    Returns each answer's old and new score and its status: 'passes', 'fails' or 'orphan' (question not in the corpus).
    Raises ConcurrentWrite, leaving the store unchanged, if an answer is written concurrently.
    """
    version = deployment.answers.log.version()
    references = corpus.select(
        questions.question_id(), col("best_answer").alias("answer_ref"), "id"
    )
    scored = with_score(
        repartition_if_small(deployment.answers.read()).join(
            references, "question_id", "left"
        )
    )
    new_score = when(col("id").isNotNull(), col("score")).alias("new_score")
    rescored = materialize(
        scored.select(*deployment.answers.log.schema.names, new_score), "rescored"
    )

    outdated = rescored.dropna(subset=["new_score"]).filter(
        ~col("quality_score").eqNullSafe(col("new_score"))
    )
    deployment.answers.upsert(
        outdated.withColumn("quality_score", col("new_score")),
        unique_label("rescore"),
        version,
    )

    status = (
        when(col("new_score").isNull(), "orphan")
        .when(rules.passes("new_score"), "passes")
        .otherwise("fails")
    )
    old_score = col("quality_score").alias("old_score")
    return rescored.select(
        "question_id", old_score, "new_score", status.alias("status")
    )


def restore_human_answers(
    replies: DataFrame, corpus: DataFrame, rules: GateRules = GateRules()
) -> DataFrame:
    """Look up the question and human reference answer for replies with a null ``answer_ref``, and rescore them."""
    incomplete_replies = (
        messages.decode(replies)
        .filter(col("question_id").isNotNull() & col("answer_ref").isNull())
        .select("msg_offset", "question_id", "answer_llm")
    )
    references = questions.prepare(corpus).select(
        "question_id", "question_text", "answer_ref"
    )
    restored = with_score(
        lookup_join(
            incomplete_replies,
            references,
            ["question_id"],
            "left",
            "msg_offset",
            costly=True,
        )
    )
    score = when(col("answer_ref").isNotNull(), col("score"))
    return restored.select(
        "msg_offset",
        *references.columns,
        score.alias("score"),
        rules.passes(score).alias("passes"),
    )
