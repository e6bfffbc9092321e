"""Queries that score archived replies and route them through the quality gate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from replygate.functions.overlap import common_tokens
from replygate.operators import scoring
from replygate.operators.gate import GateRules, route_replies
from replygate.plans.sorting import route_archived_replies
from replygate.queries import sql
from replygate.queries.inputs import read_scored_generations, table
from replygate.sources.sizing import repartition_if_small
from replygate.sources.workspace import new_scratch_location


def pair_lcs_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token counts and longest common subsequence (LCS) length of each reply and its reference answer."""
    return read_scored_generations(spark, data_dir).select(
        "gen_id", "ref_tokens", "llm_tokens", "lcs_length"
    )


PAIR_LCS_LENGTH_SQL = f"SELECT gen_id, m AS ref_tokens, n AS llm_tokens, lcs AS lcs_length FROM {sql.SCORED_GENERATIONS}"


def rouge_l_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reply's ROUGE-L F1, the measure that the gate uses.

    It is twice the longest list of words that both texts have in the same order, gaps allowed, over their summed word
    counts: 1 for the same words, and 0 if either text has none. Texts of any length count in full.
    """
    return read_scored_generations(spark, data_dir).select(
        "gen_id", "ref_tokens", "llm_tokens", "lcs_length", "score"
    )


ROUGE_L_F1_SQL = f"SELECT gen_id, m AS ref_tokens, n AS llm_tokens, lcs AS lcs_length, score FROM {sql.SCORED_GENERATIONS}"


def rouge_l_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reply's ROUGE-L recall and whether it meets the gate threshold.

    Unlike F1, recall does not penalize verbose replies. If the reference answer has no tokens, recall is null and the
    reply fails.
    """
    recall = scoring.recall()
    passes = GateRules().passes(recall)
    return read_scored_generations(spark, data_dir).select(
        "gen_id", recall.alias("recall"), passes.alias("passes")
    )


ROUGE_L_RECALL_SQL = f"SELECT gen_id, lcs / nullif(m, 0) AS recall, m > 0 AND 2 * lcs >= m AS passes FROM {sql.SCORED_GENERATIONS}"


def pair_lcs_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the LCS tokens of each reply and its reference answer.

    These are the tokens that contribute to the score. Ties between equally long subsequences are broken by
    backtracking from the end of both texts, skipping a reply token in preference to a reference token.
    """
    generations = repartition_if_small(table(spark, data_dir, "generations"))
    return generations.select(
        "gen_id", common_tokens("answer_ref", "answer_llm").alias("common_tokens")
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept, requeue or reject each archived reply, writing the results to one directory per route.

    Replies scoring 0.5 or more go to 'scored'. Lower scores emit a record to both 'pending' and 'retry' with the retry
    count incremented, or go to 'rejected' if the retry count is already 3 or more.
    """
    routed = route_archived_replies(
        repartition_if_small(table(spark, data_dir, "generations")),
        new_scratch_location(spark, "routes"),
    )
    return routed.select(
        "gen_id", "route", "question_id", "trace_id", "retry_count", "score", "reason"
    )


ROUTED = f"""(
    SELECT * REPLACE (coalesce(retry_count, 0) + (route IN ('pending', 'retry'))::INT AS retry_count),
        if(route = 'rejected', 'low_quality', NULL) AS reason
    FROM (
        SELECT *, unnest(CASE WHEN score >= 0.5 THEN ['scored']
            WHEN coalesce(retry_count, 0) < 3 THEN ['pending', 'retry'] ELSE ['rejected'] END) AS route
        FROM {sql.SCORED_GENERATIONS}))"""

QUALITY_GATE_SQL = f"SELECT gen_id, route, question_id, trace_id, retry_count, score, reason FROM {ROUTED}"


def _select_route(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    records = route_replies(read_scored_generations(spark, data_dir)).filter(
        col("route") == name
    )
    return records.select("gen_id", "question_id", "trace_id", "retry_count", *columns)


def _select_route_sql(name: str, columns: str) -> str:
    return f"SELECT gen_id, question_id, trace_id, retry_count, {columns} FROM {ROUTED} WHERE route = '{name}'"


def gate_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted replies with their reference answers and scores."""
    return _select_route(
        spark, data_dir, "scored", "question_text", "answer_ref", "answer_llm", "score"
    )


GATE_ACCEPTED_SQL = _select_route_sql(
    "scored", "question_text, answer_ref, answer_llm, score"
)


def gate_requeued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retry requests for low-scoring replies, with the same question and an incremented retry count."""
    return _select_route(spark, data_dir, "pending", "question_text", "answer_ref")


GATE_REQUEUED_SQL = _select_route_sql("pending", "question_text, answer_ref")


def gate_retry_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit event for each requeue, with the incremented retry count and the failing score."""
    return _select_route(
        spark, data_dir, "retry", "question_text", "answer_ref", "score"
    )


GATE_RETRY_EVENTS_SQL = _select_route_sql("retry", "question_text, answer_ref, score")


def gate_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the low-scoring replies whose draws have exhausted their retries."""
    return _select_route(spark, data_dir, "rejected", "reason", "score")


GATE_REJECTED_SQL = _select_route_sql("rejected", "reason, score")
