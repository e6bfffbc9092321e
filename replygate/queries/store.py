"""Queries that update and report on the answer store, score log and call metrics."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from replygate import schemas
from replygate.operators import messages
from replygate.operators.upserts import score_log_rows
from replygate.plans import purging, upkeep
from replygate.queries import sql
from replygate.queries.inputs import create_deployment, read_recorded_messages, table
from replygate.reports import store
from replygate.session import run_concurrently
from replygate.sources.sizing import repartition_if_small
from replygate.sources.tables import LogTable


def merged_answers_sql(source: str, order: str, score: str, timestamp: str) -> str:
    """Build SQL that returns the answers table with the ``source`` rows upserted in the given order."""
    return f"""
        SELECT question_id, coalesce(a.question_text, c.question_text) AS question_text,
            if(c.question_id IS NULL, a.answer_llm, c.answer_llm) AS answer_llm,
            if(c.question_id IS NULL, a.quality_score, c.quality_score) AS quality_score,
            if(a.question_id IS NULL, c.created_at, a.created_at) AS created_at
        FROM answers a FULL JOIN (
            SELECT question_id, first(question_text ORDER BY {order}) AS question_text,
                last(answer_llm ORDER BY {order}) AS answer_llm, last({score} ORDER BY {order}) AS quality_score,
                first({timestamp} ORDER BY {order}) AS created_at
            FROM {source} GROUP BY question_id) c USING (question_id)"""


def upsert_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the answer store with archived replies that pass the quality gate and return the updated table.

    The latest passing reply per question is kept, even if an earlier one scored higher. The question text and
    ``created_at`` are preserved from the first insert, so the backfill is idempotent.
    """
    deployment = create_deployment(spark, data_dir, "answers")
    upkeep.backfill_answers(
        repartition_if_small(table(spark, data_dir, "generations")), deployment
    )
    return deployment.answers.read()


UPSERT_ANSWERS_SQL = merged_answers_sql(
    f"(FROM {sql.SCORED_GENERATIONS} WHERE score >= 0.5 AND question_text IS NOT NULL)",
    "gen_id",
    "score",
    "ts",
)


def upsert_call_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the call metrics from the call log and return the updated table.

    The latest successful generation per question overwrites its latency and failed call count. Failed generations are
    ignored.
    """
    deployment = create_deployment(spark, data_dir, "call_metrics")
    upkeep.backfill_call_metrics(table(spark, data_dir, "model_calls"), deployment)
    return deployment.call_metrics.read()


UPSERT_CALL_METRICS_SQL = f"""
    SELECT question_id, coalesce(c.llm_latency_ms, m.llm_latency_ms) AS llm_latency_ms,
        coalesce(c.llm_retries, m.llm_retries) AS llm_retries,
        if(m.question_id IS NULL, c.created_at, m.created_at) AS created_at
    FROM call_metrics m FULL JOIN (
        SELECT called_question AS question_id, arg_max(llm_latency_ms, call_id) AS llm_latency_ms,
            arg_max(llm_retries, call_id) AS llm_retries, arg_min(started_at, call_id) AS created_at
        FROM {sql.REPLAYED_GENERATIONS} WHERE answered GROUP BY ALL) c USING (question_id)"""


def append_retry_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid retry events to the score log in a single batch and return the updated log."""
    score_log = create_deployment(spark, data_dir, "retry_scores").retry_scores
    events = messages.filter_valid_messages(
        read_recorded_messages(spark, data_dir, schemas.RETRY_TOPIC),
        messages.retry_event_guard,
    )
    score_log.append(score_log_rows(events, "sent_at"), "retry-events")
    return score_log.read()


APPEND_RETRY_SCORES_SQL = f"""
    FROM retry_scores UNION ALL SELECT question_id, retry_count, quality_score, sent_at FROM {sql.RETRY_EVENTS}"""


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert accepted messages into the store without upserting and return the constraint violations.

    The store requires a unique, non-null question id and non-null question text. For a 'duplicate_key' violation,
    ``holder_offset`` is the offset of the message that inserted the id, or null if the id was already stored. All
    messages without a violation are inserted.
    """
    deployment = create_deployment(spark, data_dir, "answers")
    return upkeep.insert_answers(
        read_recorded_messages(spark, data_dir, schemas.ACCEPTED_TOPIC),
        deployment,
        "accepted",
    )


ENFORCE_CONSTRAINTS_SQL = f"""
    SELECT msg_offset, question_id, violation, if(violation = 'duplicate_key', holder, NULL) AS holder_offset
    FROM (
        SELECT *, CASE WHEN question_id IS NULL THEN 'null_question_id'
            WHEN question_text IS NULL THEN 'null_question_text'
            WHEN holder IS DISTINCT FROM msg_offset THEN 'duplicate_key' END AS violation
        FROM (
            SELECT *, min(msg_offset)
                FILTER (question_text IS NOT NULL AND question_id NOT IN (SELECT question_id FROM answers))
                OVER (PARTITION BY question_id) AS holder
            FROM {sql.decoded_messages_sql("accepted_messages")}))
    WHERE violation IS NOT NULL"""


def store_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore every stored answer against the current corpus, update the store and return the old and new scores.

    Run this after correcting reference answers. The status is 'passes' or 'fails' based on the new score, or 'orphan'
    if the question is no longer in the corpus. Orphans keep their old score.
    """
    return upkeep.rescore_store(
        table(spark, data_dir, "corpus"), create_deployment(spark, data_dir, "answers")
    )


_STORED_WITH_CORPUS = "(SELECT answers.*, id, best_answer FROM answers LEFT JOIN corpus ON question_id = id::VARCHAR)"

STORE_RESCORE_SQL = f"""
    SELECT question_id, quality_score AS old_score, if(id IS NULL, NULL, score) AS new_score,
        CASE WHEN id IS NULL THEN 'orphan' WHEN score >= 0.5 THEN 'passes' ELSE 'fails' END AS status
    FROM {sql.scored_sql(_STORED_WITH_CORPUS, "best_answer")}"""


def repair_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in missing reference answers from the corpus and rescore the affected replies.

    Older producers omit the field, so even a perfect reply scores zero and fails the quality gate.
    """
    return upkeep.restore_human_answers(
        read_recorded_messages(spark, data_dir, schemas.GENERATED_TOPIC),
        table(spark, data_dir, "corpus"),
    )


_RESTORED = f"""(
    SELECT msg_offset, question_id, q.question_text, q.answer_ref, answer_llm
    FROM {sql.decoded_messages_sql("generated_messages")} r LEFT JOIN {sql.QUESTIONS} q USING (question_id)
    WHERE question_id IS NOT NULL AND r.answer_ref IS NULL)"""

REPAIR_REFERENCES_SQL = f"""
    SELECT msg_offset, question_id, question_text, answer_ref, if(answer_ref IS NULL, NULL, s.score) AS score,
        s.score >= 0.5 AS passes
    FROM {sql.scored_sql(_RESTORED)} s"""


def already_answered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending requests that can be served from the store without a model call."""
    return store.find_answered_requests(
        read_recorded_messages(spark, data_dir, schemas.PENDING_TOPIC),
        table(spark, data_dir, "answers"),
    )


ALREADY_ANSWERED_SQL = f"""
    SELECT msg_offset, question_id, trace_id, a.answer_llm, a.quality_score, created_at
    FROM {sql.VALID_REQUESTS} JOIN answers a USING (question_id)"""


def store_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count answered, blank, rejected and waiting questions per subject.

    Each question is counted under the first matching state, in that order. ``coverage`` is the ratio of answered
    questions to those not counted as blank.
    """
    corpus = table(spark, data_dir, "corpus")
    answers = table(spark, data_dir, "answers")
    return store.coverage(
        corpus, answers, read_recorded_messages(spark, data_dir, schemas.REJECTED_TOPIC)
    )


STORE_COVERAGE_SQL = f"""
    SELECT class_index, count(*) AS questions, count(*) FILTER (state = 1) AS answered,
        count(*) FILTER (state = 2) AS blank, count(*) FILTER (state = 3) AS rejected,
        count(*) FILTER (state = 4) AS waiting, answered / nullif(questions - blank, 0) AS coverage
    FROM (
        SELECT class_index, CASE WHEN question_id IN (SELECT question_id FROM answers) THEN 1
            WHEN question_text = '' THEN 2
            WHEN question_id IN (SELECT question_id FROM {sql.decoded_messages_sql("rejected_messages")}) THEN 3
            ELSE 4 END AS state
        FROM {sql.QUESTIONS})
    GROUP BY class_index"""


def question_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question with its stored score, retry history and call metrics."""
    table_names = ("corpus", "answers", "retry_scores", "call_metrics")
    return store.question_status(
        *[table(spark, data_dir, name) for name in table_names]
    )


QUESTION_STATUS_SQL = """
    SELECT id::VARCHAR AS question_id, class_index, a.question_id IS NOT NULL AS answered,
        if(isnan(a.quality_score), NULL, a.quality_score) AS quality_score, count(r.question_id) AS logged_retries,
        max(if(isnan(r.quality_score), NULL, r.quality_score)) AS best_retry_score, llm_latency_ms, llm_retries
    FROM corpus LEFT JOIN answers a ON a.question_id = id::VARCHAR
        LEFT JOIN retry_scores r ON r.question_id = id::VARCHAR
        LEFT JOIN call_metrics m ON m.question_id = id::VARCHAR
    GROUP BY ALL"""


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the store against the latest accepted answer for each question.

    The status is 'not_stored' for a missed write, 'differs' for a stale answer, 'in_sync' for a match, or 'store_only'
    if the topic has no message for the question.
    """
    return store.reconcile_answers(
        read_recorded_messages(spark, data_dir, schemas.ACCEPTED_TOPIC),
        table(spark, data_dir, "answers"),
    )


STORE_RECONCILIATION_SQL = f"""
    SELECT question_id,
        CASE WHEN m.question_id IS NULL THEN 'store_only' WHEN a.question_id IS NULL THEN 'not_stored'
            WHEN answer_llm = last_answer THEN 'in_sync' ELSE 'differs' END AS status,
        coalesce(sent, 0) AS messages, last_offset
    FROM answers a FULL JOIN (
        SELECT question_id, count(*) AS sent, max(msg_offset) AS last_offset,
            arg_max(answer_llm, msg_offset) AS last_answer
        FROM {sql.STORABLE_ANSWERS} GROUP BY question_id) m USING (question_id)"""


def answer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each accepted answer (SCD Type 2).

    The store only keeps the latest version. A new version starts whenever the text changes and is valid from
    ``from_offset`` until ``to_offset``, which is null for the current version.
    """
    return store.answer_history(
        read_recorded_messages(spark, data_dir, schemas.ACCEPTED_TOPIC)
    )


ANSWER_HISTORY_SQL = f"""
    SELECT question_id, version_no, answer_llm, last(quality_score ORDER BY msg_offset) AS quality_score,
        count(*) AS messages, min(msg_offset) AS from_offset,
        lead(min(msg_offset)) OVER (PARTITION BY question_id ORDER BY version_no) AS to_offset
    FROM (
        SELECT *, (sum(changed::INT) OVER (PARTITION BY question_id ORDER BY msg_offset))::INT AS version_no
        FROM (
            SELECT *, answer_llm IS DISTINCT FROM lag(answer_llm) OVER (PARTITION BY question_id ORDER BY msg_offset)
                AS changed
            FROM {sql.STORABLE_ANSWERS}))
    GROUP BY question_id, version_no, answer_llm"""


def store_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily fraction of requests whose question was already answered.

    A store lookup just before the worker would avoid these redundant model calls. Only answers stored or accepted by
    the time of the request count as hits.
    """
    pending, accepted = (
        read_recorded_messages(spark, data_dir, topic)
        for topic in (schemas.PENDING_TOPIC, schemas.ACCEPTED_TOPIC)
    )
    return store.hit_rate(pending, accepted, table(spark, data_dir, "answers"))


STORE_HIT_RATE_SQL = f"""
    SELECT sent_at::DATE AS sent_date, count(*) AS requests, count(*) FILTER (in_store) AS stored_hits,
        count(*) FILTER (on_topic AND NOT in_store) AS accepted_hits, avg((in_store OR on_topic)::INT) AS hit_rate
    FROM (
        SELECT sent_at,
            EXISTS (FROM answers a WHERE a.question_id = r.question_id AND (created_at > r.sent_at) IS NOT TRUE)
                AS in_store,
            EXISTS (FROM {sql.decoded_messages_sql("accepted_messages")} m
                WHERE m.question_id = r.question_id AND m.answer_llm IS NOT NULL AND m.sent_at <= r.sent_at) AS on_topic
        FROM {sql.VALID_REQUESTS} r)
    GROUP BY ALL"""


def retry_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the scores of retried replies by retry count.

    A high ``near_misses`` count (scores in [0.4, 0.5)) means that a slightly lower threshold would save many calls. The
    difference between ``events`` and ``distinct_events`` is the number of duplicate deliveries.
    """
    return store.retry_score_summary(table(spark, data_dir, "retry_scores"))


RETRY_SCORE_SUMMARY_SQL = """
    SELECT retry_count, count(*) AS events,
        count(DISTINCT (question_id, quality_score, created_at)) AS distinct_events,
        count(DISTINCT question_id) AS questions, count(score) AS scored,
        count(*) FILTER (score >= 0.4 AND score < 0.5) AS near_misses,
        avg(score) AS mean_score, median(score) AS median_score
    FROM (
        SELECT *, if(quality_score BETWEEN 0 AND 1 AND NOT isnan(quality_score), quality_score, NULL) AS score
        FROM retry_scores)
    GROUP BY retry_count"""


def purge_deleted_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge questions deleted from the corpus and return kept and removed row counts per table and question.

    The purge covers the answers, call metrics, score log and reply archive. Purged rows are saved with all columns.
    """
    deployment = create_deployment(spark, data_dir)
    tables = {
        name: deployment.table(name)
        for name in ("answers", "call_metrics", "retry_scores")
    }
    tables["generations"] = LogTable(
        deployment.home / "generations", schemas.GENERATIONS
    )

    def purge_table(name: str) -> DataFrame:
        tables[name].start_from(table(spark, data_dir, name))
        purging.purge_orphans(tables[name], table(spark, data_dir, "corpus"))
        return purging.account(tables[name]).select(lit(name).alias("table_name"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *[partial(purge_table, name) for name in tables]),
    )


PURGE_DELETED_QUESTIONS_SQL = """
    SELECT table_name, question_id, count(*) FILTER (NOT orphan) AS kept_rows, count(*) FILTER (orphan) AS removed_rows
    FROM (
        SELECT *, question_id IS NOT NULL AND question_id NOT IN (SELECT id::VARCHAR FROM corpus) AS orphan
        FROM (SELECT 'answers' AS table_name, question_id FROM answers
            UNION ALL SELECT 'call_metrics', question_id FROM call_metrics
            UNION ALL SELECT 'retry_scores', question_id FROM retry_scores
            UNION ALL SELECT 'generations', question_id FROM generations))
    GROUP BY ALL"""
