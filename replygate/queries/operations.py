"""Operational reports on model calls and message traffic."""

from pyspark.sql import DataFrame, SparkSession

from replygate import schemas
from replygate.queries import sql
from replygate.queries.inputs import read_recorded_messages, table
from replygate.reports import calls, policy, traffic
from replygate.sources.dataset import Dataset
from replygate.sources.sizing import repartition_if_small


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles of the stored generations, grouped by number of failed calls.

    Latency includes the backoff between calls. ``hour_waits`` counts the generations delayed by a quota error backoff.
    """
    return calls.latency_percentiles(table(spark, data_dir, "call_metrics"))


LATENCY_PERCENTILES_SQL = """
    SELECT llm_retries, n AS questions, list_avg(ms) AS mean_ms, ms[(50 * n + 99) // 100] AS p50_ms,
        ms[(95 * n + 99) // 100] AS p95_ms, ms[(99 * n + 99) // 100] AS p99_ms, ms[n] AS max_ms,
        len([wait FOR wait IN ms IF wait >= 3600000]) AS hour_waits
    FROM (SELECT llm_retries, count(*) AS n, list_sort(list(llm_latency_ms)) AS ms FROM call_metrics GROUP BY ALL)"""


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate call duration percentiles per model and day in bounded memory."""
    return calls.duration_quantiles(table(spark, data_dir, "model_calls"))


def token_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate call counts and token usage by model and day.

    ``cut_off`` counts truncated replies; a high count means the completion token limit is too low. ``running_tokens``
    is the cumulative total, for comparison with a quota.
    """
    return calls.token_usage(
        repartition_if_small(table(spark, data_dir, "model_calls"))
    )


TOKEN_USAGE_SQL = f"""
    SELECT *, (sum(prompt_tokens + completion_tokens) OVER (PARTITION BY model_name ORDER BY call_date))::BIGINT
        AS running_tokens
    FROM (
        SELECT model_name, call_date, count(*) AS calls, count(error_message) AS failed_calls,
            coalesce(sum(prompt_tokens) FILTER (ok), 0)::BIGINT AS prompt_tokens,
            coalesce(sum(completion_tokens) FILTER (ok), 0)::BIGINT AS completion_tokens,
            count(*) FILTER (ok AND finish_reason = 'length') AS cut_off,
            count(*) FILTER (ok AND answer_llm = '') AS empty_replies
        FROM {sql.CALLS} GROUP BY ALL)"""


def cost_per_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's calls and tokens per accepted reply.

    The cost includes failed calls and low-scoring replies, so a cheap model with a low acceptance rate can be
    expensive overall.
    """
    return calls.cost_per_accepted(
        repartition_if_small(table(spark, data_dir, "model_calls")),
        table(spark, data_dir, "corpus"),
    )


COST_PER_ACCEPTED_SQL = f"""
    SELECT *, calls / nullif(accepted, 0) AS calls_per_accepted, tokens / nullif(accepted, 0) AS tokens_per_accepted
    FROM (
        SELECT model_name, count(*) AS calls, count(*) FILTER (ok) AS replies,
            count(*) FILTER (ok AND score >= 0.5) AS accepted,
            sum(if(ok, coalesce(prompt_tokens, 0)::BIGINT + coalesce(completion_tokens, 0), 0))::BIGINT AS tokens
        FROM {sql.scored_sql(f"(FROM {sql.CALLS} JOIN corpus ON question_id = id::VARCHAR)", "best_answer")}
        GROUP BY ALL)"""


def call_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak call concurrency per model and day.

    Use this to size ``--max-concurrent-calls`` and the service's rate limit.
    """
    return calls.peak_concurrency(table(spark, data_dir, "model_calls"))


CALL_CONCURRENCY_SQL = """
    WITH timed AS (SELECT DISTINCT call_id, model_name, started_at, duration_ms FROM model_calls WHERE duration_ms > 0)
    SELECT model_name, started_at::DATE AS call_date, count(*) AS calls, max(running) AS peak_calls,
        first(started_at ORDER BY running DESC, started_at) AS peak_at
    FROM (
        SELECT a.model_name, a.started_at, count(*) AS running
        FROM timed a JOIN timed b ON a.model_name = b.model_name AND b.started_at <= a.started_at
            AND epoch_us(a.started_at) < epoch_us(b.started_at) + 1000 * b.duration_ms::HUGEINT
        GROUP BY a.call_id, a.model_name, a.started_at)
    GROUP BY ALL"""


def latency_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of call duration on completion tokens for each model.

    Use this to predict how a different token limit would affect throughput. Undefined statistics are null.
    """
    return calls.latency_regression(
        repartition_if_small(table(spark, data_dir, "model_calls"))
    )


LATENCY_REGRESSION_SQL = f"""
    SELECT model_name, count(*) AS calls,
        if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS base_ms,
        if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS ms_per_token,
        if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, regr_r2(y, x), NULL) AS r_squared
    FROM (SELECT model_name, completion_tokens AS x, duration_ms AS y FROM {sql.CALLS} WHERE ok)
    WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY model_name"""


def draw_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each draw through the request and reply topics and report its status.

    A completed draw is 'accepted' or 'rejected'. An incomplete draw is 'no_reply' if its last request has no reply, or
    'not_requeued' if a low-scoring reply was never retried.
    """
    return traffic.audit_draws(
        read_recorded_messages(
            spark, data_dir, schemas.PENDING_TOPIC, schemas.GENERATED_TOPIC
        )
    )


_DECIDING_REPLIES = """(
    SELECT trace_id, answer_ref, answer_llm FROM traffic JOIN draws USING (trace_id)
    WHERE is_reply AND retry_count = last_retry_count
    QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY msg_offset) = 1)"""

DRAW_AUDIT_SQL = f"""
    WITH traffic AS {sql.TRAFFIC},
    draws AS (
        SELECT trace_id, count(*) FILTER (NOT is_reply) AS requests, count(*) FILTER (is_reply) AS replies,
            max(retry_count) AS last_retry_count, min(sent_at) AS first_seen, max(sent_at) AS last_seen
        FROM traffic GROUP BY trace_id)
    SELECT trace_id, requests, replies, last_retry_count, score,
        CASE WHEN score IS NULL THEN 'no_reply' WHEN score >= 0.5 THEN 'accepted'
            WHEN last_retry_count >= 3 THEN 'rejected' ELSE 'not_requeued' END AS status,
        first_seen, last_seen
    FROM draws LEFT JOIN {sql.scored_sql(_DECIDING_REPLIES)} USING (trace_id)"""


def in_flight_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find draws that started while the same question was already in flight.

    Dispatch checks only for stored answers, so these draws incurred duplicate model calls.
    """
    return traffic.in_flight_overlaps(
        read_recorded_messages(
            spark, data_dir, schemas.PENDING_TOPIC, schemas.GENERATED_TOPIC
        )
    )


IN_FLIGHT_OVERLAPS_SQL = f"""
    WITH draws AS (
        SELECT question_id, trace_id, min(sent_at) AS started_at, max(sent_at) AS ended_at
        FROM {sql.TRAFFIC} WHERE question_id IS NOT NULL GROUP BY ALL)
    SELECT a.*, count(*) AS earlier_in_flight
    FROM draws a JOIN draws b ON a.question_id = b.question_id AND b.ended_at >= a.started_at
        AND (b.started_at, b.trace_id) < (a.started_at, a.trace_id)
    GROUP BY ALL"""


def queue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly backlog of requests awaiting a reply.

    A request opens with its first message and closes with its first reply. A steadily growing backlog indicates lost
    requests or too few workers.
    """
    return traffic.queue_backlog(
        read_recorded_messages(
            spark, data_dir, schemas.PENDING_TOPIC, schemas.GENERATED_TOPIC
        )
    )


QUEUE_BACKLOG_SQL = f"""
    WITH requests AS (
        SELECT min(sent_at) FILTER (NOT is_reply) AS asked, min(sent_at) FILTER (is_reply) AS replied
        FROM {sql.TRAFFIC} GROUP BY trace_id, retry_count HAVING asked IS NOT NULL)
    SELECT *, (sum(opened - closed) OVER (ORDER BY hour_start))::BIGINT AS backlog
    FROM (
        SELECT date_trunc('hour', moment) AS hour_start, count(*) FILTER (opens) AS opened,
            count(*) FILTER (NOT opens) AS closed
        FROM (SELECT asked AS moment, true AS opens FROM requests
            UNION ALL SELECT greatest(asked, replied), false FROM requests WHERE replied IS NOT NULL)
        GROUP BY ALL)"""


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving messages by topic and day.

    Lateness is how far a message's event time lags the maximum seen so far in its topic. A watermark delay shorter
    than that would drop the message.
    """
    return traffic.summarize_lateness(
        Dataset(spark, data_dir).messages(*schemas.TOPICS)
    )


MESSAGE_LATENESS_SQL = f"""
    SELECT topic, sent_at::DATE AS sent_date, count(*) AS messages, count(*) FILTER (ms > 0) AS late,
        count(*) FILTER (ms > 60000) AS late_over_minute, count(*) FILTER (ms > 3600000) AS late_over_hour,
        max(ms) AS max_lateness_ms
    FROM (
        SELECT topic, sent_at,
            (max(epoch_us(sent_at)) OVER (PARTITION BY topic ORDER BY msg_offset) - epoch_us(sent_at)) // 1000 AS ms
        FROM {sql.ALL_MESSAGES})
    GROUP BY ALL"""


def call_policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged calls that violated the retry policy, with their token usage.

    The violation is 'after_success', 'over_limit' (fourth or later attempt) or 'too_early' (before the backoff ended).
    """
    return policy.find_policy_violations(
        repartition_if_small(table(spark, data_dir, "model_calls"))
    )


CALL_POLICY_AUDIT_SQL = f"""
    SELECT call_id, question_id, trace_id, tries AS retry_count, model_name, row_number() OVER calls AS call_no,
        CASE WHEN sum(ok::INT) OVER calls > ok::INT THEN 'after_success'
            WHEN call_no > 3 THEN 'over_limit'
            WHEN epoch_us(started_at) < lag(epoch_us(started_at) + 1000 * coalesce(duration_ms, 0)::HUGEINT) OVER calls
                + 1000000 * if(lag(quota) OVER calls, 3600, 2 * (call_no - 1)) THEN 'too_early' END AS violation,
        if(ok, coalesce(prompt_tokens, 0)::BIGINT + coalesce(completion_tokens, 0), 0) AS tokens
    FROM (SELECT *, coalesce(retry_count, 0) AS tries FROM {sql.CALLS} WHERE trace_id IS NOT NULL)
    WINDOW calls AS (PARTITION BY question_id, trace_id, tries ORDER BY call_id)
    QUALIFY violation IS NOT NULL"""
