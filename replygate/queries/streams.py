"""Queries that run the streaming jobs over recorded topics and tables until all available input is processed."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get_json_object, lit, percentile_approx, when

from replygate import schemas
from replygate.functions.text import null_to_empty
from replygate.inference.model import Model
from replygate.operators import messages
from replygate.operators.gate import ROUTE_TOPICS, retry_count
from replygate.queries import sql
from replygate.queries.inference import attempts_sql, logged_model
from replygate.queries.inputs import create_deployment, read_published_messages
from replygate.queries.store import APPEND_RETRY_SCORES_SQL, merged_answers_sql
from replygate.reports.traffic import build_verdict_history
from replygate.session import run_concurrently
from replygate.sources.dataset import Dataset
from replygate.sources.deployment import Deployment
from replygate.sources.jdbc import Database, create_in_memory_database
from replygate.sources.sizing import repartition_if_small
from replygate.sources.workspace import new_scratch_location
from replygate.streaming.call_monitors import ErrorRateMonitor, QuotaOutageMonitor
from replygate.streaming.filters import ReplyDeduplicator, AnsweredRequestFilter
from replygate.streaming.gate import QualityGate
from replygate.streaming.persisters import AnswerPersister, ScorePersister
from replygate.streaming.rejections import RepeatRejectionMonitor
from replygate.streaming.reply_monitors import AcceptanceRateMonitor, DrawTracker
from replygate.streaming.service import AnswerService, FeedbackLoop
from replygate.streaming.turnaround import TurnaroundMonitor
from replygate.streaming.worker import Worker, resend_failures

_SERVICE_TABLES = ("answers", "retry_scores", "call_metrics")


def stream_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the worker with model calls replayed from the call log and return the outcome of each pending request.

    An 'answered' request has its call metrics stored and its reply published to the quality gate. A 'failed' request is
    retained for resending, and an 'invalid' request (missing question id or text) is quarantined.
    """
    deployment, model = run_concurrently(
        spark,
        lambda: create_deployment(spark, data_dir, "call_metrics"),
        lambda: logged_model(spark, data_dir),
    )
    worker = Worker(
        deployment, model, Dataset(spark, data_dir).topic(schemas.PENDING_TOPIC)
    )
    worker.catch_up()
    return worker.report()


STREAM_INFERENCE_SQL = f"""
    SELECT msg_offset, m.question_id, m.trace_id, m.retry_count,
        CASE WHEN s.msg_offset IS NULL THEN 'invalid' WHEN answered THEN 'answered' ELSE 'failed' END AS status,
        reply AS answer_llm, if(answered, llm_retries, NULL) AS llm_retries, llm_latency_ms
    FROM {sql.decoded_messages_sql("pending_messages")} m LEFT JOIN {sql.SERVED_REQUESTS} s USING (msg_offset)"""


def resend_failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the worker's failed requests to the pending topic and return them.

    Use this to recover from a quota outage. Payloads are unchanged, so trace ids and retry counts are preserved.
    """
    deployment = create_deployment(spark, data_dir)
    Worker(
        deployment,
        logged_model(spark, data_dir),
        Dataset(spark, data_dir).topic(schemas.PENDING_TOPIC),
    ).catch_up()
    resend_failures(deployment)
    return (
        deployment.topic(schemas.PENDING_TOPIC).read().select("msg_offset", "payload")
    )


RESEND_FAILED_REQUESTS_SQL = (
    f"SELECT msg_offset, payload FROM {sql.SERVED_REQUESTS} WHERE answered IS NOT TRUE"
)


def stream_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate and return each published message with the offset of its source reply.

    A retried reply produces two messages: a new request and a retry event. Input with a malformed payload, or with a
    text or count field of the wrong type, produces no messages and is quarantined.
    """
    deployment = create_deployment(spark, data_dir)
    QualityGate(
        deployment, source=Dataset(spark, data_dir).topic(schemas.GENERATED_TOPIC)
    ).catch_up()
    reason = when(
        col("topic") == schemas.REJECTED_TOPIC, get_json_object("payload", "$.reason")
    )
    return messages.decode(
        read_published_messages(deployment, *ROUTE_TOPICS.values())
    ).select(
        col("origin_offset").alias("msg_offset"),
        "topic",
        "question_id",
        "trace_id",
        "retry_count",
        "score",
        reason.alias("reason"),
        "question_text",
        when(col("topic") != schemas.REJECTED_TOPIC, null_to_empty("answer_ref")).alias(
            "answer_ref"
        ),
        "answer_llm",
    )


_WELL_TYPED = " AND ".join(
    f"({name} IS NOT NULL OR coalesce(json_type(doc, '$.{name}'), 'NULL') = 'NULL')"
    for name in ("question_text", "answer_ref", "answer_llm", "retry_count")
)

STREAM_QUALITY_GATE_SQL = f"""
    SELECT msg_offset, topic, question_id, trace_id,
        coalesce(retry_count, 0) + (topic IN ('questions.pending', 'answers.retry'))::INT AS retry_count,
        if(topic = 'questions.pending', NULL, score) AS score,
        if(topic = 'answers.rejected.lowquality', 'low_quality', NULL) AS reason,
        if(reason IS NULL, coalesce(question_text, ''), NULL) AS question_text,
        if(reason IS NULL, coalesce(answer_ref, ''), NULL) AS answer_ref,
        if(topic = 'answers.success', answer_llm, NULL) AS answer_llm
    FROM (
        SELECT *, unnest(CASE WHEN score >= 0.5 THEN ['answers.success']
            WHEN coalesce(retry_count, 0) < 3 THEN ['questions.pending', 'answers.retry']
            ELSE ['answers.rejected.lowquality'] END) AS topic
        FROM {sql.scored_sql(sql.decoded_messages_sql("generated_messages"))} WHERE doc IS NOT NULL AND {_WELL_TYPED})"""


def stream_persist_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the accepted topic into the answer store and return the updated table.

    The latest message per question by arrival order is kept, regardless of its score or producer timestamp.
    """
    deployment = create_deployment(spark, data_dir, "answers")
    AnswerPersister(
        deployment, Dataset(spark, data_dir).topic(schemas.ACCEPTED_TOPIC)
    ).catch_up()
    return deployment.answers.read()


STREAM_PERSIST_ANSWERS_SQL = merged_answers_sql(
    sql.STORABLE_ANSWERS, "msg_offset", "quality_score", "sent_at"
)


def stream_persist_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the retry topic into the score log and return the updated log.

    Each valid event is appended exactly once, even across restarts. Events published twice are not deduplicated.
    """
    deployment = create_deployment(spark, data_dir, "retry_scores")
    ScorePersister(
        deployment, Dataset(spark, data_dir).topic(schemas.RETRY_TOPIC)
    ).catch_up()
    return deployment.retry_scores.read()


STREAM_PERSIST_SCORES_SQL = APPEND_RETRY_SCORES_SQL


def _run_service_with_restart(
    dataset: Dataset, deployment: Deployment, model: Model
) -> AnswerService:
    """Run the service on the first half of each input topic, then process the rest with a new instance."""
    offset = col("msg_offset")
    topics = (schemas.PENDING_TOPIC, schemas.ACCEPTED_TOPIC, schemas.RETRY_TOPIC)
    median_exprs = [
        percentile_approx(when(col("topic") == topic, offset), 0.5) for topic in topics
    ]
    median_offsets = dict(
        zip(topics, dataset.messages(*topics).agg(*median_exprs).first())
    )

    def publish_half(topic: str, is_second_half: bool) -> None:
        batch = dataset.messages(topic).filter(
            (offset > lit(median_offsets[topic])) == is_second_half
        )
        deployment.topic(topic).publish(
            batch, "second-half" if is_second_half else "first-half"
        )

    for is_second_half in (False, True):
        run_concurrently(
            deployment.spark,
            *[partial(publish_half, topic, is_second_half) for topic in topics],
        )
        service = AnswerService(deployment, model)
        service.catch_up()
    return service


def answer_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the service with a restart halfway through its input and return message counts per consumer.

    The result has one row each for the worker and the two persisters. Every message is counted as handled, failed or
    invalid, and the counts match those of an uninterrupted run.
    """
    deployment, model = run_concurrently(
        spark,
        lambda: create_deployment(spark, data_dir, *_SERVICE_TABLES),
        lambda: logged_model(spark, data_dir),
    )
    return _run_service_with_restart(
        Dataset(spark, data_dir), deployment, model
    ).account()


ANSWER_SERVICE_SQL = f"""
    WITH served AS ({STREAM_INFERENCE_SQL})
    SELECT consumer, messages, handled, failed, messages - handled - failed AS invalid, table_rows
    FROM (VALUES
        ('llm-worker', (SELECT count(*) FROM served), (SELECT count(*) FROM served WHERE status = 'answered'),
            (SELECT count(*) FROM served WHERE status = 'failed'),
            (SELECT count(*) FROM (
                SELECT question_id FROM call_metrics UNION SELECT question_id FROM served WHERE status = 'answered'))),
        ('answers-persister', (SELECT count(*) FROM accepted_messages), (SELECT count(*) FROM {sql.STORABLE_ANSWERS}), 0,
            (SELECT count(*) FROM ({STREAM_PERSIST_ANSWERS_SQL}))),
        ('retry-persister', (SELECT count(*) FROM retry_messages), (SELECT count(*) FROM {sql.RETRY_EVENTS}), 0,
            (SELECT count(*) FROM ({STREAM_PERSIST_SCORES_SQL})))
    ) accounts(consumer, messages, handled, failed, table_rows)"""


def stream_to_database(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Run the service with a relational database sink and return the stored answers, score log and call metrics.

    Each batch is written in a single transaction, and the service is restarted halfway through its input. ``database``
    defaults to the one configured by ``spark.replygate.jdbc.url``; if that is unset, a local session uses an in-memory
    database. If ``model`` is omitted, model calls are replayed from the call log.
    """
    if database is None:
        url = spark.conf.get("spark.replygate.jdbc.url", None)
        database = Database(spark, url) if url else create_in_memory_database(spark)
    deployment = create_deployment(spark, data_dir, *_SERVICE_TABLES, database=database)
    _run_service_with_restart(
        Dataset(spark, data_dir), deployment, model or logged_model(spark, data_dir)
    )
    tables = [
        deployment.table(name).read().select(lit(name).alias("table_name"), "*")
        for name in _SERVICE_TABLES
    ]
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)
    return combined.select(*combined.drop("created_at").columns, "created_at")


STREAM_TO_DATABASE_SQL = f"""
    WITH latest AS (
        SELECT question_id, arg_max(llm_latency_ms, msg_offset) AS latency, arg_max(llm_retries, msg_offset) AS retries,
            arg_min(sent_at, msg_offset) AS first_sent
        FROM {sql.SERVED_REQUESTS} WHERE answered GROUP BY question_id)
    SELECT table_name, question_id, question_text, answer_llm, nullif(quality_score, 'NaN') AS quality_score,
        retry_count, llm_latency_ms, llm_retries, created_at
    FROM (
        SELECT 'answers' AS table_name, * FROM ({STREAM_PERSIST_ANSWERS_SQL})
        UNION ALL BY NAME SELECT 'retry_scores' AS table_name, * FROM ({STREAM_PERSIST_SCORES_SQL})
        UNION ALL BY NAME SELECT 'call_metrics' AS table_name, question_id,
            coalesce(latency, llm_latency_ms) AS llm_latency_ms, coalesce(retries, llm_retries) AS llm_retries,
            if(call_metrics.question_id IS NULL, first_sent, created_at) AS created_at
        FROM call_metrics FULL JOIN latest USING (question_id))"""


def stream_feedback_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feedback loop to completion, restarting it after the first iteration, and return all verdicts.

    The worker, quality gate and persisters communicate only through topics. Each recorded request starts a retry chain,
    identified by its ``origin_offset``, that ends when a reply is accepted or rejected, or when generation fails.
    """
    deployment = create_deployment(spark, data_dir)
    requests = Dataset(spark, data_dir).messages(schemas.PENDING_TOPIC)
    model, _ = run_concurrently(
        spark,
        lambda: logged_model(spark, data_dir),
        lambda: deployment.topic(schemas.PENDING_TOPIC).publish(requests, "recorded"),
    )
    FeedbackLoop(deployment, model).settle(max_laps=1)
    FeedbackLoop(deployment, model).settle()
    return build_verdict_history(
        read_published_messages(
            deployment,
            schemas.ACCEPTED_TOPIC,
            schemas.RETRY_TOPIC,
            schemas.REJECTED_TOPIC,
        )
    )


STREAM_FEEDBACK_LOOP_SQL = f"""{attempts_sql(f"FROM {sql.VALID_REQUESTS}")}
    SELECT msg_offset AS origin_offset, tries AS retry_count, question_id, trace_id, score, outcome AS verdict
    FROM attempts WHERE outcome <> 'failed'"""


def stream_skip_answered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out requests that already have a stored answer and return those forwarded to the worker.

    A question can be answered between being sampled and being processed. Rechecking the store avoids a redundant model
    call.
    """
    deployment = create_deployment(spark, data_dir, "answers")
    source = Dataset(spark, data_dir).topic(schemas.PENDING_TOPIC)
    target = deployment.topic(schemas.UNANSWERED_TOPIC)
    AnsweredRequestFilter(
        source,
        deployment.answers,
        target,
        deployment.job_folder(AnsweredRequestFilter.name),
    ).catch_up()
    return messages.decode(target.read()).select("msg_offset", "question_id", "payload")


STREAM_SKIP_ANSWERED_SQL = f"""
    SELECT msg_offset, question_id, payload FROM {sql.VALID_REQUESTS}
    WHERE question_id NOT IN (SELECT question_id FROM answers)"""


def stream_drop_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate replies before the quality gate and return the first delivery of each generation.

    A low-scoring reply delivered twice would be requeued twice, creating two retry chains for the same draw.
    """
    deployment = create_deployment(spark, data_dir)
    source = Dataset(spark, data_dir).topic(schemas.GENERATED_TOPIC)
    target = deployment.topic(schemas.DEDUPLICATED_TOPIC)
    ReplyDeduplicator(
        source, target, deployment.job_folder(ReplyDeduplicator.name)
    ).catch_up()
    deduplicated = messages.decode(target.read())
    return deduplicated.select(
        "msg_offset", "trace_id", retry_count().alias("retry_count"), "payload"
    )


STREAM_DROP_REDELIVERED_SQL = f"""
    SELECT msg_offset, trace_id, coalesce(retry_count, 0) AS retry_count, payload
    FROM {sql.decoded_messages_sql("generated_messages")}
    QUALIFY trace_id IS NULL OR msg_offset = min(msg_offset) OVER (PARTITION BY trace_id, coalesce(retry_count, 0))"""


def _stream_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return repartition_if_small(
        dataset.stream("generations", in_order=False), like=dataset.read("generations")
    )


def stream_acceptance_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly acceptance rate and mean score per model.

    A spike in ``zero_scores`` usually indicates empty replies or missing reference answers, not a model regression.
    """
    replies = _stream_generations(spark, data_dir)
    monitor = AcceptanceRateMonitor(
        replies, new_scratch_location(spark, AcceptanceRateMonitor.name)
    )
    monitor.catch_up()
    return monitor.read()


STREAM_ACCEPTANCE_WINDOWS_SQL = f"""
    SELECT model_name, date_trunc('hour', ts) AS window_start, count(*) AS generations,
        count(*) FILTER (score >= 0.5) AS accepted, count(*) FILTER (score = 0) AS zero_scores,
        avg((score >= 0.5)::INT) AS acceptance_rate, avg(score) AS mean_score
    FROM {sql.SCORED_GENERATIONS} GROUP BY ALL"""


def stream_draw_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each draw (one per trace id): accepted, rejected or open.

    Any passing reply marks the draw as accepted, even if it arrives after the draw was marked as rejected.
    """
    monitor = DrawTracker(
        _stream_generations(spark, data_dir),
        new_scratch_location(spark, DrawTracker.name),
    )
    monitor.catch_up()
    return monitor.read()


STREAM_DRAW_TRACKER_SQL = f"""
    SELECT trace_id, arg_min(question_id, gen_id) AS question_id,
        CASE WHEN max(score) >= 0.5 THEN 'accepted' WHEN max(retry_count) >= 3 THEN 'rejected' ELSE 'open' END
            AS status,
        count(*)::INT AS replies, max(score) AS best_score,
        min(retry_count) FILTER (score >= 0.5) AS accepted_retry_count
    FROM {sql.scored_sql(sql.DRAW_REPLIES)} GROUP BY trace_id"""


def stream_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute call error rates and alerts per model over one-hour windows sliding every 15 minutes.

    ``alert`` is set when a window has at least three failed calls and an error rate above 50%.
    """
    calls = Dataset(spark, data_dir).stream("model_calls", in_order=False)
    monitor = ErrorRateMonitor(
        calls, new_scratch_location(spark, ErrorRateMonitor.name)
    )
    monitor.catch_up()
    return monitor.read()


STREAM_ERROR_RATES_SQL = f"""
    SELECT *, errors / calls AS error_rate, errors >= 3 AND 2 * errors > calls AS alert
    FROM (
        SELECT model_name, time_bucket(INTERVAL 15 MINUTE, started_at) - to_minutes(back) AS window_start,
            count(*) AS calls, count(error_message) AS errors, count(*) FILTER (quota) AS quota_errors
        FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM {sql.CALLS}) GROUP BY ALL)"""


def stream_quota_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each model's quota errors into outages, with a maximum gap of 30 minutes between errors.

    Each outage reports the number of affected calls and distinct questions. A late-arriving error can merge two
    outages.
    """
    calls = Dataset(spark, data_dir).stream("model_calls", in_order=False)
    monitor = QuotaOutageMonitor(
        calls, new_scratch_location(spark, QuotaOutageMonitor.name)
    )
    monitor.catch_up()
    return monitor.read()


STREAM_QUOTA_OUTAGES_SQL = f"""
    SELECT model_name, min(started_at) AS first_error_at, max(started_at) AS last_error_at, count(*) AS errors,
        count(DISTINCT question_id) AS questions
    FROM (
        SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY model_name ORDER BY started_at)
            AS outage
        FROM (
            SELECT *, started_at - lag(started_at) OVER (PARTITION BY model_name ORDER BY started_at) AS pause
            FROM {sql.CALLS} WHERE quota))
    GROUP BY model_name, outage"""


def stream_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the turnaround time per request and flag requests with no reply within one hour as overdue.

    Each request is joined on trace id and retry count to the earliest reply sent at or after the request time.
    """
    dataset = Dataset(spark, data_dir)
    monitor = TurnaroundMonitor(
        dataset.topic(schemas.PENDING_TOPIC),
        dataset.topic(schemas.GENERATED_TOPIC),
        new_scratch_location(spark, TurnaroundMonitor.name),
    )
    monitor.catch_up()
    return monitor.read()


STREAM_TURNAROUND_SQL = f"""
    WITH traffic AS {sql.TRAFFIC}
    SELECT q.msg_offset, q.trace_id, q.retry_count, r.msg_offset AS reply_offset,
        (epoch_us(r.sent_at) - epoch_us(q.sent_at)) // 1000 AS turnaround_ms, r.msg_offset IS NULL AS overdue
    FROM traffic q LEFT JOIN traffic r ON r.is_reply AND r.trace_id = q.trace_id AND r.retry_count = q.retry_count
        AND r.sent_at BETWEEN q.sent_at AND q.sent_at + INTERVAL 1 HOUR
    WHERE NOT q.is_reply
    QUALIFY row_number() OVER (PARTITION BY q.msg_offset ORDER BY r.sent_at, r.msg_offset) = 1"""


def stream_repeat_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per question rejected in three distinct draws.

    These questions are likely to keep consuming model calls without passing. ``best_score`` is the highest score across
    the three rejections.
    """
    monitor = RepeatRejectionMonitor(
        Dataset(spark, data_dir).topic(schemas.REJECTED_TOPIC),
        new_scratch_location(spark, RepeatRejectionMonitor.name),
    )
    monitor.catch_up()
    return monitor.read()


STREAM_REPEAT_REJECTIONS_SQL = f"""
    SELECT question_id, min(msg_offset) OVER so_far AS first_offset, msg_offset AS alert_offset, sent_at AS alert_at,
        max(quality_score) OVER so_far AS best_score
    FROM (
        FROM {sql.decoded_messages_sql("rejected_messages")} WHERE question_id IS NOT NULL
        QUALIFY trace_id IS NULL OR msg_offset = min(msg_offset) OVER (PARTITION BY question_id, trace_id))
    WINDOW so_far AS (PARTITION BY question_id ORDER BY msg_offset)
    QUALIFY row_number() OVER so_far = 3"""
