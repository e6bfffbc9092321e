"""Queries that decode, validate, publish and archive topic messages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx

from replygate import schemas
from replygate.functions.times import utc_literal
from replygate.operators import messages, questions
from replygate.operators.gate import ROUTE_TOPICS, route_replies
from replygate.plans.dispatch import publish_requests
from replygate.plans.sorting import validate_topics
from replygate.queries import sql
from replygate.queries.inputs import (
    SEED,
    create_deployment,
    read_published_messages,
    read_recorded_messages,
    read_scored_generations,
    table,
)
from replygate.queries.scoring import ROUTED
from replygate.sources.dataset import Dataset
from replygate.sources.sizing import has_split_per_core, reusable, repartition_if_small
from replygate.sources.workspace import new_scratch_location
from replygate.streaming.archive import TopicArchiver
from replygate.streaming.gate import publish_routes

SUBSCRIBED_AT = datetime(2025, 3, 10)

_FIELDS = (
    "question_id",
    "trace_id",
    "question_text",
    "answer_ref",
    "answer_llm",
    "retry_count",
    "score",
)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the messages from all five topics into one typed table.

    No message is dropped. ``readable`` is false unless the payload is exactly one JSON object with distinct keys.
    Fields with the wrong JSON type are set to null rather than cast.
    """
    decoded = messages.decode(
        read_recorded_messages(spark, data_dir, *schemas.TOPICS), with_time=True
    )
    return decoded.select("topic", "msg_offset", "readable", *_FIELDS, "ts")


DECODE_MESSAGES_SQL = """
    SELECT topic, msg_offset, doc IS NOT NULL AS readable, question_id, trace_id, question_text, answer_ref,
        answer_llm, retry_count, quality_score AS score,
        CASE WHEN micros BETWEEN 0 AND 253402300799999999 THEN make_timestamp(micros::BIGINT) END AS ts
    FROM (
        SELECT *, round(epoch * CASE topic WHEN 'questions.pending' THEN 1000000 WHEN 'answers.validated' THEN 1000 END)
            AS micros
        FROM ({}))""".format(
    " UNION ALL ".join(
        f"SELECT '{topic}' AS topic, * FROM {sql.decoded_messages_sql(name)}"
        for topic, name in sql.TOPIC_TABLES.items()
    )
)


def valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that pass the worker's validation."""
    requests = messages.filter_valid_messages(
        read_recorded_messages(spark, data_dir, schemas.PENDING_TOPIC),
        messages.request_guard,
    )
    return requests.select(
        "msg_offset",
        "question_id",
        "question_text",
        "answer_ref",
        "retry_count",
        "trace_id",
    )


VALID_REQUESTS_SQL = f"""
    SELECT msg_offset, question_id, question_text, answer_ref, retry_count, trace_id FROM {sql.VALID_REQUESTS}"""


def valid_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted messages that have both a question ID and an answer."""
    accepted = messages.filter_valid_messages(
        read_recorded_messages(spark, data_dir, schemas.ACCEPTED_TOPIC),
        messages.accepted_guard,
    )
    return accepted.select("msg_offset", "question_id", "answer_llm", "score")


VALID_ACCEPTED_SQL = f"""
    SELECT msg_offset, question_id, answer_llm, quality_score AS score FROM {sql.decoded_messages_sql("accepted_messages")}
    WHERE question_id IS NOT NULL AND answer_llm IS NOT NULL"""


def valid_retry_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retry events that pass the score log's validation."""
    events = messages.filter_valid_messages(
        read_recorded_messages(spark, data_dir, schemas.RETRY_TOPIC),
        messages.retry_event_guard,
    )
    return events.select("msg_offset", "question_id", "retry_count", "score")


VALID_RETRY_EVENTS_SQL = f"SELECT msg_offset, question_id, retry_count, quality_score AS score FROM {sql.RETRY_EVENTS}"


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests, accepted answers and retry events that fail consumer validation, with the reason.

    The reason is 'unreadable' or the first invalid field, which helps identify the faulty producer. Invalid and
    valid messages are written to separate directories by topic.
    """
    sources = [
        Dataset(spark, data_dir).topic(name)
        for name in (schemas.PENDING_TOPIC, schemas.ACCEPTED_TOPIC, schemas.RETRY_TOPIC)
    ]
    return validate_topics(sources, new_scratch_location(spark, "screened")).select(
        "topic", "msg_offset", "reason", "payload"
    )


MESSAGE_QUARANTINE_SQL = f"""
    SELECT topic, msg_offset,
        CASE WHEN doc IS NULL THEN 'unreadable' WHEN question_id IS NULL THEN 'question_id' ELSE lacks END AS reason,
        payload
    FROM (
        SELECT 'questions.pending' AS topic, *, if(question_text <> '', NULL, 'question_text') AS lacks
        FROM {sql.decoded_messages_sql("pending_messages")}
        UNION ALL SELECT 'answers.success', *, if(answer_llm IS NULL, 'answer_llm', NULL)
        FROM {sql.decoded_messages_sql("accepted_messages")}
        UNION ALL SELECT 'answers.retry', *,
            CASE WHEN retry_count IS NULL THEN 'retry_count' WHEN quality_score IS NULL THEN 'quality_score' END
        FROM {sql.decoded_messages_sql("retry_messages")})
    WHERE reason IS NOT NULL"""


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archived replies to the gate's input topic. On a new topic, each offset equals the reply's gen_id."""
    topic = create_deployment(spark, data_dir).topic(schemas.GENERATED_TOPIC)
    topic.publish(
        messages.encode(
            repartition_if_small(table(spark, data_dir, "generations")),
            topic.name,
            "gen_id",
        ),
        "archive",
    )
    return topic.read().select(col("msg_offset").alias("gen_id"), "topic", "payload")


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an initial request for each unanswered question and read the messages back."""
    topic = create_deployment(spark, data_dir).topic(schemas.PENDING_TOPIC)
    unanswered = questions.get_unanswered_questions(
        table(spark, data_dir, "corpus"), table(spark, data_dir, "answers")
    )
    requests = questions.to_initial_requests(
        unanswered, f"corpus-{SEED}", "question_id"
    )
    publish_requests(requests, topic, "id", "open-questions")
    return messages.decode(topic.read()).select(
        "topic", "question_id", "question_text", "answer_ref", "retry_count"
    )


TOPIC_PUBLISH_SQL = f"""
    SELECT 'questions.pending' AS topic, question_id, question_text, answer_ref, 0 AS retry_count
    FROM {sql.QUESTIONS} WHERE question_text <> '' AND question_id NOT IN (SELECT question_id FROM answers)"""


def topic_demux(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the archived replies to the gate's four output topics and read the messages back."""
    deployment = create_deployment(spark, data_dir)
    with reusable(
        read_scored_generations(spark, data_dir),
        has_split_per_core(table(spark, data_dir, "generations")),
    ) as scored:
        publish_routes(route_replies(scored), deployment, "gen_id", "archive")
    decoded = messages.decode(
        read_published_messages(deployment, *ROUTE_TOPICS.values())
    )
    return decoded.select("topic", "msg_offset", "question_id", "retry_count", "score")


TOPIC_DEMUX_SQL = f"""
    SELECT CASE route WHEN 'scored' THEN 'answers.success' WHEN 'pending' THEN 'questions.pending'
            WHEN 'retry' THEN 'answers.retry' ELSE 'answers.rejected.lowquality' END AS topic,
        gen_id AS msg_offset, nullif(question_id, '') AS question_id, retry_count,
        if(route = 'pending', NULL, score) AS score
    FROM {ROUTED}"""


def topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all five topics from the earliest offset and summarize the archive by topic and day.

    The archive retains messages, including malformed ones, beyond the broker's retention period. The statistics are
    computed from the written files, so they can be reconciled against the topics.
    """
    archiver = TopicArchiver(
        [Dataset(spark, data_dir).topic(name) for name in schemas.TOPICS],
        new_scratch_location(spark, "archive"),
    )
    archiver.catch_up()
    return archiver.inventory()


TOPIC_REPLAY_SQL = f"""
    SELECT topic, sent_at::DATE AS sent_date, count(*) AS messages, count(*) - count(payload) AS null_payloads,
        coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
        min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
    FROM {sql.ALL_MESSAGES} GROUP BY ALL"""


def topic_tail(
    spark: SparkSession, data_dir: str, subscribed_at: datetime = SUBSCRIBED_AT
) -> DataFrame:
    """Return the retry messages received by a consumer that subscribes at ``subscribed_at`` and restarts once.

    The recorded topic is replayed in three batches: before the subscription, while the consumer runs, and while it is
    stopped. The consumer receives each message in the last two batches exactly once, including late arrivals.
    """
    history = Dataset(spark, data_dir).messages(schemas.RETRY_TOPIC)
    deployment = create_deployment(spark, data_dir)
    topic = deployment.topic(schemas.RETRY_TOPIC)
    consumer = TopicArchiver([topic], deployment.job_folder("tail"), from_start=False)

    offset = col("msg_offset")
    since_subscription = history.filter(col("sent_at") >= utc_literal(subscribed_at))
    start_offset, stop_offset = since_subscription.agg(
        F.min(offset), percentile_approx(offset, 0.5)
    ).first()
    topic.publish(
        history if start_offset is None else history.filter(offset < start_offset),
        "before-subscription",
    )
    consumer.subscribe()
    if start_offset is not None:
        topic.publish(
            history.filter(offset.between(start_offset, stop_offset)), "while-running"
        )
        consumer.catch_up()
        topic.publish(
            history.filter((offset >= start_offset) & (offset > stop_offset)),
            "while-stopped",
        )
    consumer.catch_up()
    return consumer.read().select("msg_offset", "sent_at", "payload")


TOPIC_TAIL_SQL = f"""
    FROM retry_messages
    WHERE msg_offset >= (SELECT min(msg_offset) FROM retry_messages WHERE sent_at >= TIMESTAMP '{SUBSCRIBED_AT}')"""
