"""Publish questions to the pending topic.

Each job appends its requests to its own outbox log and then publishes the new segment. This tracks what has been
sent without scanning the topic, however large it has grown.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from replygate import schemas
from replygate.operators import messages, questions
from replygate.operators.sampling import draw_with_replacement
from replygate.sources.files import Location
from replygate.sources.tables import LogTable, unique_label
from replygate.sources.topics import OffsetRange, Topic

_REQUEST_FIELDS = (
    "question_id string, question_text string, answer_ref string, attempt int, retry_count int, trace_id string, "
    "ts timestamp_ntz"
)
DRAWS_SCHEMA = f"draw_no bigint, status string, {_REQUEST_FIELDS}"
REDRIVES_SCHEMA = (
    f"id bigint, rejections bigint, last_rejected_at timestamp_ntz, {_REQUEST_FIELDS}"
)


def publish_requests(
    requests: DataFrame,
    topic: Topic,
    order_column: str,
    label: str,
    offset_range: OffsetRange | None = None,
) -> None:
    """Publish the rows that have a trace_id as initial requests, ordered by a unique integer column."""
    to_publish = requests.dropna(subset=["trace_id"])
    topic.publish(
        messages.encode(
            to_publish,
            schemas.PENDING_TOPIC,
            order_column,
            messages.FIRST_REQUEST_FIELDS,
        ),
        label,
        offset_range,
    )


def _recover_interrupted_runs(
    outbox: LogTable, topic: Topic, order_column: str
) -> None:
    """Publish logged but unsent requests. Kafka may hold a partial write, so deduplicate against the topic."""
    for segment in outbox.segments():
        if not topic.holds(segment.label):
            published_ids = messages.decode(topic.read()).select("trace_id").distinct()
            missing = (
                outbox.read_segments(segment)
                .dropna(subset=["trace_id"])
                .join(published_ids, "trace_id", "left_anti")
            )
            publish_requests(missing, topic, order_column, segment.label)


def _sample_and_classify_draws(
    corpus: DataFrame, answers: DataFrame, seed: int, draws: int
) -> DataFrame:
    """Return each sampled draw with its ``status``. Request fields are populated only for the draws to be sent."""
    sampled = draw_with_replacement(
        questions.prepare(corpus), "question_id", seed, draws
    )
    status = (
        when(questions.is_blank(), "blank")
        .when(col("answered"), "answered")
        .otherwise("sent")
    )
    requests = questions.to_initial_requests(
        questions.with_answered_flag(sampled, answers), f"draw-{seed}", "draw_no"
    )
    envelope = {
        name: when(status == "sent", col(name))
        for name in ("attempt", "retry_count", "trace_id", "ts")
    }
    return requests.withColumns({"status": status, **envelope})


def dispatch(
    corpus: DataFrame,
    answers: DataFrame,
    topic: Topic,
    folder: Location,
    seed: int,
    draws: int | None = None,
) -> DataFrame:
    """Randomly sample questions with replacement, and publish those that are neither blank nor answered.

    Returns every draw with its ``status``: 'blank', 'answered' or 'sent'. The number of draws defaults to the corpus
    size. Each seed identifies a sequence of draws, which is logged in the folder: a rerun publishes no duplicates,
    and increasing ``draws`` continues the sequence.
    """
    outbox = LogTable(folder / topic.name / f"seed-{seed}", DRAWS_SCHEMA)
    _recover_interrupted_runs(outbox, topic, "draw_no")

    existing_segments = outbox.segments()
    corpus_size = corpus.count()
    first_draw = (
        existing_segments[-1].facts["last_draw"] + 1 if existing_segments else 1
    )
    last_draw = corpus_size if draws is None else draws
    if first_draw <= last_draw and corpus_size > 0:
        new_draws = _sample_and_classify_draws(corpus, answers, seed, last_draw).filter(
            col("draw_no") >= first_draw
        )
        segment = outbox.append(
            new_draws,
            unique_label("draws"),
            at_version=len(existing_segments),
            last_draw=last_draw,
        )
        publish_requests(
            outbox.read_segments(segment),
            topic,
            "draw_no",
            segment.label,
            (first_draw, last_draw),
        )

    columns = [
        "draw_no",
        "question_id",
        "question_text",
        "answer_ref",
        "status",
        "attempt",
        "retry_count",
        "trace_id",
    ]
    return outbox.read().filter(col("draw_no") <= last_draw).select(columns)


def redrive(
    rejections: DataFrame,
    corpus: DataFrame,
    answers: DataFrame,
    topic: Topic,
    folder: Location,
    campaign: str = "first",
) -> DataFrame:
    """Republish each rejected question that is still unanswered as a new draw, once per campaign.

    Returns the campaign's draws, each with its question's rejection count and latest rejection time. Rerunning a
    campaign adds only the questions newly rejected since its previous run.
    """
    outbox = LogTable(folder / topic.name / f"campaign-{campaign}", REDRIVES_SCHEMA)
    _recover_interrupted_runs(outbox, topic, "id")

    version = outbox.version()
    rejection_stats = (
        messages.decode(rejections)
        .groupBy("question_id")
        .agg(count("*").alias("rejections"), F.max("sent_at").alias("last_rejected_at"))
        .join(outbox.read(), "question_id", "left_anti")
    )
    to_redrive = questions.get_unanswered_questions(corpus, answers).join(
        rejection_stats, "question_id"
    )
    requests = questions.to_initial_requests(
        to_redrive, f"redrive-{campaign}", "question_id"
    )
    segment = outbox.append(requests, unique_label("redrive"), at_version=version)
    publish_requests(outbox.read_segments(segment), topic, "id", segment.label)
    return outbox.read().select(
        "question_id",
        "question_text",
        "answer_ref",
        "rejections",
        "last_rejected_at",
        "retry_count",
        "trace_id",
    )
