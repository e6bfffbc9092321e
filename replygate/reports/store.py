"""Reports on the current state and history of the answer store and the score log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    isnan,
    lit,
    max_by,
    sha2,
    shiftright,
    struct,
    try_divide,
    unhex,
    when,
)

from replygate.operators import messages, questions
from replygate.operators.ordered import (
    value_at_rank,
    group_total,
    with_ranks,
    with_running_aggregates,
)
from replygate.operators.skew import lookup_join
from replygate.sources.workspace import materialize


def find_answered_requests(pending: DataFrame, answers: DataFrame) -> DataFrame:
    """Return the valid requests that have a stored answer, joined with that answer."""
    requests = messages.filter_valid_messages(pending, messages.request_guard).select(
        "msg_offset", "question_id", "trace_id"
    )
    matched = lookup_join(
        requests,
        answers.drop("question_text"),
        ["question_id"],
        "inner",
        "msg_offset",
        costly=True,
    )
    return matched.select(
        *requests.columns, "answer_llm", "quality_score", "created_at"
    )


def coverage(corpus: DataFrame, answers: DataFrame, rejections: DataFrame) -> DataFrame:
    """Count the questions in each class that are answered, blank, unanswered after a rejection, or still waiting."""
    rejected = (
        messages.decode(rejections)
        .groupBy("question_id")
        .agg(lit(True).alias("was_rejected"))
    )
    status = (
        when(col("answered"), "answered")
        .when(questions.is_blank(), "blank")
        .when(col("was_rejected"), "rejected")
        .otherwise("waiting")
    )
    # Reduce the question text to a blank indicator to avoid shuffling the full text.
    prepared = questions.prepare(corpus).withColumn(
        "question_text", when(questions.is_blank(), "")
    )
    counts = [
        count_if(status == name).alias(name)
        for name in ("answered", "blank", "rejected", "waiting")
    ]
    return (
        questions.with_answered_flag(prepared, answers)
        .join(rejected, "question_id", "left")
        .groupBy("class_index")
        .agg(F.count("*").alias("questions"), *counts)
        .withColumn("coverage", try_divide("answered", col("questions") - col("blank")))
    )


def question_status(
    corpus: DataFrame, answers: DataFrame, retry_scores: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Return one row per question with its stored score, logged retries and call metrics. NaN scores become null."""
    score = when(~isnan("quality_score"), col("quality_score"))
    stored = answers.select(
        "question_id", lit(True).alias("answered"), score.alias("quality_score")
    )
    retries = retry_scores.groupBy("question_id").agg(
        F.count("*").alias("logged_retries"), F.max(score).alias("best_retry_score")
    )
    return (
        corpus.select(questions.question_id(), "class_index")
        .join(stored, "question_id", "left")
        .join(retries, "question_id", "left")
        .join(
            metrics.select("question_id", "llm_latency_ms", "llm_retries"),
            "question_id",
            "left",
        )
        .fillna({"answered": False, "logged_retries": 0})
    )


def reconcile_answers(accepted: DataFrame, answers: DataFrame) -> DataFrame:
    """Compare the store with each question's latest accepted message to find missing and stale writes."""
    latest = (
        messages.filter_valid_messages(accepted, messages.storable_guard)
        .groupBy("question_id")
        .agg(
            F.count("*").alias("messages"),
            F.max("msg_offset").alias("last_offset"),
            max_by("answer_llm", "msg_offset").alias("last_answer"),
        )
    )
    stored = answers.select("question_id", "answer_llm", lit(True).alias("stored"))
    status = (
        when(col("messages").isNull(), "store_only")
        .when(col("stored").isNull(), "not_stored")
        .when(col("answer_llm") == col("last_answer"), "in_sync")
        .otherwise("differs")
    )
    joined = latest.join(stored, "question_id", "full")
    return joined.select(
        "question_id", status.alias("status"), "messages", "last_offset"
    ).fillna({"messages": 0})


def answer_history(accepted: DataFrame) -> DataFrame:
    """Rebuild the answer version history that upserts overwrite, with the offset range in which each was current."""
    offset = col("msg_offset")
    # Compare consecutive messages by SHA-256 digest and join the answer text back only at the end.
    digest = unhex(sha2("answer_llm", 256)).alias("digest")
    upserts = messages.filter_valid_messages(accepted, messages.storable_guard)
    upserts = materialize(
        upserts.select("question_id", offset, digest, "answer_llm", "score"), "accepted"
    )

    # A version ends when the next message has different text, and starts where the previous version ended.
    version_ends = with_running_aggregates(
        upserts.select("question_id", offset, "digest"),
        ["question_id"],
        ["msg_offset"],
        before={"earlier": (F.sum, lit(1)), "first_offset": (F.min, offset)},
        after={"next": (F.min, struct(offset, "digest"))},
    ).filter(~col("next.digest").eqNullSafe(col("digest")))
    versions = with_running_aggregates(
        version_ends.withColumn("to_offset", col("next.msg_offset")).drop(
            "digest", "next"
        ),
        ["question_id"],
        ["msg_offset"],
        before={
            "versions": (F.sum, lit(1)),
            "used": (F.max, col("earlier") + 1),
            "handed_over_at": (F.max, col("to_offset")),
        },
    )
    return versions.join(
        upserts.select(offset, "answer_llm", "score"), "msg_offset"
    ).select(
        "question_id",
        (col("versions") + 1).cast("int").alias("version_no"),
        "answer_llm",
        col("score").alias("quality_score"),
        (col("earlier") + 1 - coalesce("used", lit(0))).alias("messages"),
        coalesce("handed_over_at", "first_offset", offset).alias("from_offset"),
        "to_offset",
    )


def hit_rate(pending: DataFrame, accepted: DataFrame, answers: DataFrame) -> DataFrame:
    """Compute the daily share of requests whose question already had a stored or accepted answer at send time."""
    stored = answers.select("question_id", "created_at", lit(True).alias("stored"))
    first_accepted = (
        messages.filter_valid_messages(accepted, messages.accepted_guard)
        .groupBy("question_id")
        .agg(F.min("sent_at").alias("accepted_at"))
    )
    requests = messages.filter_valid_messages(pending, messages.request_guard).select(
        "msg_offset", "question_id", "sent_at"
    )
    is_stored_hit = col("stored").isNotNull() & (
        coalesce("created_at", "sent_at") <= col("sent_at")
    )
    answer_lookup = stored.join(first_accepted, "question_id", "full")
    return (
        lookup_join(
            requests, answer_lookup, ["question_id"], "left", "msg_offset", costly=True
        )
        .groupBy(col("sent_at").cast("date").alias("sent_date"))
        .agg(
            F.count("*").alias("requests"),
            count_if(is_stored_hit).alias("stored_hits"),
            count_if(~is_stored_hit & (col("accepted_at") <= col("sent_at"))).alias(
                "accepted_hits"
            ),
        )
        .withColumn(
            "hit_rate", (col("stored_hits") + col("accepted_hits")) / col("requests")
        )
    )


def retry_score_summary(
    retry_scores: DataFrame, near_miss_range: tuple[float, float] = (0.4, 0.5)
) -> DataFrame:
    """Summarize the score log by retry count, including the exact median of the scores between 0 and 1."""
    row_counts = retry_scores.groupBy(retry_scores.columns).count()
    event_stats = row_counts.groupBy("retry_count").agg(
        F.sum("count").alias("events"),
        F.count("*").alias("distinct_events"),
        count_distinct("question_id").alias("questions"),
    )

    score = col("quality_score")
    count = col("count")
    score_counts = (
        retry_scores.filter(score.between(0, 1))
        .groupBy("retry_count", "quality_score")
        .count()
    )
    middle_scores = [
        value_at_rank(shiftright(group_total() + offset, 1), score) for offset in (1, 2)
    ]
    score_stats = (
        with_ranks(score_counts, ["retry_count"], "quality_score")
        .groupBy(col("retry_count").alias("scored_count"))
        .agg(
            F.sum(count).alias("scored"),
            F.sum(
                when(
                    (score >= near_miss_range[0]) & (score < near_miss_range[1]), count
                )
            ).alias("near_misses"),
            (F.sum(score * count) / F.sum(count)).alias("mean_score"),
            (sum(middle_scores) / 2).alias("median_score"),
        )
    )
    summary = event_stats.join(
        score_stats, col("retry_count").eqNullSafe(col("scored_count")), "left"
    )
    return summary.drop("scored_count").fillna(0, ["scored", "near_misses"])
