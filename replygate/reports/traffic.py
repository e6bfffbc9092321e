"""Reports on message flow through the topics. ``traffic`` is the union of the raw pending and generated messages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    greatest,
    min_by,
    posexplode,
    struct,
    when,
)

from replygate import schemas
from replygate.functions.times import (
    HOUR,
    MILLISECOND,
    MINUTE,
    epoch_micros,
    floor_time,
)
from replygate.operators import messages
from replygate.operators.gate import GateRules, retry_count
from replygate.operators.ordered import with_running_aggregates
from replygate.operators.scoring import with_score


def _decode_traced_messages(traffic: DataFrame) -> DataFrame:
    decoded = messages.decode(traffic).dropna(subset=["trace_id"])
    return decoded.withColumns(
        {
            "retry_count": retry_count(),
            "is_reply": col("topic") == schemas.GENERATED_TOPIC,
        }
    )


def audit_draws(traffic: DataFrame, rules: GateRules = GateRules()) -> DataFrame:
    """Report each trace's outcome or the stage where it stalled. Only the reply that decides the outcome is scored."""
    reply_sort_key = when(
        col("is_reply"), struct(-col("retry_count").cast("bigint"), "msg_offset")
    )
    traces = (
        _decode_traced_messages(traffic)
        .groupBy("trace_id")
        .agg(
            count_if(~col("is_reply")).alias("requests"),
            count_if("is_reply").alias("replies"),
            F.max("retry_count").alias("last_retry_count"),
            F.min("sent_at").alias("first_seen"),
            F.max("sent_at").alias("last_seen"),
            min_by(
                struct("retry_count", "answer_ref", "answer_llm"), reply_sort_key
            ).alias("reply"),
        )
    )
    score = when(col("reply.retry_count") == col("last_retry_count"), col("score"))
    status = (
        when(score.isNull(), "no_reply")
        .when(rules.passes(score), "accepted")
        .when(col("last_retry_count") >= rules.retry_limit, "rejected")
        .otherwise("not_requeued")
    )
    return with_score(traces, "reply.answer_ref", "reply.answer_llm").select(
        "trace_id",
        "requests",
        "replies",
        "last_retry_count",
        score.alias("score"),
        status.alias("status"),
        "first_seen",
        "last_seen",
    )


def in_flight_overlaps(traffic: DataFrame) -> DataFrame:
    """Find traces that duplicated work by starting while another trace for the same question was in flight.

    A running sum over start and end events counts the overlapping traces without a self-join.
    """
    traces = (
        _decode_traced_messages(traffic)
        .dropna(subset=["question_id"])
        .groupBy("question_id", "trace_id")
        .agg(F.min("sent_at").alias("started_at"), F.max("sent_at").alias("ended_at"))
    )
    # End times are inclusive, so starts sort before ends with the same timestamp.
    order_cols = ["at", "is_end", "trace_id"]
    events = traces.select(
        "*", posexplode(array("started_at", "ended_at")).alias("is_end", "at")
    )
    in_flight_agg = {"earlier_in_flight": (F.sum, 1 - 2 * col("is_end"))}
    return (
        with_running_aggregates(
            events, ["question_id"], order_cols, before=in_flight_agg
        )
        .filter((col("is_end") == 0) & (col("earlier_in_flight") > 0))
        .select(*traces.columns, "earlier_in_flight")
    )


def queue_backlog(traffic: DataFrame) -> DataFrame:
    """Return hourly counts of requests opened, closed and still waiting for a reply."""
    requests = (
        _decode_traced_messages(traffic)
        .groupBy("trace_id", "retry_count")
        .agg(
            F.min(when(~col("is_reply"), col("sent_at"))).alias("opened_at"),
            F.min(when(col("is_reply"), col("sent_at"))).alias("replied_at"),
        )
        .dropna(subset=["opened_at"])
    )
    closed_at = when(col("replied_at").isNotNull(), greatest("opened_at", "replied_at"))
    hourly_counts = (
        requests.select(posexplode(array("opened_at", closed_at)).alias("closes", "at"))
        .dropna()
        .groupBy(floor_time("at", HOUR).alias("hour_start"))
        .agg(
            count_if(col("closes") == 0).alias("opened"),
            count_if(col("closes") == 1).alias("closed"),
        )
    )
    # The unpartitioned window is safe: its input is one row per hour, regardless of traffic volume.
    return hourly_counts.withColumn(
        "backlog",
        F.sum(col("opened") - col("closed")).over(Window.orderBy("hour_start")),
    )


def summarize_lateness(raw_messages: DataFrame) -> DataFrame:
    """Summarize, per topic and day, how far messages lag behind the latest event time already seen in their topic."""
    event_times = raw_messages.select(
        "topic", "msg_offset", "sent_at", epoch_micros("sent_at").alias("at")
    )
    lateness_ms = expr(f"(greatest(newest, at) - at) DIV {MILLISECOND}")
    return (
        with_running_aggregates(
            event_times,
            ["topic"],
            ["msg_offset"],
            before={"newest": (F.max, col("at"))},
        )
        .groupBy("topic", col("sent_at").cast("date").alias("sent_date"))
        .agg(
            count("*").alias("messages"),
            count_if(lateness_ms > 0).alias("late"),
            count_if(lateness_ms > MINUTE // MILLISECOND).alias("late_over_minute"),
            count_if(lateness_ms > HOUR // MILLISECOND).alias("late_over_hour"),
            F.max(lateness_ms).alias("max_lateness_ms"),
        )
    )


def build_verdict_history(gate_output: DataFrame) -> DataFrame:
    """Return one verdict per reply from the accepted, retry and rejected topics, by origin offset and retry count."""
    verdict_by_topic = {
        schemas.ACCEPTED_TOPIC: "accepted",
        schemas.RETRY_TOPIC: "retried",
        schemas.REJECTED_TOPIC: "rejected",
    }
    # A retry event carries the retry count of the next attempt.
    reply_retry_count = col("retry_count") - (col("topic") == schemas.RETRY_TOPIC).cast(
        "int"
    )
    return (
        messages.decode(gate_output)
        .select(
            "origin_offset",
            reply_retry_count.alias("retry_count"),
            "question_id",
            "trace_id",
            "score",
            "topic",
        )
        .replace(verdict_by_topic, subset=["topic"])
        .withColumnRenamed("topic", "verdict")
    )
