"""Reports on the effectiveness of regeneration, using the first reply for each trace and retry count."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    avg,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    posexplode,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
)

from replygate.operators.draws import pivot_replies_by_retry_count
from replygate.operators.gate import GateRules
from replygate.operators.scoring import quantize_score, with_score


def settings_sweep(
    scored: DataFrame, step_pct: int = 5, max_retry_limit: int = 3
) -> DataFrame:
    """Simulate each threshold and retry limit combination, counting trace outcomes and generations used.

    A trace is undecided if the archive lacks a reply that the setting would have requested. Traces with the same
    quantized scores have the same outcome, so settings are evaluated once per distinct score profile.
    """
    score_pct = quantize_score(100)
    profiles = (
        pivot_replies_by_retry_count(
            scored, score_pct - score_pct % step_pct, max_retry_limit
        )
        .groupBy("replies")
        .count()
    )
    # A zero-count placeholder keeps every setting in the report even when the archive is empty.
    placeholder_profile = scored.sparkSession.range(1).select(
        array(lit(None).cast("int")), lit(0)
    )

    # A trace stops at its first passing or missing reply. "stop" is that 1-based position, or 0 if there is none.
    stop_flags = transform(
        "replies", lambda reply: reply.isNull() | (reply >= col("threshold_pct"))
    )
    simulations = (
        profiles.union(placeholder_profile)
        .withColumn("threshold_pct", explode(lit(list(range(step_pct, 100, step_pct)))))
        .withColumn("stop", array_position(stop_flags, True).cast("int"))
        .withColumn("retry_limit", explode(lit(list(range(max_retry_limit + 1)))))
    )
    stop_position = col("stop")
    max_attempts = col("retry_limit") + 1
    is_rejected = ~stop_position.between(1, max_attempts)
    is_undecided = ~is_rejected & get("replies", stop_position - 1).isNull()
    metrics = {
        "accepted": ~is_rejected & ~is_undecided,
        "rejected": is_rejected,
        "undecided": is_undecided,
        "generations_used": when(is_rejected, max_attempts)
        .when(is_undecided, stop_position - 1)
        .otherwise(stop_position),
    }
    totals = [
        F.sum(metric.cast("int") * col("count")).alias(name)
        for name, metric in metrics.items()
    ]
    return simulations.groupBy("threshold_pct", "retry_limit").agg(*totals)


def retry_gain(scored: DataFrame, rules: GateRules = GateRules()) -> DataFrame:
    """Compare each regenerated reply with the previous one, grouped by the later reply's model and retry count."""
    # Compare SHA-256 digests to avoid shuffling the reply text.
    reply = struct(
        "model_name", "score", unhex(sha2("answer_llm", 256)).alias("digest")
    )
    pairs = (
        pivot_replies_by_retry_count(scored, reply, rules.retry_limit)
        .select("replies", posexplode("replies").alias("retry_count", "after"))
        .withColumn("before", get("replies", col("retry_count") - 1))
        .dropna(subset=["before", "after"])
    )
    score_before = col("before.score")
    score_after = col("after.score")
    return pairs.groupBy(
        col("after.model_name").alias("model_name"), "retry_count"
    ).agg(
        count("*").alias("pairs"),
        count_if(score_after > score_before).alias("improved"),
        count_if(score_after < score_before).alias("worsened"),
        count_if(~rules.passes(score_before) & rules.passes(score_after)).alias(
            "rescued"
        ),
        count_if(col("before.digest") == col("after.digest")).alias("same_reply"),
        avg(score_before).alias("mean_before"),
        avg(score_after).alias("mean_after"),
    )


def reply_consistency(
    generations: DataFrame, rules: GateRules = GateRules()
) -> DataFrame:
    """Measure pairwise reply similarity per trace. The retry limit bounds the number of pairs (six by default)."""
    replies = col("replies")
    comparisons = [
        struct(replies[i].alias("early"), replies[j].alias("late"))
        for i, j in combinations(range(rules.retry_limit + 1), 2)
    ]
    pairs = (
        pivot_replies_by_retry_count(
            generations, struct("answer_llm"), rules.retry_limit
        )
        .select(
            "trace_id",
            size(array_compact(replies)).alias("replies"),
            inline(array(*comparisons)),
        )
        .dropna(subset=["early", "late"])
    )
    return (
        with_score(pairs, "early.answer_llm", "late.answer_llm")
        .groupBy("trace_id", "replies")
        .agg(
            avg("score").alias("mean_similarity"),
            F.max("score").alias("max_similarity"),
            count_if(col("early.answer_llm") == col("late.answer_llm"))
            .cast("int")
            .alias("identical_pairs"),
        )
    )
