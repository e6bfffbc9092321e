"""Latency, token usage and concurrency reports for the model service. Calls are deduplicated before aggregation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    min_by,
    percentile_approx,
    regr_intercept,
    regr_r2,
    regr_slope,
    stack,
    struct,
    try_add,
    try_divide,
    try_multiply,
    when,
)

from replygate.functions.times import HOUR, MILLISECOND, epoch_micros, from_epoch_micros
from replygate.operators.calls import deduplicate_calls, is_successful, with_completion
from replygate.operators.gate import GateRules
from replygate.operators.ordered import (
    value_at_rank,
    nearest_rank,
    with_ranks,
    with_running_aggregates,
)
from replygate.operators.questions import question_id
from replygate.operators.scoring import with_score
from replygate.operators.skew import lookup_join


def _call_date() -> Column:
    return col("started_at").cast("date").alias("call_date")


def _with_completion(calls: DataFrame) -> DataFrame:
    """Parse completions for successful calls only, defaulting missing token counts to 0."""
    masked_calls = calls.withColumn(
        "response_body", when(is_successful(), col("response_body"))
    )
    return (
        with_completion(masked_calls)
        .fillna(0, ["prompt_tokens", "completion_tokens"])
        .withColumn("replied", is_successful())
    )


def latency_percentiles(
    call_metrics: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of the stored latencies, grouped by the number of failed calls."""
    latency = col("llm_latency_ms")
    count = col("count")
    return (
        with_ranks(
            call_metrics.groupBy("llm_retries", latency).count(),
            ["llm_retries"],
            "llm_latency_ms",
        )
        .groupBy("llm_retries")
        .agg(
            F.sum(count).alias("questions"),
            (F.sum(latency.cast("double") * count) / F.sum(count)).alias("mean_ms"),
            *[
                value_at_rank(nearest_rank(percent, 100), latency).alias(
                    f"p{percent}_ms"
                )
                for percent in percentiles
            ],
            F.max(latency).alias("max_ms"),
            F.sum(when(latency >= HOUR // MILLISECOND, count).otherwise(0)).alias(
                "hour_waits"
            ),
        )
    )


def duration_quantiles(
    calls: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99), accuracy: int = 2_000
) -> DataFrame:
    """Estimate daily duration percentiles of successful calls per model, with relative rank error <= 1 / accuracy."""
    timed_calls = calls.filter(is_successful() & col("duration_ms").isNotNull())
    quantiles = percentile_approx(
        "duration_ms", [percent / 100 for percent in percentiles], accuracy
    )
    return (
        deduplicate_calls(timed_calls, "model_name", _call_date(), "duration_ms")
        .groupBy("model_name", "call_date")
        .agg(
            F.count("*").alias("calls"),
            *[quantiles[i].alias(f"p{pct}_ms") for i, pct in enumerate(percentiles)],
        )
    )


def token_usage(calls: DataFrame) -> DataFrame:
    """Count calls, tokens, and truncated and empty replies by model and day, with a running token total."""
    flags = [
        (col("finish_reason") == "length").alias("cut"),
        (col("answer_llm") == "").alias("empty"),
    ]
    metric_cols = ["replied", "prompt_tokens", "completion_tokens", *flags]
    daily = (
        deduplicate_calls(
            _with_completion(calls), "model_name", _call_date(), *metric_cols
        )
        .groupBy("model_name", "call_date")
        .agg(
            F.count("*").alias("calls"),
            count_if(~col("replied")).alias("failed_calls"),
            F.sum("prompt_tokens").alias("prompt_tokens"),
            F.sum("completion_tokens").alias("completion_tokens"),
            count_if("cut").alias("cut_off"),
            count_if(col("replied") & col("empty")).alias("empty_replies"),
        )
    )
    running_window = Window.partitionBy("model_name").orderBy("call_date")
    return daily.withColumn(
        "running_tokens",
        F.sum(col("prompt_tokens") + col("completion_tokens")).over(running_window),
    )


def cost_per_accepted(
    calls: DataFrame, corpus: DataFrame, rules: GateRules = GateRules()
) -> DataFrame:
    """Compute each model's calls and tokens per accepted reply, scoring against the corpus's reference answers."""
    total_tokens = (
        col("prompt_tokens").cast("bigint") + col("completion_tokens")
    ).alias("spent")
    unique_calls = deduplicate_calls(
        _with_completion(calls),
        "model_name",
        "question_id",
        "replied",
        "answer_llm",
        total_tokens,
    )
    references = corpus.select(question_id(), "best_answer")
    return (
        with_score(
            lookup_join(
                unique_calls,
                references,
                ["question_id"],
                "inner",
                "call_id",
                costly=True,
            ),
            "best_answer",
        )
        .groupBy("model_name")
        .agg(
            F.count("*").alias("calls"),
            count_if("replied").alias("replies"),
            count_if(col("replied") & rules.passes()).alias("accepted"),
            F.sum("spent").alias("tokens"),
        )
        .withColumns(
            {
                f"{name}_per_accepted": try_divide(name, "accepted")
                for name in ("calls", "tokens")
            }
        )
    )


def peak_concurrency(calls: DataFrame) -> DataFrame:
    """Compute daily peak concurrency per model from a running sum of call start and end events."""
    start = epoch_micros("started_at").alias("start")
    timed_calls = deduplicate_calls(
        calls.filter(col("duration_ms") > 0), "model_name", start, "duration_ms"
    )
    # On overflow the end time is null, so the call is treated as never ending.
    end = try_add("start", try_multiply("duration_ms", lit(MILLISECOND)))
    deltas = (
        timed_calls.select(
            "model_name",
            stack(lit(2), "start", lit(1), end, lit(-1)).alias("at", "change"),
        )
        .dropna(subset=["at"])
        .groupBy("model_name", "at")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("starts")
        )
    )
    concurrency = col("running") + col("change")
    return (
        with_running_aggregates(
            deltas, ["model_name"], ["at"], before={"running": (F.sum, col("change"))}
        )
        .filter(col("starts") > 0)
        .withColumn("started_at", from_epoch_micros(col("at")))
        .groupBy("model_name", _call_date())
        .agg(
            F.sum("starts").alias("calls"),
            F.max(concurrency).alias("peak_calls"),
            min_by("started_at", struct(-concurrency, "at")).alias("peak_at"),
        )
    )


def latency_regression(calls: DataFrame) -> DataFrame:
    """Estimate each model's base and per-token latency by least-squares regression of duration on completion tokens."""
    duration = "duration_ms"
    tokens = "completion_tokens"
    measured_calls = with_completion(calls.filter(is_successful())).dropna(
        subset=[duration, tokens]
    )
    tokens_vary, durations_vary = (
        F.min(name) < F.max(name) for name in (tokens, duration)
    )
    return (
        deduplicate_calls(measured_calls, "model_name", duration, tokens)
        .groupBy("model_name")
        .agg(
            F.count("*").alias("calls"),
            when(tokens_vary, regr_intercept(duration, tokens)).alias("base_ms"),
            when(tokens_vary, regr_slope(duration, tokens)).alias("ms_per_token"),
            when(tokens_vary & durations_vary, regr_r2(duration, tokens)).alias(
                "r_squared"
            ),
        )
    )
