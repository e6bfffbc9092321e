"""Retry policy audit of the model call log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, struct, when

from replygate.functions.times import MILLISECOND, epoch_micros
from replygate.inference.policy import RetryPolicy
from replygate.operators.calls import (
    deduplicate_calls,
    is_quota_error,
    is_successful,
    with_completion,
)
from replygate.operators.gate import retry_count
from replygate.operators.ordered import with_running_aggregates

_GENERATION_KEY = ["question_id", "trace_id", "retry_count"]


def find_policy_violations(
    calls: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Return the traced calls that violate the retry policy, with the ``tokens`` they consumed.

    ``violation`` is the first that applies: 'after_success', 'over_limit', or 'too_early' (before the backoff elapsed).
    """
    total_tokens = coalesce(col("prompt_tokens").cast("bigint"), lit(0)) + coalesce(
        "completion_tokens", lit(0)
    )
    traced_calls = deduplicate_calls(
        with_completion(
            calls.dropna(subset=["trace_id"]).withColumn("retry_count", retry_count())
        ),
        *_GENERATION_KEY,
        "model_name",
        epoch_micros("started_at").alias("start"),
        coalesce("duration_ms", lit(0)).alias("duration_ms"),
        is_successful().alias("succeeded"),
        is_quota_error().alias("quota"),
        when(is_successful(), total_tokens).otherwise(0).alias("tokens"),
    )
    preceding_aggs = {
        "earlier_calls": (F.sum, lit(1)),
        "answered": (F.max, col("succeeded")),
        "previous": (F.max, struct("call_id", "start", "duration_ms", "quota")),
    }
    call_no = col("earlier_calls") + 1
    previous = col("previous")
    backoff_schedule = lit(
        [0, *(policy.wait_ms(failures, "") for failures in range(1, policy.max_calls))]
    )
    wait_ms = when(previous["quota"], policy.quota_wait_ms).otherwise(
        get(backoff_schedule, "earlier_calls")
    )
    min_interval_micros = (
        previous["duration_ms"].cast("decimal(30)") + wait_ms
    ) * MILLISECOND
    violation = (
        when(col("answered"), "after_success")
        .when(call_no > policy.max_calls, "over_limit")
        .when(col("start") - previous["start"] < min_interval_micros, "too_early")
    )
    return (
        with_running_aggregates(
            traced_calls, _GENERATION_KEY, ["call_id"], preceding_aggs
        )
        .select(
            "call_id",
            *_GENERATION_KEY,
            "model_name",
            call_no.alias("call_no"),
            violation.alias("violation"),
            "tokens",
        )
        .dropna(subset=["violation"])
    )
