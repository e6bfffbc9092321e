"""Model score drift detection. ``scored`` is the reply archive with its scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    explode,
    lit,
    min_by,
    sqrt,
    try_divide,
    when,
)

from replygate.operators.gate import retry_count
from replygate.operators.ordered import with_running_aggregates

_MODEL_DAY_KEY = ["model_name", "gen_date"]
_SAMPLES = ("own", "baseline")


def _count_daily_scores(scored: DataFrame) -> DataFrame:
    """Count score frequencies by model and day, using only each question's earliest first attempt of the day."""
    first_attempts = scored.filter(retry_count() == 0).withColumn(
        "gen_date", col("ts").cast("date")
    )
    earliest = first_attempts.groupBy(*_MODEL_DAY_KEY, "question_id").agg(
        min_by("score", "gen_id").alias("score")
    )
    return earliest.groupBy(*_MODEL_DAY_KEY, "score").count()


def score_drift(
    scored: DataFrame, baseline_days: int = 7, critical_value: float = 1.63
) -> DataFrame:
    """Compare each model's daily scores with a trailing baseline using the exact Kolmogorov-Smirnov ``distance``.

    With the default ``critical_value``, the ``drifted`` flag has a false positive rate of about 1%.
    """
    day_offset, count = col("later"), col("count")
    pooled = (
        _count_daily_scores(scored)
        .withColumn("later", explode(lit(list(range(baseline_days + 1)))))
        .groupBy(
            "model_name", date_add("gen_date", day_offset).alias("gen_date"), "score"
        )
        .agg(
            F.sum(when(day_offset == 0, count).otherwise(0)).alias("own"),
            F.sum(when(day_offset > 0, count).otherwise(0)).alias("baseline"),
        )
    )
    below_aggs, above_aggs = (
        {f"{name}_{side}": (F.sum, col(name)) for name in _SAMPLES}
        for side in ("below", "above")
    )

    def empirical_cdf(sample: str) -> Column:
        cumulative_count = col(f"{sample}_below") + col(sample)
        return try_divide(cumulative_count, cumulative_count + col(f"{sample}_above"))

    def mean_score(sample: str) -> Column:
        return try_divide(F.sum(col(sample) * col("score")), F.sum(sample))

    threshold = critical_value * sqrt(
        1 / col("replies") + try_divide(lit(1), "baseline_replies")
    )
    return (
        with_running_aggregates(
            pooled, _MODEL_DAY_KEY, ["score"], below_aggs, above_aggs
        )
        .groupBy(_MODEL_DAY_KEY)
        .agg(
            F.sum("own").alias("replies"),
            mean_score("own").alias("mean_score"),
            F.sum("baseline").alias("baseline_replies"),
            mean_score("baseline").alias("baseline_mean"),
            F.max(F.abs(empirical_cdf("own") - empirical_cdf("baseline"))).alias(
                "distance"
            ),
        )
        .filter("replies > 0")
        .withColumn("drifted", coalesce(col("distance") > threshold, lit(False)))
    )
