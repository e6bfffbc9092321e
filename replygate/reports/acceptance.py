"""Reply acceptance reports. ``scored`` is the reply archive after ``operators.scoring.with_score``.

Scoring runs before the first shuffle to avoid shuffling text columns. Reports that need a question's class
pre-aggregate replies by question to avoid join skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    map_from_entries,
    max_by,
    row_number,
    sequence,
    struct,
    try_divide,
    try_element_at,
)

from replygate.operators.gate import GateRules, retry_count
from replygate.operators.ordered import (
    value_at_rank,
    nearest_rank,
    group_total,
    with_ranks,
)
from replygate.operators.questions import question_id
from replygate.operators.scoring import recall, quantize_score


def _generation_count() -> Column:
    return count("*").alias("generations")


def _select_question_classes(corpus: DataFrame) -> DataFrame:
    return corpus.select(question_id(), "id", "class_index")


def summarize_by_retry(scored: DataFrame, rules: GateRules = GateRules()) -> DataFrame:
    """Summarize verdicts by model and retry count."""
    verdict_counts = [
        count_if(rules.verdict() == name).alias(name)
        for name in ("accepted", "retried", "rejected")
    ]
    return scored.groupBy("model_name", retry_count().alias("retry_count")).agg(
        _generation_count(),
        *verdict_counts,
        (count_if(rules.passes()) / count("*")).alias("acceptance_rate"),
        avg("score").alias("mean_score"),
    )


def summarize_by_class(
    scored: DataFrame, corpus: DataFrame, rules: GateRules = GateRules()
) -> DataFrame:
    """Summarize quality by question class and model, averaging scores both per reply and per distinct question."""
    per_question = scored.groupBy("question_id", "model_name").agg(
        _generation_count(),
        count_if(rules.passes()).alias("accepted"),
        F.sum("score").alias("total"),
    )
    return (
        per_question.join(_select_question_classes(corpus), "question_id")
        .groupBy("class_index", "model_name")
        .agg(
            F.sum("generations").alias("generations"),
            F.sum("accepted").alias("accepted"),
            count("*").alias("questions"),
            count_if(col("accepted") > 0).alias("solved_questions"),
            (F.sum("total") / F.sum("generations")).alias("mean_score"),
            avg(col("total") / col("generations")).alias("question_mean_score"),
        )
    )


def summarize_by_length(scored: DataFrame, rules: GateRules = GateRules()) -> DataFrame:
    """Summarize verdicts by power-of-two buckets of reference and reply token counts.

    ``doomed`` counts the replies that cannot pass given those token counts, regardless of content.
    """

    def length_bucket(column: str) -> Column:
        return expr(f"if({column} = 0, 0, shiftleft(1, length(bin({column})) - 1))")

    best_possible = try_divide(
        2 * least("ref_tokens", "llm_tokens"), col("ref_tokens") + col("llm_tokens")
    )
    return scored.groupBy(
        length_bucket("ref_tokens").alias("ref_band"),
        length_bucket("llm_tokens").alias("llm_band"),
    ).agg(
        _generation_count(),
        count_if(rules.passes()).alias("accepted"),
        count_if(~rules.passes(best_possible)).alias("doomed"),
        avg("score").alias("mean_score"),
    )


def metric_disagreement(scored: DataFrame, rules: GateRules = GateRules()) -> DataFrame:
    """Count the verdicts per model that would change if the gate used recall instead of F1."""
    passes_f1 = rules.passes()
    passes_recall = rules.passes(recall())
    return scored.groupBy("model_name").agg(
        _generation_count(),
        count_if(passes_f1 & passes_recall).alias("both_pass"),
        count_if(passes_f1 & ~passes_recall).alias("f1_only"),
        count_if(~passes_f1 & passes_recall).alias("recall_only"),
        count_if(~passes_f1 & ~passes_recall).alias("neither"),
    )


def histogram(scored: DataFrame, bins: int = 20) -> DataFrame:
    """Build an equal-width score histogram per model, including empty bins and the share at or above each bin."""
    counts = scored.groupBy(
        "model_name", least(quantize_score(bins), lit(bins - 1)).alias("bin")
    ).count()
    dense_counts = (
        counts.groupBy("model_name")
        .agg(
            map_from_entries(collect_list(struct("bin", "count"))).alias("bins"),
            F.sum("count").alias("total"),
        )
        .withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
        .withColumn("generations", coalesce(try_element_at("bins", "bin"), lit(0)))
    )
    at_or_above = F.sum("generations").over(
        Window.partitionBy("model_name").orderBy(desc("bin"))
    )
    return dense_counts.select(
        "model_name",
        "bin",
        "generations",
        (at_or_above / col("total")).alias("share_at_or_above"),
    )


def calibrate_threshold(
    scored: DataFrame, corpus: DataFrame, numerator: int = 4, denominator: int = 5
) -> DataFrame:
    """Find the exact highest threshold per class that accepts at least ``numerator / denominator`` of first attempts."""
    per_question = (
        scored.filter(retry_count() == 0).groupBy("question_id", "score").count()
    )
    counts = (
        per_question.join(_select_question_classes(corpus), "question_id")
        .groupBy("class_index", "score")
        .agg(F.sum("count").alias("count"))
    )
    rank = group_total() - nearest_rank(numerator, denominator) + 1
    return (
        with_ranks(counts, ["class_index"], "score")
        .groupBy("class_index")
        .agg(
            F.sum("count").alias("first_tries"),
            value_at_rank(rank, "score").alias("threshold"),
            value_at_rank(rank, col("count") + col("above")).alias("accepted"),
        )
    )


def hardest_questions(
    scored: DataFrame,
    corpus: DataFrame,
    top_n: int = 10,
    rules: GateRules = GateRules(),
) -> DataFrame:
    """Return the ``top_n`` questions per class with no passing reply, ranked by generation count."""
    never_passed = (
        scored.groupBy("question_id")
        .agg(
            _generation_count(),
            count_distinct("trace_id").alias("draws"),
            F.max("score").alias("best_score"),
        )
        .filter(~rules.passes("best_score"))
    )
    rank_window = Window.partitionBy("class_index").orderBy(
        desc("generations"), "best_score", "id"
    )
    return (
        never_passed.join(_select_question_classes(corpus), "question_id")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "class_index", "place", "question_id", "generations", "draws", "best_score"
        )
    )


def best_versus_latest(scored: DataFrame, rules: GateRules = GateRules()) -> DataFrame:
    """Compare the best and latest passing replies for each question. The answer store retains the latest."""
    best = F.max(struct("score", "gen_id", "answer_llm"))
    return (
        scored.filter(rules.passes())
        .groupBy("question_id")
        .agg(
            count("*").alias("passing"),
            F.max("gen_id").alias("latest_gen_id"),
            max_by("score", "gen_id").alias("latest_score"),
            best["gen_id"].alias("best_gen_id"),
            best["score"].alias("best_score"),
            best["answer_llm"].alias("best_answer_llm"),
        )
    )
