"""Question-level and token-level reports on generations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    octet_length,
    shiftright,
    size,
    unix_date,
    when,
    xxhash64,
)

from replygate.functions import overlap
from replygate.functions.evaluation import evaluate_once
from replygate.functions.text import null_to_empty, tokens
from replygate.operators.gate import GateRules
from replygate.operators.questions import get_nonblank_questions
from replygate.operators.scoring import count_token_alignments
from replygate.sources.sizing import coalesce_to_cores

# 2 ** 14 registers give a standard error of 0.8%.
SKETCH_BITS = 14


def missed_tokens(generations: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each reference token and how often the replies fail to match it.

    An occurrence is ``missed`` if it is unaligned and ``absent`` if the reply does not contain the token at all, so the
    difference counts misplaced tokens. ``questions`` counts the questions whose reference answer contains the token.
    """
    totals = [F.sum(name).alias(name) for name in ("occurrences", "missed", "absent")]
    return (
        count_token_alignments(generations)
        .groupBy("token")
        .agg(*totals, count_distinct("question_id").alias("questions"))
    )


def find_unpassable_questions(
    corpus: DataFrame,
    generations: DataFrame,
    max_tokens: int = 200,
    rules: GateRules = GateRules(),
) -> DataFrame:
    """Return the questions for which no reply within the token limit can pass, with their generation counts.

    ``reason`` is 'no_reference' if the reference answer has no tokens and 'too_long' if no reply can cover enough of
    it. ``best_possible`` is the highest score achievable within the limit.
    """

    def best_score(ref_tokens: Column) -> Column:
        reply_tokens = least(ref_tokens, lit(max_tokens))
        return overlap.rouge_l_f1(ref_tokens, reply_tokens, reply_tokens)

    # A token and its separator take at least two bytes, so most answers can be filtered out without tokenizing.
    token_upper_bound = shiftright(octet_length("best_answer") + 1, 1)
    has_alphanumeric = null_to_empty("best_answer").rlike("[A-Za-z0-9]")
    candidates = corpus.filter(
        ~has_alphanumeric | ~rules.passes(best_score(token_upper_bound))
    )
    token_count = col("ref_tokens")
    unpassable = (
        get_nonblank_questions(candidates)
        .select(
            "question_id", evaluate_once(size(tokens("answer_ref"))).alias("ref_tokens")
        )
        .withColumn("best_possible", best_score(token_count))
        .filter(~rules.passes("best_possible"))
    )
    return unpassable.join(
        generations.groupBy("question_id").count(), "question_id", "left"
    ).select(
        "question_id",
        when(token_count == 0, "no_reference").otherwise("too_long").alias("reason"),
        "ref_tokens",
        "best_possible",
        coalesce("count", lit(0)).alias("generations"),
    )


def approx_distinct_per_day(generations: DataFrame) -> DataFrame:
    """Estimate daily, trailing seven-day and cumulative distinct question counts.

    One HyperLogLog sketch per day is built in a single pass; the windows then merge one row per day.
    """
    daily_sketches = (
        coalesce_to_cores(generations)
        .groupBy(col("ts").cast("date").alias("gen_date"))
        .agg(
            count("*").alias("generations"),
            hll_sketch_agg(xxhash64("question_id"), SKETCH_BITS).alias("sketch"),
        )
    )
    date_window = Window.orderBy(unix_date("gen_date"))
    windows = {
        "week_questions": date_window.rangeBetween(-6, 0),
        "total_questions": date_window,
    }
    return daily_sketches.select(
        "gen_date",
        "generations",
        hll_sketch_estimate("sketch").alias("day_questions"),
        *[
            hll_sketch_estimate(hll_union_agg("sketch").over(window)).alias(name)
            for name, window in windows.items()
        ],
    )


def find_hot_questions(generations: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the questions that account for at least ``min_percent`` percent of all generations.

    A fixed-size frequent-items sketch yields at most 200 / min_percent candidates with no false negatives. A second
    pass counts only those candidates, so neither pass keeps a counter per question.
    """
    candidates = (
        coalesce_to_cores(generations)
        .freqItems(["question_id"], min_percent / 200)
        .first()[0]
    )
    candidate_id = when(col("question_id").isin(candidates), col("question_id")).alias(
        "question_id"
    )
    return (
        generations.groupBy(candidate_id)
        .count()
        .withColumn("total", F.sum("count").over(Window.partitionBy()))
        .filter(
            col("question_id").isNotNull()
            & (100 * col("count") >= min_percent * col("total"))
        )
        .select("question_id", col("count").alias("estimated_generations"))
    )
