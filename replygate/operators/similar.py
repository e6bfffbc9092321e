"""Match each question to a stored question with near-duplicate text.

Similarity is the ROUGE-L F1 of the two texts. Normalized texts are deduplicated, then matched in three steps:

1. Exact matches are found with an equi-join.
2. The remaining texts are hashed into MinHash LSH buckets. A question is compared with every member of its buckets
   that hold one or two stored texts, and with only the first member of each larger (hot) bucket.
3. A question that is still unmatched is checked against all members of its hot buckets with an exact similarity join,
   using a rare-token prefix filter or a token-order filter, whichever yields fewer candidates.

A large cluster of near-duplicates therefore needs only a few comparisons per question, without enumerating all pairs
in a bucket. Every reported similarity is exact. A match is missed only if the two texts share no bucket, which happens
with probability at most MISS_RATE.
"""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)

from replygate.functions.evaluation import evaluate_once
from replygate.functions.hashing import minhash_buckets
from replygate.functions.text import normalize_text
from replygate.operators.order_filter import shares_subsequence_sql, order_candidates
from replygate.operators.prefix_filter import (
    min_jaccard_similarity,
    find_prefix_candidates,
)
from replygate.operators.scoring import with_score
from replygate.operators.skew import lookup_join, salted_join
from replygate.session import run_concurrently
from replygate.sources.workspace import materialize

MISS_RATE = 0.003
HASHES_PER_BAND = 6
# Up to this many candidates per question, scoring them directly is cheaper than applying the token-order filter.
FEW_PARTNERS = 32


def _with_normalized_text(rows: DataFrame) -> DataFrame:
    """Add the question's tokens, joined by single spaces, as ``wording`` and drop rows that have no tokens."""
    return rows.withColumn(
        "wording", evaluate_once(normalize_text("question_text"))
    ).filter("wording != ''")


def _with_lsh_buckets(texts: DataFrame, id_column: str, threshold: float) -> DataFrame:
    """Add a hash id for each text, and enough LSH ``buckets`` to keep the false negative rate within MISS_RATE."""
    num_bands = math.ceil(
        math.log(MISS_RATE)
        / math.log1p(-(min_jaccard_similarity(threshold) ** HASHES_PER_BAND))
    )
    buckets = minhash_buckets("wording", num_bands, HASHES_PER_BAND)
    return texts.withColumns({id_column: xxhash64("wording"), "buckets": buckets})


def _explode_buckets(texts: DataFrame, id_column: str) -> DataFrame:
    return texts.select(id_column, explode("buckets").alias("bucket"))


def _select_best_matches(
    pairs: DataFrame, queries: DataFrame, stored: DataFrame, threshold: float
) -> DataFrame:
    """Score candidate pairs and return the ``similarity`` and stored ``answer`` of each query's best match."""
    pairs = materialize(pairs, "candidates")
    pairs_with_text = lookup_join(
        pairs, queries.select("asked_id", "wording"), ["asked_id"], "inner", "stored_id"
    )
    candidates = stored.select(
        "stored_id", col("wording").alias("stored_wording"), "answer"
    )
    best_matches = (
        with_score(
            lookup_join(
                pairs_with_text, candidates, ["stored_id"], "inner", "asked_id"
            ),
            "wording",
            "stored_wording",
        )
        .filter(col("score") >= threshold)
        .groupBy("asked_id", "wording")
        .agg(F.max(struct(col("score").alias("similarity"), "answer")).alias("best"))
    )
    return materialize(best_matches.select("asked_id", "wording", "best.*"), "matches")


def find_hot_bucket_pairs(
    queries: DataFrame, stored: DataFrame, threshold: float
) -> DataFrame:
    """Return candidate pairs covering every match, counting them first to pick the more selective filter per query."""
    by_prefix = find_prefix_candidates(queries, stored, threshold)
    high_fanout = by_prefix.counts("by_words").filter(col("by_words") > FEW_PARTNERS)
    high_fanout = materialize(
        queries.filter(shares_subsequence_sql(threshold)).join(high_fanout, "asked_id"),
        "crowded",
    )
    if high_fanout.isEmpty():
        return by_prefix.pairs()
    by_order = order_candidates(
        high_fanout,
        stored.join(by_prefix.partners(high_fanout), "stored_id"),
        threshold,
    )
    counts = high_fanout.join(by_order.counts("by_order"), "asked_id", "left")
    use_order_filter = coalesce("by_order", lit(0)) < col("by_words")
    return by_prefix.pairs(without=counts.filter(use_order_filter)).union(
        by_order.pairs(without=counts.filter(~use_order_filter))
    )


def _find_near_matches(
    queries: DataFrame, stored: DataFrame, threshold: float
) -> DataFrame:
    bucket_members = _explode_buckets(stored, "stored_id")
    is_hot = count("*") > 2
    buckets = bucket_members.groupBy("bucket").agg(
        is_hot.alias("crowded"),
        F.min("stored_id").alias("first"),
        when(~is_hot, F.max("stored_id")).alias("second"),
    )
    bucket_hits = materialize(
        salted_join(
            _explode_buckets(queries, "asked_id"),
            buckets,
            ["bucket"],
            "inner",
            "asked_id",
        ),
        "buckets",
    )
    pairs = (
        bucket_hits.select(
            "asked_id", explode(array("first", "second")).alias("stored_id")
        )
        .dropna()
        .distinct()
    )
    matches = _select_best_matches(pairs, queries, stored, threshold)

    unmatched = bucket_hits.filter("crowded").join(matches, "asked_id", "left_anti")
    if unmatched.isEmpty():
        return matches
    hot_bucket_members = lookup_join(
        bucket_members,
        unmatched.select("bucket").distinct(),
        ["bucket"],
        "left_semi",
        "stored_id",
    )
    hot_bucket_pairs = find_hot_bucket_pairs(
        queries.join(unmatched.select("asked_id").distinct(), "asked_id"),
        stored.join(hot_bucket_members.select("stored_id").distinct(), "stored_id"),
        threshold,
    )
    return matches.unionByName(
        _select_best_matches(hot_bucket_pairs, queries, stored, threshold)
    )


def find_similar_answers(
    unanswered: DataFrame, answers: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Return at most one stored match per unanswered question, with its stored_id, similarity and answer_llm."""
    answer = F.min(struct(col("question_id").alias("stored_id"), "answer_llm")).alias(
        "answer"
    )
    stored = _with_lsh_buckets(
        _with_normalized_text(answers).groupBy("wording").agg(answer),
        "stored_id",
        threshold,
    )
    stored, questions = run_concurrently(
        answers.sparkSession,
        partial(materialize, stored, "stored-wordings"),
        partial(
            materialize,
            _with_normalized_text(unanswered).select("question_id", "wording"),
            "open-wordings",
        ),
    )
    unmatched_texts = (
        questions.select("wording").distinct().join(stored, "wording", "left_anti")
    )
    queries = materialize(
        _with_lsh_buckets(unmatched_texts, "asked_id", threshold), "asked-wordings"
    )

    exact_matches = stored.select("wording", lit(1.0).alias("similarity"), "answer")
    matches = exact_matches.unionByName(
        _find_near_matches(queries, stored, threshold).drop("asked_id")
    )
    matched_questions = lookup_join(
        questions, matches, ["wording"], "inner", "question_id"
    )
    return matched_questions.select(
        "question_id", "answer.stored_id", "similarity", "answer.answer_llm"
    )
