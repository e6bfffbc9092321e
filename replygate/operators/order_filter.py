"""An exact candidate filter for similarity joins based on token order, for texts whose tokens alone are not selective.

Two texts of m and n tokens with a common subsequence of length L skip m + n - 2L tokens in total. The subsequence splits
into (L - 1) div 4 skip-grams of five tokens, so one of them has at most the average number of skips. A pair is therefore
a candidate only if both texts share a five-token skip-gram with that few skips, at about the same position.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    split,
    xxhash64,
)

from replygate.operators.prefix_filter import EPSILON, CandidatePairs, join_candidates

SUBSEQUENCE_LENGTH = 5


def shares_subsequence_sql(threshold: float) -> str:
    """Return a SQL predicate for whether ``wording`` is long enough to share a full skip-gram with every match."""
    return f"size(split(wording, ' ')) * {threshold / (2 - threshold) - EPSILON} > {SUBSEQUENCE_LENGTH - 1}"


def _explode_skip_grams(
    texts: DataFrame, id_column: str, threshold: float
) -> DataFrame:
    """Return a row per five-token skip-gram within the ``skips`` limit, with its hash (``item``) and position (``place``)."""
    # The most skips per skip-gram occur in a subsequence that is just too short for two skip-grams.
    max_skips = int(2 * (SUBSEQUENCE_LENGTH - 1) * (2 / threshold - 2) + EPSILON)
    offsets_sql = ", ".join(
        f"array{(0, *tail)}"
        for tail in combinations(
            range(1, SUBSEQUENCE_LENGTH + max_skips), SUBSEQUENCE_LENGTH - 1
        )
    )
    size = col("size")
    position = col("place")
    offsets = col("shape")
    min_skip_grams = greatest(
        floor((size * threshold / (2 - threshold) - 1) / (SUBSEQUENCE_LENGTH - 1)),
        lit(1),
    )
    skips = offsets[SUBSEQUENCE_LENGTH - 1] - (SUBSEQUENCE_LENGTH - 1)
    return (
        texts.select(id_column, split("wording", " ").alias("words"))
        .withColumn("size", F.size("words"))
        .withColumn("shape", explode(expr(f"array({offsets_sql})")))
        .filter(
            (
                skips
                <= (SUBSEQUENCE_LENGTH - 1)
                * (1 + 1 / min_skip_grams)
                * (2 / threshold - 2)
                + EPSILON
            )
            & (offsets[SUBSEQUENCE_LENGTH - 1] < size)
        )
        .withColumn(
            "place",
            explode(sequence(lit(0), size - 1 - offsets[SUBSEQUENCE_LENGTH - 1])),
        )
        .select(
            id_column,
            xxhash64(
                *[
                    get("words", position + offsets[i])
                    for i in range(SUBSEQUENCE_LENGTH)
                ]
            ).alias("item"),
            "size",
            "place",
            skips.alias("skips"),
        )
    )


def order_candidates(
    queries: DataFrame, stored: DataFrame, threshold: float
) -> CandidatePairs:
    """Return candidate pairs that include every match. Each query text must satisfy ``shares_subsequence_sql``."""
    size = col("size")
    stored_size = col("stored_size")
    min_lcs = ceil(threshold * (size + stored_size) / 2 - EPSILON)
    num_skip_grams = floor((min_lcs - 1) / (SUBSEQUENCE_LENGTH - 1))
    skip_filter = (
        col("skips") + col("stored_skips")
    ) * num_skip_grams <= size + stored_size - 2 * min_lcs
    position_filter = (col("place") - col("stored_place")).between(
        min_lcs - stored_size, size - min_lcs
    )
    condition = skip_filter & position_filter & (min_lcs <= least(size, stored_size))
    return join_candidates(
        _explode_skip_grams(queries, "asked_id", threshold),
        _explode_skip_grams(stored, "stored_id", threshold),
        condition,
    )
