"""Sampling-based estimates of model quality. Results are deterministic for a given seed, regardless of partitioning."""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    min_by,
    percentile,
    try_divide,
    when,
    xxhash64,
)

from replygate.functions.hashing import splitmix64
from replygate.operators.gate import GateRules
from replygate.operators.sampling import with_random_rank
from replygate.operators.scoring import with_score

# Maximum number of questions whose weights a task holds in memory at once.
_QUESTION_CHUNK_SIZE = 256


def estimate_acceptance_rate(
    generations: DataFrame,
    sample_size: int = 2_000,
    seed: int = 0,
    rules: GateRules = GateRules(),
) -> DataFrame:
    """Estimate each model's acceptance rate and mean score by scoring only a uniform sample of its replies."""
    sample = with_random_rank(generations, "gen_id", seed, ["model_name"], sample_size)
    return (
        with_score(sample)
        .groupBy("model_name")
        .agg(
            F.max("population").alias("generations"),
            count("*").alias("sampled"),
            (count_if(rules.passes()) / count("*")).alias("acceptance_rate"),
            avg("score").alias("mean_score"),
        )
    )


def _poisson_quantiles() -> np.ndarray:
    """Build a lookup table from uniform 16-bit values to Poisson(1) quantiles."""
    cdf = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 16)]))
    return np.searchsorted(cdf, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(
        np.float64
    )


def _bootstrap_weights(
    question_hashes: np.ndarray, resamples: int, quantiles: np.ndarray
) -> np.ndarray:
    """Return how many times each question is drawn in each resample. Resample 0 is the original data."""
    # Each 64-bit hash provides four 16-bit draws.
    hashes = splitmix64(
        question_hashes[:, None] + np.arange(resamples // 4 + 1, dtype=np.uint64)
    )
    weights = quantiles[hashes.view(np.uint16)[:, : resamples + 1]]
    weights[:, 0] = 1
    return weights


def _compute_resample_sums(
    resamples: int, chunks: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Yield one partition's partial sums of weights and weighted values for each model and resample."""
    quantiles = _poisson_quantiles()
    sums = defaultdict(lambda: np.zeros((2, resamples + 1)))
    for chunk in chunks:
        for model, rows in chunk.groupby("model_name"):
            question_hashes = rows["ticket"].to_numpy().view(np.uint64)
            values = rows["value"].to_numpy()
            for start in range(0, len(rows), _QUESTION_CHUNK_SIZE):
                row_slice = slice(start, start + _QUESTION_CHUNK_SIZE)
                weights = _bootstrap_weights(
                    question_hashes[row_slice], resamples, quantiles
                )
                sums[model] += weights.sum(axis=0), np.einsum(
                    "q,qr->r", values[row_slice], weights
                )
    for model, (total_weight, weighted_sum) in sums.items():
        yield pd.DataFrame(
            {
                "model_name": model,
                "resample": range(resamples + 1),
                "drawn": total_weight,
                "total": weighted_sum,
            }
        )


def confidence_intervals(
    scored: DataFrame,
    resamples: int = 1_000,
    confidence_level: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute a bootstrap confidence interval for each model's mean score, weighting questions equally.

    Uses the Poisson bootstrap (Chamandy et al., 2012). A question's weight in each resample is derived from a hash of
    the seed and question ID, so all resamples are aggregated in a single pass regardless of partitioning.
    """
    question_means = (
        scored.groupBy("model_name", "question_id")
        .agg(avg("score").alias("value"))
        .select(
            "model_name", xxhash64(lit(seed), "question_id").alias("ticket"), "value"
        )
    )
    sums_schema = "model_name string, resample int, drawn double, total double"
    means = (
        question_means.mapInPandas(
            partial(_compute_resample_sums, resamples), sums_schema
        )
        .groupBy("model_name", "resample")
        .agg(
            F.sum("drawn").cast("bigint").alias("drawn"),
            try_divide(F.sum("total"), F.sum("drawn")).alias("mean"),
        )
    )
    bootstrap_mean = when(col("resample") > 0, col("mean"))
    return means.groupBy("model_name").agg(
        min_by("drawn", "resample").alias("questions"),
        min_by("mean", "resample").alias("mean_score"),
        percentile(bootstrap_mean, (1 - confidence_level) / 2).alias("lower_bound"),
        percentile(bootstrap_mean, (1 + confidence_level) / 2).alias("upper_bound"),
    )
