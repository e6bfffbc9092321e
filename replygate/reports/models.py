"""Comparisons of models that answered different questions. ``scored`` is the reply archive with its scores.

The archive is aggregated to one row per pair of models with a question in common. Both fits iteratively aggregate
that table, so only per-model values are collected to the driver, as with ordinary regression coefficients.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from replygate.functions.fixed_point import solve_fixed_point
from replygate.operators.gate import retry_count
from replygate.operators.skew import lookup_join
from replygate.sources.workspace import materialize


def _aggregate_model_pairs(scored: DataFrame) -> DataFrame:
    """Aggregate head-to-head totals for each pair of models with a question in common, including self-pairs.

    Only a model's latest first attempt is used, so each question has at most one score per model.
    """
    latest_scores = (
        scored.filter(retry_count() == 0)
        .groupBy("question_id", "model_name")
        .agg(max_by("score", "gen_id").alias("score"))
    )
    comparisons = (
        latest_scores.groupBy("question_id")
        .agg(sort_array(collect_list(struct("model_name", "score"))).alias("field"))
        .select("field", posexplode("field").alias("at", "a"))
        .select("a", explode(F.slice("field", col("at") + 1, size("field"))).alias("b"))
    )
    score_a = col("a.score")
    score_b = col("b.score")
    return comparisons.groupBy(
        col("a.model_name").alias("model_a"), col("b.model_name").alias("model_b")
    ).agg(
        F.count("*").alias("questions"),
        count_if(score_a > score_b).alias("a_wins"),
        count_if(score_a < score_b).alias("b_wins"),
        count_if(score_a == score_b).alias("ties"),
        avg(score_a).alias("mean_a"),
        avg(score_b).alias("mean_b"),
    )


def _create_model_df(
    spark: SparkSession, key: str, names: Sequence[str], **values: np.ndarray
) -> DataFrame:
    return spark.createDataFrame(
        pa.table({key: pa.array(names, pa.string()), **values})
    )


def _sum_by_model(
    pairs: DataFrame, *terms: Column
) -> tuple[list[str], list[np.ndarray]]:
    """Sum each term by ``model_a`` and return the sorted model names with one array of sums per term."""
    sums = [F.sum(term).alias(f"sum_{i}") for i, term in enumerate(terms)]
    names, *totals = (
        pairs.groupBy("model_a").agg(*sums).toArrow().sort_by("model_a").columns
    )
    return names.to_pylist(), [total.to_numpy() for total in totals]


def _join_model_values(
    pairs: DataFrame, side: str, names: Sequence[str], values: np.ndarray
) -> DataFrame:
    """Add ``value_a`` or ``value_b``. Each model has at most one row per other model, so there are no hot join keys."""
    key = f"model_{side}"
    return pairs.join(
        _create_model_df(pairs.sparkSession, key, names, **{f"value_{side}": values}),
        key,
    )


def head_to_head(scored: DataFrame) -> DataFrame:
    """Return wins, ties and mean scores for each pair of models on the questions that both answered."""
    return _aggregate_model_pairs(scored).filter(col("model_a") != col("model_b"))


def _sum_inverse_pair_strengths(strength: np.ndarray) -> np.ndarray:
    """For each model i, sum 1 / (strength[i] + strength[j]) over all j != i without enumerating the pairs.

    1 / x is the integral of exp(-t x), which factorizes into one term for each of the two models. The trapezoidal rule
    in log t evaluates the integral to machine precision.
    """
    step_size, total = 0.25, -0.5 / strength
    for t in np.exp(
        np.arange(
            np.log(1e-17 / strength.max()), np.log(40 / strength.min()), step_size
        )
    ):
        decay = np.exp(-t * strength)
        total += step_size * t * decay.sum() * decay
    return total


def rank_models(scored: DataFrame) -> DataFrame:
    """Fit Bradley-Terry strengths. A tie counts as half a win, and one extra tie per pair keeps strengths finite."""

    def directed_pair(side: str, other_side: str) -> Column:
        wins = (col(f"{side}_wins") + col("ties") / 2).alias("won")
        return struct(
            col(f"model_{side}").alias("model_a"),
            col(f"model_{other_side}").alias("model_b"),
            wins,
        )

    models_differ = col("model_a") != col("model_b")
    directed_pairs = _aggregate_model_pairs(scored).select(
        "questions", inline(array(directed_pair("a", "b"), directed_pair("b", "a")))
    )
    outcome_cols = {"won": col("won"), "lost": col("questions") - col("won")}
    outcome_cols = {
        name: when(models_differ, count).otherwise(0)
        for name, count in outcome_cols.items()
    }
    pairs = materialize(directed_pairs.withColumns(outcome_cols), "model-pairs")
    names, (wins, losses) = _sum_by_model(pairs, col("won"), col("lost"))

    def update_log_strength(log_strength: np.ndarray) -> np.ndarray:
        """Apply a half step of the Newman (2023) iteration to all models at once, in log space."""
        strength = np.exp(log_strength.clip(-100, 100))
        pair_strength = col("value_a") + col("value_b")
        rated_pairs = _join_model_values(
            _join_model_values(pairs, "b", names, strength), "a", names, strength
        )
        _, (win_term, loss_term) = _sum_by_model(
            rated_pairs,
            col("won") * col("value_b") / pair_strength,
            col("lost") / pair_strength,
        )
        tie_term = _sum_inverse_pair_strengths(strength) / 2
        updated = (
            np.log(
                strength
                * (win_term + (len(names) - 1) / 2 - strength * tie_term)
                / (loss_term + tie_term)
            )
            / 2
        )
        return updated - updated.mean()

    strength = (
        np.exp(solve_fixed_point(update_log_strength, np.zeros(len(names))))
        if len(names) > 1
        else np.ones(len(names))
    )
    columns = {
        "games": (wins + losses).astype(np.int64),
        "wins": wins,
        "strength": strength / strength.sum(),
    }
    return _create_model_df(scored.sparkSession, "model_name", names, **columns)


def _aggregate_question_scores(scored: DataFrame) -> DataFrame:
    """Aggregate the reply count and total score by question, with a per-model breakdown in ``cells``."""
    return (
        scored.groupBy("question_id", "model_name")
        .agg(F.count("*").alias("n"), F.sum("score").alias("total"))
        .groupBy("question_id")
        .agg(
            F.sum("n").alias("generations"),
            F.sum("total").alias("total"),
            collect_list(struct("model_name", "n", "total")).alias("cells"),
        )
    )


def _fit_model_effects(
    per_question: DataFrame, penalty: float
) -> tuple[float, DataFrame]:
    """Return the overall mean score and each model's fitted ``effect``.

    Question effects have a closed form given the model effects. Substituting them leaves one linear equation per
    model, whose coefficients are sums over questions: the model's reply counts and scores, minus the ``shared`` part
    absorbed by the question effects.
    """
    share = col("a.n") / (col("generations") + penalty)
    is_same_model = (col("a.model_name") == col("b.model_name")).cast("int")
    pairs = materialize(
        per_question.withColumn("a", explode("cells"))
        .withColumn("b", explode("cells"))
        .groupBy(
            col("a.model_name").alias("model_a"), col("b.model_name").alias("model_b")
        )
        .agg(
            F.sum(is_same_model * col("b.n")).alias("n"),
            F.sum(is_same_model * col("b.total")).alias("total"),
            F.sum(share * col("b.n")).alias("shared_n"),
            F.sum(share * col("b.total")).alias("shared_total"),
        ),
        "model-pairs",
    )
    names, (n, total, shared_n, shared_total) = _sum_by_model(
        pairs, *map(col, pairs.columns[2:])
    )
    mean = float(total.sum() / max(n.sum(), 1))
    rhs = total - shared_total - mean * (n - shared_n)

    def update_effects(effects: np.ndarray) -> np.ndarray:
        _, [shared_effects] = _sum_by_model(
            _join_model_values(pairs, "b", names, effects),
            col("shared_n") * col("value_b"),
        )
        residual = rhs + shared_effects - (n + penalty) * effects
        # The system is nearly singular along a uniform shift of all model effects, so solve for that shift separately.
        shift = residual.sum() / (n + penalty - shared_n).sum()
        return (
            effects
            + shift
            + (residual - shift * (n + penalty - shared_n)) / (n + penalty)
        )

    effects = (
        solve_fixed_point(update_effects, np.zeros(len(names)))
        if names
        else np.zeros(0)
    )
    return mean, _create_model_df(
        per_question.sparkSession, "model_name", names, effect=effects
    )


def question_difficulty(scored: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Estimate each question's difficulty as one minus the predicted score of an average model.

    Fits score = mean + model effect + question effect by ridge regression, in two passes over one row per question.
    ``penalty`` is the L2 regularization strength.
    """
    per_question = materialize(_aggregate_question_scores(scored), "question-scores")
    mean, effects = _fit_model_effects(per_question, penalty)

    model_scores = per_question.select("question_id", inline("cells"))
    model_scores = lookup_join(
        model_scores, effects, ["model_name"], "inner", "question_id"
    )
    reply_count = F.sum("n")
    total_score = F.sum("total")
    question_effect = (total_score - F.sum(col("n") * (mean + col("effect")))) / (
        reply_count + penalty
    )
    return model_scores.groupBy("question_id").agg(
        reply_count.alias("generations"),
        (total_score / reply_count).alias("mean_score"),
        (1 - mean - question_effect).alias("difficulty"),
    )
