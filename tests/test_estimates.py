"""Test sketches, sample estimates and model fits against exact brute-force results."""

import math
from datetime import timedelta
from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from replygate.operators.scoring import with_score
from replygate.queries import operations, quality
from replygate.queries.inputs import SEED, read_scored_generations, table
from replygate.reports import models
from replygate.reports.estimates import confidence_intervals, estimate_acceptance_rate
from tests import naive
from tests.compare import assert_rows_equal, records, to_tuples
from tests.helpers import make_df, read_table_rows


def load_scored_generations(data_dir: str) -> pd.DataFrame:
    return pd.DataFrame(
        [
            {**row, "score": naive.score(row)}
            for row in read_table_rows(data_dir, "generations")
        ]
    )


@pytest.fixture(scope="module")
def large_scores(spark, large_dir) -> pd.DataFrame:
    return (
        read_scored_generations(spark, large_dir)
        .select("model_name", "question_id", "score")
        .toArrow()
        .to_pandas()
    )


@pytest.mark.parametrize("data", ["large_dir", "odd_dir"])
def test_latency_quantile_rank_error_is_within_half_a_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    durations = {}
    for call in {
        call["call_id"]: call for call in read_table_rows(data_dir, "model_calls")
    }.values():
        if call["error_message"] is None and call["duration_ms"] is not None:
            durations.setdefault(
                (call["model_name"], call["started_at"].date()), []
            ).append(call["duration_ms"])

    rows = to_tuples(operations.approx_latency_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in rows} == {
        key: len(values) for key, values in durations.items()
    }
    for model, day, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank
                for rank, value in enumerate(sorted(durations[model, day]), 1)
                if value == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


@pytest.mark.parametrize("data", ["large_dir", "odd_dir"])
def test_distinct_question_estimates_are_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    attempts = [
        (row["ts"].date(), row["question_id"])
        for row in read_table_rows(data_dir, "generations")
    ]
    rows = to_tuples(quality.approx_distinct_questions(spark, data_dir))
    assert {row[0] for row in rows} == {day for day, _ in attempts}
    for day, count, *estimates in rows:
        assert count == sum(attempt_day == day for attempt_day, _ in attempts)
        for window_days, estimate in zip((1, 7, 10_000), estimates):
            exact = len(
                {
                    key
                    for attempt_day, key in attempts
                    if day - timedelta(window_days) < attempt_day <= day
                }
            )
            assert estimate == pytest.approx(exact, rel=0.05)


def test_sampled_acceptance_rate_is_within_tolerance(spark, large_dir, large_scores):
    estimates = quality.sampled_acceptance_rate(spark, large_dir)
    for model, count, sample_size, rate, mean in to_tuples(estimates):
        scores = large_scores.score[large_scores.model_name == model]
        assert (count, sample_size) == (len(scores), min(len(scores), 2_000))
        tolerance = 1e-9 if sample_size == count else 0.05
        assert (rate, mean) == pytest.approx(
            ((scores >= 0.5).mean(), scores.mean()), abs=tolerance
        )
    assert_rows_equal(
        estimate_acceptance_rate(
            table(spark, large_dir, "generations").repartition(3), seed=SEED
        ),
        estimates,
    )


def test_bootstrap_intervals_match_normal_approximation(spark, large_dir, large_scores):
    question_means = large_scores.groupby(["model_name", "question_id"]).score.mean()
    rows = to_tuples(quality.score_confidence_interval(spark, large_dir))
    assert len(rows) == large_scores.model_name.nunique()
    for model, count, mean, lower, upper in rows:
        std_error = question_means[model].std(ddof=0) / math.sqrt(count)
        assert (count, mean) == (
            len(question_means[model]),
            pytest.approx(question_means[model].mean()),
        )
        assert (lower, upper) == pytest.approx(
            (mean - 1.96 * std_error, mean + 1.96 * std_error), abs=0.5 * std_error
        )


def test_bootstrap_intervals_are_independent_of_partitioning(spark, odd_dir):
    scored = with_score(table(spark, odd_dir, "generations"))
    intervals = to_tuples(confidence_intervals(scored))
    assert all(0 <= lower <= upper <= 1 for *_, lower, upper in intervals)
    assert_rows_equal(
        confidence_intervals(scored.repartition(5, "question_id")), intervals
    )


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_model_strengths_maximize_likelihood(spark, request, data):
    data_dir = request.getfixturevalue(data)
    scored = load_scored_generations(data_dir).sort_values("gen_id")
    scores = (
        scored[scored.retry_count.fillna(0) == 0]
        .groupby(["question_id", "model_name"])
        .score.last()
        .unstack()
    )
    ranked = {
        row["model_name"]: row
        for row in records(quality.model_ranking(spark, data_dir))
    }

    totals = {model: np.zeros(3) for model in scores.columns}
    for model, opponent in permutations(scores.columns, 2):
        diffs = (scores[model] - scores[opponent]).dropna()
        win_prob = ranked[model]["strength"] / (
            ranked[model]["strength"] + ranked[opponent]["strength"]
        )
        totals[model] += (
            len(diffs),
            ((np.sign(diffs) + 1) / 2).sum(),
            (len(diffs) + 1) * win_prob - 0.5,
        )
    assert sum(row["strength"] for row in ranked.values()) == pytest.approx(1)
    for model, (games, wins, expected_wins) in totals.items():
        assert (ranked[model]["games"], ranked[model]["wins"]) == (games, wins)
        assert expected_wins == pytest.approx(wins, abs=1e-8)


@pytest.mark.parametrize("names", ["a", "ab"])
def test_models_without_pairwise_comparisons_have_equal_strength(spark, names):
    schema = "gen_id bigint, question_id string, model_name string, score double, retry_count int"
    scored = make_df(spark, schema, [(ord(name), name, name, 0.5) for name in names])
    assert_rows_equal(
        models.rank_models(scored), [(name, 0, 0.0, 1 / len(names)) for name in names]
    )


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_difficulty_matches_full_ridge_regression(spark, request, data):
    data_dir = request.getfixturevalue(data)
    scored = load_scored_generations(data_dir)
    questions = pd.get_dummies(scored.question_id)
    design = np.hstack([questions, pd.get_dummies(scored.model_name)]).astype(float)
    mean = scored.score.mean()
    effects = np.linalg.solve(
        design.T @ design + np.eye(design.shape[1]), design.T @ (scored.score - mean)
    )
    expected = [
        (
            key,
            int(questions[key].sum()),
            float(scored.score[questions[key]].mean()),
            float(1 - mean - effect),
        )
        for key, effect in zip(questions.columns, effects)
    ]
    assert_rows_equal(quality.question_difficulty(spark, data_dir), expected)


def test_ranking_and_difficulty_fits_are_correct_for_500_models(spark):
    rng, num_models = np.random.default_rng(0), 500
    model_means = rng.normal(0.5, 0.15, num_models)
    model_ids = np.array(
        [rng.choice(num_models, 12, replace=False) for _ in range(600)]
    )
    scores = (model_means[model_ids] + rng.normal(0, 0.15, model_ids.shape)).round(1)
    rows = [
        (0, f"{index[0]:03}", f"{model_ids[index]:03}", score)
        for index, score in np.ndenumerate(scores)
    ]
    scored = make_df(
        spark,
        "gen_id bigint, question_id string, model_name string, score double, retry_count int",
        rows,
    )

    wins = np.full((num_models, num_models), 0.5)
    np.add.at(
        wins,
        (model_ids[:, :, None], model_ids[:, None]),
        (np.sign(scores[:, :, None] - scores[:, None]) + 1) / 2,
    )
    strength = np.array(
        [row[-1] for row in sorted(to_tuples(models.rank_models(scored)))]
    )
    expected_wins = (wins + wins.T) * strength[:, None] / (strength[:, None] + strength)
    assert expected_wins.sum(axis=1) == pytest.approx(wins.sum(axis=1), abs=1e-7)

    design = np.hstack(
        [
            np.repeat(np.eye(len(model_ids)), 12, axis=0),
            np.eye(num_models)[model_ids.ravel()],
        ]
    )
    effects = np.linalg.solve(
        design.T @ design + np.eye(design.shape[1]),
        design.T @ (scores - scores.mean()).ravel(),
    )
    difficulty = [
        row[-1] for row in sorted(to_tuples(models.question_difficulty(scored)))
    ]
    assert difficulty == pytest.approx(
        1 - scores.mean() - effects[: len(model_ids)], abs=1e-9
    )
