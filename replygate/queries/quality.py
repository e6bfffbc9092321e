"""Reports on the quality of the archived replies."""

from pyspark.sql import DataFrame, SparkSession

from replygate.queries import sql
from replygate.queries.inputs import SEED, read_scored_generations, table
from replygate.reports import (
    acceptance,
    drift,
    estimates,
    models,
    questions,
    regeneration,
)
from replygate.sources.sizing import repartition_if_small

_CLASSED = f"(FROM {sql.SCORED_GENERATIONS} JOIN corpus ON question_id = id::VARCHAR)"


def acceptance_by_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the acceptance rate by model and retry count."""
    return acceptance.summarize_by_retry(read_scored_generations(spark, data_dir))


ACCEPTANCE_BY_RETRY_SQL = f"""
    SELECT model_name, tries AS retry_count, count(*) AS generations, count(*) FILTER (score >= 0.5) AS accepted,
        count(*) FILTER (score < 0.5 AND tries < 3) AS retried,
        count(*) FILTER (score < 0.5 AND tries >= 3) AS rejected,
        avg((score >= 0.5)::INT) AS acceptance_rate, avg(score) AS mean_score
    FROM (SELECT *, coalesce(retry_count, 0) AS tries FROM {sql.SCORED_GENERATIONS}) GROUP BY ALL"""


def acceptance_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reply quality by subject and model.

    ``mean_score`` weights every reply equally. ``question_mean_score`` weights every question equally, so frequently
    sampled questions do not skew the subject's mean.
    """
    return acceptance.summarize_by_class(
        read_scored_generations(spark, data_dir), table(spark, data_dir, "corpus")
    )


ACCEPTANCE_BY_CLASS_SQL = f"""
    SELECT class_index, model_name, count(*) AS generations, count(*) FILTER (score >= 0.5) AS accepted,
        count(DISTINCT id) AS questions, count(DISTINCT id) FILTER (score >= 0.5) AS solved_questions,
        avg(score) AS mean_score, sum(score / replies) / count(DISTINCT id) AS question_mean_score
    FROM (SELECT *, count(*) OVER (PARTITION BY id, model_name) AS replies FROM {_CLASSED}) GROUP BY ALL"""


def score_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize scores and acceptance by reference answer length and reply length.

    Token counts are bucketed by powers of two. ``doomed`` counts replies that cannot pass regardless of content,
    because either text has no tokens or is more than three times as long as the other.
    """
    return acceptance.summarize_by_length(read_scored_generations(spark, data_dir))


SCORE_BY_LENGTH_SQL = f"""
    SELECT if(m = 0, 0, 2 ** floor(log2(m + 0.5)))::INT AS ref_band,
        if(n = 0, 0, 2 ** floor(log2(n + 0.5)))::INT AS llm_band,
        count(*) AS generations, count(*) FILTER (score >= 0.5) AS accepted,
        count(*) FILTER (m = 0 OR n = 0 OR m > 3 * n OR n > 3 * m) AS doomed, avg(score) AS mean_score
    FROM {sql.SCORED_GENERATIONS} GROUP BY ALL"""


def metric_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's pass/fail outcomes under ROUGE-L F1 and recall."""
    return acceptance.metric_disagreement(read_scored_generations(spark, data_dir))


METRIC_DISAGREEMENT_SQL = f"""
    SELECT model_name, count(*) AS generations, count(*) FILTER (f1 AND recall) AS both_pass,
        count(*) FILTER (f1 AND NOT recall) AS f1_only, count(*) FILTER (recall AND NOT f1) AS recall_only,
        count(*) FILTER (NOT f1 AND NOT recall) AS neither
    FROM (SELECT model_name, score >= 0.5 AS f1, m > 0 AND 2 * lcs >= m AS recall FROM {sql.SCORED_GENERATIONS}) GROUP BY ALL"""


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 20-bin score histogram for each model.

    ``share_at_or_above`` is the acceptance rate with the threshold set to the bin's lower edge.
    """
    return acceptance.histogram(read_scored_generations(spark, data_dir))


SCORE_HISTOGRAM_SQL = f"""
    SELECT model_name, bin::INT AS bin, count(*) FILTER (own = bin) AS generations,
        avg((own >= bin)::INT) AS share_at_or_above
    FROM (SELECT model_name, least(19, 40 * lcs // greatest(m + n, 1)) AS own, unnest(range(20)) AS bin
        FROM {sql.SCORED_GENERATIONS})
    GROUP BY ALL"""


def threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest threshold per subject that accepts at least 80% of first attempts.

    The threshold is an exact observed score. Ties at the threshold can push ``accepted`` above 80%.
    """
    return acceptance.calibrate_threshold(
        read_scored_generations(spark, data_dir), table(spark, data_dir, "corpus")
    )


THRESHOLD_CALIBRATION_SQL = f"""
    SELECT class_index, len(scores) AS first_tries, threshold, len([s FOR s IN scores IF s >= threshold]) AS accepted
    FROM (
        SELECT class_index, list(score ORDER BY score DESC) AS scores, scores[(4 * count(*) + 4) // 5] AS threshold
        FROM {_CLASSED} WHERE coalesce(retry_count, 0) = 0 GROUP BY class_index)"""


def hardest_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten questions per subject with the most generations and no accepted reply.

    These are the top candidates for a new reference answer or for removal from the corpus.
    """
    return acceptance.hardest_questions(
        read_scored_generations(spark, data_dir), table(spark, data_dir, "corpus")
    )


HARDEST_QUESTIONS_SQL = f"""
    SELECT class_index,
        (row_number() OVER (PARTITION BY class_index ORDER BY count(*) DESC, max(score), id))::INT AS place,
        question_id, count(*) AS generations, count(DISTINCT trace_id) AS draws, max(score) AS best_score
    FROM {_CLASSED} GROUP BY class_index, id, question_id HAVING max(score) < 0.5 QUALIFY place <= 10"""


def best_versus_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each question's best accepted reply with the latest one, which the store keeps (last write wins)."""
    return acceptance.best_versus_latest(read_scored_generations(spark, data_dir))


BEST_VERSUS_LATEST_SQL = f"""
    SELECT question_id, count(*) AS "passing", max(gen_id) AS latest_gen_id, arg_max(score, gen_id) AS latest_score,
        last(gen_id ORDER BY score, gen_id) AS best_gen_id, max(score) AS best_score,
        last(answer_llm ORDER BY score, gen_id) AS best_answer_llm
    FROM {sql.SCORED_GENERATIONS} WHERE score >= 0.5 GROUP BY question_id"""


def sampled_acceptance_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's acceptance rate and mean score from a sample of 2,000 of its replies.

    The full archive is scanned, but only the sample is scored. The standard error is at most 0.012.
    """
    return estimates.estimate_acceptance_rate(
        table(spark, data_dir, "generations"), seed=SEED
    )


def gate_settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive with thresholds from 5% to 95% and retry limits from 0 to 3.

    For each combination, count the accepted and rejected draws and the generations used. A draw is ``undecided`` if
    the combination requires a reply that is missing from the archive.
    """
    return regeneration.settings_sweep(read_scored_generations(spark, data_dir))


GATE_SETTINGS_SWEEP_SQL = f"""
    WITH settings AS (
        SELECT threshold_pct::INT AS threshold_pct, unnest([0, 1, 2, 3]) AS retry_limit
        FROM range(5, 100, 5) t(threshold_pct)),
    replies AS (
        SELECT trace_id, retry_count, lcs, m, n, retry_count >= 0 AND retry_count::BIGINT + 1 =
            count(*) FILTER (retry_count >= 0) OVER (PARTITION BY trace_id ORDER BY retry_count) AS unbroken
        FROM {sql.scored_sql(sql.DRAW_REPLIES)}),
    walks AS (
        SELECT threshold_pct, retry_limit, trace_id, count(*) FILTER (reached) AS present,
            min(retry_count) FILTER (reached AND lcs > 0 AND 200 * lcs >= threshold_pct * (m + n)) + 1 AS passed
        FROM (SELECT *, unbroken AND retry_count <= retry_limit AS reached
            FROM (SELECT *, unnest((SELECT list(settings) FROM settings), recursive := true) FROM replies))
        GROUP BY ALL)
    SELECT threshold_pct, retry_limit, count(passed) AS accepted,
        count(*) FILTER (passed IS NULL AND present > retry_limit) AS rejected,
        count(*) FILTER (passed IS NULL AND present <= retry_limit) AS undecided,
        sum(coalesce(passed, present, 0))::BIGINT AS generations_used
    FROM settings LEFT JOIN walks USING (threshold_pct, retry_limit) GROUP BY threshold_pct, retry_limit"""


def retry_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how retries change scores, by model and retry count.

    Each retry is compared with the previous attempt. ``rescued`` counts the pairs in which only the retry passes.
    """
    return regeneration.retry_gain(read_scored_generations(spark, data_dir))


RETRY_GAIN_SQL = f"""
    WITH replies AS MATERIALIZED {sql.scored_sql(sql.DRAW_REPLIES)}
    SELECT b.model_name, b.retry_count, count(*) AS pairs, count(*) FILTER (b.score > a.score) AS improved,
        count(*) FILTER (b.score < a.score) AS worsened, count(*) FILTER (a.score < 0.5 AND b.score >= 0.5) AS rescued,
        count(*) FILTER (a.answer_llm = b.answer_llm) AS same_reply,
        avg(a.score) AS mean_before, avg(b.score) AS mean_after
    FROM replies a JOIN replies b ON a.trace_id = b.trace_id AND a.retry_count::BIGINT + 1 = b.retry_count
    WHERE b.retry_count BETWEEN 1 AND 3 GROUP BY ALL"""


def reply_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise reply similarity within each draw. Retrying the same prompt helps only if replies vary."""
    return regeneration.reply_consistency(table(spark, data_dir, "generations"))


_REPLY_PAIRS = f"""(
    SELECT trace_id, a.retry_count, a.answer_llm AS early, b.answer_llm AS late
    FROM {sql.DRAW_REPLIES} a JOIN {sql.DRAW_REPLIES} b USING (trace_id)
    WHERE 0 <= a.retry_count AND a.retry_count < b.retry_count AND b.retry_count <= 3)"""

REPLY_CONSISTENCY_SQL = f"""
    SELECT trace_id, (count(DISTINCT retry_count) + 1)::INT AS replies, avg(score) AS mean_similarity,
        max(score) AS max_similarity, (count(*) FILTER (early = late))::INT AS identical_pairs
    FROM {sql.scored_sql(_REPLY_PAIRS, "early", "late")} GROUP BY trace_id"""


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on the questions that both answered.

    Only a model's latest first attempt at each question is used, so retries give it no advantage.
    """
    return models.head_to_head(read_scored_generations(spark, data_dir))


MODEL_COMPARISON_SQL = f"""
    WITH results AS (
        SELECT question_id, model_name, arg_max(score, gen_id) AS score
        FROM {sql.SCORED_GENERATIONS} WHERE coalesce(retry_count, 0) = 0 GROUP BY ALL)
    SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS questions,
        count(*) FILTER (a.score > b.score) AS a_wins, count(*) FILTER (a.score < b.score) AS b_wins,
        count(*) FILTER (a.score = b.score) AS "ties", avg(a.score) AS mean_a, avg(b.score) AS mean_b
    FROM results a JOIN results b ON a.question_id = b.question_id AND a.model_name < b.model_name GROUP BY ALL"""


def model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by Bradley-Terry strength, fitted to their pairwise results.

    Strengths sum to 1, and a beats b with probability a / (a + b).
    """
    return models.rank_models(read_scored_generations(spark, data_dir))


def question_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each question's difficulty, adjusted for the skill of the models that answered it.

    The adjustment avoids overestimating the difficulty of questions attempted only by weak models. Estimates based on
    few replies are shrunk towards the global mean.
    """
    return models.question_difficulty(read_scored_generations(spark, data_dir))


def score_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each model's mean score.

    Resampling is by question rather than by reply, because replies to the same question are strongly correlated.
    """
    return estimates.confidence_intervals(
        read_scored_generations(spark, data_dir), seed=SEED
    )


def missed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the reference answer tokens that replies fail to reproduce."""
    return questions.missed_tokens(
        repartition_if_small(table(spark, data_dir, "generations"))
    )


def unpassable_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the questions for which no reply of up to 200 tokens can pass, with their generation counts.

    Their reference answers have no tokens or more than 600, so every model call for them is wasted.
    """
    return questions.find_unpassable_questions(
        table(spark, data_dir, "corpus"), table(spark, data_dir, "generations")
    )


UNPASSABLE_QUESTIONS_SQL = f"""
    SELECT question_id, if(m = 0, 'no_reference', 'too_long') AS reason, m AS ref_tokens,
        if(m = 0, 0, 400 / (m + 200)) AS best_possible,
        (SELECT count(*) FROM generations g WHERE g.question_id = q.question_id) AS generations
    FROM (SELECT *, len({sql.tokens("answer_ref")})::INT AS m FROM {sql.QUESTIONS}) q
    WHERE question_text <> '' AND (m = 0 OR m > 600)"""


def approx_distinct_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily, trailing-week and cumulative distinct counts of attempted questions."""
    return questions.approx_distinct_per_day(table(spark, data_dir, "generations"))


def approx_hot_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters, the questions that account for at least 1% of generations, in bounded memory."""
    return questions.find_hot_questions(table(spark, data_dir, "generations"))


APPROX_HOT_QUESTIONS_SQL = """
    SELECT question_id, count(*) AS estimated_generations FROM generations GROUP BY question_id
    HAVING 100 * count(*) >= (SELECT count(*) FROM generations)"""


def quality_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's daily score distribution with its previous seven days, flagging shifts as ``drifted``.

    A hosted model can change without notice. Each question counts once per model and day, so frequently sampled
    questions cannot mask drift.
    """
    return drift.score_drift(read_scored_generations(spark, data_dir))


QUALITY_DRIFT_SQL = f"""
    WITH counted AS (
        SELECT model_name, ts::DATE AS gen_date, arg_min(score, gen_id) AS score
        FROM {sql.SCORED_GENERATIONS} WHERE coalesce(retry_count, 0) = 0 GROUP BY model_name, question_id, gen_date),
    days AS (
        SELECT model_name, gen_date, list(score) AS own, coalesce(flatten(list(list(score)) OVER week), []) AS earlier
        FROM counted GROUP BY model_name, gen_date
        WINDOW week AS (PARTITION BY model_name ORDER BY gen_date
            RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
    SELECT model_name, gen_date, len(own) AS replies, list_avg(own) AS mean_score, len(earlier) AS baseline_replies,
        list_avg(earlier) AS baseline_mean,
        if(baseline_replies = 0, NULL, list_max([
            abs(len([s FOR s IN own IF s <= x]) / replies - len([s FOR s IN earlier IF s <= x]) / baseline_replies)
            FOR x IN own || earlier])) AS distance,
        coalesce(distance > 1.63 * sqrt(1 / replies + 1 / baseline_replies), false) AS drifted
    FROM days"""
