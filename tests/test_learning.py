from collections import Counter
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import upper

from replygate.learning import meaning, subjects, word_vectors
from replygate.learning.acceptance import AcceptanceModel
from replygate.learning.sentence_model import SentenceModel
from replygate.operators.scoring import with_score
from replygate.queries import predictions
from replygate.queries.inputs import table
from tests import naive, tiny_model
from tests.compare import assert_rows_equal, records, to_tuples
from tests.helpers import make_df, read_table_rows


def roc_auc(labeled_scores: list[tuple[bool, float]]) -> float:
    positives, negatives = (
        np.array([score for label, score in labeled_scores if label == target])
        for target in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_subject_classifier_beats_majority_baseline_on_held_out_questions(
    spark, medium_dir
):
    rows = records(predictions.class_prediction(spark, medium_dir))
    [(majority_class, _)] = Counter(
        row["class_index"] for row in rows if not row["held_out"]
    ).most_common(1)
    held_out = [row for row in rows if row["held_out"]]
    ids = [row["id"] for row in read_table_rows(medium_dir, "corpus")]
    assert {row["id"]: row["held_out"] for row in rows} == {
        question_id: question_id % 5 == 0 for question_id in ids
    }
    accuracy = np.mean(
        [row["predicted_class"] == row["class_index"] for row in held_out]
    )
    assert (
        accuracy
        >= np.mean([row["class_index"] == majority_class for row in held_out]) + 0.15
    )


def test_reloaded_subject_model_classifies_unlabeled_questions_case_insensitively(
    spark, odd_dir, folder
):
    corpus_df = table(spark, odd_dir, "corpus")
    model = subjects.train(corpus_df, folder / "model")
    predicted_df = subjects.with_predicted_class(corpus_df, model).select(
        "id", "predicted_class"
    )
    uppercase_df = corpus_df.drop("class_index").withColumn(
        "question_title", upper("question_title")
    )
    assert_rows_equal(
        subjects.with_predicted_class(
            uppercase_df, subjects.load(folder / "model")
        ).select(predicted_df.columns),
        predicted_df,
    )
    assert {label for _, label in to_tuples(predicted_df)} <= {
        row["class_index"] for row in read_table_rows(odd_dir, "corpus")
    }


def test_acceptance_model_predicts_replies_after_training_cutoff(spark, medium_dir):
    rows = to_tuples(predictions.acceptance_prediction(spark, medium_dir))
    held_out = [
        row
        for row in read_table_rows(medium_dir, "generations")
        if row["ts"] >= predictions.TRAINED_UNTIL
    ]
    assert_rows_equal(
        [row[:2] for row in rows],
        [(row["gen_id"], naive.score(row) >= 0.5) for row in held_out],
    )
    assert roc_auc([row[1:] for row in rows]) >= 0.65
    assert np.mean(
        [probability - passed for _, passed, probability in rows]
    ) == pytest.approx(0, abs=0.1)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_reloaded_acceptance_model_scores_requests_without_replies(
    spark, odd_dir, folder
):
    generations_df = table(spark, odd_dir, "generations")
    corpus_df = table(spark, odd_dir, "corpus")
    model = AcceptanceModel.train(
        with_score(generations_df), corpus_df, folder / "model"
    )
    probabilities = to_tuples(
        model.with_probability(generations_df, corpus_df, "gen_id").select(
            "gen_id", "probability"
        )
    )
    requests_df = generations_df.drop("answer_llm", "ts")
    predicted_df = AcceptanceModel.load(folder / "model").with_probability(
        requests_df, corpus_df, "gen_id"
    )
    assert_rows_equal(predicted_df.select("gen_id", "probability"), probabilities)
    assert len(probabilities) == generations_df.count()
    assert all(0 <= probability <= 1 for _, probability in probabilities)


def test_learned_embeddings_cluster_words_by_topic(spark):
    rng = Random(6)
    texts = [
        (" ".join(f"topic{n % 100}_{rng.randrange(8)}" for _ in range(12)),)
        for n in range(2_000)
    ]
    encoder = word_vectors.train_encoder(make_df(spark, "text string", texts), "text")
    replies = ["topic1_2 topic1_3", "topic2_2 topic2_3", None]
    pairs_df = make_df(
        spark,
        "answer_ref string, answer_llm string",
        [("topic1_0 topic1_1", reply) for reply in replies],
    )
    scores = dict(
        to_tuples(
            meaning.with_semantic_score(pairs_df, encoder).select(
                "answer_llm", "semantic_score"
            )
        )
    )
    assert scores[replies[0]] > 0.9 > 0.5 > scores[replies[1]]
    assert scores[None] == 0


def test_semantic_score_accepts_custom_encoder(spark):
    def count_letters(texts):
        return [[text.count("a"), text.count("b")] for text in texts.to_pylist()]

    pairs_df = make_df(
        spark, "answer_ref string, answer_llm string", [("aaabbbb", "a"), (None, "a")]
    )
    scored_df = meaning.with_semantic_score(pairs_df, lambda: count_letters)
    assert_rows_equal(scored_df.select("semantic_score"), [(0.6,), (0.0,)])


def test_pretrained_model_matches_synonyms_and_does_not_truncate_long_texts(
    spark, tmp_path
):
    cases = [
        ("red car", "red automobile", 1.0),
        ("car", "red", 0.0),
        ("car", None, 0.0),
        ("red", "car " * 40 + "red " * 30, 0.6),
    ]
    encoder = SentenceModel(*tiny_model.write(tmp_path), window=8, batch_size=3)
    pairs_df = make_df(spark, "answer_ref string, answer_llm string", cases).coalesce(1)
    assert_rows_equal(meaning.with_semantic_score(pairs_df, encoder), cases)


def test_semantic_score_ranks_passing_replies_higher(spark, medium_dir):
    rows = records(predictions.semantic_score(spark, medium_dir))
    assert len(rows) == len(read_table_rows(medium_dir, "generations"))
    assert (
        roc_auc([(row["score"] >= 0.5, row["semantic_score"]) for row in rows]) > 0.75
    )


def test_encoder_embeds_rare_and_unseen_words_with_large_vocabulary(spark):
    texts = [
        " ".join(f"w{5 * i + offset}" for offset in range(5)) for i in range(20_000)
    ]
    texts += texts[:4] * 100
    encoder = word_vectors.train_encoder(
        make_df(spark, "text string", list(zip(texts))), "text", dimensions=4
    )
    pairs_df = make_df(
        spark,
        "answer_ref string, answer_llm string",
        [(text, text) for text in [*texts, "never seen"]],
    )
    assert meaning.with_semantic_score(pairs_df, encoder).agg(
        F.min("semantic_score")
    ).first()[0] == pytest.approx(1)


def test_unrelated_words_have_distinct_embeddings_with_large_vocabulary(spark):
    rng = Random(0)
    words = [
        "suple",
        *("".join(rng.choices(ascii_lowercase, k=8)) for _ in range(23_998)),
        "warai",
    ]
    texts = [
        (" ".join(words[start : start + 600]),) for start in range(0, len(words), 600)
    ]
    encoder = word_vectors.train_encoder(
        make_df(spark, "text string", texts).coalesce(1), "text", dimensions=16
    )
    assert len(np.unique(encoder()(pa.array(words)), axis=0)) > 0.95 * len(words)

    unrelated_df = make_df(
        spark,
        "answer_ref string, answer_llm string",
        list(zip(words[:12_000], reversed(words))),
    )
    scores = dict(
        to_tuples(
            meaning.with_semantic_score(unrelated_df, encoder).select(
                "answer_ref", "semantic_score"
            )
        )
    )
    assert scores["suple"] < 0.9
    assert np.mean([score >= 0.9 for score in scores.values()]) < 0.01


def test_only_paraphrases_are_flagged_as_reworded(spark):
    rng = Random(0)
    texts = [
        (" ".join(f"topic{n % 4}_{word}" for word in rng.sample(range(8), 4)),)
        for n in range(400)
    ]
    encoder = word_vectors.train_encoder(
        make_df(spark, "text string", texts), "text", dimensions=4
    )
    replies = [
        "topic1_2 topic1_3",
        "topic2_2 topic2_3",
        "topic1_0 topic1_1",
        "never seen",
        None,
    ]
    rows = [
        (gen_id, "topic1_0 topic1_1", reply) for gen_id, reply in enumerate(replies)
    ]
    scored_df = with_score(
        make_df(spark, "gen_id bigint, answer_ref string, answer_llm string", rows)
    )
    assert_rows_equal(
        meaning.compare_lexical_and_semantic_scores(scored_df, encoder)
        .filter("reworded")
        .select("gen_id"),
        [(0,)],
    )
