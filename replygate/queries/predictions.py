"""Queries that train models on one split of the data and apply them to the rest."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from replygate.functions.times import utc_literal
from replygate.learning import meaning, subjects, word_vectors
from replygate.learning.acceptance import AcceptanceModel
from replygate.operators.gate import GateRules
from replygate.operators.scoring import with_score
from replygate.queries.inputs import SEED, read_scored_generations, table
from replygate.sources.sizing import repartition_if_small
from replygate.sources.workspace import materialize, new_scratch_location

TRAINED_UNTIL = datetime(2025, 3, 13)


def class_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each question's subject, holding out one id in five from training for evaluation."""
    corpus = repartition_if_small(table(spark, data_dir, "corpus")).withColumn(
        "held_out", col("id") % 5 == 0
    )
    training_set = corpus.filter(~col("held_out"))
    if training_set.isEmpty():
        predictions = corpus.withColumn("predicted_class", lit(None).cast("int"))
    else:
        predictions = subjects.with_predicted_class(
            corpus,
            subjects.train(training_set, new_scratch_location(spark, "subject-model")),
        )
    return predictions.select("id", "class_index", "held_out", "predicted_class")


def acceptance_prediction(
    spark: SparkSession, data_dir: str, trained_until: datetime = TRAINED_UNTIL
) -> DataFrame:
    """Return the actual outcome and pre-call acceptance probability of each reply after the training period."""
    # Score the archive once and drop the text columns so neither training nor prediction can read them.
    columns = [
        "gen_id",
        "question_id",
        "model_name",
        "retry_count",
        "ts",
        "ref_tokens",
        "score",
    ]
    scored = materialize(
        read_scored_generations(spark, data_dir).select(columns), "scores"
    )
    corpus = table(spark, data_dir, "corpus")
    in_training_period = col("ts") < utc_literal(trained_until)
    model = AcceptanceModel.train(
        scored.filter(in_training_period),
        corpus,
        new_scratch_location(spark, "acceptance-model"),
    )
    predictions = model.with_probability(
        scored.filter(~in_training_period), corpus, "gen_id"
    )
    return predictions.select(
        "gen_id", GateRules().passes().alias("accepted"), "probability"
    )


def semantic_score(
    spark: SparkSession, data_dir: str, encoder: meaning.EncoderFactory | None = None
) -> DataFrame:
    """Return each reply's semantic similarity to the reference answer, along with its ROUGE-L score.

    ``reworded`` flags replies that fail the gate despite high semantic similarity. Without a pretrained ``encoder``,
    embeddings are trained on the archive's questions and reference answers.
    """
    generations = repartition_if_small(table(spark, data_dir, "generations"))
    if encoder is None:
        # Deduplicate so that frequently sampled questions do not dominate the embeddings.
        training_texts = generations.select(
            concat_ws(" ", "question_text", "answer_ref").alias("text")
        ).distinct()
        encoder = word_vectors.train_encoder(training_texts, "text", seed=SEED)
    return meaning.compare_lexical_and_semantic_scores(with_score(generations), encoder)
