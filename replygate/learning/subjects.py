"""Classify questions by subject, to label new questions and detect mislabelled ones."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, get, lit, upper

from replygate.functions.text import tokens
from replygate.sources.files import Location

# Feature hashing keeps the model size fixed regardless of vocabulary size.
NUM_FEATURES = 1 << 15
SMOOTHING = 0.3


def _with_words(corpus: DataFrame) -> DataFrame:
    # Uppercase first so that sharp s (U+00DF) and SS normalize to the same token.
    text = upper(concat_ws(" ", "question_title", "question_content", "best_answer"))
    return corpus.withColumn("words", tokens(text))


def train(training_data: DataFrame, model_dir: Location) -> PipelineModel:
    """Fit multinomial naive Bayes on binary bag-of-words features and save the model to a new directory."""
    stages = [
        StringIndexer(inputCol="class_index", outputCol="label"),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=NUM_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=SMOOTHING, probabilityCol="", rawPredictionCol=""),
    ]
    model = Pipeline(stages=stages).fit(_with_words(training_data))
    model.save(model_dir.path)
    return model


def load(model_dir: Location) -> PipelineModel:
    return PipelineModel.load(model_dir.path)


def with_predicted_class(corpus: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted_class`` using only the three text columns, without a shuffle. No label column is required."""
    indexer, *prediction_stages = model.stages
    classes = lit([int(label) for label in indexer.labels])
    predictions = PipelineModel(prediction_stages).transform(_with_words(corpus))
    return predictions.select(
        *corpus.columns,
        get(classes, col("prediction").cast("int")).alias("predicted_class")
    )
