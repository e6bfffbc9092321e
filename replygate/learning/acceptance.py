"""Predict the probability that a reply will pass the quality gate, before paying for the model call."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, length, lit, size

from replygate.functions.text import tokens
from replygate.operators.gate import GateRules, retry_count
from replygate.operators.questions import question_id
from replygate.operators.skew import lookup_join
from replygate.sources.files import Location
from replygate.sources.workspace import materialize

FEATURES = ["model", "retries", "subject", "answer_size", "record"]
NUM_HASHED_FEATURES = 1 << 13


def _log2_bucket(count: Column) -> Column:
    return length(F.bin(coalesce(count, lit(0)) + 1))


def _feature_columns() -> list[Column]:
    """Return the categorical features available before a call. ``record`` is the question's pass/fail history."""
    values = [
        col("model_name"),
        retry_count(),
        col("class_index"),
        _log2_bucket(col("ref_tokens")),
        concat_ws("/", _log2_bucket(col("passed")), _log2_bucket(col("failed"))),
    ]
    return [value.cast("string").alias(name) for name, value in zip(FEATURES, values)]


@dataclass(frozen=True)
class AcceptanceModel:
    """A logistic regression model with per-question pass/fail counts from the training data."""

    regression: PipelineModel
    records: DataFrame

    @classmethod
    def train(
        cls,
        scored: DataFrame,
        corpus: DataFrame,
        model_dir: Location,
        rules: GateRules = GateRules(),
    ) -> "AcceptanceModel":
        """Train on scored replies and save the model to a new directory.

        To avoid target leakage, each example uses only its question's history from earlier days. Replies with the
        same features are aggregated into weighted examples, so the optimizer does not iterate over the full archive.
        """
        day = col("ts").cast("date").alias("day")
        label = rules.passes().cast("int").alias("label")
        reply_counts = materialize(
            scored.groupBy(
                "question_id", day, "model_name", "retry_count", "ref_tokens", label
            ).count(),
            "labels",
        )
        passed = col("count") * col("label")
        failed = col("count") * (1 - col("label"))
        outcome_aggs = [F.sum(passed).alias("passed"), F.sum(failed).alias("failed")]
        earlier_days = (
            Window.partitionBy("question_id")
            .orderBy("day")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        history = (
            reply_counts.groupBy("question_id", "day")
            .agg(*outcome_aggs)
            .withColumns(
                {name: F.sum(name).over(earlier_days) for name in ("passed", "failed")}
            )
            .join(corpus.select(question_id(), "class_index"), "question_id", "left")
        )
        examples = (
            reply_counts.join(history, ["question_id", "day"])
            .groupBy(*_feature_columns(), "label")
            .agg(F.sum("count").alias("weight"))
        )
        # Add one featureless example per class so the fit is well defined even with little or no data.
        prior = scored.sparkSession.range(0, 2, 1, 1).select(
            col("id").alias("label"), lit(1).alias("weight")
        )

        stages = [
            FeatureHasher(
                inputCols=FEATURES,
                outputCol="features",
                numFeatures=NUM_HASHED_FEATURES,
            ),
            LogisticRegression(weightCol="weight", regParam=0.01, maxIter=25, tol=1e-4),
        ]
        training_data = materialize(
            examples.unionByName(prior, allowMissingColumns=True), "examples"
        )
        regression = Pipeline(stages=stages).fit(training_data)
        regression.save((model_dir / "regression").path)
        reply_counts.groupBy("question_id").agg(*outcome_aggs).write.parquet(
            (model_dir / "records").path
        )
        return cls(
            regression, model_dir.spark.read.parquet((model_dir / "records").path)
        )

    @classmethod
    def load(cls, model_dir: Location) -> "AcceptanceModel":
        history = model_dir.spark.read.parquet((model_dir / "records").path)
        return cls(PipelineModel.load((model_dir / "regression").path), history)

    def with_probability(
        self, requests: DataFrame, corpus: DataFrame, row_id_col: str
    ) -> DataFrame:
        """Add ``probability``. Requires question_id, model_name, retry_count, and either answer_ref or ref_tokens."""
        history = corpus.select(question_id(), "class_index").join(
            self.records, "question_id", "full"
        )
        token_count = (
            col("ref_tokens")
            if "ref_tokens" in requests.columns
            else size(tokens("answer_ref"))
        )
        with_ref_tokens = requests.withColumn("ref_tokens", token_count)
        features = lookup_join(
            with_ref_tokens, history, ["question_id"], "left", row_id_col
        ).select(*requests.columns, *_feature_columns())
        pass_probability = vector_to_array(col("probability"))[1].alias("probability")
        return self.regression.transform(features).select(
            *requests.columns, pass_probability
        )
