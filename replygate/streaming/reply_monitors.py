"""Streaming monitors over replies. They use no watermark, so late-arriving rows are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct, when, window

from replygate.operators.gate import GateRules, retry_count
from replygate.operators.scoring import with_score
from replygate.sources.files import Location
from replygate.sources.tables import KeyedTable
from replygate.streaming.job import BatchWriter, StatefulWriter


class AcceptanceRateMonitor(StatefulWriter):
    """Tracks each model's acceptance rate and mean score per UTC hour."""

    name = "acceptance-windows"

    def __init__(
        self, generations: DataFrame, folder: Location, rules: GateRules = GateRules()
    ):
        super().__init__(folder)
        self.generations = generations
        self.rules = rules
        self.target = KeyedTable(
            folder / "windows",
            "model_name string, window_start timestamp_ntz, generations bigint, accepted bigint, zero_scores bigint, "
            "acceptance_rate double, mean_score double",
            ["model_name", "window_start"],
        )

    def rows(self) -> DataFrame:
        accepted_count = count_if(self.rules.passes())
        return (
            with_score(self.generations)
            .groupBy("model_name", window("ts", "1 hour"))
            .agg(
                count("*").alias("generations"),
                accepted_count.alias("accepted"),
                count_if(col("score") == 0).alias("zero_scores"),
                (accepted_count / count("*")).alias("acceptance_rate"),
                avg("score").alias("mean_score"),
            )
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        self.target.upsert(
            batch_df.withColumn("window_start", col("window.start")), label
        )

    def read(self) -> DataFrame:
        return self.target.read()


class DrawTracker(BatchWriter):
    """Tracks each draw's status (accepted, rejected or open), using only the first reply per retry count.

    The table keeps the reply with the lowest gen_id per (trace_id, retry_count) across all batches. Replies can thus
    arrive out of order, a backlog can be processed in bounded batches, and no batch reads the output of earlier ones.
    """

    name = "draw-tracker"
    _generation = ("trace_id", "retry_count")

    def __init__(
        self, generations: DataFrame, folder: Location, rules: GateRules = GateRules()
    ):
        super().__init__(folder)
        self.generations = generations
        self.rules = rules
        self.table = KeyedTable(
            folder / "counted",
            "trace_id string, retry_count int, reply struct<gen_id: bigint, question_id: string, score: double>",
            self._generation,
            {"reply": F.min},
        )

    def rows(self) -> DataFrame:
        return self.generations.dropna(subset=["trace_id"]).withColumn(
            "retry_count", retry_count()
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        first_reply = F.min(struct("gen_id", "question_id", "score")).alias("reply")
        self.table.upsert(
            with_score(batch_df).groupBy(*self._generation).agg(first_reply), label
        )

    def read(self) -> DataFrame:
        accepted_retry_count = F.min(
            when(self.rules.passes("reply.score"), col("retry_count"))
        )
        status = (
            when(accepted_retry_count.isNotNull(), "accepted")
            .when(F.max("retry_count") >= self.rules.retry_limit, "rejected")
            .otherwise("open")
        )
        return (
            self.table.read()
            .groupBy("trace_id")
            .agg(
                F.min("reply")["question_id"].alias("question_id"),
                status.alias("status"),
                count("*").cast("int").alias("replies"),
                F.max("reply.score").alias("best_score"),
                accepted_retry_count.alias("accepted_retry_count"),
            )
        )
