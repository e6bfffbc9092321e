"""A folder of input tables, each named ``NAME.parquet``."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from replygate import schemas
from replygate.sources.files import Location
from replygate.sources.topics import RecordedTopic, stream_parquet

TABLES = {
    "corpus_files": schemas.CORPUS_FILES,
    "corpus": schemas.CORPUS,
    "model_calls": schemas.MODEL_CALLS,
    "generations": schemas.GENERATIONS,
    "answers": schemas.ANSWERS,
    "retry_scores": schemas.RETRY_SCORES,
    "call_metrics": schemas.CALL_METRICS,
}

MESSAGE_TABLES = {
    schemas.PENDING_TOPIC: "pending_messages",
    schemas.GENERATED_TOPIC: "generated_messages",
    schemas.ACCEPTED_TOPIC: "accepted_messages",
    schemas.RETRY_TOPIC: "retry_messages",
    schemas.REJECTED_TOPIC: "rejected_messages",
}


class Dataset:
    """Read-only access to the tables and recorded topics in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLES[table]).parquet(
            (self.folder / f"{table}.parquet").path
        )

    def stream(self, table: str, in_order: bool = True) -> DataFrame:
        return stream_parquet(self.folder / f"{table}.parquet", TABLES[table], in_order)

    def topic(self, name: str) -> RecordedTopic:
        return RecordedTopic(name, self.folder / f"{MESSAGE_TABLES[name]}.parquet")

    def messages(self, *topics: str) -> DataFrame:
        """Return the union of the raw messages from one or more topics."""
        return reduce(
            DataFrame.unionByName, [self.topic(name).read() for name in topics]
        )
