"""Archive topics to Parquet. The metadata log of Spark's file sink ensures each message is written exactly once."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, octet_length
from pyspark.sql.streaming import DataStreamWriter

from replygate import schemas
from replygate.sources.files import Location
from replygate.sources.topics import MessageSource
from replygate.streaming.job import StreamJob


class TopicArchiver(StreamJob):
    """Archives all raw messages, including malformed ones, partitioned by topic and date.

    If ``from_start`` is false, it subscribes at each topic's latest offset and archives only new messages.
    """

    name = "archive"

    def __init__(
        self,
        sources: Sequence[MessageSource],
        folder: Location,
        from_start: bool = True,
    ):
        super().__init__(folder)
        self.sources = sources
        self.from_start = from_start
        self.path = (folder / "messages").path

    def subscribe(self) -> DataFrame:
        """Return the union of all source streams. The first call sets each topic's starting position."""
        streams = [
            (
                source.stream(in_order=False)
                if self.from_start
                else source.tail(self.folder / f"{source.name}.json")
            )
            for source in self.sources
        ]
        return reduce(DataFrame.unionByName, streams)

    def writer(self) -> DataStreamWriter:
        messages = self.subscribe().withColumn("sent_date", col("sent_at").cast("date"))
        return (
            messages.writeStream.format("parquet")
            .partitionBy("topic", "sent_date")
            .option("path", self.path)
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(
            f"{schemas.MESSAGES}, topic string, sent_date date"
        ).parquet(self.path)

    def inventory(self) -> DataFrame:
        """Summarize message counts, payload sizes and offset ranges by topic and date."""
        return (
            self.read()
            .groupBy("topic", "sent_date")
            .agg(
                count("*").alias("messages"),
                count_if(col("payload").isNull()).alias("null_payloads"),
                coalesce(F.sum(octet_length("payload")), lit(0)).alias("payload_bytes"),
                F.min("msg_offset").alias("first_offset"),
                F.max("msg_offset").alias("last_offset"),
            )
        )
