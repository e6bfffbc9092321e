"""Streaming as-of join of requests to replies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from replygate.functions.times import HOUR, MILLISECOND, epoch_micros
from replygate.operators import messages
from replygate.operators.gate import retry_count
from replygate.operators.ordered import with_running_aggregates
from replygate.operators.skew import lookup_join
from replygate.sources.files import Location
from replygate.sources.sizing import repartition_by_size
from replygate.sources.tables import StateTable, KeyedTable
from replygate.sources.topics import MessageSource
from replygate.streaming.job import BatchWriter

_GENERATION_KEY = ["trace_id", "retry_count"]


class TurnaroundMonitor(BatchWriter):
    """Matches each request to its first reply within a time limit and flags unmatched requests.

    A stream-stream join would pair every request of a generation with every reply, and would need a watermark that
    drops late rows. This uses an as-of join instead: each batch is sorted by event time together with stored messages
    from the surrounding time range, and the table keeps the earliest matching reply per request across all batches.
    """

    name = "turnaround"

    def __init__(
        self,
        requests: MessageSource,
        replies: MessageSource,
        folder: Location,
        limit_micros: int = HOUR,
    ):
        super().__init__(folder)
        self.requests, self.replies = requests, replies
        self.limit = limit_micros
        self.events = StateTable(
            folder / "events",
            "trace_id string, retry_count int, at bigint, is_reply boolean, msg_offset bigint",
            "at",
        )
        self.table = KeyedTable(
            folder / "matches",
            "msg_offset bigint, trace_id string, retry_count int, reply struct<wait: bigint, msg_offset: bigint>",
            ["msg_offset"],
            {"reply": F.min},
        )

    def rows(self) -> DataFrame:
        return self.requests.stream(in_order=False).unionByName(
            self.replies.stream(in_order=False)
        )

    def _events(self, batch_df: DataFrame) -> DataFrame:
        traced_df = messages.decode(repartition_by_size(batch_df)).dropna(
            subset=["trace_id"]
        )
        return traced_df.select(
            "trace_id",
            retry_count().alias("retry_count"),
            epoch_micros("sent_at").alias("at"),
            (col("topic") == self.replies.name).alias("is_reply"),
            "msg_offset",
        )

    def _neighbours(self, new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return stored messages that may match new ones. The time range filter lets the scan skip older files."""
        start_micros, end_micros = new_df.agg(
            F.min("at") - self.limit, F.max("at") + self.limit
        ).first()
        in_range_df = existing_df.filter(
            col("at").between(lit(start_micros), lit(end_micros))
        )
        return lookup_join(
            in_range_df,
            new_df.select(_GENERATION_KEY).distinct(),
            _GENERATION_KEY,
            "left_semi",
            "msg_offset",
        )

    def _matches(self, events_df: DataFrame) -> DataFrame:
        reply = when(col("is_reply"), struct("at", "msg_offset"))
        with_next_reply_df = with_running_aggregates(
            events_df,
            _GENERATION_KEY,
            ["at", "is_reply", "msg_offset"],
            after={"next": (F.min, reply)},
        )
        latency = col("next.at") - col("at")
        matched_reply = when(
            latency <= self.limit,
            struct(latency.alias("wait"), col("next.msg_offset").alias("msg_offset")),
        )
        return with_next_reply_df.filter(~col("is_reply")).withColumn(
            "reply", matched_reply
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        segment = self.events.append(self._events(batch_df), label)
        events_df = self.events.read_segments(segment)
        if segment.number > 1:
            events_df = events_df.unionByName(
                self._neighbours(events_df, self.events.read(segment.number - 1))
            )
        self.table.upsert(self._matches(events_df), label)
        self.events.tidy()

    def read(self) -> DataFrame:
        return self.table.read().select(
            "msg_offset",
            *_GENERATION_KEY,
            col("reply.msg_offset").alias("reply_offset"),
            expr(f"reply.wait DIV {MILLISECOND}").alias("turnaround_ms"),
            col("reply").isNull().alias("overdue"),
        )
