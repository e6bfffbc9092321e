"""Streaming filters that forward a subset of a topic's messages, unchanged, to another topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from replygate.operators import messages
from replygate.operators.gate import retry_count
from replygate.operators.skew import lookup_join, prefilter_by_keys
from replygate.sources.files import Location
from replygate.sources.sizing import has_split_per_core, reusable, repartition_by_size
from replygate.sources.tables import StateTable, KeyedTable
from replygate.sources.topics import OffsetRange, MessageSource, Topic
from replygate.streaming.consumer import Consumer
from replygate.streaming.job import ChunkedWriter

_FORWARDED_COLUMNS = (
    "msg_offset",
    "sent_at",
    "payload",
    "origin_offset",
    "question_id",
)


class AnsweredRequestFilter(Consumer):
    """Forwards requests that have no stored answer. Each batch reads the current state of the answer store."""

    name = "skip-answered"
    guard = staticmethod(messages.request_guard)
    columns = _FORWARDED_COLUMNS

    def __init__(
        self,
        source: MessageSource,
        answers: KeyedTable,
        target: Topic,
        folder: Location,
    ):
        super().__init__(source, folder)
        self.answers = answers
        self.target = target

    def handle(
        self, valid_df: DataFrame, label: str, offset_range: OffsetRange
    ) -> None:
        answered_df = prefilter_by_keys(self.answers.keys(), valid_df, "question_id")
        self.target.publish(
            lookup_join(
                valid_df, answered_df, ["question_id"], "left_anti", "msg_offset"
            ),
            label,
            offset_range,
        )


class ReplyDeduplicator(ChunkedWriter):
    """Forwards only the first delivery of each generation, so a redelivered reply cannot fork its draw's retry chain.

    The deduplication key is (trace_id, retry_count). Messages without a trace_id have no key and are all forwarded.
    """

    name = "drop-redelivered"
    _generation = ["trace_id", "retry_count"]

    def __init__(self, source: MessageSource, target: Topic, folder: Location):
        super().__init__(folder)
        self.source = source
        self.target = target
        self.seen = StateTable(
            folder / "seen",
            "trace_id string, retry_count int, msg_offset bigint",
            "trace_id",
        )

    def rows(self) -> DataFrame:
        return self.source.stream()

    def write_part(self, chunk_df: DataFrame, label: str) -> None:
        if self.target.holds(label):
            return
        decoded_df = messages.decode(repartition_by_size(chunk_df)).withColumn(
            "retry_count", retry_count()
        )
        with reusable(
            decoded_df.select(*_FORWARDED_COLUMNS, *self._generation),
            has_split_per_core(chunk_df),
        ) as replies_df:
            traced_df = replies_df.dropna(subset=["trace_id"])
            first_offsets_df = traced_df.groupBy(self._generation).agg(
                F.min("msg_offset").alias("msg_offset")
            )
            seen_df = prefilter_by_keys(self.seen.read(), traced_df, "trace_id").join(
                first_offsets_df, self._generation, "left_semi"
            )
            new_df = self.seen.save(
                first_offsets_df.join(seen_df, self._generation, "left_anti"), label
            )
            untraced_df = replies_df.filter(isnull("trace_id"))
            self.target.publish(
                traced_df.join(new_df, "msg_offset", "left_semi").unionByName(
                    untraced_df
                ),
                label,
            )
        self.seen.tidy()
