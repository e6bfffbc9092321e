"""Topics: ordered logs of JSON messages, backed by a shared folder or Kafka.

Reads return topic, msg_offset, sent_at, payload and origin_offset. Publishers supply the same columns except topic,
plus a question_id for the Kafka message key. Their msg_offset only needs to define the message order.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from contextlib import suppress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    lit,
    struct,
    substring_index,
    timestamp_micros,
    unix_micros,
    when,
)

from replygate import schemas
from replygate.functions.times import epoch_micros, from_epoch_micros
from replygate.operators.skew import lookup_join
from replygate.sources.files import Location
from replygate.sources.sizing import max_batch_bytes
from replygate.sources.tables import SEGMENT_COLUMN, ConcurrentWriteError, LogTable
from replygate.sources.workspace import materialize, scratch_scope

# Lower and upper offset bounds for a set of messages.
OffsetRange = tuple[int, int]


def stream_parquet(table: Location, schema: str, in_order: bool = True) -> DataFrame:
    """Stream a single Parquet file, or all files that arrive under a folder, recursively.

    Rows in files that arrive together can be in any order. With ``in_order``, each batch therefore includes all
    available files, and the consumer splits it by offset. Otherwise the batch size is capped.
    """
    parent, _, name = table.path.rpartition("/")
    # The default maxFileAge would skip files moved in with a modification time more than a week old.
    reader = table.spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if not in_order:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes(table.spark))
    # The file source accepts a single file only as a glob pattern.
    return reader.parquet(f"{parent or '.'}/{{{name}}}")


class MessageSource(ABC):
    """A readable source of messages."""

    name: str

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all available messages as a batch."""

    @abstractmethod
    def stream(self, in_order: bool = True) -> DataFrame:
        """Stream from the start of the topic. With ``in_order``, message order is preserved across batches."""

    @abstractmethod
    def tail(self, subscription: Location) -> DataFrame:
        """Stream messages that arrive after the consumer first subscribes. ``subscription`` may store that position."""


class Topic(MessageSource):
    """A message source that also supports publishing."""

    @abstractmethod
    def publish(
        self, messages: DataFrame, label: str, offset_range: OffsetRange | None = None
    ) -> None:
        """Append messages in msg_offset order unless the label is already published. ``offset_range`` avoids a scan."""

    @abstractmethod
    def holds(self, label: str) -> bool:
        """Return whether all messages for the label have been published."""


class RecordedTopic(MessageSource):
    """A topic's messages, read in place from a plain Parquet table."""

    def __init__(self, name: str, table: Location):
        self.name = name
        self.table = table

    def read(self) -> DataFrame:
        messages = self.table.spark.read.schema(schemas.MESSAGES).parquet(
            self.table.path
        )
        return messages.withColumn("topic", lit(self.name))

    def stream(self, in_order: bool = True) -> DataFrame:
        return stream_parquet(self.table, schemas.MESSAGES, in_order).withColumn(
            "topic", lit(self.name)
        )

    def span(self) -> OffsetRange:
        """Return the minimum and maximum offsets, or (None, None) if there are no messages."""
        return tuple(self.read().agg(F.min("msg_offset"), F.max("msg_offset")).first())

    def tail(self, subscription: Location) -> DataFrame:
        start_after = subscription.settle_json({"offset": self.span()[1]})["offset"]
        return (
            self.stream()
            if start_after is None
            else self.stream().filter(col("msg_offset") > start_after)
        )


def _partition_value_from_path(name: str) -> Column:
    """Extract N from the last ``name=N`` partition folder in each row's source file path."""
    path_suffix = substring_index("_metadata.file_path", f"/{name}=", -1)
    return substring_index(path_suffix, "/", 1).cast("bigint")


class FolderTopic(Topic):
    """A topic in a shared folder. Each label is published atomically and only once, giving exactly-once delivery.

    Published offsets keep their order and gaps, so assigning them needs no shuffle. They are only shifted past the
    topic's last offset, by an amount stored in the partition folder name, ``shift=N``. A conflict with a concurrent
    publisher therefore costs one extra rename instead of a rewrite.
    """

    def __init__(self, name: str, folder: Location):
        self.name = name
        self.log = LogTable(
            folder, f"{schemas.MESSAGES}, shift bigint", partition_by=["shift"]
        )

    def _shifted(self, messages: DataFrame, shift: Column) -> DataFrame:
        return messages.withColumns(
            {"msg_offset": col("msg_offset") + shift, "topic": lit(self.name)}
        )

    def _arriving(self, in_order: bool = True) -> DataFrame:
        self.log.folder.make_folder()
        return stream_parquet(self.log.folder, schemas.MESSAGES, in_order)

    def read(self) -> DataFrame:
        return self._shifted(self.log.read(), col("shift")).drop("shift")

    def stream(self, in_order: bool = True) -> DataFrame:
        # A stream started on an empty folder discovers no partition columns, so parse the shift from the file path.
        return self._shifted(
            self._arriving(in_order), _partition_value_from_path("shift")
        )

    def tail(self, subscription: Location) -> DataFrame:
        start_after = subscription.settle_json({"segment": self.log.version()})[
            "segment"
        ]
        new_messages = self._arriving().filter(
            _partition_value_from_path(SEGMENT_COLUMN) > start_after
        )
        return self._shifted(new_messages, _partition_value_from_path("shift"))

    def holds(self, label: str) -> bool:
        return self.log.find(label) is not None

    def publish(
        self, messages: DataFrame, label: str, offset_range: OffsetRange | None = None
    ) -> None:
        if self.holds(label):
            return
        staging = self.log.stage(messages.withColumn("shift", lit(0)))
        staged_partition = staging / "shift=0"
        if not staged_partition.exists():
            self.log.commit(staging, label)
            return
        min_offset, max_offset = (
            offset_range or RecordedTopic(self.name, staged_partition).span()
        )
        while not self.holds(label):
            segments = self.log.segments()
            last_offset = next(
                (
                    segment.facts["last_offset"]
                    for segment in reversed(segments)
                    if segment.facts
                ),
                None,
            )
            shift = 0 if last_offset is None else max(0, last_offset + 1 - min_offset)
            target_partition = staging / f"shift={shift}"
            if target_partition.path != staged_partition.path:
                staged_partition.rename(target_partition)
                staged_partition = target_partition
            with suppress(ConcurrentWriteError):
                self.log.commit(
                    staging,
                    label,
                    at_version=len(segments),
                    last_offset=max_offset + shift,
                )


class KafkaTopic(Topic):
    """A Kafka topic. Requires the ``spark-sql-kafka`` package.

    Messages are keyed by question. Tasks write in parallel, so publishing runs in phases: each question's first
    message, then its intermediate messages, then its last. The latest message thus arrives last without having to
    repartition by key. Delivery is at least once: a completed write leaves a commit marker in a shared folder and is
    never repeated, but an interrupted write is resent in full.
    """

    FORMAT = "kafka"
    # msg_offset = Kafka offset * MAX_PARTITIONS + partition, so it is unique and increases within a partition.
    MAX_PARTITIONS = 1 << 14
    # Typical message size, used to convert the batch byte limit into a message limit.
    USUAL_MESSAGE_BYTES = 1024

    def __init__(
        self,
        name: str,
        marker_folder: Location,
        servers: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = marker_folder.spark
        self.name = name
        self.receipts = marker_folder
        self.options = {
            "kafka.bootstrap.servers": servers,
            "includeHeaders": "true",
            **(options or {}),
        }

    @classmethod
    def from_records(cls, records: DataFrame) -> DataFrame:
        origin_offset = get(
            F.filter("headers", lambda header: header["key"] == "origin_offset"), 0
        )["value"]
        return records.select(
            (col("offset") * cls.MAX_PARTITIONS + col("partition")).alias("msg_offset"),
            from_epoch_micros(unix_micros("timestamp")).alias("sent_at"),
            col("value").cast("string").alias("payload"),
            origin_offset.cast("string").try_cast("bigint").alias("origin_offset"),
            "topic",
        )

    @staticmethod
    def to_records(messages: DataFrame) -> DataFrame:
        origin_offset = col("origin_offset").cast("string").cast("binary")
        header = struct(lit("origin_offset").alias("key"), origin_offset.alias("value"))
        return messages.sortWithinPartitions("msg_offset").select(
            col("question_id").alias("key"),
            col("payload").alias("value"),
            when(origin_offset.isNotNull(), array(header)).alias("headers"),
            timestamp_micros(epoch_micros("sent_at")).alias("timestamp"),
        )

    def _load(self, reader, starting_offsets: str, **defaults: int) -> DataFrame:
        # Without minPartitions, a single-partition topic would be read by a single task.
        defaults["minPartitions"] = self.spark.sparkContext.defaultParallelism
        options = {
            **defaults,
            **self.options,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
        }
        return self.from_records(reader.format(self.FORMAT).options(**options).load())

    def _load_stream(self, starting_offsets: str) -> DataFrame:
        max_messages = max(max_batch_bytes(self.spark) // self.USUAL_MESSAGE_BYTES, 1)
        return self._load(
            self.spark.readStream, starting_offsets, maxOffsetsPerTrigger=max_messages
        )

    def read(self) -> DataFrame:
        return self._load(self.spark.read, "earliest")

    def stream(self, in_order: bool = True) -> DataFrame:
        return self._load_stream("earliest")

    def tail(self, subscription: Location) -> DataFrame:
        return self._load_stream("latest")

    def holds(self, label: str) -> bool:
        return (self.receipts / f"{label}.json").exists()

    @staticmethod
    def _in_turns(messages: DataFrame) -> list[DataFrame]:
        """Split messages into first, intermediate and last phases per question. Usually a single phase is enough."""
        offset = col("msg_offset")
        messages = materialize(messages, "outgoing")
        bounds = messages.groupBy("question_id").agg(
            F.min(offset).alias("first"), F.max(offset).alias("last")
        )
        bounds = materialize(bounds.filter("first < last"), "repeated")
        if bounds.isEmpty():
            return [messages]
        with_bounds = lookup_join(
            messages, bounds, ["question_id"], "left", "msg_offset"
        )
        phase = (
            when(offset == col("last"), 2).when(offset > col("first"), 1).otherwise(0)
        )
        return [with_bounds.filter(phase == i) for i in range(3)]

    def publish(
        self, messages: DataFrame, label: str, offset_range: OffsetRange | None = None
    ) -> None:
        if not self.holds(label):
            with scratch_scope():
                for phase_messages in self._in_turns(messages):
                    writer = self.to_records(phase_messages).write.format(self.FORMAT)
                    writer.options(**self.options, topic=self.name).save(mode="append")
            (self.receipts / f"{label}.json").settle_json({})
