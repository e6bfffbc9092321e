"""Base classes for streaming jobs, providing checkpointing and idempotent micro-batch writes."""

import threading
from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from replygate.session import lent_settings
from replygate.sources.files import Location
from replygate.sources.tables import KeyedTable
from replygate.sources.workspace import scratch_scope
from replygate.streaming.backlog import in_parts

# Arbitrarily late rows are accepted, so state never expires and must be stored on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Stopping during the very first offset write leaves a temporary file, which Spark would mistake for unrelated data.
REQUIRE_EMPTY_CHECKPOINT = "spark.sql.streaming.verifyCheckpointDirectoryEmptyOnStart"

_stream_start_lock = threading.Lock()


class StreamJob(ABC):
    """A streaming job with its own folder. Restarting it on the same folder resumes from its checkpoint."""

    name: str

    def __init__(self, folder: Location):
        self.spark = folder.spark
        self.folder = folder

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the writer that defines the streaming query and its sink."""

    def start(self, **trigger) -> StreamingQuery:
        """Start the query in the background; ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = self.writer().option(
            "checkpointLocation", (self.folder / "checkpoint").path
        )
        # A query copies the session config at startup but reads this key later, so a temporary override won't work.
        self.spark.conf.set(
            REQUIRE_EMPTY_CHECKPOINT,
            self.spark.conf.get(REQUIRE_EMPTY_CHECKPOINT, "false"),
        )
        with _stream_start_lock, lent_settings(self.spark, STATE_SETTINGS):
            return writer.trigger(
                **(trigger or {"processingTime": "10 seconds"})
            ).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()


class BatchWriter(StreamJob):
    """A streaming job that writes each micro-batch to tables and topics.

    An interrupted batch is replayed with the same rows and the same label (its idempotency key), so only its
    uncommitted writes are applied. Intermediate results are removed as soon as the batch is written.
    """

    batches_written = 0

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the streaming DataFrame."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch, passing the label to every write."""

    @cached_property
    def _stream_id(self) -> str:
        # Batch IDs restart with a new checkpoint; its query ID keeps the labels unique.
        return (self.folder / "checkpoint" / "metadata").read_json()["id"]

    def _on_batch(self, batch_df: DataFrame, label: str) -> None:
        with scratch_scope():
            self.write_batch(batch_df, label)
        self.batches_written += 1

    def writer(self) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._on_batch(batch_df, f"{self.name}-{self._stream_id}-{batch_id}")

        return self.rows().writeStream.foreachBatch(process_batch)


class ChunkedWriter(BatchWriter):
    """A streaming job that commits a message backlog in bounded chunks, in offset order."""

    @abstractmethod
    def write_part(self, chunk_df: DataFrame, label: str) -> None:
        """Write one chunk, passing the label to every write."""

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        for chunk_number, chunk_df in enumerate(
            in_parts(batch_df, self.folder / "parts" / f"{label}.json"), 1
        ):
            with scratch_scope():
                self.write_part(chunk_df, f"{label}-part-{chunk_number}")


class StatefulWriter(BatchWriter):
    """A streaming job that keeps an aggregation in Spark's state store and writes updated rows to one table."""

    target: KeyedTable

    def _on_batch(self, batch_df: DataFrame, label: str) -> None:
        if self.target.holds(label):
            # The output is already committed, but the batch must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            super()._on_batch(batch_df, label)

    def writer(self) -> DataStreamWriter:
        return super().writer().outputMode("update")
