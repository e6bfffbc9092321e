"""A fake of Spark's Kafka connector with the same options and columns.

The bootstrap servers option is a local folder, each topic has one partition, and each write adds one file to the
topic's folder.
"""

import time
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import datasource

KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, headers array<struct<key: string, value: binary>>, timestamp timestamp, "
    "topic string, partition int, offset bigint"
)


@dataclass
class _OffsetRangePartition(datasource.InputPartition):
    start: int
    end: int


@dataclass
class _CommitMessage(datasource.WriterCommitMessage):
    batches: list


class _BaseReader:
    def __init__(self, options):
        assert options["includeHeaders"] == "true"
        self.folder = Path(options["kafka.bootstrap.servers"], options["subscribe"])
        self.start = options["startingOffsets"]

    def _files(self) -> list[Path]:
        return sorted(self.folder.glob("*.parquet"))

    def latestOffset(self) -> dict:
        return {
            "offset": sum(pq.read_metadata(file).num_rows for file in self._files())
        }

    def initialOffset(self) -> dict:
        return {"earliest": {"offset": 0}, "latest": self.latestOffset()}[self.start]

    def partitions(
        self, start: dict | None = None, end: dict | None = None
    ) -> list[_OffsetRangePartition]:
        return [
            _OffsetRangePartition(
                (start or self.initialOffset())["offset"],
                (end or self.latestOffset())["offset"],
            )
        ]

    def read(self, partition: _OffsetRangePartition):
        records = [
            row for file in self._files() for row in pq.read_table(file).to_pylist()
        ]
        for offset, row in list(enumerate(records))[partition.start : partition.end]:
            key, value = (
                None if text is None else text.encode()
                for text in (row["key"], row["value"])
            )
            yield key, value, row["headers"], row[
                "timestamp"
            ], self.folder.name, 0, offset


class _BatchReader(_BaseReader, datasource.DataSourceReader):
    pass


class _StreamReader(_BaseReader, datasource.DataSourceStreamReader):
    pass


class _Writer(datasource.DataSourceArrowWriter):
    def __init__(self, options):
        self.folder = Path(options["kafka.bootstrap.servers"], options["topic"])

    def write(self, iterator) -> _CommitMessage:
        return _CommitMessage(list(iterator))

    def commit(self, messages: list[_CommitMessage]) -> None:
        # A real broker does not guarantee ordering across tasks. Simulate that by writing them in reverse order.
        if batches := [
            batch for message in reversed(messages) for batch in message.batches
        ]:
            self.folder.mkdir(parents=True, exist_ok=True)
            temp_path = self.folder / f"{time.time_ns()}.draft"
            pq.write_table(pa.Table.from_batches(batches), temp_path)
            temp_path.rename(temp_path.with_suffix(".parquet"))


class FakeKafka(datasource.DataSource):
    @classmethod
    def name(cls) -> str:
        return "fake_kafka"

    def schema(self) -> str:
        return KAFKA_RECORD_SCHEMA

    def reader(self, schema) -> _BatchReader:
        return _BatchReader(self.options)

    def streamReader(self, schema) -> _StreamReader:
        return _StreamReader(self.options)

    def writer(self, schema, overwrite: bool) -> _Writer:
        return _Writer(self.options)
