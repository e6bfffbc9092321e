"""Helpers for building test inputs and simulating interruptions and failures."""

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from replygate import schemas
from replygate.sources.dataset import TABLES
from replygate.streaming.job import StreamJob

NOON = datetime(2025, 3, 3, 12)


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def make_messages_df(
    spark: SparkSession, topic: str, payloads: list, first_offset: int = 1
) -> DataFrame:
    """Build a DataFrame of messages one second apart. Dict payloads are serialized as JSON; others are used as is."""
    rows = [
        (
            offset,
            NOON + timedelta(seconds=offset),
            json.dumps(payload) if isinstance(payload, dict) else payload,
            None,
        )
        for offset, payload in enumerate(payloads, first_offset)
    ]
    return make_df(spark, schemas.MESSAGES, rows).withColumn("topic", lit(topic))


def write_tables(folder: Path, **tables: list) -> str:
    """Write Parquet tables to ``folder``. Rows are dicts (missing fields are null) or (sent_at, payload) messages."""
    for name, rows in tables.items():
        if name not in TABLES:
            rows = [
                {
                    "msg_offset": offset,
                    "sent_at": sent_at,
                    "payload": json.dumps(payload),
                }
                for offset, (sent_at, payload) in enumerate(rows)
            ]
        schema = to_arrow_schema(StructType.fromDDL(TABLES.get(name, schemas.MESSAGES)))
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def delete_last_commit(job: StreamJob) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(job.folder.path, "checkpoint", "commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    for checksum in commits_dir.glob(f"*{last_commit.name}.crc*"):
        checksum.unlink()
