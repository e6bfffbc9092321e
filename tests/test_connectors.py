"""Test the Kafka and JDBC connectors using test doubles for the broker and the database."""

from unittest.mock import MagicMock, patch

import duckdb
import pytest
from pyspark.sql.functions import col, encode, lit, when

from replygate import schemas
from replygate.operators import messages
from replygate.plans import export
from replygate.sources.jdbc import Database
from replygate.sources.topics import KafkaTopic
from tests.compare import assert_rows_equal, to_tuples
from tests.fake_kafka import FakeKafka
from tests.helpers import NOON, make_df, make_messages_df


@pytest.fixture
def fake_kafka(spark, monkeypatch):
    def get_format_name(_) -> str:
        # Spark can only resolve a Python data source on a thread with an active session.
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return FakeKafka.name()

    spark.dataSource.register(FakeKafka)
    monkeypatch.setattr(KafkaTopic, "FORMAT", property(get_format_name))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_kafka_record_round_trip_preserves_columns(spark):
    source_df = make_messages_df(
        spark, schemas.PENDING_TOPIC, ["é🙂", None]
    ).withColumns(
        {"question_id": lit("7"), "origin_offset": when(col("msg_offset") == 1, 99)}
    )
    metadata_cols = {
        "topic": lit(schemas.PENDING_TOPIC),
        "partition": lit(3),
        "offset": lit(5),
    }
    records = KafkaTopic.to_records(source_df).withColumns(
        {**metadata_cols, "value": encode("value", "utf-8")}
    )
    columns = ["topic", "sent_at", "payload", "origin_offset"]
    assert_rows_equal(
        KafkaTopic.from_records(records).select(columns), source_df.select(columns)
    )
    assert set(to_tuples(records.select("key"))) == {("7",)}


def test_kafka_stream_sets_overridable_partition_and_rate_limit_defaults():
    receipts = MagicMock()
    receipts.spark.sparkContext.defaultParallelism = 4
    options = receipts.spark.readStream.format.return_value.options
    with patch.object(KafkaTopic, "from_records"):
        KafkaTopic("topic", receipts, "servers").stream()
        assert (
            options.call_args.kwargs.items()
            >= {"minPartitions": 4, "maxOffsetsPerTrigger": 4 << 20}.items()
        )
        KafkaTopic("topic", receipts, "servers", {"maxOffsetsPerTrigger": "9"}).stream()
        assert options.call_args.kwargs["maxOffsetsPerTrigger"] == "9"


def test_jdbc_read_is_partitioned_by_column_range():
    spark = MagicMock()
    reader = spark.read.format.return_value
    reader.options.return_value = reader
    reader.load.return_value.first.return_value = (3, 90)
    Database(spark, "jdbc:made-up", connections=4).read("questions", "id")
    partition_options = {
        "partitionColumn": "id",
        "lowerBound": "3",
        "upperBound": "90",
        "numPartitions": "4",
    }
    reader.options.assert_called_with(dbtable="questions", **partition_options)


def test_database_export_follows_answer_store_upsert_semantics(spark, site):
    connection = duckdb.connect()

    class InProcessDatabase(Database):
        def append(self, df, table):
            # Simulate every task committing twice, as when an executor is lost just after committing.
            connection.from_arrow(df.union(df).toArrow()).create(table)

        def _execute(self, statement):
            connection.execute(statement)

    connection.execute(
        f"CREATE TABLE store ({schemas.ANSWERS.replace('_ntz', '')}, PRIMARY KEY (question_id))"
    )
    connection.execute(
        "INSERT INTO store VALUES ('1', 'as first asked', 'old', 0.9, NULL)"
    )
    site.answers.upsert(
        make_df(
            spark, schemas.ANSWERS, [(key, "why", "new", 0.6, NOON) for key in "12"]
        ),
        "answers",
    )
    for _ in range(2):
        export.export_to_database(
            site, "answers", InProcessDatabase(spark, "jdbc:made-up"), "store"
        )

    expected = [
        ("1", "as first asked", "new", 0.6, None),
        ("2", "why", "new", 0.6, NOON),
    ]
    assert_rows_equal(connection.sql("FROM store").fetchall(), expected)
    assert connection.sql("SHOW TABLES").fetchall() == [("store",)]
