"""The tables, topics and job folders of a deployment."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from replygate import schemas
from replygate.sources.database_tables import DatabaseTable
from replygate.sources.files import Location
from replygate.sources.jdbc import Database
from replygate.sources.tables import KeyedTable, LogTable, oldest
from replygate.sources.topics import FolderTopic, KafkaTopic, Topic

TABLE_NAMES = ("corpus", "answers", "call_metrics", "retry_scores")


class Deployment:
    """Storage for all job outputs, under one shared root folder.

    Topics use Kafka if ``kafka_servers`` is set. The three streaming sink tables use ``database`` if it is provided.
    """

    def __init__(
        self,
        home: Location,
        kafka_servers: str | None = None,
        kafka_options: Mapping | None = None,
        database: Database | None = None,
    ):
        self.spark = home.spark
        self.home = home
        self.kafka_servers = kafka_servers
        self.kafka_options = kafka_options
        self._topics: dict[str, Topic] = {}

        def create_keyed_table(
            name: str, schema: str, *insert_only_cols: str
        ) -> KeyedTable | DatabaseTable:
            if database:
                return DatabaseTable(
                    database, name, schema, "question_id", insert_only_cols
                )
            return KeyedTable(
                home / name,
                schema,
                ["question_id"],
                dict.fromkeys(insert_only_cols, oldest),
            )

        def create_log_table(name: str, schema: str) -> LogTable | DatabaseTable:
            return (
                DatabaseTable(database, name, schema)
                if database
                else LogTable(home / name, schema)
            )

        self.corpus = LogTable(home / "corpus", schemas.CORPUS)
        self.answers = create_keyed_table(
            "answers", schemas.ANSWERS, "question_text", "created_at"
        )
        self.call_metrics = create_keyed_table(
            "call_metrics", schemas.CALL_METRICS, "created_at"
        )
        self.retry_scores = create_log_table("retry_scores", schemas.RETRY_SCORES)

    def table(self, name: str) -> LogTable | KeyedTable | DatabaseTable:
        """Return the table with the given name, which must be in TABLE_NAMES."""
        return getattr(self, name)

    def import_table(self, name: str, df: DataFrame) -> None:
        """Initialize an empty table from rows that already satisfy its constraints. Repeated imports are no-ops."""
        self.table(name).start_from(df)

    def topic(self, name: str) -> Topic:
        if name not in self._topics:
            if self.kafka_servers:
                topic = KafkaTopic(
                    name,
                    self.home / "receipts" / name,
                    self.kafka_servers,
                    self.kafka_options,
                )
            else:
                topic = FolderTopic(name, self.home / "topics" / name)
            self._topics.setdefault(name, topic)
        return self._topics[name]

    def job_folder(self, name: str) -> Location:
        """Return the folder that holds a job's checkpoint and internal tables."""
        return self.home / "jobs" / name
