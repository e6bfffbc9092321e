"""Read and write relational database tables over JDBC. The JDBC driver jar must be on the classpath."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

_JDBC_BATCH_SIZE = "10000"


def build_upsert_statement(
    target: str,
    source: str,
    columns: Sequence[str],
    key: Sequence[str],
    insert_only: Sequence[str],
) -> str:
    """Build a PostgreSQL upsert from ``source`` into ``target``. The ``insert_only`` columns are never updated."""
    column_list = ", ".join(columns)
    updates = ", ".join(
        f"{name} = excluded.{name}"
        for name in columns
        if name not in (*key, *insert_only)
    )
    insert = f"INSERT INTO {target} ({column_list}) SELECT {column_list} FROM {source}"
    return f"{insert} ON CONFLICT ({', '.join(key)}) DO UPDATE SET {updates}"


@dataclass(frozen=True)
class Database:
    """A JDBC database that executors access over at most ``connections`` concurrent connections."""

    spark: SparkSession
    url: str
    login: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def _reader(self) -> DataFrameReader:
        options = {
            "url": self.url,
            "fetchsize": _JDBC_BATCH_SIZE,
            "preferTimestampNTZ": "true",
            **self.login,
        }
        return self.spark.read.format("jdbc").options(**options)

    def _connect(self) -> closing:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.login.items():
            properties.setProperty(name, value)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))

    @contextmanager
    def transaction(self) -> Iterator[Callable]:
        """Yield a function that executes statements with string parameters in a single atomic transaction."""

        def execute(statement: str, *parameters: str):
            prepared = connection.prepareStatement(statement)
            for index, value in enumerate(parameters, 1):
                prepared.setString(index, value)
            return prepared.getResultSet() if prepared.execute() else None

        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                yield execute
                connection.commit()
            finally:
                connection.rollback()

    def _execute(self, statement: str) -> None:
        with self.transaction() as execute:
            execute(statement)

    def count(self, table_expr: str, *parameters: str) -> int:
        """Count the rows in ``table_expr``, a table name optionally followed by a WHERE clause."""
        with self.transaction() as execute:
            result = execute(f"SELECT COUNT(*) FROM {table_expr}", *parameters)
            result.next()
            return result.getLong(1)

    def create_table(self, name: str, definitions: Sequence[str]) -> None:
        """Create a table from column and key definitions if it does not exist."""
        with self._connect() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            is_missing = not metadata.getTables(
                None, connection.getSchema(), stored_name, None
            ).next()
        if is_missing:
            self._execute(f"CREATE TABLE {name} ({', '.join(definitions)})")

    def read(self, table: str, partition_column: str) -> DataFrame:
        """Read a table range-partitioned on a numeric, date or timestamp column, one partition per connection.

        Projections and filters on the result are pushed down to the database.
        """
        bounds_query = f"SELECT MIN({partition_column}) AS lowest, MAX({partition_column}) AS highest FROM {table}"
        lower, upper = self._reader().options(query=bounds_query).load().first()
        if lower is None:
            return self._reader().options(dbtable=table).load()
        if isinstance(lower, datetime):
            # Spark cannot partition a JDBC read on TIMESTAMP_NTZ, so build the predicates manually.
            split_points = [
                lower + (upper - lower) * i / self.connections
                for i in range(1, self.connections)
            ]
            conditions = [
                f"{partition_column} >= {{ts '{bound}'}}"
                for bound in (lower, *split_points)
            ]
            partitioning = [
                f"{low} AND NOT {high}" for low, high in pairwise(conditions)
            ]
            partitioning.append(f"({conditions[-1]} OR {partition_column} IS NULL)")
            return self._reader().jdbc(self.url, table, predicates=partitioning)
        partitioning = {
            "partitionColumn": partition_column,
            "lowerBound": str(lower),
            "upperBound": str(upper),
        }
        return (
            self._reader()
            .options(dbtable=table, numPartitions=str(self.connections), **partitioning)
            .load()
        )

    def append(self, df: DataFrame, table: str) -> None:
        """Insert rows in batches, creating the table if needed. A task that runs twice can insert duplicates."""
        options = {
            "url": self.url,
            "numPartitions": str(self.connections),
            "batchsize": _JDBC_BATCH_SIZE,
            **self.login,
        }
        df.write.format("jdbc").options(dbtable=table, **options).save(mode="append")

    def upsert(
        self,
        df: DataFrame,
        table: str,
        key: Sequence[str],
        insert_only: Sequence[str] = (),
    ) -> None:
        """Idempotently upsert rows into a table. ``key`` must be the table's primary key and unique in ``df``.

        Executors write to a new staging table, which is merged in a single statement so that the upsert is atomic.
        """
        staging_table = f"replygate_staging_{uuid.uuid4().hex}"
        try:
            self.append(df, staging_table)
            dedup_subquery = f"(SELECT DISTINCT * FROM {staging_table}) AS staged"
            self._execute(
                build_upsert_statement(
                    table, dedup_subquery, df.columns, key, insert_only
                )
            )
        finally:
            self._execute(f"DROP TABLE IF EXISTS {staging_table}")


def create_in_memory_database(spark: SparkSession) -> Database:
    """Create an in-memory Derby database for local trial runs. It is embedded, so other processes cannot access it."""
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Executors cannot reach a database in another process; name one by its JDBC URL."
        )
    # Prevent Derby from writing its log to the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return Database(
        spark, f"jdbc:derby:memory:replygate-{uuid.uuid4().hex};create=true"
    )
