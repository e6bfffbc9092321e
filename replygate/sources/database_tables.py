"""Relational database tables used as streaming sinks, with exactly-once batch writes.

Executors write to a staging table. A single transaction then applies the staged rows and records the batch's label
as an idempotency key, so replaying a batch is a no-op. Each table supports only one writer at a time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit, nanvl
from pyspark.sql.types import DoubleType, StructField, StructType

from replygate.sources.jdbc import Database

WRITE_LABELS_TABLE = "replygate_writes"

_SQL_TYPES = {
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "timestamp_ntz": "TIMESTAMP",
}
_KEY_LENGTH_COLUMN = "key_length"
_MAX_STAGING_ATTEMPTS = 3


class DatabaseTable:
    """A PostgreSQL 15+ or Derby table, created if it does not exist. NaN is stored as null.

    Providing a ``key`` enables upserts, which preserve the ``kept`` columns of existing rows.
    """

    def __init__(
        self,
        database: Database,
        name: str,
        schema: str,
        key: str | None = None,
        kept: Sequence[str] = (),
    ):
        self.database = database
        self.name = name
        self.key = key
        self.kept = kept
        self.schema = StructType.fromDDL(schema)
        self.staging = f"{name}_staging"
        self._is_derby = database.url.startswith("jdbc:derby:")
        # Derby ignores trailing spaces when comparing strings, so its primary key also includes the key's length.
        self._added = [_KEY_LENGTH_COLUMN] if key and self._is_derby else []

        column_defs = [
            *map(self._definition, self.schema),
            *[f"{name} INTEGER NOT NULL" for name in self._added],
        ]
        primary_key = [f"PRIMARY KEY ({', '.join([key, *self._added])})"] if key else []
        database.create_table(name, column_defs + primary_key)
        database.create_table(self.staging, column_defs)
        database.create_table(
            WRITE_LABELS_TABLE,
            [
                "target VARCHAR(200)",
                "label VARCHAR(500)",
                "PRIMARY KEY (target, label)",
            ],
        )

    def _definition(self, column: StructField) -> str:
        if column.name == self.key:
            return f"{column.name} {'VARCHAR(32672)' if self._is_derby else 'TEXT'} NOT NULL"
        return f"{column.name} {_SQL_TYPES.get(column.dataType.simpleString(), 'CLOB' if self._is_derby else 'TEXT')}"

    def read(self) -> DataFrame:
        return (
            self.database.read(self.name, "created_at")
            .select(self.schema.names)
            .toDF(*self.schema.names)
        )

    def keys(self) -> DataFrame:
        return self.read().select(self.key)

    def holds(self, label: str) -> bool:
        return (
            self.database.count(
                f"{WRITE_LABELS_TABLE} WHERE target = ? AND label = ?", self.name, label
            )
            > 0
        )

    def _stage(self, df: DataFrame) -> None:
        double_cols = [
            column.name for column in self.schema if column.dataType == DoubleType()
        ]
        df = df.withColumns({name: nanvl(name, lit(None)) for name in double_cols})
        df = df.select(
            *self.schema.names, *[length(self.key).alias(name) for name in self._added]
        )
        # Verify the row count: a task lost just after its commit is retried and inserts duplicates.
        for _ in range(_MAX_STAGING_ATTEMPTS):
            with self.database.transaction() as execute:
                execute(f"DELETE FROM {self.staging}")
            self.database.append(df, self.staging)
            if self.database.count(self.staging) == df.count():
                return
        raise RuntimeError(
            f"{self.staging} did not get each row once in {_MAX_STAGING_ATTEMPTS} tries."
        )

    def _write(self, df: DataFrame, label: str, statement: str) -> None:
        if not self.holds(label):
            self._stage(df)
            with self.database.transaction() as execute:
                execute(
                    f"INSERT INTO {WRITE_LABELS_TABLE} VALUES (?, ?)", self.name, label
                )
                execute(statement)

    def append(self, df: DataFrame, label: str) -> None:
        column_list = ", ".join([*self.schema.names, *self._added])
        self._write(
            df,
            label,
            f"INSERT INTO {self.name} ({column_list}) SELECT {column_list} FROM {self.staging}",
        )

    def upsert(self, changes: DataFrame, label: str) -> None:
        """Merge ``changes`` into the table. The input must contain at most one row per key."""
        key_cols = [self.key, *self._added]
        all_cols = [*self.schema.names, *self._added]
        merge_condition = " AND ".join(
            f"stored.{name} = staged.{name}" for name in key_cols
        )
        updates = ", ".join(
            f"{name} = staged.{name}"
            for name in all_cols
            if name not in (*key_cols, *self.kept)
        )
        values = ", ".join(f"staged.{name}" for name in all_cols)
        statement = (
            f"MERGE INTO {self.name} stored USING {self.staging} staged ON {merge_condition} "
            f"WHEN MATCHED THEN UPDATE SET {updates} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(all_cols)}) VALUES ({values})"
        )
        self._write(changes, label, statement)

    def start_from(self, df: DataFrame) -> None:
        self.append(df, "import")
