"""Purge orphaned rows whose questions are no longer in the corpus."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, xxhash64

from replygate.operators.questions import question_id
from replygate.operators.skew import lookup_join
from replygate.sources.tables import KeyedTable, LogTable
from replygate.sources.workspace import materialize, scratch_scope

Table = LogTable | KeyedTable


def _get_log_table(table: Table) -> LogTable:
    return table.log if isinstance(table, KeyedTable) else table


def _get_purged_rows_table(table: Table) -> LogTable:
    return LogTable(
        _get_log_table(table).folder / "_purged" / "rows", _get_log_table(table).schema
    )


def _join_on_question_id(df: DataFrame, question_ids: DataFrame, how: str) -> DataFrame:
    return lookup_join(
        df.withColumn("_row", xxhash64(*df.columns)),
        question_ids,
        ["question_id"],
        how,
        "_row",
    )


def purge_orphans(table: Table, corpus: DataFrame) -> None:
    """Move rows whose non-null ``question_id`` is not in the corpus to the purge archive (see ``read_purged_rows``).

    The rows are archived first, then the table is replaced atomically. A purge interrupted between the two steps is
    completed by the next one. Nothing is written if there are no orphans.
    """
    version = _get_log_table(table).version()
    df, label = table.read(), f"purge-{version}"
    referenced_ids = df.select("question_id").dropna().distinct()
    with scratch_scope():
        orphan_ids = materialize(
            referenced_ids.join(
                corpus.select(question_id()), "question_id", "left_anti"
            ),
            "orphans",
        )
        if not orphan_ids.isEmpty():
            purged = _get_purged_rows_table(table).save(
                _join_on_question_id(df, orphan_ids, "left_semi"), label
            )
            table.replace(
                _join_on_question_id(
                    df, purged.select("question_id").distinct(), "left_anti"
                ),
                label,
                version,
            )


def read_purged_rows(table: Table) -> DataFrame:
    """Return the rows purged from the table, with all their columns so that they can be restored."""
    archive = _get_purged_rows_table(table)
    return archive.read_segments(
        *[
            segment
            for segment in archive.segments()
            if _get_log_table(table).find(segment.label)
        ]
    )


def account(table: Table) -> DataFrame:
    """Count each question's retained rows (``kept_rows``) and purged rows (``removed_rows``)."""
    retained = table.read().select("question_id", lit(True).alias("kept"))
    all_rows = retained.union(read_purged_rows(table).select("question_id", lit(False)))
    return all_rows.groupBy("question_id").agg(
        count_if("kept").alias("kept_rows"),
        count_if(~col("kept")).alias("removed_rows"),
    )
