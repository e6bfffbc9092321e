"""Helpers for selecting operator input and materializing intermediate results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from replygate.functions.text import null_to_empty
from replygate.session import lent_settings
from replygate.sources.files import Location
from replygate.sources.workspace import new_scratch_location, scratch_scope

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def select_texts(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` cast to long, ``text`` with nulls replaced by empty strings, and any extra columns."""
    return documents.select(
        col("doc_id").cast("long"), null_to_empty("text").alias("text"), *extra_cols
    )


def select_texts_with_id(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Apply ``select_texts`` and drop rows with a null ``doc_id``, which cross-document operators cannot use."""
    return select_texts(documents, *extra_cols).filter(col("doc_id").isNotNull())


def _write(location: Location, build_df: Callable[[], DataFrame]) -> DataFrame:
    with lent_settings(location.spark, _SHUFFLE_CLEANUP_CONF), scratch_scope():
        rows = build_df()
        rows.write.parquet(location.path)
    return location.spark.read.schema(rows.schema).parquet(location.path)


def materialize_result(
    spark: SparkSession, purpose: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Write the result of ``build_df`` to shared storage, then clean up its intermediate tables and shuffle files.

    The returned DataFrame reads the written table. This truncates lineage, so losing an executor never triggers
    recomputation of earlier stages.
    """
    return _write(new_scratch_location(spark, purpose), build_df)


def save(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a single DataFrame using ``materialize_result``."""
    return materialize_result(rows.sparkSession, purpose, lambda: rows)


@contextmanager
def saved_for_now(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize a large temporary table and delete it on exit. Other tables saved inside the block are kept."""
    location = new_scratch_location(rows.sparkSession, purpose)
    try:
        yield _write(location, lambda: rows)
    finally:
        fs, path = location.resolve()
        fs.delete(path, True)


def count_required_partitions(
    rows: DataFrame, size_col: Column | str, partition_size: int
) -> int:
    """Return the number of partitions (at least one) needed to hold the sum of ``size_col``."""
    return int(rows.select(F.sum(size_col)).first()[0] or 0) // partition_size + 1


def filter_by_doc_ids(documents: DataFrame, keep_ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``keep_ids``, deduplicated by id and text."""
    rows = documents.select(
        "doc_id", xxhash64("text").alias("version"), struct("*").alias("row")
    )
    return (
        rows.join(keep_ids.select("doc_id"), "doc_id", "left_semi")
        .dropDuplicates(["doc_id", "version"])
        .select("row.*")
    )
