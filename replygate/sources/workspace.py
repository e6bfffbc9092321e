"""Scratch storage for intermediate results, kept in the cluster's shared folder to survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from replygate.session import shuffle_partitions
from replygate.sources.files import Location

_shared_folder_lock = threading.Lock()
# Scratch locations allocated so far in the innermost scratch_scope.
_scoped_scratch_locations: ContextVar[list[Location]] = ContextVar("made_in_scope")


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    with _shared_folder_lock:
        if (
            path := spark.conf.get("spark.checkpoint.dir", None)
            or sc.getCheckpointDir()
        ):
            return Location(spark, path)
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="replygate-"))
        return Location(spark, sc.getCheckpointDir())


def new_scratch_location(spark: SparkSession, purpose: str) -> Location:
    """Allocate a unique scratch location in the shared folder."""
    folder = get_shared_folder(spark) / "replygate" / f"{purpose}-{uuid.uuid4().hex}"
    _scoped_scratch_locations.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the scratch folders that were allocated within this block.

    DataFrames built inside the block may read from those folders, so write or collect them before it exits.
    """
    scratch_locations: list[Location] = []
    token = _scoped_scratch_locations.set(scratch_locations)
    try:
        yield
    finally:
        _scoped_scratch_locations.reset(token)
        for folder in scratch_locations:
            fs, path = folder.resolve()
            fs.delete(path, True)


def materialize(
    rows: DataFrame, purpose: str, bucket_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once.

    Unlike an RDD checkpoint, a Parquet table supports column pruning and gives the planner an accurate size. Joins
    on the ``bucket_by`` columns do not shuffle it.
    """
    spark = rows.sparkSession
    folder = new_scratch_location(rows.sparkSession, purpose)
    if not bucket_by:
        rows.write.parquet(folder.path)
        return spark.read.schema(rows.schema).parquet(folder.path)

    # Bucketing requires a catalog table. The returned plan retains the bucket spec, so drop the table immediately.
    table_name = f"replygate_{uuid.uuid4().hex}"
    num_buckets = shuffle_partitions(spark)
    writer = rows.repartition(num_buckets, *bucket_by).write.bucketBy(
        num_buckets, *bucket_by
    )
    writer.saveAsTable(table_name, "parquet", path=folder.path)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
