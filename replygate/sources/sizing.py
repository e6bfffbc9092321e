"""Size-based heuristics for broadcasting, partitioning, batching and caching."""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from replygate.sources.files import Location
from replygate.sources.workspace import materialize, scratch_scope

# Below this size per task, scheduling overhead outweighs the gain from parallelism.
MIN_TASK_BYTES = 128 * 1024
# The minimum is higher for micro-batches because each task also writes a file to every output table.
MIN_BATCH_TASK_BYTES = 1024 * 1024
# A stream checkpoints its progress after roughly this much input per core.
BATCH_BYTES_PER_CORE = 1024 * 1024 * 1024

# Spark estimates inputs of unknown size, such as Kafka batches, at exabytes.
_UNKNOWN_BYTES = 1 << 56


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast join threshold."""
    return (
        _estimate_size_bytes(rows) <= _get_sql_conf(rows).autoBroadcastJoinThreshold()
    )


def is_much_larger(large: DataFrame, small: DataFrame, factor: int = 4) -> bool:
    """Return whether ``large`` is estimated to be at least ``factor`` times the size of ``small``."""
    return _estimate_size_bytes(large) >= factor * _estimate_size_bytes(small)


def has_split_per_core(rows: DataFrame) -> bool:
    """Return whether the input is large enough to give every core a full input split."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        _estimate_size_bytes(rows)
        >= num_cores * _get_sql_conf(rows).filesMaxPartitionBytes()
    )


def max_batch_bytes(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE


def ensure_known_size(batch: DataFrame) -> DataFrame:
    """Return the batch, materialized if Spark cannot estimate its size. That also avoids rereading its source."""
    return (
        materialize(batch, "arrivals")
        if _estimate_size_bytes(batch) >= _UNKNOWN_BYTES
        else batch
    )


def estimate_batch_count(rows: DataFrame) -> int:
    """Estimate how many maximum-size batches are needed for an input of known size."""
    return _estimate_size_bytes(rows) // max_batch_bytes(rows.sparkSession) + 1


def repartition_if_small(rows: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition a small input before expensive per-row work if its files have too few splits to use the cores.

    An input that saturates the cluster is never shuffled. To size a stream, pass the equivalent batch read as ``like``.
    """
    spark = rows.sparkSession
    source = rows if like is None else like
    num_tasks = min(
        spark.sparkContext.defaultParallelism,
        _estimate_size_bytes(source) // MIN_TASK_BYTES,
    )
    if num_tasks < 2 or has_split_per_core(source):
        return rows
    files = [Location(spark, unquote(uri)) for uri in source.inputFiles()]
    has_enough_splits = (
        len(files) >= num_tasks or sum(file.row_groups() for file in files) >= num_tasks
    )
    return rows if has_enough_splits else rows.repartition(num_tasks)


def coalesce_to_cores(rows: DataFrame) -> DataFrame:
    """Coalesce to at most one partition per core, to limit merge cost when each task emits a sketch or matrix."""
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)


def repartition_by_size(batch: DataFrame) -> DataFrame:
    """Repartition a micro-batch evenly according to its size, so low-volume streams do not write many small files."""
    batch = ensure_known_size(batch)
    if has_split_per_core(batch):
        return batch
    num_tasks = min(
        batch.sparkSession.sparkContext.defaultParallelism,
        _estimate_size_bytes(batch) // MIN_BATCH_TASK_BYTES + 1,
    )
    return batch.repartition(num_tasks) if num_tasks > 1 else batch.coalesce(1)


@contextmanager
def reusable(rows: DataFrame, large: bool = False) -> Iterator[DataFrame]:
    """Cache or materialize a DataFrame for reuse across several actions.

    Caching preserves lineage, so partitions on a lost executor are recomputed. A ``large`` input, such as a stream's
    initial backlog, is materialized to the shared folder instead of executor memory and disk.
    """
    if large:
        with scratch_scope():
            yield materialize(rows, "batch")
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
