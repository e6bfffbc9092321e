"""Deterministic random sampling that depends only on the seed and the keys, not on input partitioning or order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    row_number,
    shiftright,
    xxhash64,
)

from replygate.session import shuffle_partitions
from replygate.sources.workspace import materialize

SLICES_PER_PARTITION = 16


def with_random_rank(
    df: DataFrame,
    key: str,
    seed: int,
    group_by: Sequence[str] = (),
    size: Column | int | None = None,
) -> DataFrame:
    """Rank each group's rows in random order, adding a 1-based ``position`` and the group's ``population``.

    With ``size``, which may refer to ``population``, only that many rows per group are kept: an exact, uniform
    sample without replacement. Rows are ordered by a hash of their unique key. The hash's leading bits bucket the
    rows into a fixed number of equal slices, so per-slice counts give each slice's rank offset, and slices beyond the
    sample are pruned before the shuffle.
    """
    slice_bits = (
        SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    ).bit_length()
    key_hash = xxhash64(lit(seed).cast("bigint"), key)
    hashed = df.withColumns(
        {"_ticket": key_hash, "_slice": shiftright(key_hash, 64 - slice_bits)}
    )
    sample_size = col("population") if size is None else lit(size)

    group_window = Window.partitionBy(*group_by)
    slices = (
        hashed.groupBy(*group_by, "_slice")
        .count()
        .select(
            *group_by,
            "_slice",
            (F.sum("count").over(group_window.orderBy("_slice")) - col("count")).alias(
                "_earlier"
            ),
            F.sum("count").over(group_window).alias("population"),
        )
        .filter(col("_earlier") < sample_size)
    )
    # One group has at most 2 ** slice_bits slices, so broadcast them. Otherwise Spark decides from the materialized size.
    slices = materialize(slices, "sample-slices") if group_by else broadcast(slices)

    rank_in_slice = row_number().over(
        Window.partitionBy(*group_by, "_slice").orderBy("_ticket", key)
    )
    return (
        hashed.join(slices, [*group_by, "_slice"])
        .select(
            *df.columns,
            (col("_earlier") + rank_in_slice).alias("position"),
            "population",
        )
        .filter(col("position") <= sample_size)
    )


def draw_with_replacement(
    df: DataFrame, key: str, seed: int, draws: int | None = None
) -> DataFrame:
    """Sample uniformly with replacement, adding a 1-based ``draw_no``. ``draws`` defaults to the row count.

    With the same seed, a smaller sample is a prefix of a larger one.
    """
    population = df.count()
    sample_size = population if draws is None or population == 0 else draws
    position = pmod(xxhash64(lit(f"draw-{seed}"), "id"), lit(max(population, 1))) + 1
    sampled_positions = df.sparkSession.range(1, sample_size + 1).select(
        col("id").alias("draw_no"), position.alias("position")
    )
    # Rank only the keys, so the other columns are shuffled just once.
    sampled_keys = sampled_positions.join(
        with_random_rank(df.select(key), key, seed), "position"
    ).select("draw_no", key)
    return sampled_keys.join(df, key)
