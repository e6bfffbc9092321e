"""Joins that handle data skew from hot keys. ``how`` is inner, left, left_semi or left_anti."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from replygate.session import shuffle_partitions
from replygate.sources.sizing import is_much_larger, fits_broadcast
from replygate.sources.workspace import materialize

# Upper bounds on the number of hot keys and the number of salts per hot key.
MAX_HOT_KEYS = 1_000
MAX_SALTS = 1_024
# Maximum number of keys to push down in an IN filter.
MAX_PUSHED_KEYS = 1_000

# Fraction of rows sampled to detect hot keys, and the minimum count a hot key must have in the sample.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 10


def find_hot_key_hashes(df: DataFrame, on: Sequence[str]) -> list[int]:
    """Return the ``xxhash64`` of each key whose rows would fill more than a quarter of an average shuffle partition.

    An estimate is enough: this only affects how a join is distributed across tasks, never its result.
    """
    sampled_keys = df.select(xxhash64(*on).alias("key")).sample(
        _SAMPLE_FRACTION, seed=0
    )
    counts = dict(
        sampled_keys.rollup("key")
        .count()
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS + 1)
        .collect()
    )
    avg_partition_rows = counts.pop(None, 0) / shuffle_partitions(df.sparkSession)
    return [
        key
        for key, count in counts.items()
        if count >= max(_MIN_SAMPLE_COUNT, avg_partition_rows / 4)
    ]


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str, row_id: str
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key. Both sides can be of any size.

    A first pass detects the hot keys. Their rows are salted by ``row_id``, and only their lookup rows are
    replicated for each salt.
    """
    is_hot = xxhash64(*on).isin(find_hot_key_hashes(df, on))
    num_salts = when(
        is_hot, min(8 * shuffle_partitions(df.sparkSession), MAX_SALTS)
    ).otherwise(1)

    salted = df.withColumn("_salt", pmod(F.hash(row_id), num_salts))
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    # Force a sort-merge join: Spark's size estimates ignore the rows added by explode and could trigger a broadcast.
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    row_id: str,
    costly: bool = False,
) -> DataFrame:
    """Join like ``salted_join``, using the sizes of both sides to minimize shuffling.

    A lookup table under the session's broadcast threshold needs no shuffle. When a small input, such as a micro-batch,
    is joined to a much larger table, the table is filtered to the input's join keys during the scan. Set ``costly`` if
    the input is expensive to compute, such as a few fields parsed from long messages, to materialize it before reuse.
    """
    if fits_broadcast(lookup_df):
        return df.join(lookup_df, list(on), how)
    if costly:
        df = materialize(df, "lookup")
    keys = df.select(*on).distinct()
    if fits_broadcast(keys) and is_much_larger(lookup_df, df):
        lookup_df = lookup_df.join(keys, list(on), "left_semi")
    return salted_join(df, lookup_df, on, how, row_id)


def prefilter_by_keys(lookup_df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter the lookup table, retaining at least every row whose key appears in ``keys_df``.

    A small key set is pushed down as a scan filter, which skips most of a table that is sorted by that key.
    """
    if fits_broadcast(lookup_df):
        return lookup_df
    keys = [
        value for (value,) in keys_df.select(key).distinct().take(MAX_PUSHED_KEYS + 1)
    ]
    return (
        lookup_df.filter(col(key).isin(keys))
        if len(keys) <= MAX_PUSHED_KEYS
        else lookup_df
    )
