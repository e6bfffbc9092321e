"""Exact, skew-tolerant stream deduplication with control over which row is kept.

``dropDuplicates`` keeps an arbitrary row from a batch and shuffles all duplicates of a key to one task. Here the state
is just a count per key, maintained by a streaming aggregation that partially aggregates before the shuffle. A key is
new in a batch if and only if its count in that batch equals its running count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

_RUNNING_COUNT_COLUMN = "_copies_so_far"


def with_running_counts(stream_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Union the stream with one running-count row for each key in the batch, for use in a StatefulWriter."""
    counts_df = (
        stream_df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(count("*").alias(_RUNNING_COUNT_COLUMN))
    )
    return stream_df.unionByName(counts_df, allowMissingColumns=True)


def get_first_occurrences(
    batch_df: DataFrame, key_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Return the first row per new key in a ``with_running_counts`` batch, plus all rows with a null in the key."""
    value_cols = [
        name
        for name in batch_df.columns
        if name not in (*key_cols, _RUNNING_COUNT_COLUMN)
    ]
    is_data_row = col(_RUNNING_COUNT_COLUMN).isNull()
    has_null_key = array_contains(
        array(*[col(name).isNull() for name in key_cols]), True
    )
    return (
        batch_df.groupBy(*key_cols, when(has_null_key, col(order_col)))
        .agg(
            min_by(struct(*value_cols), when(is_data_row, col(order_col))).alias(
                "_first"
            ),
            (
                count_if(is_data_row) >= coalesce(F.max(_RUNNING_COUNT_COLUMN), lit(0))
            ).alias("_new"),
        )
        .filter("_new")
        .select(*key_cols, "_first.*")
    )
