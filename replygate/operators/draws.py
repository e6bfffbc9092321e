"""Pivot the replies of each draw into a single row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, min_by, when

from replygate.operators.gate import retry_count


def pivot_replies_by_retry_count(
    generations: DataFrame, value: Column, max_retry_count: int
) -> DataFrame:
    """Return one row per trace_id with ``replies``: the first reply's value at each retry count, 0 to ``max_retry_count``.

    Retry counts without a reply are null. The row has a fixed size and is partially aggregated before the shuffle, so
    a trace id shared by many unrelated draws does not cause skew.
    """
    first_replies = [
        min_by(value, when(retry_count() == count, col("gen_id")))
        for count in range(max_retry_count + 1)
    ]
    return (
        generations.dropna(subset=["trace_id"])
        .groupBy("trace_id")
        .agg(array(*first_replies).alias("replies"))
    )
