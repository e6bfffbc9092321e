"""Running aggregates over ordered groups of any size.

A plain window processes each group in one task. Here rows are range-partitioned into equal-sized slices, regardless
of skew. Each slice gets its own window, and the result is merged with the totals of the group's other slices.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)

from replygate.sources.workspace import materialize

_SLICE_COLUMN = "_slice"

Aggregates = Mapping[str, tuple[Callable[[Column], Column], Column]]

# How the aggregate within a slice is combined with that of the other slices.
_MERGE_FUNCTIONS = {
    F.sum: lambda in_slice, cross_slice: coalesce(in_slice, lit(0))
    + coalesce(cross_slice, lit(0)),
    F.min: least,
    F.max: greatest,
}


class _RunningAggregate(NamedTuple):
    """A running aggregate spec. ``direction`` is F.asc for preceding rows and F.desc for following rows."""

    name: str
    aggregate: Callable[[Column], Column]
    value: Column
    direction: Callable[[str], Column]

    def over(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(
            *map(self.direction, order_by)
        )
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def _group_slice_key(group_by: Sequence[str]) -> Column:
    """Build the (group, slice) join key. Using a struct makes the join null-safe."""
    return struct(*group_by, _SLICE_COLUMN).alias("_part")


def _cross_slice_aggregates(
    sliced: DataFrame, group_by: Sequence[str], aggregates: Sequence[_RunningAggregate]
) -> DataFrame:
    """For each group and slice, compute the aggregates over the group's other slices, as ``_far_NAME``.

    Only groups that span a slice boundary have values to carry over, so there are at most two rows per slice.
    """
    totals = sliced.groupBy(*group_by, _SLICE_COLUMN).agg(
        *[agg.aggregate(agg.value).alias(agg.name) for agg in aggregates]
    )
    cross_slice = {
        f"_far_{agg.name}": agg.over(col(agg.name), group_by, [_SLICE_COLUMN])
        for agg in aggregates
    }
    return (
        totals.withColumns(cross_slice)
        .select(_group_slice_key(group_by), *cross_slice)
        .dropna(how="all", subset=list(cross_slice))
    )


def with_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    before: Aggregates | None = None,
    after: Aggregates | None = None,
) -> DataFrame:
    """Add aggregates over the rows of the same group that come strictly before or after each row.

    ``order_by`` must be unique within a group. An aggregate is given as ``name: (F.sum | F.min | F.max, value)``. Over
    an empty frame a sum is 0, and a minimum or maximum is null. For example, the latest timestamp before each message::

        with_running_aggregates(messages, ["topic"], ["msg_offset"], before={"newest": (F.max, F.col("sent_at"))})
    """
    aggregates = [
        _RunningAggregate(name, *spec, asc) for name, spec in (before or {}).items()
    ]
    aggregates += [
        _RunningAggregate(name, *spec, desc) for name, spec in (after or {}).items()
    ]

    # Range boundaries are sampled, so materialize the slices to give both uses below the same partitioning.
    sliced = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        ),
        "slices",
    )

    def merge_aggregate(agg: _RunningAggregate) -> Column:
        in_slice = agg.over(agg.value, [*group_by, _SLICE_COLUMN], order_by)
        return _MERGE_FUNCTIONS[agg.aggregate](in_slice, col(f"_far_{agg.name}")).alias(
            agg.name
        )

    return (
        sliced.repartitionById(len(sliced.inputFiles()), _SLICE_COLUMN)
        .select("*", _group_slice_key(group_by))
        .join(
            broadcast(_cross_slice_aggregates(sliced, group_by, aggregates)),
            "_part",
            "left",
        )
        .select(*df.columns, *map(merge_aggregate, aggregates))
    )


def with_ranks(
    counts: DataFrame, group_by: Sequence[str], value_column: str
) -> DataFrame:
    """Add ``below`` and ``above`` to a table of distinct values and their ``count``, for exact quantiles."""
    count_sum = (F.sum, col("count"))
    return with_running_aggregates(
        counts, group_by, [value_column], {"below": count_sum}, {"above": count_sum}
    )


def group_total() -> Column:
    """Return the number of values in the row's group. Requires the columns added by ``with_ranks``."""
    return col("below") + col("count") + col("above")


def nearest_rank(numerator: int, denominator: int) -> Column:
    """Return the given fraction of ``group_total``, rounded up using exact integer arithmetic."""
    return call_function(
        "div", group_total() * numerator + (denominator - 1), lit(denominator)
    )


def value_at_rank(rank: Column, value: Column | str) -> Column:
    """Return an aggregate over the output of ``with_ranks`` that selects the value at a 1-based rank."""
    value = col(value) if isinstance(value, str) else value
    return F.max(
        when(rank.between(col("below") + 1, col("below") + col("count")), value)
    )
