"""An exact candidate filter for similarity joins: positional prefix filtering (Xiao, Wang, Lin and Yu, 2008).

Sort every text's tokens rarest first. Two texts can reach a ROUGE-L F1 of t only if, from their first shared token,
both still have t / 2 of their combined length remaining. That token must therefore lie in a short prefix of each.

The number of pairs that share such a token by chance grows quadratically with the input. A bitmap filter (Sandes,
Teodoro and Melo, 2020), which is also exact, prunes them inside the join, before they are shuffled or written.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from replygate.operators.skew import lookup_join
from replygate.session import shuffle_partitions
from replygate.sources.workspace import materialize

# Keeps rounding from excluding a pair that lies exactly on the threshold.
EPSILON = 1e-9

# Every text has one of these ids, and null for the other.
_TEXT_ID_COLUMNS = ["asked_id", "stored_id"]
# Fields of the bitmap struct, 64 bits each.
_BITMAP_COLUMNS = ["a", "b", "c", "d"]


def min_jaccard_similarity(threshold: float) -> float:
    """Return a lower bound on the Jaccard similarity of the token multisets of a pair that meets the threshold."""
    return threshold / (2 - threshold) - EPSILON


def _explode_tokens(texts: DataFrame) -> DataFrame:
    """Return one row per token of each text. Each occurrence of a repeated token gets a distinct ``item``."""
    words = split("wording", " ")
    return (
        texts.select(
            *_TEXT_ID_COLUMNS, size(words).alias("size"), explode(words).alias("token")
        )
        .groupBy(*_TEXT_ID_COLUMNS, "size", "token")
        .count()
        .select(
            *_TEXT_ID_COLUMNS,
            "size",
            "token",
            explode(sequence(lit(1), "count")).alias("repeat"),
        )
        .select(
            *_TEXT_ID_COLUMNS,
            "size",
            xxhash64("token", "repeat").alias("item"),
            F.hash(*_TEXT_ID_COLUMNS).alias("text_hash"),
        )
    )


def _bitmap_signature() -> Column:
    """Build a text's XOR bitmap. Each item flips one bit, so Hamming distance is at most the number of differing items."""
    bit = expr("shiftleft(1L, int(item & 63))")
    field_index = pmod(shiftright("item", 6), lit(len(_BITMAP_COLUMNS)))
    masks = {
        name: when(field_index == i, bit).otherwise(0)
        for i, name in enumerate(_BITMAP_COLUMNS)
    }
    return struct(
        *[
            bit_xor(mask).over(Window.partitionBy(_TEXT_ID_COLUMNS)).alias(name)
            for name, mask in masks.items()
        ]
    )


def _select_prefixes(items: DataFrame, threshold: float) -> DataFrame:
    """Select each text's prefix of rare items. ``left`` counts the items from the current one to the most frequent."""
    frequency_window = Window.partitionBy(_TEXT_ID_COLUMNS).orderBy(
        desc("count"), "item"
    )
    return (
        lookup_join(
            items, items.groupBy("item").count(), ["item"], "inner", "text_hash"
        )
        .select(
            *_TEXT_ID_COLUMNS,
            "item",
            "size",
            row_number().over(frequency_window).alias("left"),
            _bitmap_signature().alias("bitmap"),
        )
        .filter(col("left") >= col("size") * min_jaccard_similarity(threshold))
    )


class CandidatePairs(NamedTuple):
    """Unexpanded pairs: ``meetings`` maps each ``asked_id`` to candidate groups, and ``members`` maps those to stored ids."""

    meetings: DataFrame
    members: DataFrame

    @property
    def _group(self) -> list[str]:
        return [name for name in self.members.columns if name != "stored_id"]

    def partners(self, queries: DataFrame) -> DataFrame:
        """Return each ``stored_id`` paired with any ``asked_id`` in ``queries``, without expanding the pairs."""
        groups = (
            self.meetings.join(queries, "asked_id", "left_semi")
            .select(self._group)
            .distinct()
        )
        return (
            lookup_join(self.members, groups, self._group, "left_semi", "stored_id")
            .select("stored_id")
            .distinct()
        )

    def counts(self, name: str) -> DataFrame:
        """Count the rows that expanding the pairs would produce, for each ``asked_id`` that has candidates."""
        return self.meetings.groupBy("asked_id").agg(F.sum("count").alias(name))

    def pairs(self, without: DataFrame | None = None) -> DataFrame:
        """Return the distinct pairs of ``asked_id`` and ``stored_id``, excluding any ``asked_id`` in ``without``."""
        candidate_groups = (
            self.meetings
            if without is None
            else self.meetings.join(without, "asked_id", "left_anti")
        )
        return (
            lookup_join(
                candidate_groups, self.members, self._group, "inner", "asked_id"
            )
            .select(_TEXT_ID_COLUMNS)
            .distinct()
        )


def _bundle_groups(groups: DataFrame) -> DataFrame:
    """Hash-bucket groups that differ only in their bitmap into at most one ``bundle`` per shuffle partition."""
    bucket = pmod(
        F.hash("stored_bitmap"), lit(shuffle_partitions(groups.sparkSession))
    ).alias("share")
    bucketed = groups.groupBy(*groups.drop("stored_bitmap", "count").columns, bucket)
    return bucketed.agg(
        collect_list(struct("stored_bitmap", "count")).alias("bundle")
    ).drop("share")


def join_candidates(
    queries: DataFrame,
    stored: DataFrame,
    condition: Column,
    bitmap_filter: Column | None = None,
) -> CandidatePairs:
    """Join query and stored rows on ``item`` and filter by ``condition``, where stored columns have a ``stored_`` prefix.

    The condition is evaluated once per group of equivalent stored rows, before expanding to its members. Any
    ``bitmap`` is ignored at that stage, and only the groups that pass are exploded to apply ``bitmap_filter``.
    """
    prefixed_columns = [
        name if name in ("stored_id", "item") else f"stored_{name}"
        for name in stored.columns
    ]
    members = materialize(stored.toDF(*prefixed_columns), "members")
    groups = members.groupBy(
        [name for name in members.columns if name != "stored_id"]
    ).count()
    if bitmap_filter is None:
        matched = lookup_join(queries, groups, ["item"], "inner", "asked_id").filter(
            condition
        )
    else:
        bundles = lookup_join(
            queries, _bundle_groups(groups), ["item"], "inner", "asked_id"
        ).filter(condition)
        matched = bundles.select("*", inline("bundle")).filter(bitmap_filter)
    return CandidatePairs(
        materialize(matched.select("asked_id", *groups.columns), "meetings"), members
    )


def find_prefix_candidates(
    queries: DataFrame, stored: DataFrame, threshold: float
) -> CandidatePairs:
    """Return candidate pairs that include every match. ``wording`` holds a text's tokens joined by single spaces.

    Texts that share only a template are never paired, however many there are.
    """
    texts = queries.select("asked_id", "wording").unionByName(
        stored.select("stored_id", "wording"), True
    )
    prefixes = materialize(
        _select_prefixes(materialize(_explode_tokens(texts), "items"), threshold),
        "prefixes",
    )
    combined_size = col("size") + col("stored_size")
    position_filter = (
        2 * least("left", "stored_left") >= threshold * combined_size - EPSILON
    )
    hamming_distance = sum(
        bit_count(col("bitmap")[name].bitwiseXOR(col("stored_bitmap")[name]))
        for name in _BITMAP_COLUMNS
    )
    bitmap_filter = hamming_distance <= (1 - threshold) * combined_size + EPSILON
    return join_candidates(
        prefixes.drop("stored_id").dropna(),
        prefixes.drop("asked_id").dropna(),
        position_filter,
        bitmap_filter,
    )
