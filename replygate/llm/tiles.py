"""Exact pairwise comparison within candidate groups, shared by the two similarity joins.

Each group is split into blocks of bounded size. A pair of blocks forms a tile, which is compared in a single task.
Instead of emitting pairs, a tile returns one row per linked member: its link count and the smallest id in its
connected component within the tile.

Large groups consist mostly of near-duplicates. Members within half the distance threshold of the group's centre form
its core and are all linked by the triangle inequality, so their links are counted without pairwise comparison.
"""

from collections.abc import Callable, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from replygate.llm.components import connected_components, local_connected_components
from replygate.llm.staging import save, materialize_result
from replygate.operators.skew import lookup_join

# Member roles. VISITOR-VISITOR and CORE-CORE pairs are never compared.
CORE, RESIDENT, VISITOR = range(3)


class Metric(Protocol):
    def linked(
        self, payloads: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the boolean adjacency matrix between the payloads at the ``left`` and ``right`` indices."""

    def centre(self, payloads: pa.Array) -> bytes:
        """Return a point that is close to most of the payloads."""

    def in_core(self, payloads: pa.Array, centre: bytes) -> np.ndarray:
        """Return a mask of the payloads close enough to ``centre`` to skip comparison with each other."""


def _prepare_large_groups(
    members: DataFrame,
    group_sizes: DataFrame,
    group_cols: Sequence[str],
    metric: Metric,
    core_roles: Sequence[int],
) -> DataFrame:
    """Return the members of the large groups, assigning the CORE role to eligible members near the centre.

    Each group is hashed into ``lots`` buckets, and its centre is estimated from the first bucket.
    """

    def compute_centre(bucket: pa.Table) -> pa.Table:
        centre = metric.centre(bucket["payload"].combine_chunks())
        return (
            bucket.select([*group_cols, "lots"])
            .slice(0, 1)
            .append_column("centre", pa.array([centre]))
        )

    def mark_core(bucket: pa.Table, centre: pa.Table) -> pa.Table:
        bucket, roles = bucket.drop(["lots", "lot"]), bucket["role"].to_numpy().copy()
        if len(bucket) and len(centre):
            is_near = metric.in_core(
                bucket["payload"].combine_chunks(), centre["centre"][0].as_py()
            )
            roles[is_near & np.isin(roles, core_roles)] = CORE
        return bucket.set_column(
            bucket.schema.get_field_index("role"), "role", pa.array(roles)
        )

    salted = lookup_join(members, group_sizes, group_cols, "inner", "id").withColumn(
        "lot", pmod(xxhash64("id"), "lots")
    )
    schema = group_sizes.withColumn("centre", lit(b"")).schema
    centres = save(
        salted.filter("lot = 0")
        .groupBy(*group_cols)
        .applyInArrow(compute_centre, schema),
        "centres",
    )
    centres = centres.withColumn("lot", explode(sequence(lit(0), col("lots") - 1)))
    cogrouped = salted.groupBy(*group_cols, "lot").cogroup(
        centres.groupBy(*group_cols, "lot")
    )
    return save(cogrouped.applyInArrow(mark_core, members.schema), "cores")


def _core_edges(members: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    core = members.filter(col("role") == CORE).select(*group_cols, "id", "copies")
    totals = core.groupBy(*group_cols).agg(
        F.sum("copies").alias("total"), F.min("id").alias("peer")
    )
    link_count = (col("total") - col("copies")).alias("links")
    return lookup_join(core, totals, group_cols, "inner", "id").select(
        "id", link_count, "peer"
    )


def _explode_to_tiles(members: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Replicate each member to every tile ``(low, high)`` that includes its ``block``. Block ids follow role order."""
    role = col("role")
    single_block = lit([0, 1, 0]).cast("array<long>")
    count_exprs = [
        ceil(F.sum(when(role == role_id, col("load")).otherwise(0)))
        for role_id in (CORE, RESIDENT, VISITOR)
    ]
    group_sizes = (
        members.groupBy(*group_cols)
        .agg(array(*count_exprs).alias("blocks"))
        .filter(col("blocks") != single_block)
    )

    block_counts = coalesce("blocks", single_block)
    role_ends = array(
        block_counts[0],
        block_counts[0] + block_counts[1],
        block_counts[0] + block_counts[1] + block_counts[2],
    )
    partner_start = when(role == CORE, role_ends[CORE]).otherwise(0)
    partner_stop = when(role == VISITOR, role_ends[RESIDENT]).otherwise(
        role_ends[VISITOR]
    )
    return (
        lookup_join(members, save(group_sizes, "blocks"), group_cols, "left", "id")
        .withColumn(
            "block", role_ends[role] - 1 - pmod(xxhash64("id"), block_counts[role])
        )
        .withColumn(
            "partner",
            explode(
                when(
                    partner_start < partner_stop,
                    sequence(partner_start, partner_stop - 1),
                )
            ),
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select(*group_cols, "low", "high", "block", "id", "copies", "payload")
    )


def link_within_groups(
    members: DataFrame,
    group_cols: Sequence[str],
    metric: Metric,
    split_fn: Callable[[DataFrame], DataFrame] | None = None,
    core_roles: Sequence[int] = (RESIDENT,),
) -> DataFrame:
    """Compare the members of each group and return ``(id, links, peer)`` rows.

    Summing ``links`` by ``id`` gives each member's link count. The ``(id, peer)`` edges have the same connected
    components as the full similarity graph.

    Besides ``group_cols``, ``members`` has the columns ``id``, ``copies`` (the number of rows it represents),
    ``payload``, ``load`` (the fraction of a block it occupies) and ``role`` (RESIDENT or VISITOR). Members of large
    groups first pass through ``split_fn``, which may reassign their groups and roles. Include VISITOR in
    ``core_roles`` only if no other group counts those members' links.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        ids, copies, blocks = (
            tile[name].to_numpy() for name in ("id", "copies", "block")
        )
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        left = np.flatnonzero(blocks == low)
        right = np.flatnonzero(blocks == high)
        adjacency = metric.linked(tile["payload"].combine_chunks(), left, right)
        rows, columns = np.nonzero(np.triu(adjacency, 1) if low == high else adjacency)
        left, right = left[rows], right[columns]
        link_counts = np.bincount(left, copies[right], len(ids)) + np.bincount(
            right, copies[left], len(ids)
        )
        component_ids = ids[local_connected_components(len(ids), left, right)]
        return pa.table(
            {"id": ids, "links": link_counts.astype(np.int64), "peer": component_ids}
        ).filter(link_counts > 0)

    def compare_members(df: DataFrame) -> DataFrame:
        tiles = _explode_to_tiles(df, group_cols).groupBy(*group_cols, "low", "high")
        return tiles.applyInArrow(compare_tile, "id long, links long, peer long")

    def find_large_groups(df: DataFrame) -> DataFrame:
        return save(
            df.groupBy(*group_cols)
            .agg(ceil(F.sum("load")).alias("lots"))
            .filter("lots > 2"),
            "large",
        )

    def build_links() -> DataFrame:
        staged = save(
            members.select(*group_cols, "id", "copies", "load", "role", "payload"),
            "members",
        )
        large_groups = find_large_groups(staged)
        if split_fn and not large_groups.isEmpty():
            members_to_split = lookup_join(
                staged, large_groups, group_cols, "left_semi", "id"
            )
            regrouped = materialize_result(
                members.sparkSession, "split", lambda: split_fn(members_to_split)
            )
            staged = lookup_join(
                staged, large_groups, group_cols, "left_anti", "id"
            ).unionByName(regrouped)
            large_groups = find_large_groups(regrouped)
        if large_groups.isEmpty():
            return compare_members(staged)
        large_group_members = _prepare_large_groups(
            staged, large_groups, group_cols, metric, core_roles
        )
        small_group_members = lookup_join(
            staged, large_groups, group_cols, "left_anti", "id"
        )
        return compare_members(
            small_group_members.unionByName(large_group_members)
        ).union(_core_edges(large_group_members, group_cols))

    return materialize_result(members.sparkSession, "links", build_links)


def propagate_to_duplicates(
    df: DataFrame, key_col: str, representatives: DataFrame, links: DataFrame
) -> DataFrame:
    """Assign each ``(key_col, digest)`` row the ``n_links`` and ``component`` of its representative.

    ``representatives`` has the columns ``(digest, id, copies)``. Exact duplicates count as linked to each other. A row
    with a null digest forms its own component.
    """
    components_by_digest = (
        representatives.select("digest", "id", "copies")
        .join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(connected_components(links), "id", "left")
        .select(
            "digest",
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
            coalesce("component", "id").alias("component"),
        )
        .filter("n_links > 0")
    )
    return lookup_join(
        df.select(key_col, "digest"), components_by_digest, ["digest"], "left", key_col
    ).select(
        key_col,
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("component", key_col).alias("component"),
    )
