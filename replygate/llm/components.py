"""Distributed connected components for edge lists of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    when,
)

from replygate.llm.staging import save, materialize_result
from replygate.operators.skew import lookup_join


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's component, for nodes 0 to ``num_nodes`` - 1."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch's edges into star graphs to shorten paths before shuffling."""
    for batch in batches:
        ids, endpoints = np.unique(
            np.concatenate([batch["id"], batch["peer"]]), return_inverse=True
        )
        parents = ids[local_connected_components(len(ids), *endpoints.reshape(2, -1))]
        yield pa.record_batch(
            {"id": ids[ids != parents], "parent": parents[ids != parents]}
        )


def _hook_trees(nodes: DataFrame) -> DataFrame:
    """Run one hooking round: if a node and one of its parents point to different nodes, relink both to the smaller."""
    pointers = nodes.select(
        col("id").alias("parent"), array_min("parents").alias("theirs")
    )
    edges = nodes.select(
        "id", array_min("parents").alias("own"), explode("parents").alias("parent")
    )
    grandparent = coalesce("theirs", "parent")
    changed = col("own") != grandparent
    ids_to_update = when(changed, array("id", greatest("own", grandparent))).otherwise(
        array("id")
    )
    return (
        lookup_join(edges, pointers, ["parent"], "left", "id")
        .select(
            explode(ids_to_update).alias("node"),
            least("own", grandparent).alias("parent"),
            changed.alias("moved"),
        )
        .groupBy(col("node").alias("id"))
        .agg(collect_set("parent").alias("parents"), F.max("moved").alias("moved"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component)`` from edges ``(id, peer)``, labelling each component with its smallest node id.

    The smallest node of each component is omitted. Each round hooks trees together, halves their height and is
    checkpointed. Rounds repeat until convergence.
    """

    def run_until_converged() -> DataFrame:
        star_edges = edges.select("id", "peer").mapInArrow(
            _contract_edges, "id long, parent long"
        )
        nodes = save(
            star_edges.groupBy("id").agg(collect_set("parent").alias("parents")),
            "stars",
        )
        while True:
            nodes = save(_hook_trees(nodes), "hooked")
            if nodes.filter("moved").isEmpty():
                return nodes.select("id", array_min("parents").alias("component"))

    return materialize_result(edges.sparkSession, "components", run_until_converged)
