"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005).

Each tree assigns every set a label of ``depth`` MinHash digits and is stored as a sorted list of labels. A trie node
is then a contiguous range of labels with a common prefix, so the forest can be represented by the common prefix lengths
of adjacent labels. This takes one row per label, regardless of how many sets fall into the same node.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, lit, unhex

from replygate.functions.hashing import splitmix64
from replygate.llm.arrays import byte_view
from replygate.llm.staging import save

# ``shared`` is the common prefix length of ``id`` and its neighbour ``peer``.
# Rows with a non-null ``label`` mark partition boundaries instead.
_NEIGHBOURS_DDL = "id long, peer long, tree long, shared long, label binary"
_NEIGHBOURS_SCHEMA = pa.schema(
    dict.fromkeys(["id", "peer", "tree", "shared"], pa.int64()) | {"label": pa.binary()}
)
_HASH_BATCH_SIZE = 512


def _neighbours(
    batches: Iterator[pa.RecordBatch], shortest: int
) -> Iterator[pa.RecordBatch]:
    """Yield adjacent pairs of sorted labels with a common prefix of at least ``shortest`` digits.

    Also yields the first and last label of the partition.
    """
    first_row = last_row = None
    for batch in filter(len, batches):
        if first_row is None:
            first_row = batch.slice(0, 1)
        else:
            batch = pa.concat_batches([last_row, batch])
        last_row = batch.slice(len(batch) - 1)
        ids = batch["id"].to_numpy()
        labels = byte_view(batch["label"])[0].reshape(len(batch), -1)
        prefix_lengths = (
            np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(axis=1) - 1
        )
        indices = np.flatnonzero(prefix_lengths >= shortest)
        columns = [
            ids[indices],
            ids[indices + 1],
            labels[indices, 0].astype(np.int64),
            prefix_lengths[indices],
            pa.nulls(len(indices), pa.binary()),
        ]
        yield pa.record_batch(columns, _NEIGHBOURS_SCHEMA)
    if first_row is not None:
        yield pa.RecordBatch.from_pylist(
            first_row.to_pylist() + last_row.to_pylist(), _NEIGHBOURS_SCHEMA
        )


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest with at most 256 ``trees``.

    A pair at the similarity threshold is found with probability ``recall``; more similar pairs are more likely found.
    """

    trees: int = 32
    depth: int = 10
    recall: float = 0.9999

    @cached_property
    def _orders(self) -> np.ndarray:
        # Each odd multiplier defines a pseudorandom permutation of the hashes.
        return splitmix64(
            np.arange(1, self.trees * self.depth + 1, dtype=np.uint64)
        ).astype(np.uint32) | np.uint32(1)

    def signature(self, shingles: np.ndarray) -> bytes:
        """Return a set's MinHash signature: its labels for all trees, concatenated with one byte per digit."""
        min_hashes = np.full(len(self._orders), 0xFFFFFFFF, np.uint32)
        for start in range(0, len(shingles), _HASH_BATCH_SIZE):
            chunk = shingles[start : start + _HASH_BATCH_SIZE, None].astype(
                np.uint32
            ) | np.uint32(1)
            min_hashes = np.minimum(min_hashes, (chunk * self._orders).min(axis=0))
        return splitmix64(min_hashes.astype(np.uint64)).astype(np.uint8).tobytes()

    def _reaches_recall(self, depths: list[int], threshold: float) -> bool:
        return math.prod(1 - threshold**depth for depth in depths) <= 1 - self.recall

    def shortest_prefix(self, threshold: float) -> int:
        """Return the largest uniform depth that meets the target recall. No tree uses a shorter prefix."""
        for depth in range(self.depth, 0, -1):
            if self._reaches_recall([depth] * self.trees, threshold):
                return depth
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {self.recall} at similarity {threshold}."
        )

    def prefix_depths(
        self, match_counts: Mapping[tuple[int, int], int], threshold: float
    ) -> list[int]:
        """Return the required prefix length for each tree, given neighbour counts by tree and exact prefix length.

        Starting from full labels, greedily shorten the prefix that adds the fewest matches until the target recall is
        met. A tree with a node skewed by boilerplate therefore keeps a longer prefix.
        """
        depths = [self.depth] * self.trees
        min_depth = self.shortest_prefix(threshold)
        while not self._reaches_recall(depths, threshold):
            eligible_trees = [
                tree for tree, depth in enumerate(depths) if depth > min_depth
            ]
            depths[
                min(
                    eligible_trees,
                    key=lambda tree: (
                        match_counts.get((tree, depths[tree] - 1), 0),
                        -depths[tree],
                    ),
                )
            ] -= 1
        return depths


def find_candidate_edges(
    signatures_df: DataFrame, forest: LSHForest, threshold: float
) -> DataFrame:
    """Given ``(id, signature)`` rows, return ``(id, peer)`` edges that chain together sets with a matching prefix."""
    tree = col("tree")
    label = concat(
        unhex(F.hex(tree)),
        col("signature").substr(tree * forest.depth + 1, lit(forest.depth)),
    )
    labels_df = signatures_df.withColumn(
        "tree", explode(lit(list(range(forest.trees))))
    ).select(label.alias("label"), "id")

    find_neighbours = partial(_neighbours, shortest=forest.shortest_prefix(threshold))
    sorted_df = labels_df.repartitionByRange("label", "id").sortWithinPartitions(
        "label", "id"
    )
    local_neighbours_df = save(
        sorted_df.mapInArrow(find_neighbours, _NEIGHBOURS_DDL), "forest"
    )
    # The first and last label of each partition are enough to connect nodes that span partitions.
    boundaries_df = (
        local_neighbours_df.dropna(subset="label")
        .select("label", "id")
        .repartition(1)
        .sortWithinPartitions("label", "id")
    )
    neighbours_df = local_neighbours_df.unionByName(
        boundaries_df.mapInArrow(find_neighbours, _NEIGHBOURS_DDL)
    ).filter("id != peer")

    counts = neighbours_df.groupBy("tree", "shared").count().collect()
    depths = forest.prefix_depths(
        {(tree, prefix_length): count for tree, prefix_length, count in counts},
        threshold,
    )
    return neighbours_df.filter(col("shared") >= lit(depths)[col("tree")]).select(
        "id", "peer"
    )
