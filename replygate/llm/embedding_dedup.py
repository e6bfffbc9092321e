"""Near-duplicate detection for embeddings, using an exact range join with pivot-based (Voronoi) partitioning.

For unit vectors, cosine similarity >= t is equivalent to Euclidean distance <= r = sqrt(2 - 2t). Each vector is
assigned to the cell of its nearest pivot as a resident. If it has a match in another cell, the triangle inequality
puts it within r of the boundary between the two cells. It is therefore replicated as a visitor to every such cell
with a lower index, so each matching pair is compared in exactly one cell.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exists,
    first,
    forall,
    least,
    lit,
    sha2,
    size,
    sqrt,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from replygate.llm.staging import save, materialize_result
from replygate.llm.tiles import (
    RESIDENT,
    VISITOR,
    link_within_groups,
    propagate_to_duplicates,
)
from replygate.operators.skew import lookup_join

_CELL_KEY = ("label", "dimensions", "cell")
# Boundary tolerance, much larger than any floating-point rounding error.
_EPSILON = 1e-6
# Number of vectors assigned to cells at a time. Limits the size of the vector-to-pivot distance matrix.
_ASSIGN_BATCH_SIZE = 512


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, scaling each by a power of two to avoid overflow or underflow on squaring."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class _CosineMetric:
    """Euclidean distance between L2-normalized vectors, with a radius derived from the cosine threshold."""

    threshold: float

    @property
    def radius(self) -> float:
        return math.sqrt(2 - 2 * self.threshold)

    def linked(
        self, vectors: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        matrix = _to_scaled_matrix(vectors)
        sq_norms = (matrix * matrix).sum(axis=1)
        return (
            matrix[left]
            @ matrix[right].T
            / np.sqrt(np.outer(sq_norms[left], sq_norms[right]))
            >= self.threshold
        )

    def centre(self, vectors: pa.Array) -> bytes:
        return np.median(_l2_normalize(_to_scaled_matrix(vectors)), axis=0).tobytes()

    def in_core(self, vectors: pa.Array, centre: bytes) -> np.ndarray:
        return (
            np.linalg.norm(
                _l2_normalize(_to_scaled_matrix(vectors)) - np.frombuffer(centre),
                axis=1,
            )
            < self.radius / 2 - _EPSILON
        )


def assign_cells(
    points: np.ndarray, pivots: np.ndarray, pivot_counts: np.ndarray, radius: float
) -> tuple[np.ndarray, ...]:
    """Return the point index, cell index and visitor flag of each cell assignment.

    Point ``i`` uses only the first ``pivot_counts[i]`` pivots.
    """
    pivot_idx = np.arange(len(pivots))
    sq_norms = (pivots * pivots).sum(axis=1)
    # Squared distances, omitting the point's squared norm because it is the same for every pivot.
    distances = np.where(
        pivot_idx < pivot_counts[:, None], sq_norms - 2 * points @ pivots.T, np.inf
    )
    nearest = distances.argmin(axis=1)
    pivot_distances = np.sqrt(
        np.maximum(
            sq_norms[nearest, None] + sq_norms - 2 * pivots[nearest] @ pivots.T, 0
        )
    )
    near_boundary = (
        distances - distances.min(axis=1, keepdims=True)
        <= 2 * radius * pivot_distances + _EPSILON
    )
    point_idx, cell_idx = np.nonzero(near_boundary & (pivot_idx <= nearest[:, None]))
    return point_idx, cell_idx, cell_idx != nearest[point_idx]


def _assign_cell_batches(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, radius: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dimensions in batch["dimensions"].unique().to_pylist():
            same_dim_rows = batch.filter(pc.equal(batch["dimensions"], dimensions))
            # Any point is a valid pivot, so pivots can be truncated or zero-padded to match the dimension.
            resized_pivots = np.pad(
                pivots[:, :dimensions],
                [(0, 0), (0, max(dimensions - pivots.shape[1], 0))],
            )
            for start in range(0, len(same_dim_rows), _ASSIGN_BATCH_SIZE):
                chunk = same_dim_rows.slice(start, _ASSIGN_BATCH_SIZE)
                points = _l2_normalize(_to_scaled_matrix(chunk["vector"]))
                point_idx, cell_idx, is_visitor = assign_cells(
                    points, resized_pivots, chunk["cells"].to_numpy(), radius
                )
                assignments = chunk.select(["id", "label", "dimensions"]).take(
                    point_idx
                )
                yield assignments.append_column(
                    "cell", pa.array(cell_idx)
                ).append_column("visitor", pa.array(is_visitor))


def _sample_pivots(distinct_vectors: DataFrame, num_pivots: int) -> np.ndarray:
    sample = (
        distinct_vectors.orderBy(xxhash64("id"), "id")
        .limit(num_pivots)
        .select("vector")
        .toArrow()["vector"]
    )
    pivots = np.zeros((len(sample), max(map(len, sample), default=0)))
    for i, vector in enumerate(sample):
        pivots[i, : len(vector)] = _l2_normalize(_to_scaled_matrix(pa.array([vector])))
    return pivots


def _with_digest(embeddings: DataFrame) -> DataFrame:
    """Deduplicate by id and add a digest of the label and vector. The digest is null if either is invalid."""
    vector, label = col("embedding"), col("label")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = label.isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    digest = when(is_valid, unhex(sha2(to_json(struct(label, vector)), 256)))
    row = struct(digest.alias("digest"), label, vector.alias("vector"))
    return (
        embeddings.filter(col("vec_id").isNotNull())
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(row).alias("row"))
        .select("vec_id", "row.*")
    )


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    max_pivots: int = 4096,
    block_rows: int = 1024,
) -> DataFrame:
    """Match rows ``(vec_id, embedding, label)`` with the same label and cosine similarity >= ``threshold``.

    Returns ``vec_id``, ``n_links`` (number of direct matches), ``component_id`` (smallest id in the connected
    component) and ``kept``. Similarity is computed in double precision. A label with n distinct vectors uses
    sqrt(n) / 4 pivots, and at most ``max_pivots`` are collected to the driver. Large cells are split into blocks of
    ``block_rows``. Neither setting affects the result.

    A vector has no matches if it is null, empty or all zeros, contains a null or non-finite value, or has no label.
    Vectors of different dimensions never match. Rows with a null id are dropped, and rows with the same id are
    deduplicated deterministically by content. Empty input returns no rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("The threshold must be a cosine.")

    def compute_duplicates() -> DataFrame:
        hashed_vectors = save(_with_digest(embeddings), "vectors")
        by_digest = hashed_vectors.dropna(subset="digest").groupBy("digest", "label")
        distinct_vectors = save(
            by_digest.agg(
                F.min("vec_id").alias("id"),
                count("*").alias("copies"),
                first("vector").alias("vector"),
            ),
            "originals",
        )
        num_cells = least(ceil(sqrt(count("*")) / 4), lit(max_pivots))
        cells_per_label = save(
            distinct_vectors.groupBy("label").agg(num_cells.alias("cells")), "labels"
        )
        pivots = _sample_pivots(
            distinct_vectors, cells_per_label.select(F.max("cells")).first()[0] or 0
        )

        vectors = distinct_vectors.select(
            "id", "label", "vector", size("vector").alias("dimensions")
        )
        assignments = lookup_join(
            vectors, cells_per_label, ["label"], "inner", "id"
        ).mapInArrow(
            partial(
                _assign_cell_batches,
                pivots=pivots,
                radius=_CosineMetric(threshold).radius,
            ),
            vectors.drop("vector").schema.add("cell", "long").add("visitor", "boolean"),
        )
        role = when(col("visitor"), VISITOR).otherwise(RESIDENT)
        members = assignments.withColumns({"role": role, "load": lit(1 / block_rows)})
        members = members.join(
            distinct_vectors.select(
                "id", "copies", col("vector").alias("payload")
            ).hint("merge"),
            "id",
        )
        return propagate_to_duplicates(
            hashed_vectors,
            "vec_id",
            distinct_vectors,
            link_within_groups(members, _CELL_KEY, _CosineMetric(threshold)),
        )

    return (
        materialize_result(
            embeddings.sparkSession, "embedding-duplicates", compute_duplicates
        )
        .withColumnRenamed("component", "component_id")
        .withColumn("kept", col("vec_id") == col("component_id"))
    )
