"""Similarity self-join of documents on the Jaccard similarity of their word n-grams.

Documents with identical shingle sets are deduplicated first. An LSH forest assigns the rest to candidate groups, and
every edge is then verified against the full shingle sets. Large groups are first split into subgroups that no edge can
span. Only candidate texts are compared, and document pairs are never materialized as rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from replygate.llm.arrays import chunk_text_batches
from replygate.llm.components import connected_components
from replygate.llm.lsh_forest import LSHForest, find_candidate_edges
from replygate.llm.regrouping import split_groups
from replygate.llm.shingles import intersection_sizes, shingle_sets
from replygate.llm.staging import (
    select_texts_with_id,
    filter_by_doc_ids,
    save,
    materialize_result,
)
from replygate.llm.tiles import (
    RESIDENT,
    VISITOR,
    link_within_groups,
    propagate_to_duplicates,
)
from replygate.sources.sizing import repartition_if_small

_CHUNK_BYTES = 2 << 20
# When sizing blocks, a document counts as one row per this many shingles, with a minimum of one row.
_SHINGLES_PER_ROW = 512


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], words: int, forest: LSHForest
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
        sets = shingle_sets(chunk["text"], words)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "version": chunk["version"],
                "digest": pa.array(
                    [
                        xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                        for shingles in sets
                    ],
                    pa.binary(),
                ),
                "shingles": pa.array(map(len, sets), pa.int64()),
                "signature": pa.array(map(forest.signature, sets), pa.binary()),
            }
        )


def _pairwise_jaccard(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    intersections = intersection_sizes(left, right)
    return intersections / (
        np.add.outer(list(map(len, left)), list(map(len, right))) - intersections
    )


@dataclass(frozen=True)
class _JaccardMetric:
    """Jaccard metric over texts, used when every edge must be counted."""

    threshold: float
    words: int

    def linked(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        sets = shingle_sets(texts, self.words)
        return (
            _pairwise_jaccard([sets[i] for i in left], [sets[i] for i in right])
            >= self.threshold
        )

    def centre(self, texts: pa.Array) -> bytes:
        shingles, doc_counts = np.unique(
            np.concatenate(shingle_sets(texts, self.words)), return_counts=True
        )
        return shingles[2 * doc_counts > len(texts)].tobytes()

    def _closeness(self, texts: pa.Array, centre: bytes) -> np.ndarray:
        return _pairwise_jaccard(
            shingle_sets(texts, self.words), [np.frombuffer(centre, np.uint64)]
        ).ravel()

    def in_core(self, texts: pa.Array, centre: bytes) -> np.ndarray:
        return self._closeness(texts, centre) > (1 + self.threshold) / 2


class _JaccardClusterMetric(_JaccardMetric):
    """Clustering-only metric. The centre is a group member, so its matches share its cluster and form the core."""

    def centre(self, texts: pa.Array) -> bytes:
        nearest_idx = self._closeness(texts, super().centre(texts)).argmax()
        return shingle_sets(texts.slice(nearest_idx, 1), self.words)[0].tobytes()

    def in_core(self, texts: pa.Array, centre: bytes) -> np.ndarray:
        return self._closeness(texts, centre) >= self.threshold


def _similarity_join(
    documents: DataFrame, metric: _JaccardMetric, forest: LSHForest, block_rows: int
) -> DataFrame:
    if not 0 < metric.threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    texts_df = select_texts_with_id(documents).withColumn("version", xxhash64("text"))

    def build_clusters() -> DataFrame:
        signatures_df = repartition_if_small(texts_df).mapInArrow(
            partial(_compute_signatures, words=metric.words, forest=forest),
            "doc_id long, version long, digest binary, shingles long, signature binary",
        )
        max_version_row = F.max(
            struct("version", "digest", "shingles", "signature")
        ).alias("row")
        signatures_df = save(
            signatures_df.groupBy("doc_id")
            .agg(max_version_row)
            .select("doc_id", "row.*"),
            "signatures",
        )
        min_id_row = F.min(
            struct(col("doc_id").alias("id"), "version", "shingles", "signature")
        ).alias("row")
        deduplicated_df = (
            signatures_df.dropna(subset="digest")
            .groupBy("digest")
            .agg(min_id_row, count("*").alias("copies"))
        )
        canonical_df = save(
            deduplicated_df.select("digest", "copies", "row.*"), "originals"
        )

        components_df = connected_components(
            find_candidate_edges(
                canonical_df.select("id", "signature"), forest, metric.threshold
            )
        )
        block_fraction = least(
            greatest(col("shingles") / _SHINGLES_PER_ROW, lit(1.0)) / block_rows,
            lit(1.0),
        )
        members_df = (
            components_df.select(
                explode(array("id", "component")).alias("id"), "component"
            )
            .distinct()
            .join(
                canonical_df.select(
                    "id", "version", "copies", block_fraction.alias("load")
                ),
                "id",
            )
            .join(texts_df.toDF("id", "payload", "version"), ["id", "version"])
            .dropDuplicates(["id", "version"])
            .withColumn("role", lit(RESIDENT))
        )
        split_fn = partial(split_groups, threshold=metric.threshold, words=metric.words)
        links_df = link_within_groups(
            members_df, ["component"], metric, split_fn, core_roles=(RESIDENT, VISITOR)
        )
        return propagate_to_duplicates(signatures_df, "doc_id", canonical_df, links_df)

    return materialize_result(
        documents.sparkSession, "jaccard-classes", build_clusters
    ).select(
        "doc_id",
        col("component").alias("class_id"),
        "n_links",
        (col("doc_id") == col("component")).alias("kept"),
    )


def find_jaccard_clusters(
    documents: DataFrame,
    threshold: float = 0.8,
    words: int = 5,
    forest: LSHForest = LSHForest(),
    block_rows: int = 1024,
) -> DataFrame:
    """Cluster documents whose sets of ``words``-grams have a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``class_id`` (the smallest id in the connected component), ``n_links`` (the number of direct
    matches) and ``kept``. Text is lower-cased and split on ASCII whitespace. There are no false positives, and each
    true match is found with probability at least the forest's recall. Large groups are compared in blocks of
    ``block_rows``, which does not affect the result.

    A text with fewer than ``words`` words is a single n-gram. Null or blank texts match nothing. Rows with a null id
    are dropped, and rows with the same id are deduplicated deterministically by content. Empty input returns no rows.
    """
    return _similarity_join(
        documents, _JaccardMetric(threshold, words), forest, block_rows
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    words: int = 5,
    forest: LSHForest = LSHForest(),
    block_rows: int = 1024,
) -> DataFrame:
    """Return the documents that ``find_jaccard_clusters`` marks as ``kept``, with all their columns.

    Edges are not counted, which saves comparisons.
    """
    return filter_by_doc_ids(
        documents,
        _similarity_join(
            documents, _JaccardClusterMetric(threshold, words), forest, block_rows
        ).filter("kept"),
    )
