"""Split large groups of Jaccard candidates using prefix filtering, without losing any matching pair.

A passage shared by many documents connects them into one group, even if few are near-duplicates. Rank each member's
n shingles from most to least frequent within its group. If two members share c shingles, the rarest of these has a
rank r of at least c in both. Their similarity is therefore at most r / n for each, and at most r / (2n - r) for the
shorter (Xiao, Wang, Lin and Yu, 2008). Members are connected only by shingles where both bounds meet the threshold.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, row_number, when

from replygate.llm.arrays import chunk_text_batches
from replygate.llm.components import connected_components
from replygate.llm.shingles import shingle_sets
from replygate.llm.staging import save, materialize_result
from replygate.llm.tiles import RESIDENT, VISITOR
from replygate.operators.skew import lookup_join
from replygate.sources.sizing import repartition_if_small

_CHUNK_BYTES = 1 << 20


def _build_postings(
    batches: Iterator[pa.RecordBatch], words: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per member and shingle. Hashes are XORed with the component id to keep groups separate."""
    for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
        sets = shingle_sets(chunk["text"], words)
        sizes = np.array(list(map(len, sets)))
        shingles = np.concatenate(sets).view(np.int64) ^ chunk[
            "component"
        ].to_numpy().repeat(sizes)
        ids = chunk["id"].to_numpy().repeat(sizes)
        yield pa.record_batch(
            {"id": ids, "size": sizes.repeat(sizes), "shingle": shingles}
        )


def _prefix_shingles(members: DataFrame, threshold: float, words: int) -> DataFrame:
    """Return ``(id, shingle, leads)`` for shared shingles in the probing prefix, where r / n meets the threshold.

    ``leads`` flags those also in the indexing prefix, where r / (2n - r) meets the threshold.
    """
    texts = repartition_if_small(
        members.select("id", "component", col("payload").alias("text"))
    )
    postings = save(
        texts.mapInArrow(
            partial(_build_postings, words=words), "id long, size long, shingle long"
        ),
        "postings",
    )
    shared_shingles = save(
        postings.groupBy("shingle").count().filter("count > 1"), "frequencies"
    )
    rank, size = col("rank"), col("size")
    return (
        lookup_join(postings, shared_shingles, ["shingle"], "inner", "id")
        .withColumn(
            "rank",
            row_number().over(
                Window.partitionBy("id").orderBy(desc("count"), "shingle")
            ),
        )
        .filter(rank / size >= threshold)
        .select("id", "shingle", (rank / (2 * size - rank) >= threshold).alias("leads"))
    )


def split_groups(members: DataFrame, threshold: float, words: int) -> DataFrame:
    """Split each ``component`` into smaller components while keeping every matching pair together.

    Members with no possible match are dropped. Those without a shared shingle in their indexing prefix cannot match
    each other and get the ``VISITOR`` role. Other columns are unchanged.
    """
    prefixes = materialize_result(
        members.sparkSession,
        "rare-shingles",
        lambda: _prefix_shingles(members, threshold, words),
    )
    shingle_groups = prefixes.groupBy("shingle").agg(
        F.min("id").alias("peer"), (F.max("leads") & (count("*") > 1)).alias("ties")
    )
    candidates = lookup_join(
        prefixes,
        save(shingle_groups.filter("ties").drop("ties"), "knots"),
        ["shingle"],
        "inner",
        "id",
    )
    edges = save(
        candidates.groupBy("id", "peer").agg(F.max("leads").alias("leads")), "ties"
    )
    assignments = (
        edges.groupBy("id")
        .agg(when(F.max("leads"), RESIDENT).otherwise(VISITOR).alias("role"))
        .join(connected_components(edges), "id", "left")
        .withColumn("component", coalesce("component", "id"))
    )
    return members.drop("component", "role").join(assignments, "id")
