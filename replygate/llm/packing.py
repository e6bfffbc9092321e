"""Pack documents into training sequences with roughly equal compute cost.

With attention masked between documents, a segment of n tokens costs n + attention * n * n. Segments are assigned
longest first, each to the lowest-cost sequence with enough remaining capacity (Graham, 1969). Documents are first
hash-partitioned into pools of bounded size, which mixes the sources and lets each pool be packed independently.
"""

import heapq
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from replygate.llm.arrays import sizes_to_offsets, from_byte_view
from replygate.llm.staging import select_texts_with_id, count_required_partitions
from replygate.llm.token_ids import TokenEncoder

_SEGMENTS_SCHEMA = "doc_id long, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"
# Per-document overhead on top of the text size, so that a pool of empty documents is also bounded.
_ROW_BYTES = 64


class PackedSegment(NamedTuple):
    document: int
    start: int
    length: int
    sequence: int
    offset: int


def assign_to_sequences(
    lengths: list[int], capacity: int, attention: float
) -> list[PackedSegment]:
    """Pack documents of the given lengths into the minimum number of sequences.

    A document is split only when it fits in no sequence. The emptiest sequence is then filled and the remainder is
    requeued.
    """
    pending = [(-length, document, 0) for document, length in enumerate(lengths)]
    heapq.heapify(pending)
    # Two min-heaps: available sequences by cost, and sequences that were too full when last tried by tokens used.
    # Deferred sequences become available again as segments get shorter.
    available = [(0.0, sequence, 0) for sequence in range(-(-sum(lengths) // capacity))]
    deferred = []
    segments = []
    while pending:
        neg_length, document, start = heapq.heappop(pending)
        length = min(-neg_length, capacity)
        while deferred and deferred[0][0] + length <= capacity:
            used, cost, sequence = heapq.heappop(deferred)
            heapq.heappush(available, (cost, sequence, used))
        while available and available[0][2] + length > capacity:
            cost, sequence, used = heapq.heappop(available)
            heapq.heappush(deferred, (used, cost, sequence))
        if available:
            cost, sequence, used = heapq.heappop(available)
        else:
            used, cost, sequence = heapq.heappop(deferred)
            length = capacity - used

        segments.append(PackedSegment(document, start, length, sequence, used))
        if length < -neg_length:
            heapq.heappush(pending, (neg_length + length, document, start + length))
        if used + length < capacity:
            heapq.heappush(
                available,
                (cost + length + attention * length * length, sequence, used + length),
            )
    return segments


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | Path,
    eos_token_id: int,
    capacity: int = 2048,
    attention: float = 1 / 6144,
    pool_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and pack the ids into sequences of at most ``capacity`` tokens.

    Returns one row per segment with ``doc_id``, ``doc_tokens``, ``start`` (within the document), ``length``,
    ``sequence_id``, ``offset`` (within the sequence) and ``ids`` (little-endian uint32). Each pool holds about
    ``pool_bytes`` of text, and its total padding is less than one sequence. The default ``attention`` suits a model
    with a hidden size of 1,024. The tokenizer file is read on the driver. The result is deterministic regardless of
    input partitioning.

    Null text is treated as empty and yields only the EOS token. Rows with a null id are dropped. Duplicate rows, such
    as copies from source mixing, are each packed. Ties in length are broken by id. Empty input returns no rows.
    """
    texts = select_texts_with_id(documents)
    num_pools = count_required_partitions(
        texts, octet_length("text") + _ROW_BYTES, pool_bytes
    )
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def pack_pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool = pa.concat_batches(list(batches)).sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        )
        token_ids, doc_offsets = TokenEncoder(tokenizer_broadcast.value).encode(
            pool["text"]
        )
        token_ids = np.insert(token_ids, doc_offsets[1:], eos_token_id).astype(
            "<u4", copy=False
        )
        lengths = np.diff(doc_offsets) + 1
        document, start, length, sequence, offset = np.array(
            sorted(assign_to_sequences(lengths.tolist(), capacity, attention))
        ).T
        yield pa.record_batch(
            {
                "doc_id": pool["doc_id"].take(document),
                "doc_tokens": lengths[document],
                "start": start,
                "length": length,
                "sequence_id": sequence * num_pools + pool["pool"][0].as_py(),
                "offset": offset,
                "ids": from_byte_view(
                    token_ids.view(np.uint8),
                    sizes_to_offsets(length) * token_ids.itemsize,
                ),
            }
        )

    pooled = texts.withColumn("pool", pmod(xxhash64("doc_id"), num_pools).cast("int"))
    return (
        pooled.repartitionById(num_pools, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, _SEGMENTS_SCHEMA)
    )


def assemble_sequences(segments: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its unpadded ``ids`` and the segment ``lengths`` for the attention mask."""
    sorted_segments = array_sort(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    return (
        segments.groupBy("sequence_id")
        .agg(sorted_segments)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.length").alias("lengths"),
        )
    )
