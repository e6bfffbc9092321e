"""Exact substring deduplication across documents, using suffix arrays (Lee et al., 2022).

The corpus is staged in blocks. Suffixes are partitioned by the anchor of their first window, so suffixes with
identical first windows land on the same shard. This takes three shuffle rounds:

1. Each block looks up which of its anchors occur in another document. Suffixes with other anchors are not duplicates.
2. Segments with shared anchors are sent to their shards. Each shard sorts its suffixes one bucket at a time and finds
   the windows whose run in the suffix array contains a smaller ``doc_id``.
3. Those duplicate windows are sent back to their source blocks and removed from the text.

Each block deduplicates its segments before sending them. To limit skew, the windows of a hot anchor are partitioned
individually by a hash of their full content.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from replygate.llm.arrays import (
    sizes_to_offsets,
    from_byte_view,
    byte_view,
    is_run_start,
    concat_ranges,
    radix_argsort,
    chunk_text_batches,
)
from replygate.llm.parcels import (
    PAYLOAD_DDL,
    partition_block,
    group_by_shard,
    pack_columns,
    to_payload_batch,
    unpack_columns,
    unpack_and_concat,
)
from replygate.llm.segments import (
    Segments,
    split_anchored_segments,
    hash_rows,
    find_first_occurrences,
    max_windows,
)
from replygate.llm.staging import (
    select_texts_with_id,
    count_required_partitions,
    save,
    materialize_result,
)
from replygate.llm.suffix_array import SuffixSorter
from replygate.sources.sizing import repartition_if_small

_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary"

# Anchor statuses returned to a block.
_UNIQUE, _SHARED, _HOT = range(3)
# Payload kinds returned to a block, in the order they are applied: duplicate windows found by a shard, then the single
# windows and whole segments that were deduplicated locally, each with a reference to the copy that was sent.
_JUDGED, _EQUAL_WINDOWS, _EQUAL_SEGMENTS = range(3)

# Approximate number of anchors that take as much space in a shard as one segment.
_ANCHORS_PER_SEGMENT = 12
_SUFFIXES_PER_BUCKET = 1 << 17


class _DocumentBlock:
    """A block of complete documents, concatenated into one byte array."""

    def __init__(self, row: dict, length: int):
        self.number, self.length = row["block"], length
        self.doc_ids, self.bounds, text = unpack_columns(row["parcel"])
        self.text = text.ravel()

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def by_anchor(self, shards: int) -> tuple[Segments, np.ndarray, np.ndarray]:
        """Return the segments, their sort order by anchor, and the sorted anchors (shard id, then 32 hash bits)."""
        segments = split_anchored_segments(self.text, self.bounds, self.length)
        anchors = (segments.keys % np.uint64(shards << 32)).astype(np.int64)
        order = radix_argsort(anchors)
        return segments, order, anchors[order]


def _make_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches, block_bytes):
        text, offsets = byte_view(chunk["text"])
        payload = pack_columns(chunk["doc_id"].to_numpy(), offsets, text[:, None])
        yield pa.record_batch({"bytes": [len(text)], "parcel": [payload]})


def _emit_anchor_requests(
    batches: Iterator[pa.RecordBatch], length: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_struct_array():
            block = _DocumentBlock(row.as_py(), length)
            segments, order, anchors = block.by_anchor(shards)
            doc_indices = block.document_at(segments.starts)[order]
            run_starts = np.flatnonzero(is_run_start(anchors))
            counts = np.diff(run_starts, append=len(order))
            in_multiple_docs = (
                doc_indices[run_starts] != doc_indices[run_starts + counts - 1]
            )
            yield partition_block(
                block.number,
                anchors[run_starts] >> 32,
                anchors[run_starts] & 0xFFFFFFFF,
                counts,
                in_multiple_docs,
            )


def _classify_anchors(requests: pa.Table, length: int, hot_threshold: int) -> pa.Table:
    (anchors, counts, in_multiple_docs), sizes = unpack_and_concat(
        requests["parcel"].to_pylist()
    )
    order = radix_argsort(anchors)
    anchors[order] = np.cumsum(is_run_start(anchors[order])) - 1
    is_shared = np.bincount(anchors, 1 + in_multiple_docs) > 1
    is_hot = np.bincount(anchors, counts) > hot_threshold
    status = np.where(is_shared, np.where(is_hot, _HOT, _SHARED), _UNIQUE)[anchors]

    offsets = sizes_to_offsets(sizes)
    responses = [pack_columns(status[start:stop]) for start, stop in pairwise(offsets)]
    segment_counts = np.add.reduceat(
        counts * np.choose(status, [0, 1, max_windows(length) // 2]), offsets[:-1]
    )
    return pa.table(
        {
            "shard": requests["shard"],
            "block": requests["block"],
            "parcel": responses,
            "segments": segment_counts,
        }
    )


def _with_kind(kind: int, payloads: pa.RecordBatch) -> pa.RecordBatch:
    return payloads.append_column("kind", pa.repeat(kind, len(payloads)))


def _partition_segments(
    block: _DocumentBlock, segments: Segments, is_hot: np.ndarray | None, shards: int
) -> Iterator[pa.RecordBatch]:
    """Deduplicate segments and yield shard payloads. ``is_hot`` is None for single windows split from hot segments."""
    rows = segments.contents(block.text, block.length)
    doc_ids = block.doc_ids[block.document_at(segments.starts)]
    first_indices = find_first_occurrences(rows, doc_ids)
    send_mask = first_indices == np.arange(len(first_indices))
    duplicate_refs = pack_columns(
        segments.starts[~send_mask],
        segments.windows[~send_mask],
        segments.starts[first_indices[~send_mask]],
    )
    kind = _EQUAL_WINDOWS if is_hot is None else _EQUAL_SEGMENTS
    yield _with_kind(
        kind,
        to_payload_batch(
            [(hash((block.number, kind)) % shards, block.number, duplicate_refs)]
        ),
    )

    if is_hot is None:
        keys = hash_rows(rows[send_mask])
    else:
        hot_indices = np.flatnonzero(send_mask & is_hot)
        for chunk in np.array_split(
            hot_indices, segments.windows[hot_indices].sum() // _SUFFIXES_PER_BUCKET + 1
        ):
            yield from _partition_segments(
                block, segments.take(chunk).split(1), None, shards
            )
        send_mask &= ~is_hot
        keys = segments.keys[send_mask]
    columns = (
        segments.starts[send_mask],
        segments.windows[send_mask],
        doc_ids[send_mask],
        rows[send_mask],
    )
    yield _with_kind(
        _JUDGED, partition_block(block.number, keys % np.uint64(shards), *columns)
    )


def _emit_segments(
    blocks: pa.Table, responses: pa.Table, length: int, anchor_shards: int, shards: int
) -> pa.Table:
    block = _DocumentBlock(blocks.to_pylist()[0], length)
    segments, order, anchors = block.by_anchor(anchor_shards)
    status = np.full(len(order), _UNIQUE)
    if len(responses):
        [anchor_status], _ = unpack_and_concat(
            responses.sort_by("shard")["parcel"].to_pylist()
        )
        status[order] = anchor_status[np.cumsum(is_run_start(anchors)) - 1]
    shared_indices = np.flatnonzero(status != _UNIQUE)
    chunks = np.array_split(
        shared_indices, len(shared_indices) // (4 * _SUFFIXES_PER_BUCKET) + 1
    )
    batches = [
        batch
        for chunk in chunks
        for batch in _partition_segments(
            block, segments.take(chunk), status[chunk] == _HOT, shards
        )
    ]
    return pa.Table.from_batches(batches)


def _min_doc_id_per_window(
    rows: np.ndarray, window_counts: np.ndarray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return, for each window of each segment, the smallest ``doc_id`` in its run of the suffix array."""
    width = rows.shape[1]
    sorter = SuffixSorter(rows.ravel())
    min_doc_ids = np.full((len(rows), max_windows(length)), np.iinfo(np.int64).max)
    for bucket in sorter.buckets(
        concat_ranges(np.arange(len(rows)) * width, window_counts), _SUFFIXES_PER_BUCKET
    ):
        row, window = np.divmod(bucket, width)
        run_start_mask = sorter.opens_prefix(bucket, length)
        min_doc_ids[row, window] = np.minimum.reduceat(
            doc_ids[row], np.flatnonzero(run_start_mask)
        )[run_start_mask.cumsum() - 1]
    return min_doc_ids


def _find_duplicate_windows(payloads: pa.Table, length: int) -> pa.Table:
    segment_payloads = payloads.filter(pc.field("kind") == _JUDGED)
    results = []
    if len(segment_payloads):
        (starts, window_counts, doc_ids, rows), sizes = unpack_and_concat(
            segment_payloads["parcel"].to_pylist()
        )
        first_indices = find_first_occurrences(rows, doc_ids)
        is_first = first_indices == np.arange(len(first_indices))
        min_doc_ids = _min_doc_id_per_window(
            rows[is_first], window_counts[is_first], doc_ids[is_first], length
        )
        inverse_indices = (is_first.cumsum() - 1)[first_indices]
        for block_id, (start, stop) in zip(
            segment_payloads["block"].to_pylist(), pairwise(sizes_to_offsets(sizes))
        ):
            row, window = np.nonzero(
                min_doc_ids[inverse_indices[start:stop]] < doc_ids[start:stop, None]
            )
            results.append(
                (
                    segment_payloads["shard"][0].as_py(),
                    block_id,
                    pack_columns(starts[start + row] + window),
                )
            )
    passthrough = payloads.filter(pc.field("kind") != _JUDGED)
    return pa.concat_tables(
        [passthrough, pa.table(_with_kind(_JUDGED, to_payload_batch(results)))],
        promote_options="default",
    )


def _duplicate_window_mask(block: _DocumentBlock, duplicates: pa.Table) -> np.ndarray:
    """Return a mask of the positions whose window also occurs in a document with a smaller id."""
    is_duplicate = np.zeros(len(block.text), bool)
    for row in duplicates.sort_by("kind").to_pylist():
        if row["kind"] == _JUDGED:
            is_duplicate[unpack_columns(row["parcel"])[0]] = True
        else:
            starts, window_counts, ref_starts = unpack_columns(row["parcel"])
            in_later_doc = (
                block.doc_ids[block.document_at(starts)]
                > block.doc_ids[block.document_at(ref_starts)]
            )
            is_duplicate[concat_ranges(starts, window_counts)] = is_duplicate[
                concat_ranges(ref_starts, window_counts)
            ] | np.repeat(in_later_doc, window_counts)
    return is_duplicate


def _remove_duplicate_spans(
    blocks: pa.Table, duplicates: pa.Table, length: int
) -> pa.Table:
    block = _DocumentBlock(blocks.to_pylist()[0], length)
    starts, stops = (
        np.flatnonzero(
            np.diff(_duplicate_window_mask(block, duplicates), prepend=False)
        )
        .reshape(-1, 2)
        .T
    )
    stops = stops + length - 1
    doc_indices = block.document_at(starts)
    is_span_start = is_run_start(doc_indices)
    is_span_start[1:] |= starts[1:] > stops[:-1]
    starts = starts[is_span_start]
    stops = stops[np.roll(is_span_start, -1)]
    doc_indices = doc_indices[is_span_start]

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, stops]).ravel(), [len(block.text)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    sizes = np.diff(block.bounds)
    doc_starts = block.bounds[doc_indices]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, stops - doc_starts], ["start", "stop"]
    )
    span_offsets = np.searchsorted(doc_indices, np.arange(len(sizes) + 1))
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": sizes,
            "removed": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": from_byte_view(
                block.text[keep_mask],
                block.bounds - sizes_to_offsets(stops - starts)[span_offsets],
            ),
        }
    )


def remove_duplicate_substrings(
    documents: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 4 << 20,
    shard_segments: int = 1 << 17,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Returns one row per document with ``doc_id``, ``n_bytes``, ``removed`` (maximal spans, as ``start`` and ``stop``
    byte offsets) and ``kept`` (the remaining UTF-8 bytes; a removal may split a multi-byte character). Substrings are
    matched against the original input and never cross document boundaries. ``block_bytes`` and ``shard_segments``
    control task size and do not affect the result.

    Null text is treated as empty. Duplicates within a document, or between rows with the same id, are retained. Rows
    with a null id are dropped. Empty input returns no rows.
    """
    if min_bytes < 8:
        raise ValueError("A repeat must be at least 8 bytes long.")
    texts = repartition_if_small(select_texts_with_id(documents))
    blocks = texts.mapInArrow(
        partial(_make_blocks, block_bytes=block_bytes), "bytes long, parcel binary"
    )
    blocks = save(blocks.withColumn("block", monotonically_increasing_id()), "blocks")

    def cogroup_with_blocks(payloads: DataFrame):
        return blocks.groupBy("block").cogroup(payloads.groupBy("block"))

    def find_duplicates() -> DataFrame:
        segment_bytes = max_windows(min_bytes) // 2
        anchor_shards = count_required_partitions(
            blocks, "bytes", shard_segments * _ANCHORS_PER_SEGMENT * segment_bytes
        )
        requests = blocks.mapInArrow(
            partial(_emit_anchor_requests, length=min_bytes, shards=anchor_shards),
            PAYLOAD_DDL,
        )
        responses = group_by_shard(requests, anchor_shards).applyInArrow(
            lambda payloads: _classify_anchors(
                payloads, min_bytes, shard_segments // 4
            ),
            f"{PAYLOAD_DDL}, segments long",
        )
        responses = save(responses, "anchors")

        shards = count_required_partitions(responses, "segments", shard_segments)
        segment_payloads = cogroup_with_blocks(responses).applyInArrow(
            lambda block, payloads: _emit_segments(
                block, payloads, min_bytes, anchor_shards, shards
            ),
            f"{PAYLOAD_DDL}, kind long",
        )
        return group_by_shard(segment_payloads, shards).applyInArrow(
            lambda payloads: _find_duplicate_windows(payloads, min_bytes),
            segment_payloads.schema,
        )

    duplicates = materialize_result(documents.sparkSession, "repeats", find_duplicates)
    return cogroup_with_blocks(duplicates).applyInArrow(
        lambda block, payloads: _remove_duplicate_spans(block, payloads, min_bytes),
        _RESULT_SCHEMA,
    )
