"""Compressed payloads for shuffling per-token and per-anchor records.

As individual Spark rows, these records would be several times the size of the corpus. Instead, each block of documents
packs all its records for a shard into one compressed payload (the ``parcel`` column). Results are returned to the
block in the same format.
"""

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from replygate.llm.arrays import sizes_to_offsets, radix_argsort

PAYLOAD_DDL = "shard int, block long, parcel binary"

_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int32(), "block": pa.int64(), "parcel": pa.binary()}
)
# Per-column header: row count, bytes per row and encoding.
_HEADER_FORMAT = "<IIB"
_INTEGERS, _GAPS, _BYTE_ROWS = range(3)


def pack_columns(*columns: np.ndarray) -> bytes:
    """Compress integer columns or byte matrices into one payload.

    Integer columns are delta-encoded if sorted, then split into byte planes.
    """
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = []
    for column in columns:
        if column.ndim == 2:
            encoding = _BYTE_ROWS
            width = column.shape[1]
            planes = [column]
        else:
            values = np.ascontiguousarray(column, "<i8")
            encoding = _GAPS if (values[1:] >= values[:-1]).all() else _INTEGERS
            values = np.diff(values, prepend=0) if encoding == _GAPS else values
            width = (int(values.view(np.uint64).max(initial=0)).bit_length() + 7) // 8
            planes = values.view(np.uint8).reshape(-1, 8).T[:width]
        chunks.append(
            compressor.compress(
                struct.pack(_HEADER_FORMAT, len(column), width, encoding)
            )
        )
        for plane in planes:
            chunks += [
                compressor.compress(plane.ravel()),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*chunks, compressor.flush()])


def unpack_columns(payload: bytes) -> list[np.ndarray]:
    """Decode the columns of a payload, returning all integer columns as int64."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(payload)
    offset = 0
    columns = []
    while offset < len(data):
        num_rows, width, encoding = struct.unpack_from(_HEADER_FORMAT, data, offset)
        offset += struct.calcsize(_HEADER_FORMAT)
        column_bytes = np.frombuffer(data, np.uint8, num_rows * width, offset)
        offset += num_rows * width
        if encoding == _BYTE_ROWS:
            columns.append(column_bytes.reshape(num_rows, width))
            continue
        values = np.zeros(num_rows, "<i8")
        for byte_index, plane in enumerate(column_bytes.reshape(width, num_rows)):
            values.view(np.uint8)[byte_index::8] = plane
        columns.append(values.cumsum() if encoding == _GAPS else values)
    return columns


def unpack_and_concat(payloads: Iterable[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the concatenated columns of one or more payloads with the same schema, and each payload's record count."""
    unpacked = [unpack_columns(payload) for payload in payloads]
    return [np.concatenate(arrays) for arrays in zip(*unpacked)], np.array(
        [len(arrays[0]) for arrays in unpacked]
    )


def iter_shard_indices(
    shards: np.ndarray, *sort_by: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-empty shard with its record indices, stably sorted by any ``sort_by`` columns."""
    order = radix_argsort(shards, *sort_by)
    offsets = sizes_to_offsets(np.bincount(shards.astype(np.int64)))
    for shard in np.flatnonzero(np.diff(offsets)).tolist():
        yield shard, order[offsets[shard] : offsets[shard + 1]]


def partition_block(
    block_id: int, shards: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    """Partition a block's records into one payload per non-empty shard."""
    return to_payload_batch(
        (shard, block_id, pack_columns(*[column[indices] for column in columns]))
        for shard, indices in iter_shard_indices(shards)
    )


def to_payload_batch(rows: Iterable[tuple[int, int, bytes]]) -> pa.RecordBatch:
    """Convert (shard, block, payload) tuples to a record batch matching ``PAYLOAD_DDL``."""
    return pa.RecordBatch.from_pylist(
        [dict(zip(_ARROW_SCHEMA.names, row)) for row in rows], _ARROW_SCHEMA
    )


def group_by_shard(payloads: DataFrame, shards: int) -> GroupedData:
    """Group payloads by shard, with one task per shard."""
    return payloads.repartitionById(shards, "shard").groupBy("shard")
