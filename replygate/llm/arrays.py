"""Small NumPy and Arrow helpers for use inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches evenly, between rows, into parts whose ``text`` holds about ``chunk_bytes`` at most."""
    for batch in filter(len, batches):
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1, dtype=np.int64)
        parts = -(-int(ends[-1]) // chunk_bytes)
        cuts = np.unique(
            np.searchsorted(ends, np.linspace(0, ends[-1], parts + 1), side="right")
        )
        for start, stop in pairwise(cuts):
            yield batch.slice(start, stop - start)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and the bounds between them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_byte_view(
    data: np.ndarray, bounds: np.ndarray, kind: pa.DataType = pa.binary()
) -> pa.Array:
    """The inverse of ``byte_view``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(bounds) - 1, buffers)


def uint64_view(data: np.ndarray, kind: str) -> np.ndarray:
    """The 64-bit word that starts at each byte, without a copy. The last seven bytes start none."""
    return np.ndarray(len(data) - 7, kind, data, strides=(1,))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where runs of these sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for each pair, one after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    opens = np.zeros(len(columns[0]), bool)
    opens[:1] = True
    for column in columns:
        opens[1:] |= column[1:] != column[:-1]
    return opens


def radix_argsort(*columns: np.ndarray) -> np.ndarray:
    """The stable lexicographic order of columns of unsigned integers.

    NumPy sorts values several times faster than it sorts indices. So this is a radix sort with digits as wide as
    fit into one word beside the row number.
    """
    rows = np.arange(len(columns[0]), dtype=np.uint64)
    row_bits = len(rows).bit_length()
    digits, room = [], 0
    for column in reversed(columns):
        column = column.astype(np.uint64)
        bits = int(column.max(initial=0)).bit_length()
        while bits:
            if not room:
                digits.append(np.zeros_like(rows))
                room = 64 - row_bits
            taken = min(bits, room)
            digits[-1] |= column << (64 - room)
            column >>= taken
            bits, room = bits - taken, room - taken

    order = rows.view(np.int64)
    for digit in digits:
        order = order[
            (np.sort(digit[order] | rows) & ((1 << row_bits) - 1)).view(np.int64)
        ]
    return order
