"""Split text into segments so that identical windows can be shuffled to the same task.

A window is the fixed-length substring at a given position. Its anchor is the minimum hash over its shorter k-grams
(winnowing; Schleimer, Wilkerson and Aiken, 2003), so identical windows have the same anchor regardless of position.
A segment is a run of consecutive windows that share an anchor, typically about ten.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from replygate.functions.hashing import splitmix64
from replygate.llm.arrays import is_run_start, concat_ranges

# Windows hashed per batch, sized to fit in the CPU cache.
_HASH_BATCH_SIZE = 1 << 15
_HASH_MULTIPLIERS = splitmix64(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the span that each result covers."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:], span.bit_length())
        span += step
    return values


def max_windows(length: int) -> int:
    """Return the maximum number of windows per segment for the given window length."""
    return length * 3 // 8 + 1


class Segments(NamedTuple):
    starts: np.ndarray
    windows: np.ndarray
    keys: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "Segments":
        return Segments(self.starts[indexer], self.windows[indexer], self.keys[indexer])

    def split(self, window_limit: int) -> "Segments":
        """Split segments so that each has at most ``window_limit`` windows."""
        split_counts = -(-self.windows // window_limit)
        repeated = self.take(np.repeat(np.arange(len(split_counts)), split_counts))
        offsets = concat_ranges(0, split_counts) * window_limit
        return Segments(
            repeated.starts + offsets,
            np.minimum(repeated.windows - offsets, window_limit),
            repeated.keys,
        )

    def contents(self, text: np.ndarray, length: int) -> np.ndarray:
        """Return each segment's bytes as a fixed-width row.

        Rows are terminated with a 1 and zero-padded, so two rows are equal exactly when their segments' bytes are.
        """
        width = length + max_windows(length)
        sizes = self.windows + length - 1
        padded = np.concatenate([text, np.zeros(width, np.uint8)])
        rows = np.lib.stride_tricks.sliding_window_view(padded, width)[self.starts]
        rows *= np.tri(width, k=-1, dtype=np.uint8)[sizes]
        rows[np.arange(len(rows)), sizes] = 1
        return rows


def split_anchored_segments(
    text: np.ndarray, doc_offsets: np.ndarray, length: int
) -> Segments:
    """Group windows into segments keyed by anchor, excluding windows that cross a boundary in ``doc_offsets``."""
    num_windows = max(len(text) - length + 1, 0)
    window_limit = max_windows(length)
    is_boundary = np.zeros(len(text) + 1, bool)
    is_boundary[doc_offsets] = is_boundary[np.maximum(doc_offsets - length + 1, 0)] = (
        True
    )

    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for offset in range(0, num_windows, _HASH_BATCH_SIZE):
        batch = text[offset : offset + _HASH_BATCH_SIZE + length - 1].astype(np.uint64)
        hashes = _sliding_reduce(
            batch,
            length - window_limit + 1,
            lambda left, right, level: left * _HASH_MULTIPLIERS[level] + right,
        )
        min_hashes = _sliding_reduce(
            hashes * _HASH_MULTIPLIERS[0],
            window_limit,
            lambda left, right, _: np.minimum(left, right),
        )
        run_starts = np.flatnonzero(
            is_run_start(min_hashes) | is_boundary[offset : offset + len(min_hashes)]
        )
        starts.append(run_starts + offset)
        anchors.append(min_hashes[run_starts])

    starts = np.concatenate(starts)
    segments = Segments(
        starts, np.diff(starts, append=num_windows), splitmix64(np.concatenate(anchors))
    )
    doc_ends = np.repeat(doc_offsets[1:], np.diff(np.searchsorted(starts, doc_offsets)))
    return segments.take(starts + length <= doc_ends).split(window_limit)


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Hash each row of a byte matrix."""
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes = hashes * _HASH_MULTIPLIERS[0] + column
    return splitmix64(hashes)


def find_first_occurrences(rows: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Map each byte row to the index of an identical row with the lowest doc id. Duplicates map to the same index."""
    values = pa.Array.from_buffers(
        pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(rows.ravel())]
    )
    encoded = values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    candidate_indices = np.flatnonzero(doc_ids == min_doc_ids[codes])
    canonical_indices = np.empty(len(min_doc_ids), np.int64)
    canonical_indices[codes[candidate_indices]] = candidate_indices
    return canonical_indices[codes]
