"""Build sets of word n-grams (shingles) as 64-bit hashes and compute their exact pairwise intersection sizes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from replygate.functions.hashing import splitmix64
from replygate.llm.arrays import (
    sizes_to_offsets,
    byte_view,
    is_run_start,
    concat_ranges,
    uint64_view,
)

# Shingles shared by at most this many pairs of sets are counted pair by pair; the rest use matrix multiplication.
_SMALL_PAIR_COUNT = 256
# Number of pairs and of matrix columns held in memory per batch.
_PAIR_BATCH_SIZE = 1 << 20
_COLUMN_BATCH_SIZE = 2048


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts, split on ASCII whitespace, and return the word hashes and each text's offsets into them."""
    data, text_offsets = byte_view(
        pc.binary_join_element_wise(pc.utf8_lower(texts), " " * 8, "")
    )
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    # Hash words in 8-byte chunks, mixing each with the number of bytes remaining in its word.
    chunk_counts = (ends - starts + 7) // 8
    chunk_starts = np.repeat(starts, chunk_counts) + 8 * concat_ranges(0, chunk_counts)
    remaining_bytes = (np.repeat(ends, chunk_counts) - chunk_starts).astype(np.uint64)
    hashes = splitmix64(
        splitmix64(
            uint64_view(data, "<u8")[chunk_starts]
            << 8 * (8 - np.minimum(remaining_bytes, 8))
        )
        + remaining_bytes
    )
    return np.add.reduceat(
        hashes, sizes_to_offsets(chunk_counts)[:-1]
    ), np.searchsorted(starts, text_offsets)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, with ``words`` words per shingle.

    A text with fewer words yields a single shingle, and a blank text yields none.
    """
    word_hashes, text_offsets = _hash_words(texts)
    multipliers = splitmix64(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    sets = []
    for start, stop in pairwise(text_offsets):
        shingles = (
            np.correlate(word_hashes[start:stop], multipliers[: stop - start])
            if stop > start
            else word_hashes[:0]
        )
        shingles = np.sort(splitmix64(shingles))
        sets.append(shingles[is_run_start(shingles)])
    return sets


class _InvertedIndex:
    """Mapping from each shingle to the indices of the sets that contain it."""

    def __init__(self, sets: list[np.ndarray]):
        shingles = np.concatenate([np.empty(0, np.uint64), *sets])
        order = np.argsort(shingles, kind="stable")
        self.sets = len(sets)
        self.holders = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
        self.starts = np.flatnonzero(is_run_start(shingles[order]))
        self.counts = np.diff(self.starts, append=len(order))
        self.shingles = shingles[order[self.starts]]

    def of(self, shingle_indices: np.ndarray) -> np.ndarray:
        return self.holders[
            concat_ranges(self.starts[shingle_indices], self.counts[shingle_indices])
        ]

    def matrix(self, shingle_indices: np.ndarray) -> np.ndarray:
        incidence = np.zeros((self.sets, len(shingle_indices)), np.float32)
        incidence[
            self.of(shingle_indices),
            np.repeat(np.arange(len(shingle_indices)), self.counts[shingle_indices]),
        ] = 1
        return incidence


def intersection_sizes(
    left_sets: list[np.ndarray], right_sets: list[np.ndarray]
) -> np.ndarray:
    """Return a matrix of shared shingle counts for every pair of left and right sets."""
    left = _InvertedIndex(left_sets)
    right = _InvertedIndex(right_sets)
    _, left_indices, right_indices = np.intersect1d(
        left.shingles, right.shingles, assume_unique=True, return_indices=True
    )
    pair_counts = left.counts[left_indices] * right.counts[right_indices]
    overlaps = np.zeros((left.sets, right.sets), np.int64)

    rare = np.flatnonzero(pair_counts <= _SMALL_PAIR_COUNT)
    for batch in np.array_split(rare, pair_counts[rare].sum() // _PAIR_BATCH_SIZE + 1):
        repeated_right = np.repeat(
            right_indices[batch], left.counts[left_indices[batch]]
        )
        flat_indices = np.repeat(
            left.of(left_indices[batch]), right.counts[repeated_right]
        ) * right.sets + right.of(repeated_right)
        overlaps += np.bincount(flat_indices, minlength=overlaps.size).reshape(
            overlaps.shape
        )

    frequent = np.flatnonzero(pair_counts > _SMALL_PAIR_COUNT)
    for start in range(0, len(frequent), _COLUMN_BATCH_SIZE):
        batch = frequent[start : start + _COLUMN_BATCH_SIZE]
        overlaps += (
            left.matrix(left_indices[batch]) @ right.matrix(right_indices[batch]).T
        ).astype(np.int64)
    return overlaps
