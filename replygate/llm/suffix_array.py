"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), run in memory within one task.

Only a sample of the suffixes is fully ranked: those whose position modulo the period is in the cover. For any two
positions, some common shift smaller than the period moves both onto sampled positions. Two suffixes that match for a
full period can therefore be ordered by comparing two ranks, regardless of the length of their common prefix, so each
bucket can be sorted independently.
"""

from collections.abc import Callable, Iterator

import numpy as np

from replygate.llm.arrays import radix_argsort, uint64_view

PERIOD = 32
# Every residue modulo the period is the difference of two of these values.
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)

_IS_SAMPLED = np.isin(np.arange(2 * PERIOD) % PERIOD, DIFFERENCE_COVER)
_SAMPLED_AFTER = np.lib.stride_tricks.sliding_window_view(_IS_SAMPLED, PERIOD)[:PERIOD]
# For each pair of residues, the smallest shift that moves both into the cover.
_COMMON_SHIFT = (_SAMPLED_AFTER[:, None] & _SAMPLED_AFTER).argmax(axis=2)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))


class _PartiallySortedSuffixes:
    """Suffixes in sorted order, except within groups that are still tied."""

    def __init__(self, positions: np.ndarray, words: np.ndarray):
        self.positions = positions.copy()
        self.opens = np.zeros(len(positions) + 1, bool)
        self.opens[[0, -1]] = True
        for offset in range(0, PERIOD, 8):
            self.refine(
                lambda tied_positions, _: words[tied_positions + offset].astype(
                    np.uint64
                )
            )

    def refine(self, key_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> bool:
        """Sort each tied group by ``key_fn(positions, group_ids)``. Return False if there were no ties."""
        tied_indices = np.flatnonzero(~(self.opens[:-1] & self.opens[1:]))
        if len(tied_indices):
            tied_positions = self.positions[tied_indices]
            group_ids = np.cumsum(self.opens[tied_indices]) - 1
            keys = key_fn(tied_positions, group_ids)
            order = radix_argsort(group_ids, keys)
            self.positions[tied_indices], keys = tied_positions[order], keys[order]
            self.opens[tied_indices[1:]] |= keys[1:] != keys[:-1]
        return bool(len(tied_indices))


class SuffixSorter:
    """Sorts any subset of the suffixes of a byte array. Stores the text plus 7 ranks per 32 bytes."""

    def __init__(self, text: np.ndarray):
        self.size = len(text)
        self.words = uint64_view(
            np.concatenate([text, np.zeros(PERIOD + 8, np.uint8)]), ">u8"
        )
        sample_positions = (
            np.arange(0, self.size, PERIOD)[:, None] + DIFFERENCE_COVER
        ).ravel()
        self.ranks = np.zeros(len(sample_positions), np.int64)

        # Prefix doubling stays within the sample, because each step is a multiple of the period.
        sample, step = (
            _PartiallySortedSuffixes(
                sample_positions[sample_positions < self.size], self.words
            ),
            PERIOD,
        )
        while True:
            self.ranks[self._slot(sample.positions)] = np.cumsum(sample.opens[:-1])
            if not sample.refine(
                lambda tied_positions, _: self._rank_after(tied_positions, step)
            ):
                break
            step *= 2

    @staticmethod
    def _slot(positions: np.ndarray) -> np.ndarray:
        return (
            positions // PERIOD * len(DIFFERENCE_COVER)
            + _COVER_INDEX[positions % PERIOD]
        )

    def _rank_after(self, positions: np.ndarray, shift: np.ndarray | int) -> np.ndarray:
        """Rank the sampled suffixes at ``positions + shift``. Suffixes that end sooner sort first, by length."""
        ranks = self.ranks.take(self._slot(positions + shift), mode="clip")
        return np.where(
            positions + shift < self.size, self.size + ranks, self.size - positions
        )

    def _side_of_pivot(
        self, tied_positions: np.ndarray, group_ids: np.ndarray
    ) -> np.ndarray:
        """Return quicksort partition keys for all groups: 0, 1 or 2 for below, at or above the middle suffix."""
        sizes = np.bincount(group_ids)
        pivots = tied_positions[sizes.cumsum() - sizes // 2 - 1][group_ids]
        shift = _COMMON_SHIFT[tied_positions % PERIOD, pivots % PERIOD]
        return (
            np.sign(
                self._rank_after(tied_positions, shift)
                - self._rank_after(pivots, shift)
            )
            + 1
        )

    def buckets(self, positions: np.ndarray, bucket_size: int) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``positions`` in buckets. Suffixes with the same 8-byte prefix share a bucket."""
        num_buckets = len(positions) // bucket_size + 1
        sample_keys = np.sort(
            self.words[positions[:: max(bucket_size // 64, 1)]].astype(np.uint64)
        )
        splitters = sample_keys[
            len(sample_keys) * np.arange(1, num_buckets) // num_buckets
        ]
        bucket_ids = np.empty(len(positions), np.min_scalar_type(num_buckets))
        for start in range(0, len(positions), bucket_size):
            chunk = slice(start, start + bucket_size)
            bucket_ids[chunk] = np.searchsorted(
                splitters, self.words[positions[chunk]].astype(np.uint64)
            )

        for bucket_id in range(num_buckets):
            bucket = _PartiallySortedSuffixes(
                positions[bucket_ids == bucket_id], self.words
            )
            while bucket.refine(self._side_of_pivot):
                pass
            yield bucket.positions

    def opens_prefix(self, bucket: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the sorted suffixes whose first ``length`` bytes differ from the previous suffix's.

        Requires ``length >= 8`` and suffixes of at least ``length`` bytes.
        """
        match_indices = np.arange(1, len(bucket))
        for offset in [*range(0, length - 8, 8), length - 8]:
            match_indices = match_indices[
                self.words[bucket[match_indices] + offset]
                == self.words[bucket[match_indices - 1] + offset]
            ]
        run_start_mask = np.ones(len(bucket), bool)
        run_start_mask[match_indices] = False
        return run_start_mask
