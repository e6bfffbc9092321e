"""Batched longest common subsequence (LCS) over pairs of token lists, for use on executors.

Implements the bit-vector algorithm of Crochemore, Iliopoulos, Pinzon and Reid (2001). One text of each pair maps to
the bits of an integer that encodes a full row of the LCS table: a bit is zero where the row's value increases. Each
token of the other text advances one row. Pairs of similar size are packed into *lanes* of a single large integer,
so one Python iteration advances them all.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import numpy as np

from replygate.functions.text import TokenLists

# Alignment status of a reference (human answer) token against the reply.
ABSENT, OUT_OF_ORDER, MATCHED = 0, 1, 2

# Limits on memory usage: LCS table cells per group of pairs, and token comparisons per chunk.
_GROUP_CELLS = 1 << 26
_COMPARISONS = 1 << 20

_MIRRORED_BYTES = bytes(int(f"{byte:08b}"[::-1], 2) for byte in range(256))


def _bits_to_int(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little"), "little")


def _group_pairs_by_shape(heights: np.ndarray, widths: np.ndarray) -> list[np.ndarray]:
    """Group pair indices by similar LCS table shape, skipping pairs where either side is empty."""
    cell_counts = heights * widths
    width_buckets = np.ceil(2 * np.log2(widths // 8 + 1))
    pair_indices = np.lexsort((heights, width_buckets))
    pair_indices = pair_indices[cell_counts[pair_indices] > 0]
    group_keys = [
        width_buckets[pair_indices],
        np.floor(np.log2(heights[pair_indices])),
        cell_counts[pair_indices].cumsum() // _GROUP_CELLS,
    ]
    group_starts = np.flatnonzero(np.diff(group_keys, prepend=-1).any(axis=0))
    return np.split(pair_indices, group_starts)[1:]


class _BitLanes:
    """A group of pairs packed into bit lanes. Each lane starts with a guard bit that absorbs incoming carries."""

    def __init__(
        self,
        row_tokens: TokenLists,
        column_tokens: TokenLists,
        pair_indices: np.ndarray,
    ):
        self.width = column_tokens.sizes[pair_indices].max().item() // 8 * 8 + 8
        self.steps = row_tokens.padded(
            pair_indices, np.arange(row_tokens.sizes[pair_indices].max()), filler=-1
        ).T
        self.tokens = column_tokens.padded(
            pair_indices, np.arange(-1, self.width - 1), filler=-2
        )
        self.ones = _bits_to_int(self.tokens >= 0)

    def matches(self) -> Iterator[int]:
        """Yield one bitmask per step, marking the positions in each lane that match that step's token."""
        chunk_size = _COMPARISONS // self.tokens.size + 1
        for start in range(0, len(self.steps), chunk_size):
            is_match = np.equal(
                self.steps[start : start + chunk_size, :, None], self.tokens, order="C"
            )
            for packed_mask in np.packbits(is_match, bitorder="little").reshape(
                len(is_match), -1
            ):
                yield int.from_bytes(packed_mask, "little")

    def next_row(self, row: int, match_mask: int) -> int:
        matched_bits = row & match_mask
        return ((row + matched_bits) | (row ^ matched_bits)) & self.ones

    def as_bytes(self, bits: int) -> bytes:
        return bits.to_bytes(self.tokens.size // 8, "little")

    def mirrored(self, bits: int) -> int:
        return int.from_bytes(self.as_bytes(bits).translate(_MIRRORED_BYTES), "big")

    def bits_set(self, rows: list[int]) -> np.ndarray:
        """Count the set bits (popcount) in each lane of each row."""
        lanes = np.frombuffer(b"".join(map(self.as_bytes, rows)), np.uint8).reshape(
            len(rows), len(self.tokens), -1
        )
        return np.einsum("rlb->rl", np.bitwise_count(lanes), dtype=np.int32)


def lengths(left: TokenLists, right: TokenLists) -> np.ndarray:
    """Compute the LCS length of each pair, iterating over the shorter text."""
    swap_mask = left.sizes > right.sizes
    shorter = left.replaced(swap_mask, right)
    longer = right.replaced(swap_mask, left)
    lcs_lengths = np.zeros(len(swap_mask), np.int32)
    for pair_indices in _group_pairs_by_shape(shorter.sizes, longer.sizes):
        lanes = _BitLanes(shorter, longer, pair_indices)
        last_row = reduce(lanes.next_row, lanes.matches(), lanes.ones)
        lcs_lengths[pair_indices] = lanes.bits_set([last_row ^ lanes.ones])[0]
    return lcs_lengths


def _backtrack(lanes: _BitLanes, match_masks: list[int]) -> np.ndarray:
    """Return a boolean (step, lane) mask of the tokens in the selected LCS.

    Working backwards from the last step, each lane drops trailing tokens until one matches or the row value
    increases at that position; a match is added to the LCS. With the bits reversed, that position is the lane's
    lowest set bit, so a single subtraction finds it in all lanes.
    """
    rows = list(accumulate(match_masks, lanes.next_row, initial=lanes.ones))
    low_bits = _bits_to_int(np.arange(lanes.tokens.size) % lanes.width == 0)
    guard_bits = lanes.mirrored(low_bits)
    remaining = lanes.mirrored(lanes.ones)
    selected = []
    for match_mask, row in zip(
        map(lanes.mirrored, reversed(match_masks)), reversed(rows)
    ):
        candidates = (
            match_mask | lanes.mirrored(row ^ lanes.ones)
        ) & remaining | guard_bits
        scanned_mask = candidates ^ (candidates - low_bits)
        stop_bits = scanned_mask & candidates
        selected.append(stop_bits & match_mask)
        remaining ^= remaining & (scanned_mask ^ stop_bits | selected[-1])
    return lanes.bits_set(selected)[::-1, ::-1] > 0


def align_tokens(reference: TokenLists, reply: TokenLists) -> np.ndarray:
    """Label each reference token as ABSENT, OUT_OF_ORDER or MATCHED, flattened across answers in input order."""
    statuses = np.full(reference.sizes.sum(), ABSENT, np.int8)
    starts = reference.sizes.cumsum() - reference.sizes
    for pair_indices in _group_pairs_by_shape(reference.sizes, reply.sizes):
        lanes = _BitLanes(reference, reply, pair_indices)
        match_masks = list(lanes.matches())
        for status, mask in (
            (OUT_OF_ORDER, lanes.bits_set(match_masks) > 0),
            (MATCHED, _backtrack(lanes, match_masks)),
        ):
            step_indices, lane_indices = np.nonzero(mask)
            statuses[starts[pair_indices][lane_indices] + step_indices] = status
    return statuses
