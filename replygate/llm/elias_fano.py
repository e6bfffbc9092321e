"""Bit-packed integers and Elias-Fano sequences with vectorized random access to the encoded data."""

from collections.abc import Iterator

import numpy as np

from replygate.llm.arrays import sizes_to_offsets

_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_BYTE_MSB_MASK = np.uint64(0x8080808080808080)
# Lookup table of set-bit positions for each byte value.
_SELECT_IN_BYTE = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), kind="stable"
).ravel()


def pack_integers(values: np.ndarray, width: int | None = None) -> bytes:
    """Serialize a (count, width) header followed by the low ``width`` bits of each value.

    ``width`` must be at most 63 and defaults to the bit length of the largest value.
    """
    width = int(values.max(initial=0)).bit_length() if width is None else width
    raw_bytes = values.astype("<u8" if width > 8 else "u1")[:, None].view(np.uint8)
    packed = np.packbits(
        np.unpackbits(raw_bytes, axis=1, count=width, bitorder="little"),
        bitorder="little",
    ).tobytes()
    return np.array([len(values), width], "<i8").tobytes() + packed.ljust(
        8 * (len(values) * width // 64 + 2), b"\0"
    )


class PackedIntegers:
    """A view of the ``pack_integers`` output at the start of a buffer of 64-bit words."""

    def __init__(self, words: np.ndarray):
        self.count, self.width = map(int, words[:2])
        self.words = words[2 : 4 + self.count * self.width // 64]

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        word_idx = bit_offsets >> 6
        shift = (bit_offsets & 63).view(np.uint64)
        unmasked = (
            self.words.take(word_idx) >> shift
            | self.words[1:].take(word_idx) << 64 - shift
        )
        return unmasked.view(np.int64) & (1 << self.width) - 1


def read_packed(words: np.ndarray) -> Iterator[PackedIntegers]:
    """Yield the packed arrays stored consecutively in ``words``."""
    while len(words):
        yield (array := PackedIntegers(words))
        words = words[2 + len(array.words) :]


def encode_monotone(values: np.ndarray) -> bytes:
    """Elias-Fano encode a non-empty sequence sorted in ascending order.

    Low bits are bit-packed and high bits are unary-coded, using about 2 + log2(mean gap) bits per value.
    """
    width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
    unary = np.zeros(len(values) + (int(values[-1]) >> width) + 2, np.uint8)
    unary[(values >> width) + np.arange(1, len(values) + 1)] = 1
    return pack_integers(values, width) + pack_integers(unary, 1)


class MonotoneSequence:
    """A view of ``encode_monotone`` output. Only two rank counts per word of high bits are held in memory."""

    def __init__(self, arrays: Iterator[PackedIntegers]):
        self.low, self.unary = next(arrays), next(arrays)
        popcounts = np.bitwise_count(self.unary.words)
        self._before = {
            1: sizes_to_offsets(popcounts),
            0: sizes_to_offsets(64 - popcounts),
        }

    def _select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of ``bit`` in the unary bit vector for each zero-based rank (Vigna, 2008)."""
        word_idx = np.searchsorted(self._before[bit], ranks, side="right") - 1
        word = self.unary.words[word_idx] if bit else ~self.unary.words[word_idx]
        rank_in_word = (ranks - self._before[bit][word_idx]).view(np.uint64)
        prefix_sums = (
            np.bitwise_count(word.view(np.uint8)).view(np.uint64) * _BYTE_LSB_MASK
        )
        shift = (
            np.bitwise_count(
                (rank_in_word * _BYTE_LSB_MASK | _BYTE_MSB_MASK) - prefix_sums
                & _BYTE_MSB_MASK
            )
            << 3
        )
        lookup_idx = (
            (word >> shift & 0xFF) * 8
            + rank_in_word
            - (prefix_sums << 8 >> shift & 0xFF)
        )
        return word_idx * 64 + shift + _SELECT_IN_BYTE[lookup_idx.view(np.int64)]

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._select(1, indices) - indices - 1) << self.low.width | self.low[
            indices
        ]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        max_zero_rank = self.unary.count - self.low.count - 1
        high_bits = targets >> self.low.width
        start, end = (
            self._select(0, rank) - rank
            for rank in np.minimum([high_bits, high_bits + 1], max_zero_rank)
        )
        low_bits = targets & (1 << self.low.width) - 1
        # Binary search the bucket of values with the same high bits. Most targets need only the last few steps.
        bucket_sizes = end - start
        for power in reversed(range(int(bucket_sizes.max(initial=0)).bit_length())):
            active = np.flatnonzero(bucket_sizes >= 1 << power)
            next_start = np.minimum(start[active] + (1 << power), end[active])
            below_target = np.flatnonzero(self.low[next_start - 1] < low_bits[active])
            start[active[below_target]] = next_start[below_target]
        return start, (start < end) & (self.low[start] == low_bits)
