"""Vectorized executor-side hashing and MinHash bucket keys."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from replygate.functions.text import TokenLists, tokenize_batch


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function (Steele, Lea and Flood, 2014) to unsigned 64-bit integers."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _hash_token_occurrences(token_lists: TokenLists) -> np.ndarray:
    """Return one hash per token, grouped by text. Each occurrence of a word within a text hashes differently."""
    word_hashes = np.array(
        [zlib.crc32(word.encode()) for word in token_lists.words.to_pylist()], np.int64
    )
    text_indices = np.repeat(np.arange(len(token_lists.sizes)), token_lists.sizes)
    sorted_keys = np.sort(text_indices << 32 | word_hashes[token_lists.flat()])
    occurrence_indices = np.arange(len(sorted_keys)) - np.searchsorted(
        sorted_keys, sorted_keys
    )
    return splitmix64(
        (occurrence_indices << 32 | sorted_keys & 0xFFFFFFFF).view(np.uint64)
    )


def minhash_buckets(text: Column | str, bands: int, rows: int) -> Column:
    """Return one MinHash LSH bucket key per band (Broder, 1997). The text must contain at least one token.

    Two texts whose token multisets have Jaccard similarity J collide in a given band with probability J ** rows.
    """

    @arrow_udf("array<bigint>")
    def bucket_keys(batch: pa.Array) -> pa.Array:
        [token_lists] = tokenize_batch(batch)
        hashes = _hash_token_occurrences(token_lists)
        starts = token_lists.sizes.cumsum() - token_lists.sizes
        # Each odd multiplier defines a different pseudorandom permutation of the hashes.
        multipliers = splitmix64(
            np.arange(1, bands * rows + 1, dtype=np.uint64)
        ).reshape(bands, rows) | np.uint64(1)
        buckets = [
            sum(np.minimum.reduceat(hashes * multiplier, starts) for multiplier in band)
            for band in multipliers
        ]
        flat_keys = np.stack(buckets, axis=1).view(np.int64).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(flat_keys) + 1, bands, dtype=np.int32), flat_keys
        )

    return bucket_keys(text)
