"""An n-gram trie with Elias-Fano encoded levels (Pibiri and Venturini, 2017), stored in one memory-mapped file.

Each level lists the children of every node in the previous level, sorted by word id. Pointers hold the offset of each
node's first child. Word ids are stored as offsets from the last value before their context's range. Both pointers and
stored ids are therefore monotone and can be Elias-Fano encoded, so a child lookup takes one successor search.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

from replygate.llm.arrays import sizes_to_offsets, is_run_start
from replygate.llm.elias_fano import (
    MonotoneSequence,
    PackedIntegers,
    encode_monotone,
    pack_integers,
    read_packed,
)

MISSING = -1
# Searches per batch, sized to fit in the CPU cache.
_SEARCH_BATCH_SIZE = 1 << 14


def encode_level(
    parent_count: int, parents: np.ndarray, words: np.ndarray, *values: np.ndarray
) -> bytes:
    """Encode a trie level with optional integer value columns.

    Nodes must be sorted by parent and word id. Word ids start at 1.
    """
    child_counts = np.bincount(parents, minlength=parent_count)
    pointers = sizes_to_offsets(child_counts)
    last_words = np.concatenate([[0], words])[pointers[1:]] * (child_counts > 0)
    monotone_ids = np.concatenate([[0], sizes_to_offsets(last_words)[parents] + words])
    column_header = pack_integers(np.arange(len(values)))
    return b"".join(
        [
            encode_monotone(pointers),
            encode_monotone(monotone_ids),
            column_header,
            *map(pack_integers, values),
        ]
    )


class TrieLevel:
    def __init__(self, arrays: Iterator[PackedIntegers]):
        self.pointers = MonotoneSequence(arrays)
        self.words = MonotoneSequence(arrays)
        self.values = [next(arrays) for _ in range(next(arrays).count)]

    def _search(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        run_starts = is_run_start(parents)
        start = self.pointers[parents[run_starts]]
        stop = self.pointers[parents[run_starts] + 1]
        run_ids = run_starts.cumsum() - 1
        positions, is_match = self.words.successor(self.words[start][run_ids] + words)
        return np.where(
            is_match & (positions > start[run_ids]) & (positions <= stop[run_ids]),
            positions - 1,
            MISSING,
        )

    def find(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child node for each (parent, word) pair, or MISSING. Sorted queries share much of the work."""
        run_starts = is_run_start(parents, words)
        parents = parents[run_starts].astype(np.int64)
        words = words[run_starts].astype(np.int64)
        nodes = np.full(len(parents), MISSING)
        valid_indices = np.flatnonzero(parents != MISSING)
        for batch in np.array_split(
            valid_indices, len(valid_indices) // _SEARCH_BATCH_SIZE + 1
        ):
            nodes[batch] = self._search(parents[batch], words[batch])
        return nodes[run_starts.cumsum() - 1]


def write_trie(uri: str, levels: list[bytes]) -> None:
    """Write the trie to a temporary file and rename it, so a failed or retried task never publishes a partial file."""
    fs, path = FileSystem.from_uri(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path) as stream:
        stream.writelines(levels)
    fs.move(temp_path, path)


def open_trie(uri: str, depth: int) -> list[TrieLevel]:
    """Load a trie's levels. Locally mounted files are memory-mapped; other files are read into memory."""
    fs, path = FileSystem.from_uri(uri)
    with (
        pa.memory_map(path)
        if isinstance(fs, LocalFileSystem)
        else fs.open_input_file(path)
    ) as file:
        arrays = read_packed(np.frombuffer(file.read_buffer(), "<u8"))
    return [TrieLevel(arrays) for _ in range(depth)]
