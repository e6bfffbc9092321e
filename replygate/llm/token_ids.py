"""Batch encoding of texts to token ids, using a tokenizer file from the ``tokenizers`` library."""

import json
import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from replygate.llm.arrays import sizes_to_offsets, from_byte_view, byte_view

_WORD_BATCH_SIZE = 256
# Gathering ids needs several times their size in memory, so texts are processed in batches.
_TEXT_BATCH_SIZE = 128


def _is_standard_byte_level_bpe(config: dict) -> bool:
    """Check for byte-level BPE with standard pre-tokenization into letters, digits, punctuation and whitespace."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.items()
        >= {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        and model.get("type") == "BPE"
        and not any(map(config.get, ["normalizer", "truncation", "padding"]))
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in ("lstrip", "rstrip", "single_word")
        )
    )


def _build_boundary_table(added_tokens: list[dict]) -> np.ndarray:
    """Build a lookup table of the byte pairs that no token can span, regardless of context."""

    def to_byte_values(characters: str) -> list[int]:
        return list(characters.encode())

    alphanumeric = to_byte_values(string.ascii_letters + string.digits)
    punctuation = to_byte_values(string.punctuation)
    whitespace_end_bytes = {
        chr(code).encode()[-1]
        for code in range(0x80, 0x3001)
        if chr(code).isspace() or code == 0x180E
    }
    non_whitespace = [
        *alphanumeric,
        *punctuation,
        *set(range(0x80, 0xC0)) - whitespace_end_bytes,
    ]

    table = np.zeros((256, 256), bool)
    table[np.ix_(non_whitespace, to_byte_values(string.whitespace))] = True
    table[np.ix_(alphanumeric, punctuation)] = True
    for token in added_tokens:
        for pair in pairwise(to_byte_values(token["content"])):
            table[pair] = False
    return table.ravel()


class TokenEncoder:
    """Batch encoder that produces the same ids as ``Tokenizer.encode`` without special tokens.

    When the tokenizer supports it, texts are split into words and each distinct word is encoded once, which is many
    times faster.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.by_word = _is_standard_byte_level_bpe(config)
        if self.by_word:
            self.cut_table = _build_boundary_table(config["added_tokens"])
            # A byte-level vocabulary represents each byte as one character.
            sizes = {
                token_id: len(token)
                for token, token_id in config["model"]["vocab"].items()
            }
            sizes |= {
                token["id"]: len(token["content"].encode())
                for token in config["added_tokens"]
            }
            self.token_bytes = np.bincount(list(sizes), list(sizes.values())).astype(
                np.int64
            )

    def _can_cut(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets where ``data`` can safely be split, including the end offset."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.cut_table[
            np.ndarray(max(len(data) - 1, 0), ">u2", data, strides=(1,))
        ]
        return is_boundary

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the words of all texts as one dictionary-encoded array, and each text's offsets into it."""
        data, offsets = byte_view(texts)
        boundaries = self._can_cut(data)
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        return from_byte_view(
            data, boundaries, pa.string()
        ).dictionary_encode(), np.searchsorted(boundaries, offsets)

    def _ids(self, text: str | list[str]) -> np.ndarray:
        is_pretokenized = isinstance(text, list)
        [encoded] = self.tokenizer.encode_batch_fast(
            [text], is_pretokenized=is_pretokenized, add_special_tokens=False
        )
        return np.array(encoded.ids, np.uint32)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, concatenating adjacent words wherever the tokenizer will split them again."""
        data, offsets = byte_view(words)
        is_batch_boundary = np.arange(len(offsets)) % _WORD_BATCH_SIZE == 0
        is_batch_boundary[-1] = True
        needs_split = is_batch_boundary | ~self._can_cut(data)[offsets]
        chunks = from_byte_view(data, offsets[needs_split], pa.string()).to_pylist()
        ids = [
            self._ids(chunks[start:stop])
            for start, stop in pairwise(np.flatnonzero(is_batch_boundary[needs_split]))
        ]
        ids = np.concatenate([np.empty(0, np.uint32), *ids])
        return pa.ListArray.from_arrays(
            np.searchsorted(sizes_to_offsets(self.token_bytes[ids]), offsets).astype(
                np.int32
            ),
            ids,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, and each text's offsets into it."""
        if not self.by_word:
            encoded = pa.array(
                [self._ids(text.as_py()) for text in texts], pa.list_(pa.uint32())
            )
            return encoded.values.to_numpy(), encoded.offsets.to_numpy().astype(
                np.int64
            )

        words, word_offsets = self._words(texts)
        encoded = self._encode_words(words.dictionary)
        ids = np.empty(
            encoded.value_lengths().take(words.indices).sum(min_count=0).as_py(),
            np.uint32,
        )
        id_offsets = np.zeros(len(word_offsets), np.int64)
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            stop = min(start + _TEXT_BATCH_SIZE, len(texts))
            batch = encoded.take(
                words.indices[word_offsets[start] : word_offsets[stop]]
            )
            batch_offsets = batch.offsets.to_numpy()[
                word_offsets[start : stop + 1] - word_offsets[start]
            ]
            id_offsets[start : stop + 1] = id_offsets[start] + batch_offsets
            ids[id_offsets[start] : id_offsets[stop]] = batch.values
        return ids, id_offsets
