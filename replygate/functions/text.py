"""Text trimming, normalization and tokenization."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_remove, arrow_udf, btrim, coalesce, lit, split

# A token is a maximal run of these characters: Unicode letters, numbers and the underscore.
TOKEN_CHARACTERS = r"\p{L}\p{N}_"

# The characters with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = [
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace. Null becomes an empty string."""
    return btrim(null_to_empty(text), lit(WHITESPACE))


class TokenLists(NamedTuple):
    """Dictionary-encoded tokens for a text column. Text i is ``codes[starts[i] : starts[i] + sizes[i]]``."""

    words: pa.Array
    # Indices into ``words``.
    codes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def flat(self) -> np.ndarray:
        """Return the token codes of all texts, concatenated in order."""
        ends = self.sizes.cumsum()
        return self.codes[
            np.arange(self.sizes.sum())
            + np.repeat(self.starts + self.sizes - ends, self.sizes)
        ]

    def padded(
        self, text_indices: np.ndarray, positions: np.ndarray, filler: int
    ) -> np.ndarray:
        """Return one row of codes per selected text, padding out-of-bounds positions with ``filler``."""
        in_bounds = (positions >= 0) & (positions < self.sizes[text_indices, None])
        return np.where(
            in_bounds,
            self.codes.take(self.starts[text_indices, None] + positions, mode="clip"),
            filler,
        )

    def replaced(self, mask: np.ndarray, other: "TokenLists") -> "TokenLists":
        """Return a copy with texts taken from ``other`` where ``mask`` is true. Both must come from the same batch."""
        starts, sizes = np.where(
            mask, (other.starts, other.sizes), (self.starts, self.sizes)
        )
        return self._replace(starts=starts, sizes=sizes)


def _separator_pattern(characters: str) -> str:
    """Build a regex that matches any token separator other than a single space."""
    return f"[^{characters}]{{2,}}|[^ {characters}]"


def _lowercase(texts: pa.Array) -> pa.Array:
    # Arrow lowercases per code point, which differs from full Unicode case mapping for only these two characters.
    needs_special_casing = pc.match_substring_regex(texts, "[İΣ]")
    replacements = pa.array(
        [text.lower() for text in texts.filter(needs_special_casing).to_pylist()],
        texts.type,
    )
    return pc.replace_with_mask(
        pc.utf8_lower(texts), needs_special_casing, replacements
    )


def normalize_text_batch(
    texts: pa.Array, characters: str = TOKEN_CHARACTERS
) -> pa.Array:
    """Normalize each text to lowercase, single-spaced tokens. No stemming, stop word removal or accent folding.

    All tokenization goes through this function because Java, Python and Arrow support different Unicode versions.
    """
    return pc.ascii_trim_whitespace(
        pc.replace_substring_regex(
            _lowercase(texts), _separator_pattern(characters), " "
        )
    )


def normalize_text(text: Column | str, characters: str = TOKEN_CHARACTERS) -> Column:
    """Apply ``normalize_text_batch`` to a column. Null becomes an empty string."""

    @arrow_udf("string")
    def normalize_udf(texts: pa.Array) -> pa.Array:
        return normalize_text_batch(texts, characters)

    return normalize_udf(null_to_empty(text))


def tokens(text: Column | str, characters: str = TOKEN_CHARACTERS) -> Column:
    """Split text into an ordered array of tokens. Null becomes an empty array."""
    return array_remove(split(normalize_text(text, characters), " "), "")


def tokenize_batch(
    *columns: pa.Array, characters: str = TOKEN_CHARACTERS
) -> list[TokenLists]:
    """Tokenize Arrow columns on an executor using the same rules as ``tokens``.

    Duplicate texts, such as those within a draw, are tokenized only once.
    """
    encoded_texts = pa.concat_arrays(columns).fill_null("").dictionary_encode()
    normalized = normalize_text_batch(encoded_texts.dictionary, characters)
    token_lists = pc.ascii_split_whitespace(normalized)
    starts = token_lists.offsets.to_numpy().astype(np.int64)
    # Splitting an empty string yields one empty token, which must not be counted.
    sizes = np.diff(starts) * (pc.binary_length(normalized).to_numpy() > 0)

    encoded_words = token_lists.values.dictionary_encode()
    codes = encoded_words.indices.to_numpy().astype(
        np.int16 if len(encoded_words.dictionary) < 1 << 15 else np.int32
    )
    indices_by_column = encoded_texts.indices.to_numpy().reshape(len(columns), -1)
    return [
        TokenLists(encoded_words.dictionary, codes, starts[indices], sizes[indices])
        for indices in indices_by_column
    ]
