"""How the tokens of a reply overlap with those of its human answer.

No built-in function computes a longest common subsequence (LCS), so the texts pass through Python in Arrow batches.
They are split there too, which is faster than sending arrays of tokens.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, when

from replygate.functions import lcs
from replygate.functions.text import TOKEN_CHARACTERS, TokenLists, tokenize_batch


def _overlap_counts_batch(human: TokenLists, reply: TokenLists) -> pa.Array:
    counts = np.array([human.sizes, reply.sizes, lcs.lengths(human, reply)], np.int32)
    return pa.StructArray.from_arrays(
        counts, ["ref_tokens", "llm_tokens", "lcs_length"]
    )


def _common_tokens_batch(human: TokenLists, reply: TokenLists) -> pa.Array:
    matched = np.flatnonzero(lcs.align_tokens(human, reply) == lcs.MATCHED)
    offsets = np.searchsorted(matched, np.append(0, human.sizes.cumsum()))
    return pa.ListArray.from_arrays(offsets, human.words.take(human.flat()[matched]))


def _make_overlap_udf(
    kernel: Callable, characters: str, result_type: str
) -> Callable[..., Column]:
    def word_overlap(human: pa.Array, reply: pa.Array) -> pa.Array:
        return kernel(*tokenize_batch(human, reply, characters=characters))

    return arrow_udf(word_overlap, result_type)


def overlap_counts(
    human: Column | str, reply: Column | str, characters: str = TOKEN_CHARACTERS
) -> Column:
    """A struct of both token counts and the LCS length: ref_tokens, llm_tokens, lcs_length."""
    return _make_overlap_udf(
        _overlap_counts_batch,
        characters,
        "ref_tokens int, llm_tokens int, lcs_length int",
    )(human, reply)


def common_tokens(
    human: Column | str, reply: Column | str, characters: str = TOKEN_CHARACTERS
) -> Column:
    """One LCS: the words of the human answer that the reply has in the same order."""
    return _make_overlap_udf(_common_tokens_batch, characters, "array<string>")(
        human, reply
    )


def rouge_l_f1(ref_tokens: Column, llm_tokens: Column, lcs_length: Column) -> Column:
    """ROUGE-L F1 (Lin, 2004): twice the LCS over the summed token counts, and 0 without tokens."""
    return when(lcs_length > 0, 2.0 * lcs_length / (ref_tokens + llm_tokens)).otherwise(
        0.0
    )
