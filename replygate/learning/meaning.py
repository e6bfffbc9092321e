"""Semantic similarity scoring, to detect correct paraphrases that ROUGE-L rejects.

The sentence encoder is pluggable: ``sentence_model`` runs a pretrained model, and ``word_vectors`` trains one on the
input texts.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, least

from replygate.functions.text import null_to_empty
from replygate.operators.gate import GateRules

# Maps an Arrow array of texts to a matrix with one embedding per text.
EncodeFn = Callable[[pa.Array], np.ndarray]
# Called once per task to load the encoder's resources.
EncoderFactory = Callable[[], EncodeFn]


def with_semantic_score(
    pairs: DataFrame,
    encoder_factory: EncoderFactory,
    ref_col: str = "answer_ref",
    reply_col: str = "answer_llm",
) -> DataFrame:
    """Add ``semantic_score``: the cosine similarity of the two text embeddings, or 0 if either is a zero vector."""

    @arrow_udf("double")
    def cosine_similarity(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encode = encoder_factory()
        for batch in batches:
            # Replies to the same sample share a reference answer, so deduplicate texts before encoding.
            texts = pa.concat_arrays(batch).dictionary_encode()
            embeddings = np.asarray(encode(texts.dictionary), np.float64)
            left, right = np.split(embeddings[texts.indices.to_numpy()], 2)
            norm_product = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
            yield pa.array(
                np.clip(
                    (left * right).sum(axis=1)
                    / np.where(norm_product > 0, norm_product, 1),
                    -1,
                    1,
                )
            )

    return pairs.withColumn(
        "semantic_score",
        cosine_similarity(null_to_empty(ref_col), null_to_empty(reply_col)),
    )


def compare_lexical_and_semantic_scores(
    scored: DataFrame,
    encoder_factory: EncoderFactory,
    threshold: float = 0.9,
    rules: GateRules = GateRules(),
) -> DataFrame:
    """Return both scores per reply. ``reworded`` flags replies that fail the gate despite high semantic similarity."""
    is_paraphrase = (
        ~rules.passes()
        & (col("semantic_score") >= threshold)
        & (least("ref_tokens", "llm_tokens") > 0)
    )
    return with_semantic_score(scored, encoder_factory).select(
        "gen_id", "score", "semantic_score", is_paraphrase.alias("reworded")
    )
