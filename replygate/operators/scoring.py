"""ROUGE-L scores for tables of text pairs. Scoring needs no shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, try_divide

from replygate.functions import lcs, overlap
from replygate.functions.evaluation import evaluate_once
from replygate.functions.text import TOKEN_CHARACTERS, tokenize_batch


def with_score(
    pairs: DataFrame,
    reference_column: str = "answer_ref",
    reply_column: str = "answer_llm",
    characters: str = TOKEN_CHARACTERS,
) -> DataFrame:
    """Add ref_tokens, llm_tokens, lcs_length and ``score``, the ROUGE-L F1 used by the quality gate.

    ``characters`` is the regex character class that matches token characters, without the brackets.
    """
    counts = evaluate_once(
        overlap.overlap_counts(reference_column, reply_column, characters)
    )
    pairs_with_counts = (
        pairs.withColumn("_counts", counts).select("*", "_counts.*").drop("_counts")
    )
    return pairs_with_counts.withColumn(
        "score",
        overlap.rouge_l_f1(col("ref_tokens"), col("llm_tokens"), col("lcs_length")),
    )


def recall() -> Column:
    """Return a scored row's ROUGE-L recall, which does not penalize extra words. Null if the reference has no tokens."""
    return try_divide("lcs_length", "ref_tokens")


def quantize_score(steps: int) -> Column:
    """Return a scored row's score multiplied by ``steps``, rounded down using exact integer arithmetic."""
    return expr(
        f"int({2 * steps}L * lcs_length DIV greatest(ref_tokens + llm_tokens, 1))"
    )


def _count_alignment_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        reference, reply = tokenize_batch(batch["answer_ref"], batch["answer_llm"])
        question_ids = batch["question_id"].dictionary_encode("encode")
        alignment = lcs.align_tokens(reference, reply)
        token_columns = {
            "question": np.repeat(question_ids.indices.to_numpy(), reference.sizes),
            "token": reference.flat(),
            "missed": alignment != lcs.MATCHED,
            "absent": alignment == lcs.ABSENT,
        }
        aggregates = [([], "count_all"), ("missed", "sum"), ("absent", "sum")]
        for counts in (
            pa.table(token_columns)
            .group_by(["question", "token"], use_threads=False)
            .aggregate(aggregates)
            .to_batches()
        ):
            yield pa.record_batch(
                {
                    "question_id": question_ids.dictionary.take(counts["question"]),
                    "token": reference.words.take(counts["token"]),
                    "occurrences": counts["count_all"],
                    "missed": counts["missed_sum"].cast(pa.int64()),
                    "absent": counts["absent_sum"].cast(pa.int64()),
                }
            )


def count_token_alignments(replies: DataFrame) -> DataFrame:
    """Count, per question, how often each reference token occurs, is ``missed`` by the alignment, or is ``absent``.

    Counts are pre-aggregated within each Arrow batch, so Spark never sees a row per token occurrence. A question and
    token can therefore have several rows, which the caller must sum.
    """
    schema = "question_id string, token string, occurrences bigint, missed bigint, absent bigint"
    return replies.select("question_id", "answer_ref", "answer_llm").mapInArrow(
        _count_alignment_batches, schema
    )
