"""Map words to ids ranked by frequency. The vocabulary stays in a Spark table regardless of its size."""

from collections.abc import Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)

from replygate.llm.arrays import chunk_text_batches
from replygate.llm.parcels import pack_columns, unpack_columns
from replygate.llm.staging import (
    select_texts_with_id,
    save,
    materialize_result,
    saved_for_now,
)
from replygate.operators.ordered import with_running_aggregates
from replygate.sources.sizing import repartition_if_small

# The id for out-of-vocabulary words, and the end-of-text token, which cannot collide with a real word.
UNKNOWN_ID = 0
END_TOKEN = ""


class WordCounts(NamedTuple):
    """Word counts by id. Ids are ranked by frequency, so this is a step function of at most sqrt(2 * total) steps."""

    first_ids: np.ndarray
    counts: np.ndarray
    distinct: int
    total: int
    end_id: int

    def of(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, side="right") - 1]


def _tokenize_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches, block_bytes):
        # Append a space so that splitting yields a trailing empty word, which is the end token.
        padded = pc.binary_join_element_wise(pc.ascii_lower(chunk["text"]), " ", "")
        tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
        words = tokens.flatten().dictionary_encode()
        sizes = tokens.value_lengths().to_numpy()
        codes = words.indices.to_numpy()
        is_training = chunk["trains"].to_numpy(zero_copy_only=False)
        counts = np.bincount(
            codes[np.repeat(is_training, sizes)], minlength=len(words.dictionary)
        )
        yield pa.record_batch(
            {
                "word": pa.ListArray.from_arrays([0, len(counts)], words.dictionary),
                "count": pa.ListArray.from_arrays([0, len(counts)], counts),
                "parcel": [
                    pack_columns(chunk["doc_id"].to_numpy(), is_training, sizes, codes)
                ],
            }
        )


def build_word_blocks(
    documents: DataFrame, is_training: Column, block_bytes: int
) -> AbstractContextManager[DataFrame]:
    """Tokenize documents into dictionary-encoded blocks, counting words only in rows where ``is_training`` is true."""
    texts = repartition_if_small(
        select_texts_with_id(
            documents, coalesce(is_training, lit(False)).alias("trains")
        )
    )
    blocks = texts.mapInArrow(
        partial(_tokenize_blocks, block_bytes=block_bytes),
        "word array<string>, count array<long>, parcel binary",
    )
    return saved_for_now(
        blocks.withColumn("block", monotonically_increasing_id()), "words"
    )


def _map_codes_to_ids(block: pa.Table, found: pa.Table) -> pa.Table:
    *doc_columns, codes = unpack_columns(block["parcel"][0].as_py())
    ids = np.full(codes.max() + 1, UNKNOWN_ID)
    ids[found["code"].to_numpy()] = found["id"].to_numpy()
    return pa.table(
        {
            "block": block["block"],
            "tokens": [len(codes)],
            "parcel": [pack_columns(*doc_columns, ids[codes])],
        }
    )


@dataclass(frozen=True)
class Vocabulary:
    """A table of ``word``, ``count`` and ``id``. Ids start at 1 for the most frequent word."""

    words: DataFrame

    @classmethod
    def of(cls, blocks: DataFrame) -> "Vocabulary":
        def assign_word_ids() -> DataFrame:
            entries = blocks.select(inline(arrays_zip("word", "count"))).filter(
                "count > 0"
            )
            negated_counts = save(
                entries.groupBy("word").agg((-F.sum("count")).alias("rarity")), "counts"
            )
            ranked = with_running_aggregates(
                negated_counts, [], ["rarity", "word"], {"ahead": (F.sum, lit(1))}
            )
            return ranked.select(
                "word", (-col("rarity")).alias("count"), (col("ahead") + 1).alias("id")
            )

        return cls(
            materialize_result(blocks.sparkSession, "vocabulary", assign_word_ids)
        )

    def counts(self) -> WordCounts:
        end_id = F.max(when(col("word") == END_TOKEN, col("id")).otherwise(UNKNOWN_ID))
        steps = (
            self.words.groupBy("count")
            .agg(F.min("id").alias("first"), count("*"), end_id)
            .collect()
        )
        counts, first_ids, num_words, end_ids = np.array(
            [(0, UNKNOWN_ID, 0, UNKNOWN_ID), *sorted(steps, reverse=True)]
        ).T.copy()
        return WordCounts(
            first_ids,
            counts,
            int(num_words.sum()),
            int(num_words @ counts),
            int(end_ids.max()),
        )

    def encode(self, blocks: DataFrame) -> DataFrame:
        """Encode blocks so that ``parcel`` holds each document's id, training flag and token count, then all token ids.

        Each block looks up only its distinct words, so even the most frequent word has one row per block in the join.
        """
        block_words = blocks.select(
            col("block").alias("asker"), posexplode("word").alias("code", "word")
        )
        word_ids = block_words.join(
            self.words.select("word", "id").hint("merge"), "word"
        ).drop("word")
        cogrouped = (
            blocks.select("block", "parcel")
            .groupBy("block")
            .cogroup(word_ids.groupBy("asker"))
        )
        return cogrouped.applyInArrow(
            _map_codes_to_ids, "block long, tokens long, parcel binary"
        )
