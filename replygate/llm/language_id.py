"""Compression-based language identification: predict the language whose dictionary compresses a text best.

Each dictionary is raw sample text, in which zstandard matches the words and subwords of texts in the same language.
Dictionaries and texts are lower-cased and stripped of ASCII digits and punctuation, which carry no language signal.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    struct,
    substring,
    xxhash64,
)

from replygate.llm.staging import select_texts
from replygate.sources.sizing import repartition_if_small

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_EXCERPT_BYTES = 256
# Compress texts in chunks of this size. In longer chunks, back-references to the text itself would beat any dictionary.
_PART_BYTES = 4096
# A compressed size this many bytes smaller makes one language e times as likely as another.
_BYTES_PER_NAT = 4
_LETTER_TRANSLATION_TABLE = bytes(
    code if code > 0x7F or chr(code).isalpha() else ord(" ") for code in range(256)
)


def _normalize_to_bytes(text: str) -> bytes:
    return b" ".join(
        [b"", *text.lower().encode().translate(_LETTER_TRANSLATION_TABLE).split(), b""]
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Classifier with one compression dictionary per language, ordered from most to least frequent.

    Predictions with a margin below ``min_margin`` are rejected.
    """

    dictionaries: Mapping[str, bytes]
    min_margin: float = 0.02
    level: int = 5

    def _compressed_sizes(self, texts: list[bytes], dict_content: bytes) -> list[int]:
        params = zstandard.ZstdCompressionParameters.from_level(
            self.level,
            source_size=_PART_BYTES,
            dict_size=len(dict_content),
            min_match=4,
        )
        dictionary = zstandard.ZstdCompressionDict(
            dict_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compress = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        ).compress
        frame_overhead = len(compress(b""))
        return [
            sum(
                len(compress(text[start : start + _PART_BYTES])) - frame_overhead
                for start in range(0, len(text), _PART_BYTES)
            )
            for text in texts
        ]

    def judge(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        languages = list(self.dictionaries)
        best_idx = np.full(len(batch), len(languages))
        score = np.zeros(len(batch))
        margin = np.zeros(len(batch))
        if languages:
            valid_idx = pc.indices_nonzero(
                pc.match_substring_regex(batch["text"], _LETTER_PATTERN)
            )
            texts = [
                _normalize_to_bytes(text.as_py())
                for text in batch["text"].take(valid_idx)
            ]
            sizes = np.array(
                [
                    self._compressed_sizes(texts, self.dictionaries[language])
                    for language in languages
                ],
                float,
            )
            sorted_sizes = np.sort(sizes, axis=0)
            best_idx[valid_idx] = sizes.argmin(axis=0)
            score[valid_idx] = 1 / np.exp(
                (sorted_sizes[0] - sizes) / _BYTES_PER_NAT
            ).sum(axis=0)
            margin[valid_idx] = (
                1 - sorted_sizes[0] / sorted_sizes[1] if len(languages) > 1 else 1
            )

        labels = pa.array([*languages, UNDETERMINED])
        predicted_idx = np.where(margin >= self.min_margin, best_idx, len(languages))
        columns = [
            batch["doc_id"],
            labels.take(predicted_idx),
            labels.take(best_idx),
            score,
            margin,
        ]
        return pa.record_batch(
            columns, ["doc_id", "language", "best_guess", "score", "margin"]
        )


def train_language_identifier(
    labelled_df: DataFrame,
    dictionary_bytes: int = 128 << 10,
    model_bytes: int = 16 << 20,
) -> LanguageIdentifier:
    """Train an identifier on the ``text`` and ``lang`` columns, skipping rows with a null language or no letters.

    Each language is limited to ``dictionary_bytes`` of excerpts, or less if the total would exceed ``model_bytes``.
    Excerpts are sampled by content hash, so duplicate texts are sampled at most once and the result is deterministic.
    """
    valid_df = labelled_df.select("text", "lang").filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    num_languages = labelled_df.select("lang").dropna().distinct().count()
    num_slots = max(
        min(dictionary_bytes, model_bytes // max(num_languages, 1)) // _EXCERPT_BYTES, 1
    )

    text_hash = col("lot")
    start = pmod(F.hash("lot"), greatest(octet_length("text") - _EXCERPT_BYTES, lit(1)))
    excerpt = substring(col("text").cast("binary"), start + 1, _EXCERPT_BYTES).alias(
        "excerpt"
    )
    sampled_df = (
        valid_df.withColumn("lot", xxhash64("text"))
        .select(
            "lang",
            pmod(text_hash, num_slots).alias("slot"),
            struct(text_hash, excerpt).alias("draw"),
        )
        .groupBy("lang", "slot")
        .agg(F.min("draw")["excerpt"], F.count("*"))
    )
    excerpts = defaultdict(list)
    doc_counts = Counter()
    for language, _, excerpt, count in sorted(sampled_df.collect()):
        excerpts[language].append(excerpt.decode(errors="ignore"))
        doc_counts[language] += count
    return LanguageIdentifier(
        {
            language: _normalize_to_bytes(" ".join(excerpts[language]))
            for language, _ in doc_counts.most_common()
        }
    )


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Predict the language of each document from its full text, without a shuffle.

    Returns one row per input row, including duplicates and null ids: ``doc_id``, ``best_guess`` (the language with the
    smallest compressed size, with ties going to the most frequent), its ``score`` from 0 to 1, its ``margin`` (the
    relative size reduction over the runner-up) and ``language`` (the best guess, or ``und`` if the margin is too
    small). Null texts and texts without letters are ``und`` with score 0, as are all texts if the identifier has no
    languages. Empty input returns no rows.
    """
    return repartition_if_small(select_texts(documents)).mapInArrow(
        lambda batches: map(identifier.judge, batches),
        "doc_id long, language string, best_guess string, score double, margin double",
    )
