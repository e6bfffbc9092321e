"""A sentence encoder trained on the input texts, for languages with no suitable pretrained model.

Uses latent semantic analysis (Deerwester et al., 1990), which gives co-occurring words similar vectors, computed with
MLlib's distributed SVD of a TF-IDF matrix. Words are hashed to matrix columns, so no word is dropped and the model
size is independent of vocabulary size. Colliding words share a vector, so the hash space is large, and the SVD runs
only on the non-empty columns.
"""

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.feature import IDF, Normalizer
from pyspark.ml.linalg import VectorUDT
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from replygate.functions.text import tokenize_batch
from replygate.learning.meaning import EncoderFactory
from replygate.sources.sizing import repartition_if_small
from replygate.sources.workspace import materialize

# Scale of the random noise added to every column's vector, so that out-of-vocabulary words still match themselves.
_MIN_RELATIVE_MAGNITUDE = 1e-5


def _doc_term_indices(texts: pa.Array, columns: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the nonzero entries in the hashed document-term matrix."""
    [tokenized] = tokenize_batch(texts)
    word_to_col = np.array(
        [zlib.crc32(word.encode()) % columns for word in tokenized.words.to_pylist()],
        np.int64,
    )
    flat_idx = np.sort(
        np.repeat(np.arange(len(texts)), tokenized.sizes) * columns
        + word_to_col[tokenized.flat()]
    )
    return np.divmod(flat_idx[np.diff(flat_idx, prepend=-1) > 0], columns)


def _find_used_columns(
    columns: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {"column": np.unique(_doc_term_indices(batch["text"], columns)[1])}
        )


def _to_sparse_vectors(
    columns: int, used: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield document-term rows as sparse MLlib vectors over the ``used`` columns, skipping texts with no tokens."""
    for batch in batches:
        doc_idx, col_idx = _doc_term_indices(batch["text"], columns)
        col_idx = np.searchsorted(used, col_idx)
        offsets = np.flatnonzero(
            np.diff(doc_idx, prepend=-1, append=len(batch))
        ).astype(np.int32)
        sparse_type, num_rows = 0, len(offsets) - 1
        fields = [
            np.full(num_rows, sparse_type, np.int8),
            np.full(num_rows, len(used), np.int32),
        ]
        fields += [
            pa.ListArray.from_arrays(offsets, arr)
            for arr in (col_idx.astype(np.int32), np.ones(len(col_idx)))
        ]
        yield pa.record_batch(
            {"words": pa.StructArray.from_arrays(fields, VectorUDT.sqlType().names)}
        )


def _embed_texts(word_vectors: Broadcast, texts: pa.Array) -> np.ndarray:
    embedding_matrix = word_vectors.value
    doc_idx, col_idx = _doc_term_indices(texts, embedding_matrix.shape[1])
    return np.column_stack(
        [
            np.bincount(doc_idx, weights[col_idx], len(texts))
            for weights in embedding_matrix
        ]
    )


def train_encoder(
    texts: DataFrame,
    text_col: str,
    dimensions: int = 64,
    columns: int = 1 << 18,
    seed: int = 0,
) -> EncoderFactory:
    """Train word vectors on a text column. The encoder embeds a text as the sum of its distinct words' vectors."""
    texts = repartition_if_small(
        materialize(texts.select(col(text_col).alias("text")), "texts")
    )
    used = np.sort(
        texts.mapInArrow(partial(_find_used_columns, columns), "column long")
        .distinct()
        .toArrow()["column"]
    )
    vectors = (
        np.random.default_rng(seed).standard_normal((dimensions, columns), np.float32)
        * _MIN_RELATIVE_MAGNITUDE
    )
    if len(used):
        doc_terms = texts.mapInArrow(
            partial(_to_sparse_vectors, columns, used),
            StructType().add("words", VectorUDT()),
        )
        doc_terms = materialize(doc_terms, "words")
        idf_model = IDF(inputCol="words", outputCol="weighted").fit(doc_terms)
        # Words that occur in every document have zero IDF, so the SVD needs at least one that does not.
        if any(0 < doc_freq < idf_model.numDocs for doc_freq in set(idf_model.docFreq)):
            tfidf = (
                Normalizer(inputCol="weighted", outputCol="unit")
                .transform(idf_model.transform(doc_terms))
                .select("unit")
            )
            matrix = RowMatrix(
                materialize(MLUtils.convertVectorColumnsFromML(tfidf), "tf-idf"),
                numCols=len(used),
            )
            components = matrix.computeSVD(dimensions, rCond=1e-6).V.toArray().T
            vectors[: len(components), used] += components * idf_model.idf.toArray()
    broadcast_vectors = texts.sparkSession.sparkContext.broadcast(vectors)
    return lambda: partial(_embed_texts, broadcast_vectors)
