import math
import shutil
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from replygate.llm import queries
from replygate.llm.language_model import LanguageModel, SmoothingConfig
from tests.compare import assert_matches_sql, assert_rows_equal, records
from tests.helpers import read_table_rows
from tests.llm.corpora import (
    index_by_id,
    make_documents_df,
    replace_random_words,
    random_text,
)


def trigrams(text: str | None) -> list[tuple]:
    tokens = [None, b"", *(text or "").encode().lower().split(), b""]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceModel:
    """In-memory reference for LanguageModel that applies the same smoothing to n-gram counts, without quantization."""

    def __init__(self, texts: list, smoothing: SmoothingConfig):
        ngrams = [ngram for text in texts for ngram in trigrams(text)]
        self.counts = Counter(ngram[start:] for ngram in ngrams for start in range(3))
        self.contexts = Counter(
            ngram[start:2] for ngram in ngrams for start in range(3)
        )
        self.words = {ngram[2] for ngram in ngrams}
        self.smoothing = smoothing

    def probability(self, ngram: tuple) -> float:
        prob = (self.counts[ngram[2:]] + 1) / (self.contexts[()] + len(self.words) + 1)
        for start, prior in [
            (1, self.smoothing.bigram_prior),
            (0, self.smoothing.trigram_prior),
        ]:
            if ngram[start] is not None:
                prob = (self.counts[ngram[start:]] + prior * prob) / (
                    self.contexts[ngram[start:2]] + prior
                )
        return prob

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(ngram)) for ngram in trigrams(text))


def test_smoothed_probabilities_sum_to_one():
    reference = ReferenceModel(
        [random_text(seed, 40, 6) for seed in range(9)], SmoothingConfig(5, 2)
    )
    for context in [
        (None, b""),
        (b"", b"w1"),
        (b"w1", b"w2"),
        (b"new", b"w2"),
        (b"w1", b"new"),
    ]:
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.words, b"new"]
        ) == pytest.approx(1)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_sharded_model_scores_match_reference(spark):
    smoothing = SmoothingConfig(bigram_prior=5, trigram_prior=2, step=1e-9)
    texts = [
        f"{random_text(seed, 60, 900)} of the {random_text(-seed, 30, 4)}"
        for seed in range(60)
    ]
    texts += [None, "w1", *(replace_random_words(text, 0, 9) for text in texts[:20])]
    documents_df = make_documents_df(spark, texts).repartition(3)
    model = LanguageModel.train(
        documents_df,
        col("doc_id") % 4 > 0,
        smoothing,
        block_bytes=4000,
        shard_tokens=900,
    )
    reference = ReferenceModel(
        [text for doc_id, text in enumerate(texts) if doc_id % 4], smoothing
    )
    assert model.tries.shards > 5
    assert len(reference.words) > 256

    new_texts = ["never seen words", texts[1].upper(), "", "of the " * 200]
    for scored_df, input_texts in [
        (model.score(), texts),
        (model.score(make_documents_df(spark, new_texts)), new_texts),
    ]:
        scores = {
            doc_id: row["score"] for doc_id, row in index_by_id(scored_df).items()
        }
        assert scores == pytest.approx(
            dict(enumerate(map(reference.score, input_texts))), abs=1e-5
        )


def test_query_scores_match_baseline_sql_and_reference_model(spark, data_dir, tmp_path):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    folds = pa.table({"doc_id": list(held_out), "held_out": list(held_out.values())})
    pq.write_table(folds, tmp_path / "folds.parquet")
    shutil.copy(Path(data_dir, "documents.parquet"), tmp_path)

    result = queries.language_model_scores(spark, data_dir).toArrow()
    assert_matches_sql(result.drop("score"), queries.UNIGRAM_BASELINE_SQL, tmp_path)
    reference = ReferenceModel(
        [text for doc_id, text in texts.items() if not held_out[doc_id]],
        SmoothingConfig(),
    )
    for row in result.to_pylist():
        assert row["score"] == pytest.approx(
            reference.score(texts[row["doc_id"]]),
            abs=row["n_tokens"] * SmoothingConfig().step,
        )


def test_model_outperforms_baseline_on_held_out_texts(spark, medium_dir):
    rows = records(queries.language_model_scores(spark, medium_dir).filter("held_out"))
    assert sum(row["score"] > row["base_score"] for row in rows) > 0.9 * len(rows)


def test_empty_training_set_yields_zero_scores(spark):
    model = LanguageModel.train(make_documents_df(spark, ["a b", None]), lit(False))
    assert_rows_equal(
        model.score(), [(0, False, 3, 0, 0.0, 0.0), (1, False, 1, 0, 0.0, 0.0)]
    )
