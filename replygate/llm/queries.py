"""Run each operator with production settings on the Parquet tables ``documents``, ``labels`` and ``embeddings``.

Each query takes ``(spark, data_dir)`` and returns one operator's full result in a form that is easy to compare. Where
result columns can be expressed in SQL, a ``*_SQL`` constant holds the DuckDB reference query that tests compare against.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from replygate.llm.embedding_dedup import find_embedding_duplicates
from replygate.llm.exact_dedup import find_exact_duplicates
from replygate.llm.jaccard_join import find_jaccard_clusters
from replygate.llm.language_id import identify_languages, train_language_identifier
from replygate.llm.language_model import LanguageModel
from replygate.llm.licenses import scan_licenses
from replygate.llm.mixing import assign_cyclic_weights, plan_mix
from replygate.llm.packing import pack_documents
from replygate.llm.substring_dedup import remove_duplicate_substrings
from replygate.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from replygate.sources.files import Location

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 1
# Phrases whose exact matches are counted in the license report.
BASELINE_PHRASES = ("cc by", "general public license", "all rights reserved")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet((Location(spark, data_dir) / f"{name}.parquet").path)


def _in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches at cosine similarity 0.98, its connected component and its keep flag."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under a trigram model and its unigram baseline, using a 1/7 holdout."""
    model = LanguageModel.train(
        read_table(spark, data_dir, "documents"), where=~_in_fold(2, 7)
    )
    return model.score().select(
        "doc_id",
        (~col("trained")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tries.counts.total).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


UNIGRAM_BASELINE_SQL = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
"""


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and match count at a Jaccard threshold of 0.8 over five-word shingles."""
    return find_jaccard_clusters(
        read_table(spark, data_dir, "documents"), threshold=0.8, words=5
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language, using a 1/3 holdout. ``accepted_lang`` is ``und`` if the margin is too small."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    return identify_languages(
        documents, train_language_identifier(documents.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        col("best_guess").alias("lang_pred"),
        "score",
        "margin",
        col("language").alias("accepted_lang"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of at least 50 bytes and return each text's removal counts and a hash of the rest."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the document to keep."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


EXACT_DUPLICATE_GROUPS_SQL = r"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = min(doc_id) OVER equal AS kept, sha256(normalised) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalised FROM documents)
WHERE doc_id IS NOT NULL
WINDOW equal AS (PARTITION BY normalised)
"""


def plan_production_mix(documents: DataFrame) -> DataFrame:
    """Plan a mix the same size as the corpus, with at most three copies of any document."""
    return plan_mix(
        documents,
        assign_cyclic_weights(documents, SOURCE_WEIGHTS),
        budget=1.0,
        max_copies=3,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    sampled_words = (col("copies") * col("size")).alias("taken")
    plan = plan_production_mix(read_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, using a 1/5 holdout."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's toxicity probability and the number of clauses matched by the grammar."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), build_toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", predicted, "n_clauses"
    )


def pack_production_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` env variable."""
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(
        documents, tokenizer_path, EOS_TOKEN_ID, capacity=2048
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document segment's position in the training sequences and a checksum of its token ids."""
    return pack_production_documents(read_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's detected licenses, positions of exact baseline phrase matches and best match similarity."""

    def format_labels(notices: Column) -> Column:
        return array_join(array_sort(array_distinct(notices["label"])), ",")

    notices = col("notices")
    baseline_matches = F.filter(
        notices,
        lambda notice: (notice["edits"] == 0)
        & notice["phrase"].isin(*BASELINE_PHRASES),
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(baseline_matches).cast("long").alias("n_base"),
        array_min(baseline_matches["word"]).alias("first_word"),
        array_max(baseline_matches["word"]).alias("last_word"),
        format_labels(baseline_matches).alias("base_labels"),
        format_labels(notices).alias("labels"),
        coalesce(array_max(notices["similarity"]), lit(0.0)).alias("score"),
    )


BASE_PHRASE_PLACES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, place, CASE
        WHEN word = 'cc' AND lead(word) OVER text = 'by' THEN 'cc-by'
        WHEN word = 'general' AND lead(word) OVER text = 'public' AND lead(word, 2) OVER text = 'license' THEN 'gpl'
        WHEN word = 'all' AND lead(word) OVER text = 'rights' AND lead(word, 2) OVER text = 'reserved' THEN 'reserved'
        END AS label
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY ALL
"""
