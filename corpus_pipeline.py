"""Turn raw documents into packed training sequences using the operators in ``replygate.llm``.

Each stage takes ``(spark, docs, sf_dir)``: the previous stage's output and the directory of input tables.
All stages but the last preserve the ``documents`` schema. See each stage's operator for how it handles nulls, ties,
duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from replygate.llm.exact_dedup import drop_exact_duplicates
from replygate.llm.jaccard_join import drop_near_duplicates
from replygate.llm.mixing import apply_mix
from replygate.llm.queries import (
    plan_production_mix,
    pack_production_documents,
    read_table,
    build_toxicity_model,
)
from replygate.llm.staging import materialize_result
from replygate.llm.toxicity import drop_toxic_documents


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    return drop_toxic_documents(docs, build_toxicity_model(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping one row with the smallest id.

    Null text is treated as empty, and rows with a null id are dropped.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id from each near-duplicate cluster.

    Blank texts are kept, and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs, threshold=0.8, words=5)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target source weights.

    Each document appears up to three times with its original id. Blank texts are dropped.
    """
    return apply_mix(docs, plan_production_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of the packed training sequences with their token ids.

    Every copy of a document is packed, and null text is treated as empty.
    """
    return pack_production_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_result(spark, name, lambda: stage(spark, docs, sf_dir))
    return docs
