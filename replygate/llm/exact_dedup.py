"""Exact deduplication by a tree merge of sorted runs of digests, using only built-in Spark functions.

Each input partition produces one run, with one entry per distinct text. In round k, runs whose ids differ only in the
k-th base-``fan_in`` digit are merged into the run where that digit is 0 (a binomial tree when the fan-in is 2). As
runs grow, they are split into proportionally more buckets (lanes) by digest prefix. This limits each task to about one
partition of data and avoids skew: even a text repeated throughout the corpus has at most ``fan_in`` entries per merge.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    floor,
    lit,
    lower,
    octet_length,
    regexp_replace,
    row_number,
    sha2,
    spark_partition_id,
    substring,
    unhex,
    xxhash64,
)

from replygate.functions.evaluation import evaluate_once
from replygate.llm.staging import select_texts_with_id, filter_by_doc_ids, save
from replygate.operators.skew import lookup_join
from replygate.sources.sizing import repartition_if_small

# Guard against SHA-256 collisions by also comparing the text length and an independent hash.
_DEDUP_KEY = ("digest", "length", "check")
# Matches any run of ASCII whitespace except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_BUCKET_PREFIX_BYTES = 4


def _digest_bucket(lanes: int) -> Column:
    prefix = conv(F.hex(substring("digest", 1, _BUCKET_PREFIX_BYTES)), 16, 10).cast(
        "long"
    )
    return floor(prefix * (lanes / 256**_BUCKET_PREFIX_BYTES))


def _merge_round(entries: DataFrame, span: int, lanes: int) -> DataFrame:
    """Merge each group of ``span`` consecutive run ids into its first run, keeping the smallest id per text."""
    key_window = Window.partitionBy("run", "lane", *_DEDUP_KEY).orderBy("keep_id")
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        entries.withColumns(
            {"run": col("run") - col("run") % span, "lane": _digest_bucket(lanes)}
        )
        .repartition("run", "lane")
        .sortWithinPartitions("run", "lane", *_DEDUP_KEY, "keep_id")
        .withColumns(
            {
                "place": row_number().over(key_window),
                "merged": F.sum("group_size").over(unbounded_window),
            }
        )
        .filter("place = 1")
        .select("run", *_DEDUP_KEY, "keep_id", col("merged").alias("group_size"))
    )


def merge_runs(digests: DataFrame, fan_in: int) -> DataFrame:
    """Return ``keep_id`` and ``group_size`` per distinct text from rows ``(run, doc_id, digest, length, check)``."""
    num_runs = (digests.select(F.max("run")).first()[0] or 0) + 1
    entries = digests.groupBy("run", *_DEDUP_KEY).agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    span = 1
    while span < num_runs:
        span *= fan_in
        # Use many small buckets per task to reduce skew from hash partitioning.
        entries = _merge_round(entries, span, lanes=256 * min(span, num_runs))
    return entries.drop("run")


def find_exact_duplicates(documents: DataFrame, fan_in: int = 8) -> DataFrame:
    """Group documents whose texts are identical after collapsing each run of ASCII whitespace to one space.

    For each row, returns ``doc_id``, ``keep_id`` (smallest id in the group), ``group_size``, ``kept`` and the
    ``text_sha256`` of the normalized text. Only digests are shuffled. Null text is treated as empty, and leading and
    trailing whitespace is not trimmed. Rows with a null id are dropped. Repeated rows are counted and returned once
    per occurrence. Empty input returns no rows.
    """
    if fan_in < 2:
        raise ValueError("A merge takes at least two runs.")
    text = col("text")
    digests = save(
        repartition_if_small(select_texts_with_id(documents))
        .select(
            "doc_id",
            evaluate_once(
                regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")
            ).alias("text"),
        )
        .select(
            spark_partition_id().alias("run"),
            "doc_id",
            unhex(sha2(text, 256)).alias("digest"),
            octet_length(text).alias("length"),
            xxhash64(text).alias("check"),
        ),
        "digests",
    )
    duplicate_groups = merge_runs(digests, fan_in).filter("group_size > 1")
    keep_id = coalesce("keep_id", "doc_id")
    return lookup_join(digests, duplicate_groups, _DEDUP_KEY, "left", "doc_id").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (col("doc_id") == keep_id).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep the document with the smallest id in each duplicate group, preserving all columns."""
    return filter_by_doc_ids(documents, find_exact_duplicates(documents).filter("kept"))
