"""Test scalability properties: balanced partitions, pruned scans and no repeated expensive computation."""

import re
from random import Random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from replygate import schemas
from replygate.operators import messages
from replygate.operators.gate import route_replies
from replygate.operators.ordered import with_running_aggregates
from replygate.operators.scoring import with_score
from replygate.operators.skew import find_hot_key_hashes, lookup_join
from replygate.queries import operations, quality
from replygate.queries.inputs import table
from replygate.sources.dataset import Dataset
from replygate.sources.files import Location
from replygate.sources.sizing import reusable, repartition_if_small
from tests.compare import assert_rows_equal
from tests.helpers import make_df, get_physical_plan, settings


def max_task_row_fraction(df: DataFrame) -> float:
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def make_skewed_df(spark) -> DataFrame:
    """Build a DataFrame whose rows are split evenly among one hot key, null keys and unique keys."""
    return spark.range(0, 30_000, 1, 4).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 42 WHEN 1 THEN id END AS key"
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_and_reduces_skew(spark, how):
    skewed_df = make_skewed_df(spark)
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")
    unsalted_df = skewed_df.join(lookup_df, "key", how)
    salted_df = lookup_join(skewed_df, lookup_df, ["key"], how, "id")
    assert_rows_equal(salted_df, unsalted_df)
    assert max_task_row_fraction(salted_df) < 0.25 < max_task_row_fraction(unsalted_df)


def test_hot_key_detection_has_no_false_positives_with_many_partitions(spark):
    expected_df = (
        make_skewed_df(spark)
        .filter("key = 42 OR key IS NULL")
        .select(xxhash64("key"))
        .distinct()
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "4000"}):
        hot_key_hashes = find_hot_key_hashes(make_skewed_df(spark), ["key"])
    assert_rows_equal(expected_df, [(key_hash,) for key_hash in hot_key_hashes])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_small_batch_prefilters_large_lookup_with_broadcast_semi_join(spark, how):
    batch_df = spark.range(30).selectExpr("id", "nullif(id % 7, 0) AS key")
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        joined_df = lookup_join(batch_df, lookup_df, ["key"], how, "id")
        assert re.search("BroadcastHashJoin .* LeftSemi", get_physical_plan(joined_df))
        assert_rows_equal(joined_df, batch_df.join(lookup_df, "key", how))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_running_aggregates_match_window_functions(spark):
    choice = Random(8).choice
    data = [
        (choice(["hot", "hot", None, f"k{i % 40}"]), i, choice([None, -3, i]))
        for i in range(600)
    ]
    df = make_df(spark, "key string, at int, value bigint", data)
    value_col = col("value")
    agg_funcs = {"sum": F.sum, "min": F.min, "max": F.max}
    before, after = (
        {
            f"{name}_{suffix}": (agg_func, value_col)
            for name, agg_func in agg_funcs.items()
        }
        for suffix in "ab"
    )

    window = Window.partitionBy("key").orderBy("at")
    frames = [
        window.rowsBetween(Window.unboundedPreceding, -1),
        window.rowsBetween(1, Window.unboundedFollowing),
    ]
    expected_df = df.select(
        "*",
        *[
            agg_func(value_col).over(frame)
            for frame in frames
            for agg_func in agg_funcs.values()
        ],
    )
    expected_df = expected_df.toDF(*df.columns, *before, *after).fillna(
        0, ["sum_a", "sum_b"]
    )
    assert_rows_equal(
        with_running_aggregates(df, ["key"], ["at"], before, after), expected_df
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_running_aggregates_split_hot_keys_across_partitions(spark):
    numbered_df = with_running_aggregates(
        make_skewed_df(spark), ["key"], ["id"], before={"earlier": (F.sum, lit(1))}
    )
    assert max_task_row_fraction(numbered_df) < 0.2


def test_gate_parses_and_scores_each_reply_once_without_shuffle(spark, small_dir):
    replies_df = messages.filter_valid_messages(
        Dataset(spark, small_dir).messages(schemas.GENERATED_TOPIC),
        messages.reply_guard,
    )
    plan = get_physical_plan(
        route_replies(with_score(replies_df)).filter(
            "route = 'retry' AND score > 0.1 AND trace_id IS NOT NULL"
        )
    )
    assert [
        plan.count(node) for node in ("parseJson", "ArrowEvalPython", "Exchange")
    ] == [1, 1, 0]


def test_scoring_preserves_predicate_pushdown(spark, small_dir):
    scored_df = with_score(table(spark, small_dir, "generations")).filter(
        "model_name = 'x'"
    )
    assert "EqualTo(model_name,x)" in get_physical_plan(scored_df)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (quality.score_histogram, {"model_name", "answer_ref", "answer_llm"}),
        (quality.approx_distinct_questions, {"question_id", "ts"}),
        (
            operations.approx_latency_quantiles,
            {"call_id", "model_name", "started_at", "duration_ms", "error_message"},
        ),
    ],
)
def test_scans_prune_unused_columns(spark, small_dir, query, columns):
    [scanned_columns] = re.findall(
        r"FileScan parquet \[(.*?)\]", get_physical_plan(query(spark, small_dir))
    )
    assert set(re.findall(r"(\w+)#", scanned_columns)) == columns


def test_only_small_unsplittable_inputs_are_repartitioned(spark, large_dir, tmp_path):
    single_row_group_df = table(spark, large_dir, "generations")
    assert "Exchange" in get_physical_plan(repartition_if_small(single_row_group_df))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        assert repartition_if_small(single_row_group_df) is single_row_group_df

    single_row_group_df.write.option("parquet.block.size", 16_384).parquet(
        str(tmp_path / "many groups")
    )
    splittable_df = spark.read.parquet(str(tmp_path / "many groups"))
    assert repartition_if_small(splittable_df) is splittable_df


def test_large_batch_is_materialized_and_cleaned_up_on_exit(spark):
    with reusable(spark.range(5), large=True) as materialized_df:
        files = [Location(spark, file) for file in materialized_df.inputFiles()]
        assert files and materialized_df.count() == 5
    assert not any(file.exists() for file in files)
