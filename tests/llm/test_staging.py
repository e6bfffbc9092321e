from pathlib import Path

from replygate.llm.staging import save, materialize_result, saved_for_now

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def is_on_disk(df) -> bool:
    return all(Path(uri.removeprefix("file://")).exists() for uri in df.inputFiles())


def test_only_final_result_remains_in_checkpoint_dir(spark):
    intermediate_dfs = []

    def build_result():
        intermediate_dfs.append(save(spark.range(5), "step"))
        assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "true"
        return intermediate_dfs[0].filter("id > 1")

    result_df = materialize_result(spark, "outcome", build_result)
    assert (
        result_df.count() == 3
        and spark.conf.get("spark.checkpoint.dir") in result_df.inputFiles()[0]
    )
    assert (
        not is_on_disk(intermediate_dfs[0])
        and spark.conf.get(SHUFFLE_CLEANUP_CONF) == "false"
    )


def test_temporary_table_is_deleted_and_derived_table_is_retained(spark):
    with saved_for_now(spark.range(5), "large") as temp_df:
        derived_df = save(temp_df, "derived")
    assert is_on_disk(derived_df) and not is_on_disk(temp_df)
