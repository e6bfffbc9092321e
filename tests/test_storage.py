from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit

from replygate.session import run_concurrently
from replygate.sources import workspace
from replygate.sources.files import Location
from replygate.sources.tables import ConcurrentWriteError, KeyedTable, LogTable, oldest
from replygate.sources.topics import FolderTopic
from tests.compare import assert_rows_equal, to_tuples
from tests.helpers import make_df, make_messages_df, get_physical_plan, settings

TABLE_SCHEMA = "key string, latest double, first string, total bigint"


def test_commit_is_idempotent_per_label_across_writers(spark, folder):
    assert LogTable(folder, "id bigint").read().count() == 0
    LogTable(folder, "id bigint").append(spark.range(3), "batch")
    saved_df = LogTable(folder, "id bigint").save(
        spark.range(9).filter(assert_true(lit(False)).isNull()), "batch"
    )
    assert_rows_equal(saved_df, [(0,), (1,), (2,)])


def test_reads_are_isolated_from_failed_and_later_writes(spark, folder):
    table = LogTable(folder, "id bigint")
    table.append(spark.range(2), "first")
    with pytest.raises(PySparkException):
        table.append(
            spark.range(0, 80, 1, 8).filter(assert_true(col("id") < 79).isNull()),
            "second",
        )
    snapshot_df = table.read()
    table.append(spark.range(5), "second")
    assert (
        snapshot_df.count(),
        table.read().count(),
        spark.read.parquet(folder.path).count(),
    ) == (2, 7, 7)


def test_append_rejects_stale_table_version(spark, folder):
    table = LogTable(folder, "id bigint")
    version = table.version()
    LogTable(folder, "id bigint").append(spark.range(1), "other writer")
    with pytest.raises(ConcurrentWriteError):
        table.append(spark.range(5), "late", at_version=version)
    assert table.read().count() == 1


def test_upserts_apply_column_merge_rules_across_compactions(spark, folder):
    table = KeyedTable(
        folder, TABLE_SCHEMA, ["key"], {"first": oldest, "total": F.sum}, max_segments=2
    )
    base_rows = [(f"old-{i}", i / 7, f"text {i}", 1) for i in range(2_000)]
    table.upsert(
        make_df(spark, TABLE_SCHEMA, [*base_rows, ("a", 0.9, None, 1)]), "base"
    )
    for i, latest in enumerate([0.8, 0.7, 0.6, None]):
        for _ in range(2):
            updates_df = make_df(
                spark, TABLE_SCHEMA, [(key, latest, f"change {i}", 1) for key in "ab"]
            )
            table.upsert(updates_df.coalesce(1), f"change-{i}")

    expected = [*base_rows, ("a", None, None, 5), ("b", None, "change 0", 4)]
    assert {segment.facts.get("absorbs_from") for segment in table.log.segments()} - {
        None,
        1,
    }
    assert_rows_equal(table.read(), expected)
    assert set(to_tuples(table.keys())) == {row[:1] for row in expected}
    table.compact()
    assert_rows_equal(table.read(), expected)
    assert_rows_equal(
        spark.read.parquet(table.log.segments()[-1].folder.path), expected
    )


def test_small_upsert_does_not_shuffle_large_table(spark, folder):
    table = KeyedTable(folder, TABLE_SCHEMA, ["key"], {"first": oldest})
    base_rows = [(f"key-{i}", i / 7, f"text {i}", 1) for i in range(2_000)]
    table.upsert(make_df(spark, TABLE_SCHEMA, base_rows), "base")
    table.upsert(
        make_df(
            spark, TABLE_SCHEMA, [("key-0", None, "changed", 2), ("new", 1.0, "new", 3)]
        ),
        "changes",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        assert "LeftAnti, BuildRight" in get_physical_plan(table.read())
        assert_rows_equal(
            table.read(),
            [*base_rows[1:], ("key-0", None, "text 0", 2), ("new", 1.0, "new", 3)],
        )


def test_concurrent_publishers_get_unique_offsets_and_preserve_order(spark, folder):
    def publish(label: str) -> None:
        batch_df = make_messages_df(spark, "topic", [f"{label}{i}" for i in range(5)])
        FolderTopic("topic", folder).publish(batch_df, label)

    run_concurrently(spark, *[partial(publish, label) for label in "abca"])
    rows = sorted(
        to_tuples(FolderTopic("topic", folder).read().select("msg_offset", "payload"))
    )
    assert len({offset for offset, _ in rows}) == len(rows) == 15
    assert "".join(payload[1] for _, payload in rows) == "01234" * 3


def test_publish_writes_once_despite_repeated_commit_conflicts(
    spark, folder, tmp_path, monkeypatch
):
    slow_publisher = FolderTopic("topic", folder)
    fast_publisher = FolderTopic("topic", folder)
    original_commit = slow_publisher.log.commit
    competing_payloads = ["a", "b", "c"]

    def commit_with_conflict(*args, **kwargs):
        if competing_payloads:
            fast_publisher.publish(
                make_messages_df(spark, "topic", competing_payloads[:1]),
                competing_payloads.pop(0),
            )
        return original_commit(*args, **kwargs)

    monkeypatch.setattr(slow_publisher.log, "commit", commit_with_conflict)
    slow_publisher.publish(make_messages_df(spark, "topic", ["x", "y"]), "slow")
    fast_publisher.publish(make_messages_df(spark, "topic", []), "nothing")
    fast_publisher.publish(make_messages_df(spark, "topic", ["z"]), "last")
    assert_rows_equal(
        fast_publisher.read().select("msg_offset", "payload"),
        list(enumerate("abcxyz", 1)),
    )
    assert not list((tmp_path / "_staging").iterdir())


def test_materialize_writes_to_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_deletes_only_its_own_files_across_threads(spark):
    materialize = partial(workspace.materialize, spark.range(3), "numbers")
    unscoped_df = materialize()
    with workspace.scratch_scope():
        files = [
            Location(spark, df.inputFiles()[0])
            for df in (materialize(), *run_concurrently(spark, materialize))
        ]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert unscoped_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
