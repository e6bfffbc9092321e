"""Test that streaming commits stay bounded as the backlog grows, and micro-batches as the state grows."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from replygate import schemas
from replygate.operators import messages
from replygate.operators.gate import retry_count
from replygate.operators.skew import prefilter_by_keys
from replygate.queries import streams
from replygate.sources import sizing
from replygate.sources.dataset import Dataset
from replygate.sources.tables import StateTable
from replygate.streaming.filters import ReplyDeduplicator
from replygate.streaming.rejections import RepeatRejectionMonitor
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.helpers import make_df, delete_last_commit, get_physical_plan, settings


def force_batch_split(monkeypatch, source, num_splits: int) -> None:
    monkeypatch.setattr(
        sizing,
        "max_batch_bytes",
        lambda _: sizing._estimate_size_bytes(source.read()) // num_splits + 1,
    )


def test_deduplicates_redeliveries_across_backlog_splits(
    spark, odd_dir, site, folder, monkeypatch
):
    source = Dataset(spark, odd_dir).topic(schemas.GENERATED_TOPIC)
    target = site.topic(schemas.DEDUPLICATED_TOPIC)
    force_batch_split(monkeypatch, source, 3)
    job = ReplyDeduplicator(source, target, folder / "job")
    job.seen.max_segments = 1
    job.catch_up()
    assert target.log.version() >= 3 and len(job.seen.live()) == 1
    deduped_df = messages.decode(target.read())
    deduped_df = deduped_df.select(
        "msg_offset", "trace_id", retry_count().alias("retry_count"), "payload"
    )
    assert_matches_sql(deduped_df, streams.STREAM_DROP_REDELIVERED_SQL, odd_dir)


def test_counts_rejections_across_backlog_splits_after_replay(
    spark, odd_dir, folder, monkeypatch
):
    source = Dataset(spark, odd_dir).topic(schemas.REJECTED_TOPIC)
    force_batch_split(monkeypatch, source, 3)
    job = RepeatRejectionMonitor(source, folder / "job")
    job.counted.max_segments = 1
    job.catch_up()
    delete_last_commit(job)
    job.catch_up()
    assert job.alerts.version() >= 3 and len(job.counted.live()) == 1
    assert_matches_sql(job.read(), streams.STREAM_REPEAT_REJECTIONS_SQL, odd_dir)


def test_compaction_bounds_state_table_file_count(folder):
    state = StateTable(folder / "history", "at bigint", "at")
    file_counts = []
    rows_rewritten = 0
    for batch_id in range(200):
        staging = state.folder / "_staging" / str(batch_id)
        Path(staging.path).mkdir(parents=True)
        pq.write_table(
            pa.table({"at": range(1000 * batch_id, 1000 * batch_id + 1000)}),
            f"{staging.path}/rows.parquet",
        )
        commit = state.commit(staging, str(batch_id))
        state.tidy()
        live_files = [
            list(Path(segment.folder.path).glob("*.parquet"))
            for segment in state.live()
        ]
        file_counts.append(sum(map(len, live_files)))
        rows_rewritten += sum(
            pq.read_metadata(file).num_rows
            for file in live_files[-1]
            if state.version() > commit.number
        )

    assert max(file_counts[180:]) <= max(file_counts[:20]) + 2
    assert rows_rewritten < 8 * 200_000
    assert_rows_equal(
        state.read().selectExpr("count(*)", "count(DISTINCT at)"), [(200_000, 200_000)]
    )
    assert state.read(state.find("19").number).count() == 20_000


@pytest.mark.usefixtures("as_on_a_cluster")
def test_small_batch_keys_are_pushed_down_to_table_scan(spark, small_dir):
    answers = Dataset(spark, small_dir).read("answers")
    batch = make_df(spark, "question_id string", [("7",), ("7",)])
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "EqualTo(question_id,7)" in get_physical_plan(
            prefilter_by_keys(answers, batch, "question_id")
        )
    assert (
        prefilter_by_keys(answers, spark.range(5000).toDF("question_id"), "question_id")
        is answers
    )
