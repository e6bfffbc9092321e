"""Streaming jobs must match an uninterrupted run when input arrives in several batches and batches are replayed."""

import json
import os
import shutil
import time
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import rand

from replygate import schemas
from replygate.operators import messages
from replygate.operators.gate import ROUTE_TOPICS, GateRules, retry_count
from replygate.queries import streams, topics
from replygate.queries.inputs import read_published_messages
from replygate.sources.dataset import TABLES, Dataset
from replygate.sources.deployment import Deployment
from replygate.sources.topics import stream_parquet
from replygate.streaming.archive import TopicArchiver
from replygate.streaming.call_monitors import ErrorRateMonitor, QuotaOutageMonitor
from replygate.streaming.filters import ReplyDeduplicator, AnsweredRequestFilter
from replygate.streaming.gate import QualityGate
from replygate.streaming.job import STATE_SETTINGS, StreamJob
from replygate.streaming.rejections import RepeatRejectionMonitor
from replygate.streaming.reply_monitors import AcceptanceRateMonitor, DrawTracker
from replygate.streaming.turnaround import TurnaroundMonitor
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    records,
    run_sql,
    to_tuples,
)
from tests.helpers import make_df, delete_last_commit, make_messages_df


def split_into_thirds(df: DataFrame, sort_column: str) -> list[DataFrame]:
    table = df.toArrow().sort_by(sort_column)
    batch_size = len(table) // 3 + 1
    return [
        df.sparkSession.createDataFrame(table[start : start + batch_size], df.schema)
        for start in range(0, len(table), batch_size)
    ]


def run_with_crash_recovery(
    make_job: Callable[[], StreamJob], write_batch: Callable, batches: list
) -> StreamJob:
    """Restart the job for each batch, simulating a crash after it writes the second so that batch is replayed."""
    for i, batch in enumerate(batches):
        write_batch(batch, f"part-{i}")
        job = make_job()
        job.catch_up()
        if i == 1:
            delete_last_commit(job)
            make_job().catch_up()
    return job


def run_job_on_topic(
    spark, data_dir: str, site: Deployment, topic: str, make_job: Callable
) -> StreamJob:
    batches = split_into_thirds(Dataset(spark, data_dir).messages(topic), "msg_offset")
    return run_with_crash_recovery(
        lambda: make_job(Deployment(site.home)), site.topic(topic).publish, batches
    )


def test_gate_routes_and_quarantines_across_restarts(spark, odd_dir, site):
    gate = run_job_on_topic(spark, odd_dir, site, schemas.GENERATED_TOPIC, QualityGate)

    columns = ["topic", "question_id", "retry_count", "score"]
    output_df = messages.decode(read_published_messages(site, *ROUTE_TOPICS.values()))
    expected = run_sql(streams.STREAM_QUALITY_GATE_SQL, odd_dir).select(
        ["msg_offset", *columns]
    )
    assert_rows_equal(output_df.select("origin_offset", *columns), expected)
    scored_count = len(expected["msg_offset"].unique())
    total_count = site.topic(schemas.GENERATED_TOPIC).read().count()
    assert_rows_equal(
        gate.tally(),
        [("quality-gate", total_count, scored_count, 0, total_count - scored_count)],
    )
    assert gate.quarantine.read().count() == total_count - scored_count


def test_requeue_preserves_null_reference_answer(spark, site):
    replies = [
        {"question_id": "1", "answer_llm": "no"},
        {"question_id": "2", "answer_llm": "no", "answer_ref": ""},
    ]
    site.topic(schemas.GENERATED_TOPIC).publish(
        make_messages_df(spark, schemas.GENERATED_TOPIC, replies), "replies"
    )
    QualityGate(site).catch_up()
    requeued_df = messages.decode(site.topic(schemas.PENDING_TOPIC).read())
    assert_rows_equal(
        requeued_df.select("question_id", "answer_ref"), [("1", None), ("2", "")]
    )


def test_gate_output_follows_topic_schemas_and_custom_rules(spark, site):
    id_fields = {"question_id": "7", "trace_id": "t"}
    text_fields = {"question_text": "why", "answer_ref": "a b"}
    attempts = [("a b", 0), ("a x", 0), ("a x", 1)]
    replies = [
        {**id_fields, **text_fields, "answer_llm": reply, "retry_count": retries}
        for reply, retries in attempts
    ]
    site.topic(schemas.GENERATED_TOPIC).publish(
        make_messages_df(spark, schemas.GENERATED_TOPIC, replies), "replies"
    )
    QualityGate(site, GateRules(threshold=0.6, retry_limit=1)).catch_up()

    output = to_tuples(
        read_published_messages(site, *ROUTE_TOPICS.values()).select("topic", "payload")
    )
    assert {topic: json.loads(payload) for topic, payload in output} == {
        schemas.ACCEPTED_TOPIC: {
            **id_fields,
            **text_fields,
            "answer_llm": "a b",
            "quality_score": 1.0,
            "retry_count": 0,
        },
        schemas.PENDING_TOPIC: {**id_fields, **text_fields, "retry_count": 1},
        schemas.RETRY_TOPIC: {
            **id_fields,
            **text_fields,
            "quality_score": 0.5,
            "retry_count": 1,
        },
        schemas.REJECTED_TOPIC: {
            **id_fields,
            "reason": "low_quality",
            "score": 0.5,
            "retry_count": 1,
        },
    }


def test_request_filter_reads_latest_answers_for_each_batch(spark, site, folder):
    source = site.topic(schemas.PENDING_TOPIC)
    target = site.topic(schemas.UNANSWERED_TOPIC)
    requests = [{"question_id": key, "question_text": "why"} for key in "12"]
    for first_offset in (1, 3):
        source.publish(
            make_messages_df(spark, schemas.PENDING_TOPIC, requests, first_offset),
            f"from-{first_offset}",
        )
        AnsweredRequestFilter(source, site.answers, target, folder / "job").catch_up()
        site.answers.upsert(make_df(spark, schemas.ANSWERS, [("1", "why")]), "answer")
    assert_rows_equal(target.read().select("msg_offset"), [(1,), (2,), (4,)])


def test_deduplicates_redeliveries_across_restarts(spark, odd_dir, site, folder):
    def make_job(site):
        return ReplyDeduplicator(
            site.topic(schemas.GENERATED_TOPIC),
            site.topic(schemas.DEDUPLICATED_TOPIC),
            folder / "job",
        )

    deduplicated_df = messages.decode(
        run_job_on_topic(
            spark, odd_dir, site, schemas.GENERATED_TOPIC, make_job
        ).target.read()
    )
    deduplicated_df = deduplicated_df.select(
        "msg_offset", "trace_id", retry_count().alias("retry_count"), "payload"
    )
    assert_matches_sql(deduplicated_df, streams.STREAM_DROP_REDELIVERED_SQL, odd_dir)
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_rejections_are_counted_across_restarts(spark, odd_dir, site, folder):
    def make_job(site):
        return RepeatRejectionMonitor(
            site.topic(schemas.REJECTED_TOPIC), folder / "job"
        )

    job = run_job_on_topic(spark, odd_dir, site, schemas.REJECTED_TOPIC, make_job)
    assert_matches_sql(job.read(), streams.STREAM_REPEAT_REJECTIONS_SQL, odd_dir)


def test_archives_each_message_exactly_once(spark, odd_dir, site, folder):
    def make_job(site):
        return TopicArchiver([site.topic(schemas.RETRY_TOPIC)], folder / "job")

    job = run_job_on_topic(spark, odd_dir, site, schemas.RETRY_TOPIC, make_job)
    assert_matches_sql(
        job.inventory(),
        f"FROM ({topics.TOPIC_REPLAY_SQL}) WHERE topic = '{schemas.RETRY_TOPIC}'",
        odd_dir,
    )


@pytest.mark.parametrize(
    ("monitor", "table", "order", "expected"),
    [
        pytest.param(
            AcceptanceRateMonitor,
            "generations",
            "gen_id",
            streams.STREAM_ACCEPTANCE_WINDOWS_SQL,
            id="windows",
        ),
        pytest.param(
            DrawTracker,
            "generations",
            "gen_id",
            streams.STREAM_DRAW_TRACKER_SQL,
            id="draws",
        ),
        pytest.param(
            ErrorRateMonitor,
            "model_calls",
            "luck",
            streams.STREAM_ERROR_RATES_SQL,
            id="errors",
        ),
        pytest.param(
            QuotaOutageMonitor,
            "model_calls",
            "luck",
            streams.STREAM_QUOTA_OUTAGES_SQL,
            id="outages",
        ),
    ],
)
def test_monitors_handle_late_and_replayed_rows(
    spark, odd_dir, folder, monitor, table, order, expected
):
    def write_batch(batch_df: DataFrame, label: str) -> None:
        batch_df.write.parquet((folder / "feed" / label).path)

    def make_job():
        return monitor(stream_parquet(folder / "feed", TABLES[table]), folder / "job")

    batches = split_into_thirds(
        Dataset(spark, odd_dir).read(table).withColumn("luck", rand(1)), order
    )
    job = run_with_crash_recovery(make_job, write_batch, batches)
    assert_matches_sql(job.read(), expected, odd_dir)


def test_processes_late_file_with_old_modification_time(
    spark, odd_dir, folder, tmp_path
):
    (tmp_path / "feed").mkdir()
    for days_old, file in zip((0, 30), Path(odd_dir, "model_calls.parquet").iterdir()):
        mtime = time.time() - days_old * 86_400
        os.utime(shutil.copy(file, tmp_path / "feed"), (mtime, mtime))
        job = ErrorRateMonitor(
            stream_parquet(folder / "feed", schemas.MODEL_CALLS), folder / "job"
        )
        job.catch_up()
    assert_matches_sql(job.read(), streams.STREAM_ERROR_RATES_SQL, odd_dir)


def test_turnaround_is_independent_of_stream_arrival_order(
    spark, odd_dir, site, folder
):
    requests, replies = (
        [
            (site.topic(name), batch_df)
            for batch_df in split_into_thirds(
                Dataset(spark, odd_dir).messages(name), "msg_offset"
            )
        ]
        for name in (schemas.PENDING_TOPIC, schemas.GENERATED_TOPIC)
    )

    def publish_batches(topic_batches: list, label: str) -> None:
        for i, (topic, batch_df) in enumerate(topic_batches):
            topic.publish(batch_df, f"{label}-{i}")

    def make_job():
        return TurnaroundMonitor(
            site.topic(schemas.PENDING_TOPIC),
            site.topic(schemas.GENERATED_TOPIC),
            folder / "job",
        )

    job = run_with_crash_recovery(
        make_job,
        publish_batches,
        [replies[:1], requests[:2], [*replies[1:], requests[2]]],
    )
    assert_matches_sql(job.read(), streams.STREAM_TURNAROUND_SQL, odd_dir)
