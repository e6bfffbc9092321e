import json
import math
import time
import uuid
from collections import Counter
from types import SimpleNamespace

import pytest

from replygate import schemas
from replygate.operators import messages
from replygate.operators.sampling import draw_with_replacement, with_random_rank
from replygate.plans.dispatch import dispatch, redrive
from replygate.queries import corpus as queries
from replygate.queries.inputs import read_recorded_messages, table
from tests import naive
from tests.compare import assert_rows_equal, records, to_tuples
from tests.helpers import settings, read_table_rows


def get_corpus_texts(data_dir: str) -> dict[str, tuple]:
    return {
        key: (text, answer)
        for key, text, answer in map(naive.asked, read_table_rows(data_dir, "corpus"))
    }


def assert_unique_trace_ids(rows: list[dict]) -> None:
    assert all(uuid.UUID(row["trace_id"]).version == 4 for row in rows)
    assert len({row["trace_id"] for row in rows}) == len(rows)


def test_sample_is_uniform_and_exactly_ten_percent(spark, large_dir):
    corpus = read_table_rows(large_dir, "corpus")
    sample = records(queries.sample_questions(spark, large_dir))
    size = math.ceil(len(corpus) / 10)
    sampled_ids = {int(row["question_id"]) for row in sample}
    assert sorted(row["sample_no"] for row in sample) == list(range(1, size + 1))
    assert len(sampled_ids) == size

    tolerance = 2.5 * math.sqrt(size)
    lower_half = sorted(row["id"] for row in corpus)[: len(corpus) // 2]
    assert len(sampled_ids.intersection(lower_half)) == pytest.approx(
        size / 2, abs=tolerance
    )
    sampled_counts = Counter(
        row["class_index"] for row in corpus if row["id"] in sampled_ids
    )
    for class_index, count in Counter(row["class_index"] for row in corpus).items():
        assert sampled_counts[class_index] == pytest.approx(count / 10, abs=tolerance)


def test_draws_are_uniform_and_independent(spark, large_dir):
    texts = get_corpus_texts(large_dir)
    draws = to_tuples(queries.sample_with_replacement(spark, large_dir))
    size = len(texts)
    tolerance = 2.5 * math.sqrt(len(texts))
    median_id = sorted(map(int, texts))[size // 2]
    assert sorted(draw[0] for draw in draws) == list(range(1, size + 1))
    assert all(texts[key] == (text, answer) for _, key, text, answer in draws)
    assert len({draw[1] for draw in draws}) == pytest.approx(
        0.632 * size, abs=tolerance
    )
    assert sum(int(draw[1]) < median_id for draw in draws) == pytest.approx(
        size / 2, abs=tolerance
    )


def test_sampling_depends_on_seed_not_partitioning(spark):
    def collect_samples(df, seed):
        without_replacement = with_random_rank(df, "id", seed, size=100)
        with_replacement = draw_with_replacement(df, "id", seed)
        return set(to_tuples(without_replacement)), set(to_tuples(with_replacement))

    df = spark.range(1_000)
    baseline = collect_samples(df, 1)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_samples(df.repartition(5).sortWithinPartitions(-df.id), 1)
            == baseline
        )
    assert (
        len(
            {row[0] for row in baseline[0]}
            & {row[0] for row in collect_samples(df, 2)[0]}
        )
        < 25
    )


def test_sampling_empty_table_returns_no_rows(spark):
    assert draw_with_replacement(spark.range(0), "id", seed=1, draws=5).count() == 0
    assert with_random_rank(spark.range(0), "id", seed=1, size=5).count() == 0


def test_dispatch_skips_blank_and_answered_questions(spark, odd_dir):
    texts = get_corpus_texts(odd_dir)
    answered_ids = {row["question_id"] for row in read_table_rows(odd_dir, "answers")}
    draws = records(queries.dispatch_questions(spark, odd_dir))
    assert len(draws) == len(texts)
    assert {draw["status"] for draw in draws} == {"blank", "answered", "sent"}
    for draw in draws:
        status = (
            "blank"
            if not draw["question_text"]
            else "answered" if draw["question_id"] in answered_ids else "sent"
        )
        assert draw["status"] == status
        assert (draw["question_text"], draw["answer_ref"]) == texts[draw["question_id"]]
        assert (draw["attempt"], draw["retry_count"]) == (
            (0, 0) if status == "sent" else (None, None)
        )
        assert (draw["trace_id"] is not None) == (status == "sent")
    assert_unique_trace_ids([draw for draw in draws if draw["status"] == "sent"])


def test_rerunning_or_extending_dispatch_publishes_no_duplicates(
    spark, odd_dir, site, folder, monkeypatch
):
    corpus = table(spark, odd_dir, "corpus")
    answers = table(spark, odd_dir, "answers")
    topic = site.topic(schemas.PENDING_TOPIC)
    start_time = time.time()
    with monkeypatch.context() as patch:
        patch.setattr(
            topic,
            "read",
            lambda: pytest.fail("An unbroken run has no need to scan the topic."),
        )
        for num_draws in (30, 30, 70):
            draw_log = dispatch(
                corpus, answers, topic, folder / "draws", seed=9, draws=num_draws
            )

    published = [
        json.loads(row["payload"])
        for row in records(topic.read().orderBy("msg_offset"))
    ]
    assert all(start_time <= message.pop("ts") <= time.time() for message in published)
    assert published == records(
        draw_log.filter("status = 'sent'").orderBy("draw_no").drop("draw_no", "status")
    )


def test_dispatch_sends_only_remaining_requests_after_partial_publish(
    spark, odd_dir, site, folder
):
    corpus = table(spark, odd_dir, "corpus")
    answers = table(spark, odd_dir, "answers")
    topic = site.topic(schemas.PENDING_TOPIC)

    def publish_half_then_fail(requests, *_):
        topic.publish(requests.filter("msg_offset <= 20"), "first half")
        raise ConnectionError

    with pytest.raises(ConnectionError):
        dispatch(
            corpus,
            answers,
            SimpleNamespace(name=topic.name, publish=publish_half_then_fail),
            folder / "draws",
            seed=9,
        )
    sent_df = dispatch(corpus, answers, topic, folder / "draws", seed=9).filter(
        "status = 'sent'"
    )
    assert_rows_equal(
        messages.decode(topic.read()).select("trace_id"), sent_df.select("trace_id")
    )


def test_builds_initial_request_for_each_non_blank_question(spark, odd_dir):
    requests = records(queries.request_envelope(spark, odd_dir))
    assert {row["question_id"] for row in requests} == {
        key for key, (text, _) in get_corpus_texts(odd_dir).items() if text
    }
    assert {(row["attempt"], row["retry_count"]) for row in requests} == {(0, 0)}
    assert_unique_trace_ids(requests)


def test_rejected_questions_are_redriven_once_per_campaign(spark, odd_dir, site):
    rejection_times = {}
    for message in read_table_rows(odd_dir, "rejected_messages"):
        if key := (naive.document(message["payload"]) or {}).get("question_id"):
            rejection_times.setdefault(str(key), []).append(message["sent_at"])
    answered_ids = {row["question_id"] for row in read_table_rows(odd_dir, "answers")}
    expected = [
        (key, text, answer, len(rejection_times[key]), max(rejection_times[key]), 0)
        for key, (text, answer) in get_corpus_texts(odd_dir).items()
        if text and key in rejection_times and key not in answered_ids
    ]
    draws = queries.redrive_rejected(spark, odd_dir)
    assert_rows_equal(draws.drop("trace_id"), expected)
    assert_unique_trace_ids(records(draws))

    inputs = [read_recorded_messages(spark, odd_dir, schemas.REJECTED_TOPIC)]
    inputs += [table(spark, odd_dir, "corpus"), table(spark, odd_dir, "answers")]
    topic = site.topic(schemas.PENDING_TOPIC)
    for campaign, num_campaigns in (("spring", 1), ("spring", 1), ("autumn", 2)):
        redrive(*inputs, topic, site.job_folder("redrive"), campaign)
        assert topic.read().count() == num_campaigns * len(expected) > 0
