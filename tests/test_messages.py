import json
from datetime import datetime, timedelta

import pytest

from replygate import schemas
from replygate.operators import messages
from replygate.plans.sorting import validate_topics
from replygate.queries.streams import STREAM_INFERENCE_SQL
from replygate.queries.topics import encode_messages
from replygate.sources.dataset import Dataset
from tests import naive
from tests.compare import assert_rows_equal, records, to_tuples
from tests.helpers import make_messages_df, read_table_rows


def decode_payloads(spark, payloads, column, topic=schemas.PENDING_TOPIC):
    decoded_df = messages.decode(
        make_messages_df(spark, topic, payloads), with_time=True
    ).orderBy("msg_offset")
    return [value for (value,) in to_tuples(decoded_df.select(column))]


def test_only_single_json_object_with_unique_keys_is_readable(spark):
    # Synthetic payloads, many of them deliberately malformed.
    payloads = [None, "", " ", "{}", ' \r\n{"a": 1}\t', "null", "[{}]", '"{}"']
    payloads += ["{} x", "{}{}", "{},{}", "{}]", "{},1] x"]
    payloads += [
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "\t"}',
        '{"a": 1} // note',
        "\f{}",
        "{}\0",
    ]
    payloads += [
        '{"a": 1, "a": 1}',
        '{"a": [{"b": 1, "b": 2}]}',
        '{"a": 1, "A": {"a": 2}}',
    ]
    assert decode_payloads(spark, payloads, "readable") == [
        naive.document(payload) is not None for payload in payloads
    ]


@pytest.mark.parametrize(
    ("field", "values"),
    [
        (
            "question_id",
            {
                '"0"': "0",
                '" "': " ",
                '""': None,
                "7": "7",
                "-7": "-7",
                "0": None,
                "-0": None,
            },
        ),
        ("question_id", {"7.0": None, "7e0": None, "true": None, '["7"]': None}),
        ("question_id", {"9" * 25: "9" * 25, "9" * 45: "9" * 45}),
        (
            "retry_count",
            {
                "0": 0,
                "-1": -1,
                '"1"': None,
                "1.0": None,
                "1e0": None,
                "true": None,
                "2147483648": None,
            },
        ),
        (
            "answer_llm",
            {'""': "", '" a\\n"': " a\n", "5": None, "null": None, "{}": None},
        ),
        ("trace_id", {'""': None, '" "': " ", "5": None}),
    ],
)
def test_decode_enforces_field_types(spark, field, values):
    assert decode_payloads(
        spark, [f'{{"{field}": {value}}}' for value in values], field
    ) == list(values.values())


def test_decode_reads_numeric_score_from_topic_specific_key(spark):
    payloads = [
        {"score": 1, "quality_score": value}
        for value in (0, 0.1 + 0.2, 1e-300, "0.5", True, [1])
    ]
    assert decode_payloads(spark, payloads, "score", schemas.RETRY_TOPIC) == [
        0.0,
        0.1 + 0.2,
        1e-300,
        None,
        None,
        None,
    ]
    assert decode_payloads(spark, payloads[:1], "score", schemas.REJECTED_TOPIC) == [
        1.0
    ]


def test_timestamps_use_seconds_for_requests_and_milliseconds_for_replies(spark):
    payloads = [{"ts": value} for value in (1.2345678, 1741500000123, -1, "5", 1e300)]
    epoch = datetime(1970, 1, 1)
    assert decode_payloads(spark, payloads, "ts") == [
        epoch + timedelta(microseconds=1_234_568),
        None,
        None,
        None,
        None,
    ]
    expected_from_millis = [
        epoch + timedelta(microseconds=1_235),
        datetime(2025, 3, 9, 6, 0, 0, 123_000),
        None,
        None,
        None,
    ]
    assert (
        decode_payloads(spark, payloads, "ts", schemas.GENERATED_TOPIC)
        == expected_from_millis
    )
    assert decode_payloads(spark, payloads[:1], "ts", schemas.ACCEPTED_TOPIC) == [None]


@pytest.mark.parametrize(
    ("guard", "cases"),
    [
        (
            messages.request_guard,
            [
                ({"question_id": "0", "question_text": " "}, None),
                ({"question_id": 0, "question_text": ""}, "question_id"),
                ({"question_id": 7, "question_text": ""}, "question_text"),
                ("{x", "unreadable"),
            ],
        ),
        (
            messages.reply_guard,
            [
                ({}, None),
                ({"answer_ref": None, "question_id": False}, None),
                ({"retry_count": "1"}, "retry_count"),
            ],
        ),
        (
            messages.accepted_guard,
            [
                ({"question_id": "1", "answer_llm": ""}, None),
                ({"question_id": "1", "answer_llm": 5}, "answer_llm"),
            ],
        ),
        (
            messages.retry_event_guard,
            [
                ({"question_id": "1", "retry_count": 0, "quality_score": 0}, None),
                (
                    {"question_id": "1", "retry_count": 1.5, "quality_score": 0.2},
                    "retry_count",
                ),
                ({"question_id": "1", "retry_count": 1}, "quality_score"),
            ],
        ),
    ],
)
def test_validation_reports_first_invalid_field(spark, guard, cases):
    validated_df = messages.validate_messages(
        make_messages_df(spark, schemas.RETRY_TOPIC, [payload for payload, _ in cases]),
        guard,
    )
    assert_rows_equal(
        validated_df.select("msg_offset", "reason"),
        [(offset, reason) for offset, (_, reason) in enumerate(cases, 1)],
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_encoded_replies_round_trip(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = {
        row["gen_id"]: {
            **{
                key: row[key]
                for key in (
                    "question_id",
                    "question_text",
                    "answer_ref",
                    "answer_llm",
                    "retry_count",
                )
            },
            "trace_id": row["trace_id"] or None,
            "ts": (row["ts"] - datetime(1970, 1, 1)) // timedelta(milliseconds=1),
        }
        for row in read_table_rows(data_dir, "generations")
    }
    encoded_rows = records(encode_messages(spark, data_dir))
    assert {
        row["gen_id"]: json.loads(row["payload"]) for row in encoded_rows
    } == expected
    assert {row["topic"] for row in encoded_rows} == {schemas.GENERATED_TOPIC}


def test_validate_topics_writes_every_message_as_valid_or_rejected(
    spark, odd_dir, folder
):
    sources = [
        Dataset(spark, odd_dir).topic(name)
        for name in (schemas.PENDING_TOPIC, schemas.GENERATED_TOPIC)
    ]
    validate_topics(sources, folder)
    output_df = spark.read.parquet(folder.path)
    assert output_df.select("refused", "topic").distinct().count() == 4
    columns = ["topic", "msg_offset", "payload"]
    assert_rows_equal(
        output_df.select(columns),
        sources[0].read().union(sources[1].read()).select(columns),
    )
