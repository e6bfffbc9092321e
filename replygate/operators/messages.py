"""Message formats: conversion between JSON payloads and typed columns, and each consumer's validation rules."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, struct, to_json, when

from replygate.functions import json_fields as fields
from replygate.functions.times import (
    MILLISECOND,
    SECOND,
    epoch_millis,
    epoch_seconds,
    from_epoch_micros,
    utc_now,
)
from replygate.schemas import (
    ACCEPTED_TOPIC,
    GENERATED_TOPIC,
    PENDING_TOPIC,
    REJECTED_TOPIC,
    RETRY_TOPIC,
)

# The JSON keys of each message type.
FIRST_REQUEST_FIELDS = (
    "question_id",
    "question_text",
    "answer_ref",
    "attempt",
    "retry_count",
    "trace_id",
    "ts",
)
MESSAGE_KEYS = {
    PENDING_TOPIC: (
        "question_id",
        "question_text",
        "answer_ref",
        "retry_count",
        "trace_id",
    ),
    GENERATED_TOPIC: (
        "question_id",
        "question_text",
        "answer_ref",
        "answer_llm",
        "ts",
        "trace_id",
        "retry_count",
    ),
    ACCEPTED_TOPIC: (
        "question_id",
        "question_text",
        "answer_ref",
        "answer_llm",
        "quality_score",
        "retry_count",
        "trace_id",
    ),
    RETRY_TOPIC: (
        "question_id",
        "question_text",
        "answer_ref",
        "quality_score",
        "retry_count",
        "trace_id",
    ),
    REJECTED_TOPIC: ("question_id", "reason", "score", "retry_count", "trace_id"),
}

_MAX_EPOCH_MICROS = 253_402_300_800 * SECOND - 1

# A validator maps field names to the condition that each must meet, in the order in which they are checked.
MessageValidator = Callable[[], dict[str, Column]]


def _producer_timestamp() -> Column:
    """Parse ``ts`` as epoch seconds for requests and milliseconds for replies. Times outside 1970 to 9999 are null."""
    micros = (
        when(
            col("topic") == PENDING_TOPIC,
            fields.get_number("ts", "decimal(18,6)") * SECOND,
        )
        .when(
            col("topic") == GENERATED_TOPIC,
            fields.get_number("ts", "decimal(18,3)") * MILLISECOND,
        )
        .cast("bigint")
    )
    return when(micros.between(0, _MAX_EPOCH_MICROS), from_epoch_micros(micros))


def _parse_fields(messages: DataFrame) -> DataFrame:
    score = when(col("topic") == REJECTED_TOPIC, fields.get_number("score")).otherwise(
        fields.get_number("quality_score")
    )
    return fields.with_parsed_json(messages, "payload").withColumns(
        {
            "readable": fields.is_valid_json(),
            "question_id": fields.get_id("question_id", "payload"),
            "trace_id": nullif(fields.get_string("trace_id"), lit("")),
            "question_text": fields.get_string("question_text"),
            "answer_ref": fields.get_string("answer_ref"),
            "answer_llm": fields.get_string("answer_llm"),
            "retry_count": fields.get_int("retry_count"),
            "score": score,
        }
    )


def decode(messages: DataFrame, with_time: bool = False) -> DataFrame:
    """Add ``readable`` and the payload's fields. Fields that are missing, null or of the wrong type become null."""
    decoded = _parse_fields(messages)
    return (
        decoded.withColumn("ts", _producer_timestamp()) if with_time else decoded
    ).drop(fields.PARSED_JSON_COLUMN)


def validate_messages(messages: DataFrame, validator: MessageValidator) -> DataFrame:
    """Decode and add ``reason``: 'unreadable', the first field that fails validation, or null for a valid message."""
    reason = when(~col("readable"), "unreadable")
    for name, condition in validator().items():
        reason = reason.when(~condition, name)
    return (
        _parse_fields(messages)
        .withColumn("reason", reason)
        .drop(fields.PARSED_JSON_COLUMN)
    )


def filter_valid_messages(
    messages: DataFrame, validator: MessageValidator
) -> DataFrame:
    """Return the decoded messages that pass validation."""
    return (
        validate_messages(messages, validator)
        .filter(col("reason").isNull())
        .drop("reason")
    )


def _require_fields(*names: str) -> dict[str, Column]:
    return {name: col(name).isNotNull() for name in names}


def request_guard() -> dict[str, Column]:
    """Require the question id and non-empty question text that the worker needs."""
    return {
        **_require_fields("question_id"),
        "question_text": coalesce(col("question_text") != "", lit(False)),
    }


def reply_guard() -> dict[str, Column]:
    """Reject fields of the wrong type. Missing fields are allowed because the gate has defaults for them."""
    names = ("question_text", "answer_ref", "answer_llm", "retry_count")
    return {name: col(name).isNotNull() | ~fields.is_present(name) for name in names}


def accepted_guard() -> dict[str, Column]:
    """Require an accepted message to have a question id and an answer, which may be empty."""
    return _require_fields("question_id", "answer_llm")


def storable_guard() -> dict[str, Column]:
    """Extend ``accepted_guard`` with the question text, which the answer store requires."""
    return {**accepted_guard(), **_require_fields("question_text")}


def retry_event_guard() -> dict[str, Column]:
    """Require the question id, retry count and score that the score log needs. Zero is valid."""
    return {
        **_require_fields("question_id", "retry_count"),
        "quality_score": col("score").isNotNull(),
    }


def payload(topic: str, keys: tuple[str, ...] | None = None) -> Column:
    """Build a topic's JSON payload from columns named as in the output of ``decode``. Null fields are included."""
    overrides = {
        "trace_id": lambda: nullif(col("trace_id"), lit("")),
        "quality_score": lambda: col("score"),
        "ts": lambda: (
            epoch_seconds("ts") if topic == PENDING_TOPIC else epoch_millis("ts")
        ),
    }
    values = [
        overrides[key]().alias(key) if key in overrides else key
        for key in keys or MESSAGE_KEYS[topic]
    ]
    return to_json(struct(*values), {"ignoreNullFields": "false"})


def encode(
    df: DataFrame, topic: str, order_column: str, keys: tuple[str, ...] | None = None
) -> DataFrame:
    """Serialize typed rows into messages to publish. ``order_column`` is a unique integer column that orders them."""
    origin_offset = (
        col("origin_offset")
        if "origin_offset" in df.columns
        else lit(None).cast("bigint")
    )
    return df.select(
        col(order_column).alias("msg_offset"),
        utc_now().alias("sent_at"),
        payload(topic, keys).alias("payload"),
        origin_offset.alias("origin_offset"),
        "question_id",
    )
