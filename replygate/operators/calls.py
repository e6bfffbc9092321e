"""Transformations for the model service call log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from replygate.functions import json_fields as fields
from replygate.functions.text import strip

# An error message containing this keyword (case-insensitive) means that the account's quota is exhausted.
QUOTA_KEYWORD = "quota"


def is_successful() -> Column:
    """Return whether the call succeeded. Any error message, even an empty one, marks a failure."""
    return col("error_message").isNull()


def is_quota_error(message_column: str = "error_message") -> Column:
    return coalesce(col(message_column).rlike(f"(?i){QUOTA_KEYWORD}"), lit(False))


def deduplicate_calls(calls: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per call, with call_id and the given columns.

    Rows with the same call_id are duplicates, so the columns are projected first and only they are shuffled.
    """
    return calls.select("call_id", *columns).distinct()


def with_completion(calls: DataFrame) -> DataFrame:
    """Parse the response body and add the first choice's trimmed text ('' if none), finish reason and token usage."""
    completion_columns = {
        "answer_llm": strip(fields.get_string("choices[0].message.content")),
        "finish_reason": fields.get_string("choices[0].finish_reason"),
        "prompt_tokens": fields.get_int("usage.prompt_tokens"),
        "completion_tokens": fields.get_int("usage.completion_tokens"),
    }
    return (
        fields.with_parsed_json(calls, "response_body")
        .withColumns(completion_columns)
        .drop(fields.PARSED_JSON_COLUMN)
    )
