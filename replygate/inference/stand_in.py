"""A free, deterministic stub client for dry runs. Its scores do not reflect any real model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from replygate.functions.text import normalize_text
from replygate.inference.client import Call, Completion, ModelClient

QUESTION_WORDS = 5


class StandInClient(ModelClient):
    """Client that builds replies from part of the reference answer and the first words of the question.

    It keeps (id mod 6) tenths of the answer's words, plus another tenth per retry, so that a corpus produces a mix
    of accepted, retried and rejected samples.
    """

    columns = ("number", "retry_count", "question_words", "answer_words")

    def prepare(self, requests: DataFrame, row_id_col: str) -> DataFrame:
        return requests.withColumns(
            {
                "number": coalesce(col("question_id").try_cast("bigint"), lit(0)),
                "question_words": normalize_text("question_text"),
                "answer_words": normalize_text("answer_ref"),
            }
        )

    def complete(self, call: Call) -> Completion:
        request = call.request
        seed = call.request["number"]
        keep_tenths = seed % 6 + (request["retry_count"] or 0)
        words = [
            word
            for i, word in enumerate(request["answer_words"].split())
            if (7 * i + seed) % 10 < keep_tenths
        ]
        words += request["question_words"].split()[:QUESTION_WORDS]
        return Completion(
            " ".join(words[: call.max_tokens]), len(words) > call.max_tokens
        )
