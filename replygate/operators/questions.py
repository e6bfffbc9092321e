"""Transform corpus rows into model requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from replygate.functions.ids import stable_uuid
from replygate.functions.text import strip
from replygate.functions.times import utc_now


def question_id() -> Column:
    """Cast the corpus id to the decimal string used in every other table. Ids are always compared as exact strings."""
    return col("id").cast("string").alias("question_id")


def prepare(corpus: DataFrame) -> DataFrame:
    """Concatenate each row's title and content into a trimmed question text, and trim the reference answer."""
    return corpus.select(
        "id",
        "class_index",
        question_id(),
        strip(concat_ws(" ", "question_title", "question_content")).alias(
            "question_text"
        ),
        strip("best_answer").alias("answer_ref"),
    )


def is_blank() -> Column:
    return col("question_text") == ""


def get_nonblank_questions(corpus: DataFrame) -> DataFrame:
    """Return the prepared questions that are not blank, including those without a reference answer."""
    return prepare(corpus).filter(~is_blank())


def get_unanswered_questions(corpus: DataFrame, answers: DataFrame) -> DataFrame:
    """Return the non-blank questions with no stored answer, including in-flight and previously rejected ones."""
    return get_nonblank_questions(corpus).join(
        answers.select("question_id"), "question_id", "left_anti"
    )


def with_answered_flag(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Add ``answered``: whether the question has a row in the answer store, which is unique by question id."""
    answered_ids = answers.select("question_id", lit(True).alias("answered"))
    return questions.join(answered_ids, "question_id", "left").fillna(
        False, ["answered"]
    )


def to_initial_requests(questions: DataFrame, series: str, draw_key: str) -> DataFrame:
    """Add the fields of an initial request. The trace id is derived from the series and key, so it is stable on reruns."""
    return questions.withColumns(
        {
            "attempt": lit(0),
            "retry_count": lit(0),
            "trace_id": stable_uuid(series, draw_key),
            "ts": utc_now(),
        }
    )
