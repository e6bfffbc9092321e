"""Queries that load the corpus and sample questions from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr

from replygate import schemas
from replygate.functions.text import tokens
from replygate.operators import questions, sampling
from replygate.operators.similar import find_similar_answers
from replygate.plans import dispatch, loading
from replygate.queries import sql
from replygate.queries.inputs import (
    SEED,
    stage_corpus_files,
    create_deployment,
    read_recorded_messages,
    table,
)
from replygate.session import run_concurrently
from replygate.sources import csv_files
from replygate.sources.sizing import repartition_if_small

_QUESTION = ("question_id", "question_text", "answer_ref")


def csv_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV file and return its record count, or its first malformed record and the error type.

    Run this before a load to report errors to the data provider. ``problem`` is 'quoting', 'field_count' or
    'class_index'. A load rejects a file if and only if it has one of these errors.
    """
    lines = csv_files.with_quote_counts(
        csv_files.read_table_lines(table(spark, data_dir, "corpus_files"))
    )
    return csv_files.validate_files(
        csv_files.assign_record_numbers(lines, whole_files=True)
    ).withColumnRenamed("file", "file_no")


def corpus_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every valid CSV file into typed records with file and record numbers."""
    records = loading.read_csv_folder(stage_corpus_files(spark, data_dir))
    return records.select(
        csv_files.extract_file_number().alias("file_no"),
        "record_no",
        *csv_files.RECORD.names,
    )


def corpus_serial_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files into a new corpus, assigning sequential ids from 1 in load order."""
    corpus = create_deployment(spark, data_dir).corpus
    loading.load_csv_folder(stage_corpus_files(spark, data_dir), corpus)
    return corpus.read()


def corpus_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the CSV files to the existing corpus and return the result.

    Each file is staged and then loaded in full or not at all. New questions get sequential ids after the current
    maximum, ordered by file number and then record number. Existing rows are unchanged.
    """
    deployment, staging_dir = run_concurrently(
        spark,
        lambda: create_deployment(spark, data_dir, "corpus"),
        lambda: stage_corpus_files(spark, data_dir),
    )
    loading.load_csv_folder(staging_dir, deployment.corpus)
    return deployment.corpus.read()


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the corpus columns needed to build requests, pruning all others from the scan."""
    return table(spark, data_dir, "corpus").select(
        "id", "question_title", "question_content", "best_answer"
    )


TABLE_SCAN_SQL = "SELECT id, question_title, question_content, best_answer FROM corpus"


def prepare_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every corpus row to the question format used in requests."""
    return questions.prepare(table(spark, data_dir, "corpus")).select(*_QUESTION)


PREPARE_QUESTIONS_SQL = (
    f"SELECT question_id, question_text, answer_ref FROM {sql.QUESTIONS}"
)


def drop_blank_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prepared questions with non-blank text."""
    return questions.get_nonblank_questions(table(spark, data_dir, "corpus")).select(
        *_QUESTION
    )


DROP_BLANK_QUESTIONS_SQL = f"{PREPARE_QUESTIONS_SQL} WHERE question_text <> ''"


def unanswered_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-blank questions that have no stored answer.

    Any stored row counts as an answer. In-flight requests and earlier rejections do not.
    """
    return questions.get_unanswered_questions(
        table(spark, data_dir, "corpus"), table(spark, data_dir, "answers")
    ).select(*_QUESTION)


UNANSWERED_QUESTIONS_SQL = f"{DROP_BLANK_QUESTIONS_SQL} AND question_id NOT IN (SELECT question_id FROM answers)"


def request_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an initial request for each non-blank question, with counters at 0, a trace id and the current time."""
    nonblank_questions = questions.get_nonblank_questions(
        table(spark, data_dir, "corpus")
    ).select(*_QUESTION)
    return questions.to_initial_requests(
        nonblank_questions, f"corpus-{SEED}", "question_id"
    )


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each question and reference answer with the tokenizer used for scoring.

    A token is a lowercased run of Unicode letters, numbers and underscores. Useful for debugging unexpected scores.
    """
    return repartition_if_small(table(spark, data_dir, "corpus")).select(
        "id",
        tokens(concat_ws(" ", "question_title", "question_content")).alias(
            "question_tokens"
        ),
        tokens("best_answer").alias("answer_tokens"),
    )


TOKENIZE_CORPUS_SQL = f"""
    SELECT id, {sql.tokens("question_title")} || {sql.tokens("question_content")} AS question_tokens,
        {sql.tokens("best_answer")} AS answer_tokens
    FROM corpus"""


def sample_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of the corpus, rounded up, uniformly and without replacement.

    Use this to evaluate a model or threshold before paying for a full run. The sample is deterministic for a given
    seed, and ``sample_no`` gives its random order.
    """
    prepared = questions.prepare(table(spark, data_dir, "corpus"))
    sample = sampling.with_random_rank(
        prepared, "id", SEED, size=expr("(population + 9) DIV 10")
    )
    return sample.select(col("position").alias("sample_no"), *_QUESTION)


def sample_with_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample questions with replacement, using the corpus size as the sample size."""
    prepared = questions.prepare(table(spark, data_dir, "corpus"))
    return sampling.draw_with_replacement(prepared, "question_id", SEED).select(
        "draw_no", *_QUESTION
    )


def dispatch_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the corpus and return each draw's outcome, publishing those marked 'sent' as requests.

    Questions marked 'blank' (no text) or 'answered' (already in the store) are skipped, so they trigger no model call
    and get no trace id.
    """
    deployment = create_deployment(spark, data_dir)
    corpus = table(spark, data_dir, "corpus")
    answers = table(spark, data_dir, "answers")
    return dispatch.dispatch(
        corpus,
        answers,
        deployment.topic(schemas.PENDING_TOPIC),
        deployment.job_folder("dispatch"),
        SEED,
    )


def redrive_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one new draw for each rejected question that is still unanswered.

    Use this after changing the model or threshold. Rejections are deduplicated by question, and the retry count
    restarts at 0.
    """
    deployment = create_deployment(spark, data_dir)
    rejections = read_recorded_messages(spark, data_dir, schemas.REJECTED_TOPIC)
    corpus = table(spark, data_dir, "corpus")
    answers = table(spark, data_dir, "answers")
    return dispatch.redrive(
        rejections,
        corpus,
        answers,
        deployment.topic(schemas.PENDING_TOPIC),
        deployment.job_folder("redrive"),
    )


def similar_question_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match unanswered questions to the stored answers of near-duplicate questions to save model calls.

    Question texts match at a ROUGE-L F1 of 0.8 or more. Exact matches are always found, and at most 0.3% of other
    matches are missed. Unmatched questions are omitted.
    """
    answers = table(spark, data_dir, "answers")
    return find_similar_answers(
        questions.get_unanswered_questions(
            repartition_if_small(table(spark, data_dir, "corpus")), answers
        ),
        repartition_if_small(answers),
    )
