from datetime import datetime, timezone

import pytest

from replygate import schemas
from replygate.plans import upkeep
from replygate.queries import sql, store
from replygate.queries.inputs import create_deployment, read_recorded_messages, table
from tests.compare import assert_matches_sql, assert_rows_equal, records, run_sql
from tests.helpers import make_df, read_table_rows


def test_constraint_violation_rejects_entire_import(spark, site):
    schema = "question_id string, llm_latency_ms int, llm_retries int"
    with pytest.raises(ValueError, match="'duplicate_key': 1, 'null_llm_retries': 2"):
        upkeep.validate_and_import(
            make_df(spark, schema, [("1", 5, 0), ("1", 5), ("2", 5)]),
            site,
            "call_metrics",
        )
    upkeep.validate_and_import(
        make_df(spark, schema, [("3", 5, 0)]), site, "call_metrics"
    )
    assert_rows_equal(
        site.call_metrics.read().selectExpr("question_id", "created_at IS NOT NULL"),
        [("3", True)],
    )


def test_backfill_is_idempotent(spark, odd_dir):
    site = create_deployment(spark, odd_dir, "answers", "call_metrics")
    for _ in range(2):
        upkeep.backfill_answers(table(spark, odd_dir, "generations"), site)
        upkeep.backfill_call_metrics(table(spark, odd_dir, "model_calls"), site)

    assert_matches_sql(site.answers.read(), store.UPSERT_ANSWERS_SQL, odd_dir)
    assert_matches_sql(site.call_metrics.read(), store.UPSERT_CALL_METRICS_SQL, odd_dir)
    null_text_ids = run_sql(
        f"SELECT gen_id FROM {sql.SCORED_GENERATIONS} WHERE score >= 0.5 AND question_text IS NULL",
        odd_dir,
    )
    assert len(null_text_ids) > 0
    assert_rows_equal(
        upkeep.backfill_quarantine_table(site).read().select("gen_id"), null_text_ids
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_each_row_is_inserted_with_timestamp_or_reported_as_rejected(spark, odd_dir):
    site = create_deployment(spark, odd_dir, "answers")
    start_time = datetime.now(timezone.utc).replace(tzinfo=None)
    accepted_df = read_recorded_messages(spark, odd_dir, schemas.ACCEPTED_TOPIC)
    upkeep.insert_answers(accepted_df, site, "run")
    rejected_df = upkeep.insert_answers(accepted_df, site, "run")

    assert_matches_sql(rejected_df, store.ENFORCE_CONSTRAINTS_SQL, odd_dir)
    inserted_rows = records(
        site.answers.read().exceptAll(table(spark, odd_dir, "answers"))
    )
    assert len(inserted_rows) + rejected_df.count() == accepted_df.count()
    assert all(
        start_time
        <= row["created_at"]
        <= datetime.now(timezone.utc).replace(tzinfo=None)
        for row in inserted_rows
    )


def test_rescoring_updates_only_scores_of_known_questions(spark, odd_dir):
    site = create_deployment(spark, odd_dir, "answers")
    report = records(upkeep.rescore_store(table(spark, odd_dir, "corpus"), site))
    new_scores = {
        row["question_id"]: row["new_score"]
        for row in report
        if row["status"] != "orphan"
    }
    expected = [
        {
            **row,
            "quality_score": new_scores.get(row["question_id"], row["quality_score"]),
        }.values()
        for row in read_table_rows(odd_dir, "answers")
    ]
    assert 0 < len(new_scores) < len(expected)
    assert_rows_equal(site.answers.read(), expected)
