"""Test JDBC-backed tables against an in-memory Derby database in the Spark session's JVM."""

from datetime import timedelta

import pytest
from py4j.protocol import Py4JJavaError

from replygate import schemas
from replygate.sources.deployment import Deployment
from replygate.sources.jdbc import Database, create_in_memory_database
from tests.compare import assert_rows_equal
from tests.helpers import NOON, make_df

LATER = NOON + timedelta(microseconds=1)


@pytest.fixture
def site(spark, folder) -> Deployment:
    return Deployment(folder / "site", database=create_in_memory_database(spark))


def test_upsert_preserves_exact_keys_long_text_and_created_at(spark, site):
    long_answer = "é🙂\0 " * 40_000
    site.import_table(
        "answers", make_df(spark, schemas.ANSWERS, [("7", "first", "old", 0.9, None)])
    )
    changes = [
        ("7", "again", long_answer, float("nan"), NOON),
        ("7 ", "", None, 0.5, LATER),
    ]
    changes += [(key, "why", "", None, NOON) for key in "aA"]
    site.answers.upsert(make_df(spark, schemas.ANSWERS, changes), "batch")

    restarted = Deployment(site.home, database=site.answers.database)
    restarted.import_table(
        "answers", make_df(spark, schemas.ANSWERS, [("8", "not imported")])
    )
    restarted.answers.upsert(
        make_df(spark, schemas.ANSWERS, [("9", "not applied")]), "batch"
    )
    assert_rows_equal(
        restarted.answers.read(),
        [("7", "first", long_answer, None, None), *changes[1:]],
    )


def test_append_writes_no_duplicates_when_task_commits_twice(spark, site, monkeypatch):
    original_append, attempts = Database.append, []

    def append_duplicate_on_first_attempt(database, df, table):
        attempts.append(
            original_append(database, df if attempts else df.union(df.limit(1)), table)
        )

    monkeypatch.setattr(Database, "append", append_duplicate_on_first_attempt)
    events = [("1", 1, 0.25, NOON), ("1", 1, 0.25, NOON), (None, None, None, None)]
    site.retry_scores.append(make_df(spark, schemas.RETRY_SCORES, events), "batch")
    assert len(attempts) == 2
    assert_rows_equal(site.retry_scores.read(), events)


def test_constraint_violation_rolls_back_rows_and_batch_label(spark, site):
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        site.call_metrics.append(
            make_df(spark, schemas.CALL_METRICS, [("1", 5, 0, NOON)] * 2), "batch"
        )
    assert site.call_metrics.read().isEmpty() and not site.call_metrics.holds("batch")
