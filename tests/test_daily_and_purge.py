import json
import re
from datetime import timedelta

import pytest

from replygate import schemas
from replygate.plans import purging
from tests.compare import assert_rows_equal
from tests.helpers import NOON, make_df

TOMORROW = NOON + timedelta(days=1)


def request(trace_id: str, question_id: str, **fields) -> dict:
    return {
        "trace_id": trace_id,
        "question_id": question_id,
        "question_text": "a",
        "answer_ref": "a b c",
        **fields,
    }


def stop(*_):
    raise InterruptedError


def test_interrupted_purge_resumes_without_losing_or_duplicating_rows(
    spark, site, monkeypatch
):
    retry_scores = site.retry_scores
    corpus = make_df(spark, schemas.CORPUS, [(7, 1)])
    retained = [("7", 1, float("nan"), None), (None, 1, 0.1, NOON)]
    orphans = [("007", 2, 0.2, NOON)] * 2
    retry_scores.start_from(make_df(spark, schemas.RETRY_SCORES, retained + orphans))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(retry_scores, "replace", stop)
        purging.purge_orphans(retry_scores, corpus)
    assert_rows_equal(
        purging.account(retry_scores), [("7", 1, 0), (None, 1, 0), ("007", 2, 0)]
    )

    retry_scores.append(
        make_df(spark, schemas.RETRY_SCORES, [("", None, None, None)]), "meanwhile"
    )
    purging.purge_orphans(retry_scores, corpus)
    version = retry_scores.version()
    purging.purge_orphans(retry_scores, corpus)
    assert retry_scores.version() == version
    assert_rows_equal(retry_scores.read(), retained)
    assert_rows_equal(
        purging.read_purged_rows(retry_scores), [*orphans, ("", None, None, None)]
    )
