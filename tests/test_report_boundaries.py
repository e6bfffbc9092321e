"""Test reports against hand-computed results on small synthetic inputs covering ties, nulls and inclusive bounds."""

from datetime import date, datetime, timedelta

import pytest

from replygate.queries import operations, quality, store
from tests.compare import assert_rows_equal
from tests.helpers import NOON, write_tables

DAY, NEXT_DAY = date(2025, 3, 3), date(2025, 3, 4)
MIDNIGHT = datetime(2025, 3, 4)
ONE_MICROSECOND = timedelta(microseconds=1)


def seconds_after_noon(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def make_generation_row(gen_id: int, score_tenths: int, **overrides) -> dict:
    """Build a generation row whose reply scores exactly `score_tenths / 10`."""
    words = "a b c d e f g h i j".split()
    texts = {
        "answer_ref": " ".join(words),
        "answer_llm": " ".join(words[:score_tenths] + ["z"] * (10 - score_tenths)),
    }
    return {
        "gen_id": gen_id,
        "question_id": "1",
        "model_name": "m",
        "ts": NOON,
        **texts,
        **overrides,
    }


def make_call_row(
    call_id: int, started_at: datetime, duration_ms: int | None, **overrides
) -> dict:
    defaults = {"question_id": "1", "model_name": "m"}
    return {
        "call_id": call_id,
        "started_at": started_at,
        "duration_ms": duration_ms,
        **defaults,
        **overrides,
    }


def test_gate_settings_sweep(spark, tmp_path):
    generations = [
        make_generation_row(1, 3, trace_id="rising", retry_count=None),
        make_generation_row(2, 10, trace_id="rising", retry_count=0),
        make_generation_row(3, 7, trace_id="rising", retry_count=1),
        make_generation_row(4, 0, trace_id="gap", retry_count=0),
        make_generation_row(5, 10, trace_id="gap", retry_count=2),
        make_generation_row(6, 10, trace_id="no first", retry_count=1),
        make_generation_row(7, 10, trace_id=None, retry_count=0),
    ]
    sweep_df = quality.gate_settings_sweep(
        spark, write_tables(tmp_path, generations=generations)
    )
    assert sweep_df.count() == 76
    assert_rows_equal(
        sweep_df.filter(
            "(threshold_pct, retry_limit) IN ((30, 0), (35, 0), (70, 1), (75, 1), (75, 3))"
        ),
        [
            (30, 0, 1, 1, 1, 2),
            (35, 0, 0, 2, 1, 2),
            (70, 1, 1, 0, 2, 3),
            (75, 1, 0, 1, 2, 3),
            (75, 3, 0, 0, 3, 3),
        ],
    )


def test_threshold_calibration(spark, tmp_path):
    scores_by_question = {
        "1": [9, 8, 7, 6, 1],
        "2": [9, 8, 7, 6, 5, 1],
        "3": [9, 4, 4, 4, 4],
        "01": [0],
        "9": [0],
    }
    first_attempts = [
        (question_id, score_tenths)
        for question_id, scores in scores_by_question.items()
        for score_tenths in scores
    ]
    generations = [
        make_generation_row(gen_id, score_tenths, question_id=question_id)
        for gen_id, (question_id, score_tenths) in enumerate(first_attempts)
    ]
    generations += [
        make_generation_row(98, 0, retry_count=1),
        make_generation_row(99, 5, question_id="4", retry_count=0, answer_llm=None),
    ]
    corpus = [
        {"id": question_id, "class_index": 10 * question_id}
        for question_id in range(1, 6)
    ]
    assert_rows_equal(
        quality.threshold_calibration(
            spark, write_tables(tmp_path, generations=generations, corpus=corpus)
        ),
        [(10, 5, 0.6, 4), (20, 6, 0.5, 5), (30, 5, 0.4, 5), (40, 1, 0.0, 1)],
    )


def test_call_concurrency(spark, tmp_path):
    calls = [
        make_call_row(1, seconds_after_noon(0), 1000),
        make_call_row(1, seconds_after_noon(0), 1000),
        make_call_row(2, seconds_after_noon(1), 1000),
        make_call_row(
            3, seconds_after_noon(2) - ONE_MICROSECOND, 1, error_message="busy"
        ),
        make_call_row(4, seconds_after_noon(5), 10),
        make_call_row(5, seconds_after_noon(5), 10),
        make_call_row(6, seconds_after_noon(5), 0),
        make_call_row(7, seconds_after_noon(5), None),
        make_call_row(8, seconds_after_noon(5), 10, model_name="other"),
        make_call_row(9, MIDNIGHT - ONE_MICROSECOND, 1),
        make_call_row(10, MIDNIGHT, 1),
    ]
    assert_rows_equal(
        operations.call_concurrency(spark, write_tables(tmp_path, model_calls=calls)),
        [
            ("m", DAY, 6, 2, seconds_after_noon(2) - ONE_MICROSECOND),
            ("m", NEXT_DAY, 1, 2, MIDNIGHT),
            ("other", DAY, 1, 1, seconds_after_noon(5)),
        ],
    )


def test_queue_backlog(spark, tmp_path):
    pending = [
        (seconds_after_noon(3600) - ONE_MICROSECOND, {"trace_id": "a"}),
        (seconds_after_noon(7200), {"trace_id": "a", "retry_count": 0}),
        (seconds_after_noon(0), {"trace_id": "a", "retry_count": 1}),
        (seconds_after_noon(4 * 3600), {"trace_id": "early reply"}),
        (seconds_after_noon(0), {"question_id": "1"}),
    ]
    generated = [
        (seconds_after_noon(3600), {"trace_id": "a", "retry_count": 0}),
        (seconds_after_noon(3 * 3600), {"trace_id": "a"}),
        (seconds_after_noon(0), {"trace_id": "early reply"}),
        (seconds_after_noon(0), {"trace_id": "no request"}),
    ]
    assert_rows_equal(
        operations.queue_backlog(
            spark,
            write_tables(
                tmp_path, pending_messages=pending, generated_messages=generated
            ),
        ),
        [
            (seconds_after_noon(0), 2, 0, 2),
            (seconds_after_noon(3600), 0, 1, 1),
            (seconds_after_noon(4 * 3600), 1, 1, 1),
        ],
    )


def test_in_flight_overlaps(spark, tmp_path):
    def make_payload(trace_id: str | None, question_id: str = "1") -> dict:
        return {"question_id": question_id, "trace_id": trace_id}

    pending = [
        (seconds_after_noon(0), make_payload("x")),
        (seconds_after_noon(10), make_payload("a")),
        (seconds_after_noon(10), make_payload("B")),
        (seconds_after_noon(10) + ONE_MICROSECOND, make_payload("c")),
    ]
    pending += [
        (seconds_after_noon(5), make_payload(None)),
        (seconds_after_noon(5), make_payload("d", "01")),
    ]
    data_dir = write_tables(
        tmp_path,
        pending_messages=pending,
        generated_messages=[(seconds_after_noon(10), make_payload("x"))],
    )
    assert_rows_equal(
        operations.in_flight_overlaps(spark, data_dir),
        [
            ("1", "B", seconds_after_noon(10), seconds_after_noon(10), 1),
            ("1", "a", seconds_after_noon(10), seconds_after_noon(10), 2),
        ],
    )


def test_store_hit_rate(spark, tmp_path):
    def make_request(question_id: str, text: str = "why") -> dict:
        return {"question_id": question_id, "question_text": text}

    answers = [{**make_request("stored"), "created_at": NOON}, make_request("timeless")]
    accepted = [
        (NOON, {"question_id": question_id, "answer_llm": ""})
        for question_id in ("stored", "accepted")
    ]
    accepted += [(seconds_after_noon(-1), {"question_id": "no answer"})]
    pending = [
        (ts, make_request(question_id))
        for ts in (NOON - ONE_MICROSECOND, NOON)
        for question_id in ("stored", "accepted")
    ]
    pending += [
        (NOON, make_request("timeless")),
        (NOON, make_request("timeless", "")),
        (MIDNIGHT, make_request("no answer")),
    ]
    data_dir = write_tables(
        tmp_path, answers=answers, accepted_messages=accepted, pending_messages=pending
    )
    assert_rows_equal(
        store.store_hit_rate(spark, data_dir),
        [(DAY, 5, 2, 1, 0.6), (NEXT_DAY, 1, 0, 0, 0.0)],
    )


def test_quality_drift(spark, tmp_path):
    scores_by_day = {0: [2] * 6, 7: [8] * 6, 8: [8, 8, 8, 2]}
    generations = [
        make_generation_row(
            100 * day + i,
            score_tenths,
            question_id=str(i),
            ts=NOON + timedelta(days=day),
        )
        for day, scores in scores_by_day.items()
        for i, score_tenths in enumerate(scores)
    ]
    generations += [
        make_generation_row(50, 10, question_id="0"),
        make_generation_row(51, 10, question_id="retried", retry_count=1),
    ]
    assert_rows_equal(
        quality.quality_drift(spark, write_tables(tmp_path, generations=generations)),
        [
            ("m", DAY, 6, 0.2, 0, None, None, False),
            ("m", date(2025, 3, 10), 6, 0.8, 6, 0.2, 1.0, True),
            ("m", date(2025, 3, 11), 4, 0.65, 6, 0.8, 0.25, False),
        ],
    )


@pytest.mark.parametrize(
    "early, expected",
    [
        (timedelta(0), []),
        (ONE_MICROSECOND, [(2, 2, "too_early", 0), (12, 2, "too_early", 7)]),
    ],
)
def test_call_policy_audit(spark, tmp_path, early, expected):
    usage_json = '{"usage": {"prompt_tokens": 7}}'
    calls = [
        make_call_row(1, seconds_after_noon(0), 500, trace_id="slow", error_message=""),
        make_call_row(
            2,
            seconds_after_noon(2.5) - early,
            None,
            trace_id="slow",
            retry_count=0,
            error_message="busy",
            response_body=usage_json,
        ),
        make_call_row(
            3, seconds_after_noon(6.5), 0, trace_id="slow", error_message="busy"
        ),
        make_call_row(
            4, seconds_after_noon(99), 0, trace_id="slow", response_body=usage_json
        ),
        make_call_row(5, seconds_after_noon(99), 0, trace_id="slow"),
        make_call_row(6, seconds_after_noon(99), 0, trace_id="slow", question_id="2"),
        make_call_row(
            11, seconds_after_noon(0), 0, trace_id="spent", error_message="QUOTA"
        ),
        make_call_row(
            12,
            seconds_after_noon(3600) - early,
            0,
            trace_id="spent",
            response_body=usage_json,
        ),
    ]
    audit_df = operations.call_policy_audit(
        spark, write_tables(tmp_path, model_calls=calls + calls[:1])
    )
    common_violations = [(4, 4, "over_limit", 7), (5, 5, "after_success", 0)]
    assert_rows_equal(
        audit_df.select("call_id", "call_no", "violation", "tokens"),
        common_violations + expected,
    )
