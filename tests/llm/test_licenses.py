"""Tests for license scanning. The misspelled notices are synthetic test data."""

import random

import pytest

from replygate.llm import queries
from replygate.llm.licenses import LicenseNotice, scan_licenses
from tests.compare import assert_matches_sql
from tests.llm.corpora import index_by_id, make_documents_df


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_baseline_phrases_match_sql(spark, data_dir):
    result = queries.license_notices(spark, data_dir).toArrow()
    assert_matches_sql(
        result.drop(["labels", "score"]), queries.BASE_PHRASE_PLACES_SQL, data_dir
    )
    for row in result.to_pylist():
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert (0 < row["score"] <= 1) == bool(row["labels"])


def test_span_offsets_refer_to_original_text(spark):
    text = "É🙂 -- All  Rigts\nreservd! The MIT License; acc by, submit license, GeneralPublic_License"
    notices = index_by_id(scan_licenses(make_documents_df(spark, [text])))[0]["notices"]
    assert [
        (
            notice["word"],
            notice["label"],
            notice["edits"],
            text[notice["start"] : notice["stop"]],
        )
        for notice in notices
    ] == [
        (1, "reserved", 2, "All  Rigts\nreservd"),
        (5, "mit", 0, "MIT License"),
        (11, "gpl", 1, "GeneralPublic_License"),
    ]


def test_seed_filter_has_no_false_negatives_within_max_edit_distance(spark):
    rng = random.Random(0)
    phrase = "all rights reserved"
    texts = []
    for _ in range(300):
        chars = list(phrase)
        for _ in range(rng.randrange(5)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(2)] = rng.choices(
                "alrsé ", k=rng.randrange(2)
            )
        texts.append(
            rng.choice(["", "a ", "all "])
            + "".join(chars)
            + rng.choice(["", " d", " more"])
        )

    rows_by_id = index_by_id(
        scan_licenses(
            make_documents_df(spark, texts), [LicenseNotice(phrase, "reserved", 2)]
        )
    )
    for doc_id, text in enumerate(texts):
        tokens = text.split()
        ngrams = [
            " ".join(tokens[start:stop])
            for stop in range(len(tokens) + 1)
            for start in range(stop)
        ]
        min_distance = min(edit_distance(phrase, ngram) for ngram in ngrams)
        assert min(
            (notice["edits"] for notice in rows_by_id[doc_id]["notices"]), default=3
        ) == min(min_distance, 3), text


def test_notice_must_be_longer_than_max_edit_distance(spark):
    with pytest.raises(ValueError, match="longer than its edits"):
        scan_licenses(make_documents_df(spark, []), [LicenseNotice("cc", "cc", 2)])
