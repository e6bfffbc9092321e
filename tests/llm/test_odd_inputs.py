"""Tests for empty tables, duplicate rows and null IDs. Other edge cases are covered in each operator's own tests."""

from collections import Counter

import pytest

from replygate.llm import queries
from tests.compare import to_tuples
from tests.helpers import read_table_rows

# (query, expected output count for a row that appears twice, expected output count for a row with a null ID)
QUERIES = [
    (queries.embedding_components, 1, 0),
    (queries.language_model_scores, 2, 0),
    (queries.near_duplicate_classes, 1, 0),
    (queries.predicted_languages, 2, 1),
    (queries.repeated_substrings, 2, 0),
    (queries.exact_duplicate_groups, 2, 0),
    (queries.source_mix, 2, 0),
    (queries.toxicity_scores, 2, 1),
    (queries.packed_pieces, 2, 0),
    (queries.license_notices, 2, 1),
]


@pytest.mark.parametrize("query", [query for query, _, _ in QUERIES])
def test_empty_input_returns_no_rows(spark, no_rows_dir, query):
    assert to_tuples(query(spark, no_rows_dir)) == []


@pytest.mark.parametrize("query, repeated, unnamed", QUERIES)
def test_handles_duplicate_rows_and_null_ids(
    spark, repeats_dir, query, repeated, unnamed
):
    result_df = query(spark, repeats_dir)
    id_col = result_df.columns[0]
    input_counts = Counter(
        row[id_col]
        for row in read_table_rows(
            repeats_dir, "embeddings" if id_col == "vec_id" else "documents"
        )
    )
    expected = Counter(
        {
            row_id: repeated if count == 2 else 1
            for row_id, count in input_counts.items()
        }
        | {None: unnamed}
    )
    actual_df = (
        result_df.filter("start = 0") if query is queries.packed_pieces else result_df
    )
    assert Counter(row[0] for row in to_tuples(actual_df)) == expected
