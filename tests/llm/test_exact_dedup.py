import pytest

from replygate.llm import queries
from replygate.llm.exact_dedup import find_exact_duplicates, merge_runs
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.helpers import make_df, get_physical_plan
from tests.llm.corpora import make_documents_df


def test_duplicate_groups_match_sql(spark, data_dir):
    assert_matches_sql(
        queries.exact_duplicate_groups(spark, data_dir),
        queries.EXACT_DUPLICATE_GROUPS_SQL,
        data_dir,
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("fan_in, rounds", [(2, 4), (4, 2)])
def test_merges_runs_in_multiple_rounds_without_python_udfs(spark, fan_in, rounds):
    texts = ["hot" if i % 3 == 1 else f"text {i % 100}" for i in range(300)]
    result_df = find_exact_duplicates(
        make_documents_df(spark, texts).repartition(11), fan_in
    )
    assert get_physical_plan(result_df).count("Window [") == rounds
    assert not any(
        name in get_physical_plan(result_df) for name in ("Python", "Arrow", "Pandas")
    )
    expected = [
        (i, texts.index(text), texts.count(text), i == texts.index(text))
        for i, text in enumerate(texts)
    ]
    assert_rows_equal(result_df.drop("text_sha256"), expected)


def test_digest_collisions_do_not_merge_distinct_texts(spark):
    rows = [
        (0, 5, b"same", 9, 1),
        (1, 3, b"same", 9, 2),
        (2, 4, b"same", 8, 1),
        (3, 2, b"same", 9, 1),
    ]
    digests_df = make_df(
        spark, "run int, doc_id long, digest binary, length int, check long", rows
    )
    assert_rows_equal(
        merge_runs(digests_df, 2).select("keep_id", "group_size"),
        [(2, 2), (3, 1), (4, 1)],
    )
