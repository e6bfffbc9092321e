import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, avg

from replygate.functions.hashing import minhash_buckets
from replygate.operators import similar
from replygate.operators.order_filter import shares_subsequence_sql, order_candidates
from replygate.operators.prefix_filter import find_prefix_candidates
from replygate.queries.corpus import similar_question_lookup
from tests import naive
from tests.compare import records, to_tuples
from tests.helpers import make_df, read_table_rows

STORED_ANSWER_SCHEMA = "question_id string, question_text string, answer_llm string"


def brute_force_similarities(queries: dict, stored: dict) -> dict[tuple, float]:
    """Return the F1 score of every pair scoring at least 0.8, pruning pairs by bag-of-words overlap."""
    stored_bags = {key: Counter(words) for key, words in stored.items()}
    scores = {
        (query_id, stored_id): naive.f1_score(words, stored[stored_id])
        for query_id, words in queries.items()
        for query_bag in [Counter(words)]
        for stored_id in stored
        if 5 * (query_bag & stored_bags[stored_id]).total()
        >= 2 * (len(words) + len(stored[stored_id]))
    }
    return {pair: score for pair, score in scores.items() if score >= 0.8}


def assert_matches_found(result_df, queries: dict, answers: list[dict]) -> None:
    answers_by_id = {row["question_id"]: row["answer_llm"] for row in answers}
    matches = brute_force_similarities(
        queries,
        {row["question_id"]: naive.words(row["question_text"]) for row in answers},
    )
    rows = records(result_df)
    found_ids = {row["question_id"] for row in rows}
    expected_ids = {key for key, _ in matches}

    assert len(found_ids) == len(rows)
    for row in rows:
        assert row["similarity"] == matches[row["question_id"], row["stored_id"]]
        assert row["answer_llm"] == answers_by_id[row["stored_id"]]
    assert {key for (key, _), score in matches.items() if score == 1} <= found_ids
    assert len(expected_ids - found_ids) <= math.ceil(0.02 * len(expected_ids))


def apply_random_edits(rng: Random, words: tuple, num_edits: int) -> tuple:
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = rng.choice(
            [[], [f"w{rng.randrange(40)}"]]
        )
        words = words or ["w0"]
    return tuple(words)


def make_question_dfs(spark, queries: dict, stored: dict):
    return [
        make_df(
            spark,
            STORED_ANSWER_SCHEMA,
            [(key, " ".join(texts[key]), key) for key in texts],
        )
        for texts in (queries, stored)
    ]


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_lookup_matches_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    answers = read_table_rows(data_dir, "answers")
    answered_ids = {row["question_id"] for row in answers}
    corpus = map(naive.asked, read_table_rows(data_dir, "corpus"))
    queries = {
        key: naive.words(text) for key, text, _ in corpus if key not in answered_ids
    }
    assert_matches_found(similar_question_lookup(spark, data_dir), queries, answers)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_finds_matches_among_many_near_misses(spark):
    rng = Random(2)
    template = tuple(f"t{i}" for i in range(15))
    stored = {f"s{i}": tuple(rng.sample(template, 15)) for i in range(150)}
    queries = {
        f"q{i}": apply_random_edits(rng, rng.choice(list(stored.values())), 4)
        for i in range(60)
    }
    questions_df, answers_df = make_question_dfs(spark, queries, stored)
    assert_matches_found(
        similar.find_similar_answers(questions_df, answers_df),
        queries,
        records(answers_df),
    )


def test_minhash_collision_rate_follows_jaccard_similarity(spark):
    # Each pair has a multiset Jaccard similarity of 8/12, counting every occurrence of a repeated word.
    def make_text(pair_id: int, extra_letters: str) -> str:
        return " ".join(f"{letter}{pair_id}" for letter in f"aaabcdef{extra_letters}")

    pairs_df = make_df(
        spark,
        "one string, other string",
        [(make_text(n, "ax"), make_text(n, "yz")) for n in range(2_000)],
    )
    shared_bucket_count = F.size(
        array_intersect(
            *[minhash_buckets(column, bands=20, rows=3) for column in pairs_df.columns]
        )
    )
    assert pairs_df.select(avg(shared_bucket_count)).first()[0] == pytest.approx(
        20 * (8 / 12) ** 3, rel=0.03
    )


def test_prefix_filter_keeps_all_matches_and_prunes_template_only_pairs(spark):
    rng = Random(4)
    template = tuple(f"t{i}" for i in range(7))
    stored = {
        f"s{n}": tuple(f"w{rng.randrange(40)}" for _ in range(rng.randint(1, 15)))
        for n in range(150)
    }
    queries = {
        f"q{n}": apply_random_edits(
            rng, rng.choice(list(stored.values())), rng.randint(1, 4)
        )
        for n in range(300)
    }
    for texts, id_prefix in ((stored, "form-s"), (queries, "form-q")):
        texts.update(
            {
                f"{id_prefix}{n}": (
                    *template,
                    *(f"{id_prefix}{n}_{i}" for i in range(3)),
                )
                for n in range(50)
            }
        )

    questions_df, answers_df = make_question_dfs(spark, queries, stored)
    wording_dfs = questions_df.toDF("asked_id", "wording", "_").drop(
        "_"
    ), answers_df.toDF("stored_id", "wording", "_").drop("_")
    candidates = set(to_tuples(find_prefix_candidates(*wording_dfs, 0.8).pairs()))
    matches = brute_force_similarities(queries, stored)
    assert 0.8 in matches.values()
    assert set(matches) <= candidates
    assert not any(key.startswith("form") for key, _ in candidates)


def make_wording_df(spark, side: str, texts: dict):
    return make_df(
        spark,
        f"{side}_id string, wording string",
        [(key, " ".join(words)) for key, words in texts.items()],
    )


@pytest.mark.parametrize("size", [150, 300])
def test_hot_bucket_pairs_prune_permutations_by_word_order(spark, size):
    rng = Random(size)
    words = [f"w{i}" for i in range(15)]
    stored, queries = (
        {f"{side}{n}": tuple(rng.sample(words, 15)) for n in range(size)}
        for side in "sq"
    )
    queries |= {
        f"moved{n}": (*stored[f"s{n}"][3:], *stored[f"s{n}"][:3]) for n in range(20)
    }
    pairs = to_tuples(
        similar.find_hot_bucket_pairs(
            make_wording_df(spark, "asked", queries),
            make_wording_df(spark, "stored", stored),
            0.8,
        )
    )
    assert {(f"moved{n}", f"s{n}") for n in range(20)} <= set(pairs)
    assert len(pairs) < 0.04 * len(queries) * len(stored)


def test_order_filter_keeps_all_matches(spark):
    rng = Random(6)
    stored = {
        f"s{n}": tuple(f"w{rng.randrange(90)}" for _ in range(rng.randint(5, 30)))
        for n in range(100)
    }
    queries = {
        f"q{n}": apply_random_edits(
            rng, rng.choice(list(stored.values())), rng.randint(2, 7)
        )
        for n in range(600)
    }
    eligible_df = make_wording_df(spark, "asked", queries).filter(
        shares_subsequence_sql(0.8)
    )
    matches = brute_force_similarities(
        {key: queries[key] for key, _ in to_tuples(eligible_df)}, stored
    )
    assert 0.8 in matches.values()
    assert set(matches) <= set(
        to_tuples(
            order_candidates(
                eligible_df, make_wording_df(spark, "stored", stored), 0.8
            ).pairs()
        )
    )


def test_prefix_filter_prunes_coincidental_rare_word_overlap(spark):
    rng = Random(7)
    words = [f"w{i}" for i in range(60)]
    stored, queries = (
        {f"{side}{n}": tuple(rng.sample(words, 20)) for n in range(200)}
        for side in "sq"
    )
    queries["edited"] = (*stored["s0"][:16], "a", "b", "c", "d")
    candidates = find_prefix_candidates(
        make_wording_df(spark, "asked", queries),
        make_wording_df(spark, "stored", stored),
        0.8,
    )
    assert to_tuples(candidates.pairs()) == [("edited", "s0")]
    assert candidates.meetings.count() < 20


def test_order_filter_indexes_only_hot_bucket_candidates(spark, monkeypatch):
    def spy_order_candidates(queries_df, stored_df, threshold):
        indexed_ids.extend(key for (key,) in to_tuples(stored_df.select("stored_id")))
        return order_candidates(queries_df, stored_df, threshold)

    rng = Random(8)
    words = [f"w{i}" for i in range(15)]
    indexed_ids = []
    permutations = {f"s{n}": tuple(rng.sample(words, 15)) for n in range(40)}
    unrelated = {f"other{n}": tuple(f"x{n}_{i}" for i in range(15)) for n in range(40)}
    monkeypatch.setattr(similar, "order_candidates", spy_order_candidates)
    similar.find_hot_bucket_pairs(
        make_wording_df(spark, "asked", {"q": words}),
        make_wording_df(spark, "stored", permutations | unrelated),
        0.8,
    )
    assert sorted(indexed_ids) == sorted(permutations)
