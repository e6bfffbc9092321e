from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_join

from replygate.functions import lcs, overlap, text
from replygate.operators import scoring
from replygate.operators.gate import GateRules, route_replies
from replygate.plans.sorting import route_archived_replies
from replygate.queries.inputs import table
from replygate.queries.quality import missed_tokens
from replygate.queries.scoring import pair_lcs_alignment
from tests import naive
from tests.compare import assert_rows_equal, records, to_tuples
from tests.helpers import make_df, read_table_rows

ANSWER_PAIR_SCHEMA = "answer_ref string, answer_llm string"


def compute_metrics(spark, pairs):
    scored_df = scoring.with_score(make_df(spark, ANSWER_PAIR_SCHEMA, pairs))
    lcs_text = array_join(overlap.common_tokens("answer_ref", "answer_llm"), " ")
    return scored_df.select("*", scoring.recall().alias("recall"), lcs_text)


def compute_naive_metrics(reference, reply):
    ref_tokens = naive.words(reference)
    reply_tokens = naive.words(reply)
    lcs_tokens = naive.common_words(ref_tokens, reply_tokens)
    recall = len(lcs_tokens) / len(ref_tokens) if ref_tokens else None
    return (
        reference,
        reply,
        len(ref_tokens),
        len(reply_tokens),
        len(lcs_tokens),
        naive.f1_score(ref_tokens, reply_tokens),
        recall,
        " ".join(lcs_tokens),
    )


def test_metrics_match_hand_computed_examples(spark):
    cases = [
        ("a b c", "a b c", 3, 3, 3, 1.0, 1.0, "a b c"),
        ("a b", "c d", 2, 2, 0, 0.0, 0.0, ""),
        (None, "a", 0, 1, 0, 0.0, None, ""),
        ("a", "", 1, 0, 0, 0.0, 0.0, ""),
        ("?!", "?!", 0, 0, 0, 0.0, None, ""),
        ("a b", "b a", 2, 2, 1, 0.5, 0.5, "b"),
        ("a b c", "a x", 3, 2, 1, 2 / 5, 1 / 3, "a"),
        ("a b c d", "d c b a", 4, 4, 1, 1 / 4, 1 / 4, "d"),
        ("a a b a", "a b a a", 4, 4, 3, 3 / 4, 3 / 4, "a b a"),
        ("a b", "a x b y z w v", 2, 7, 2, 4 / 9, 1.0, "a b"),
        ("Hello, WORLD!", "hello world", 2, 2, 2, 1.0, 1.0, "hello world"),
        ("¿Qué año es?", "qué ano es", 3, 3, 2, 2 / 3, 2 / 3, "qué es"),
        ("don't a_b 3.14", "don t a b 3 14", 5, 6, 4, 8 / 11, 4 / 5, "don t 3 14"),
    ]
    assert_rows_equal(compute_metrics(spark, cases), cases)


def test_long_texts_with_many_ties_match_brute_force(spark):
    rng = Random(3)

    def generate_text():
        return " ".join(
            rng.choices(
                "abcdefgh"[: rng.randint(1, 8)],
                k=rng.choice([0, 1, 5, 63, 64, 65, 300]),
            )
        )

    pairs = [(generate_text(), generate_text()) for _ in range(300)]
    assert_rows_equal(
        compute_metrics(spark, pairs), [compute_naive_metrics(*pair) for pair in pairs]
    )


def test_alignment_is_unaffected_by_memory_limits_and_vocabulary_size(monkeypatch):
    monkeypatch.setattr(lcs, "_GROUP_CELLS", 900)
    monkeypatch.setattr(lcs, "_COMPARISONS", 100)
    rng = Random(9)
    texts = [" ".join(rng.choices("abcd", k=rng.randrange(34))) for _ in range(800)]
    large_vocab_text = " ".join(f"w{i}" for i in range(70_000))
    pairs = [(large_vocab_text, "w69999 w5 w65541"), *zip(texts[::2], texts[1::2])]

    ref_batch, reply_batch = text.tokenize_batch(*map(pa.array, zip(*pairs)))
    expected = [
        naive.common_words(naive.words(reference), naive.words(reply))
        for reference, reply in pairs
    ]
    assert lcs.lengths(ref_batch, reply_batch).tolist() == list(map(len, expected))
    matched_tokens = ref_batch.words.take(
        ref_batch.flat()[lcs.align_tokens(ref_batch, reply_batch) == lcs.MATCHED]
    )
    assert matched_tokens.to_pylist() == [
        token for tokens in expected for token in tokens
    ]


def test_scoring_does_not_truncate_long_texts(spark):
    reference = " ".join(f"w{i}" for i in range(20_000))
    [row] = records(
        scoring.with_score(
            make_df(
                spark,
                ANSWER_PAIR_SCHEMA,
                [(reference, reference.replace("w0 ", "", 1))],
            )
        )
    )
    assert (row["ref_tokens"], row["lcs_length"]) == (20_000, 19_999)


def test_token_character_class_is_configurable(spark):
    scored_df = scoring.with_score(
        make_df(spark, ANSWER_PAIR_SCHEMA, [("año_2", "A O 2")]), characters="a-z0-9"
    )
    assert_rows_equal(scored_df.select("score"), [(1.0,)])


TEXT_STRATEGY = st.text(
    "aAbΣσİß²Ⅷ_ケ𐐀 .'\t\0\x1c\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}🙂",
    max_size=25,
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(TEXT_STRATEGY, TEXT_STRATEGY), min_size=30, max_size=60))
def test_unicode_text_matches_brute_force_in_both_directions(spark, pairs):
    pairs += [pair[::-1] for pair in pairs]
    tokens_df = make_df(spark, ANSWER_PAIR_SCHEMA, pairs).select(
        text.tokens("answer_ref")
    )
    assert_rows_equal(
        tokens_df, [(list(naive.words(reference)),) for reference, _ in pairs]
    )
    assert_rows_equal(
        compute_metrics(spark, pairs), [compute_naive_metrics(*pair) for pair in pairs]
    )


def test_strip_removes_only_unicode_whitespace(spark):
    texts_df = make_df(
        spark,
        "text string",
        [
            (
                f"{naive.WHITESPACE_CHARS}\x1ca \N{ZERO WIDTH SPACE}{naive.WHITESPACE_CHARS}",
            ),
            (None,),
        ],
    )
    assert_rows_equal(
        texts_df.select(text.strip("text")), [("\x1ca \N{ZERO WIDTH SPACE}",), ("",)]
    )


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_alignment_and_missed_tokens_match_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    alignments = []
    token_counts = Counter()
    matched_counts = Counter()
    absent_counts = Counter()
    questions_by_token = defaultdict(set)
    for row in read_table_rows(data_dir, "generations"):
        ref_tokens, reply_tokens = naive.words(row["answer_ref"]), naive.words(
            row["answer_llm"]
        )
        alignments.append(
            (row["gen_id"], list(naive.common_words(ref_tokens, reply_tokens)))
        )
        token_counts.update(ref_tokens)
        matched_counts.update(alignments[-1][1])
        absent_counts.update(token for token in ref_tokens if token not in reply_tokens)
        for token in ref_tokens:
            questions_by_token[token].add(row["question_id"])

    assert_rows_equal(pair_lcs_alignment(spark, data_dir), alignments)
    expected = [
        (
            token,
            n,
            n - matched_counts[token],
            absent_counts[token],
            len(questions_by_token[token]),
        )
        for token, n in token_counts.items()
    ]
    assert_rows_equal(missed_tokens(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("rules", "score", "count", "routes"),
    [
        (GateRules(), 0.5, 0, [("scored", 0, None)]),
        (GateRules(), 1.0, 7, [("scored", 7, None)]),
        (GateRules(), 0.4999999, None, [("pending", 1, None), ("retry", 1, None)]),
        (GateRules(), None, 2, [("pending", 3, None), ("retry", 3, None)]),
        (GateRules(), 0.4, 3, [("rejected", 3, "low_quality")]),
        (
            GateRules(threshold=0.8, retry_limit=0),
            0.7,
            0,
            [("rejected", 0, "low_quality")],
        ),
    ],
)
def test_routes_replies_by_score_and_retry_count(spark, rules, score, count, routes):
    scored_df = make_df(
        spark,
        f"score double, retry_count int, question_text string, {ANSWER_PAIR_SCHEMA}",
        [(score, count)],
    )
    assert_rows_equal(
        route_replies(scored_df, rules).select("route", "retry_count", "reason"), routes
    )


def test_output_is_partitioned_by_route_and_requeued_rows_have_null_reply(
    spark, small_dir, folder, tmp_path
):
    generations_df = table(spark, small_dir, "generations")
    routed_df = route_archived_replies(generations_df, folder)

    partition_names = {path.name for path in tmp_path.glob("segment=*/route=*")}
    assert partition_names == {
        "route=scored",
        "route=pending",
        "route=retry",
        "route=rejected",
    }
    requeued_df = routed_df.filter("route = 'pending'")
    assert set(to_tuples(requeued_df.select("answer_llm"))) == {(None,)}
    preserved_columns = ["gen_id", "question_text", "answer_ref"]
    assert set(to_tuples(requeued_df.select(preserved_columns))) < set(
        to_tuples(generations_df.select(preserved_columns))
    )
