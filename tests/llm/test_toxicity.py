"""Tests for toxicity scoring and filtering. The abusive sentences are synthetic test data."""

from random import Random
from string import ascii_lowercase

import pyarrow as pa
import pytest

from replygate.llm import queries
from replygate.llm.toxicity import (
    ToxicityModel,
    drop_toxic_documents,
    score_toxicity,
    train_toxicity_model,
)
from replygate.llm.toxicity_grammar import Tokens, build_clause_grammar, match_clauses
from replygate.llm.transducers import Arc, Transducer
from tests.compare import records
from tests.helpers import make_df, get_physical_plan, read_table_rows
from tests.llm.corpora import (
    index_by_id,
    make_documents_df,
    replace_random_words,
    random_text,
)


@pytest.mark.parametrize(
    "text, scores",
    [
        ("What a fine day", []),
        ("what an idiot", [1]),
        ("You IDIOT!", [2]),
        ("an idiot is what you are", [2]),
        ("you complete idiot", [3]),
        ("you are not an idiot", [0.2]),
        ("not today, and not for a while, you idiot", [2]),
        ("they called me an idiot", [0.1]),
        ('the word "idiot" is rude', [0.1]),
        ('"Go away." You idiot', [2]),
        ("I will kill you", [3]),
        ("I won’t hurt you", [0.05]),
        ("we should kill the process", [0.15]),
        ("It is not so. Idiot\nyou moron", [1, 2]),
        ("you zorblaxian, you glip", [2 * (0.5 + 0.25)]),
        ("you glipper", []),
    ],
)
def test_clause_scores(text, scores):
    clauses = match_clauses(
        Tokens.of(pa.array(["", text])),
        {"zorb*": 0.5, "glip": 0.25},
        build_clause_grammar(),
    )
    assert clauses.score.tolist() == pytest.approx(scores)
    assert set(clauses.text) <= {1}


def test_transducer_composition_matches_sequential_application():
    running_sum = Transducer.from_rule(
        range(3), 0, lambda state, symbol: Arc(*[(state + symbol) % 3] * 2, symbol + 1)
    )
    delay = Transducer.from_rule(
        range(3),
        0,
        lambda state, symbol: Arc(symbol, state, 0.5),
        lambda state: state + 2,
    )
    arcs, final_weight = running_sum.compose(delay).path([2, 2, 0, 1])
    assert (
        [arc.output for arc in arcs],
        [arc.weight for arc in arcs],
        final_weight,
    ) == ([0, 2, 1, 1], [1.5, 1.5, 0.5, 1], 4)


def test_held_out_recall_and_false_positive_rate(spark, large_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(large_dir, "labels")
    }
    rows = records(queries.toxicity_scores(spark, large_dir).filter("held_out"))
    toxic_preds, clean_preds = (
        [row["predicted"] for row in rows if true_labels.get(row["doc_id"]) == label]
        for label in (1, 0)
    )
    assert sum(toxic_preds) > 0.9 * len(toxic_preds)
    assert sum(clean_preds) < 0.01 * len(clean_preds)


def test_training_learns_stem_without_overfitting_to_near_duplicates(spark):
    base_text = f"{random_text(0, 80, 10**6)} zorba zorbe zorbi zorbo zorbu zorby"
    toxic_texts = [f"{random_text(seed, 50)} zorb{seed} zorb" for seed in range(20)]
    toxic_texts += [replace_random_words(base_text, seed, 1) for seed in range(12)]
    texts = toxic_texts + [random_text(seed, 50) for seed in range(100, 400)]
    labels = [
        (doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))
    ] + [(999, 1), (0, None)]
    model = train_toxicity_model(
        make_documents_df(spark, texts),
        make_df(spark, "doc_id long, toxic int", labels),
    )
    assert "zorb*" in model.insults and all(
        entry.startswith("zorb") for entry in model.insults
    )


def train_test_model(spark, toxic_texts: list[str], **options) -> ToxicityModel:
    texts = toxic_texts + [random_text(seed, 50) for seed in range(100, 400)]
    labels_df = make_df(
        spark,
        "doc_id long, toxic int",
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))],
    )
    return train_toxicity_model(make_documents_df(spark, texts), labels_df, **options)


def test_many_long_toxic_near_duplicates_do_not_dominate_lexicon(spark):
    rng = Random(0)
    long_text = " ".join(
        "".join(rng.choices(ascii_lowercase, k=9)) for _ in range(4_000)
    )
    toxic_texts = [f"{long_text} {'zorb ' * 5}{i}" for i in range(40)]
    toxic_texts += [
        f"{random_text(seed, 50)} {'zorb zorb' if seed < 5 else 'glip glip'}"
        for seed in range(20)
    ]
    model = train_test_model(spark, toxic_texts)
    assert set(model.insults) == {"zorb", "glip"}
    unseen_df = make_documents_df(
        spark, [f"{random_text(500, 50)} glip glip", random_text(501, 50)]
    )
    assert sorted(index_by_id(drop_toxic_documents(unseen_df, model))) == [1]


def test_lexicon_is_independent_of_batch_size(spark):
    rng = Random(1)
    insults = ["zorba", "zorbe", "glip", "frax", "vun"]
    toxic_texts = [
        " ".join([random_text(seed, 50), *rng.choices(insults, k=2)])
        for seed in range(30)
    ]
    expected_lexicon = train_test_model(spark, toxic_texts).insults
    assert len(expected_lexicon) > 3
    assert list(
        train_test_model(spark, toxic_texts, batch_size=3).insults.items()
    ) == list(expected_lexicon.items())


def test_untrained_model_scores_clauses_in_single_pass_without_shuffle(spark):
    documents_df = make_documents_df(
        spark, ["Fine. You moron! An idiot", "She said you are not an idiot", None, ""]
    )
    scored = index_by_id(score_toxicity(documents_df, ToxicityModel()))
    assert (
        scored[0]["n_clauses"],
        scored[0]["worst_clause"],
        scored[2]["worst_clause"],
    ) == (2, "you moron", None)
    assert (
        0
        < scored[2]["score"]
        == scored[3]["score"]
        < scored[1]["score"]
        < 0.5
        < scored[0]["score"]
    )

    filtered_df = drop_toxic_documents(documents_df, ToxicityModel())
    assert get_physical_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)
    assert sorted(index_by_id(filtered_df)) == [1, 2, 3]
