from replygate.llm import queries
from replygate.llm.language_id import (
    LanguageIdentifier,
    identify_languages,
    train_language_identifier,
)
from tests.compare import records
from tests.helpers import make_df, read_table_rows
from tests.llm.corpora import index_by_id, make_documents_df, random_text

# Two synthetic languages, each with a 50-word vocabulary.
FIRST, SECOND = (
    random_text(0, 3000, 50)
    .replace("w", stem)
    .translate(str.maketrans("0123456789", "abcdefghij"))
    for stem in ("alma", "ruko")
)
IDENTIFIER = LanguageIdentifier({"aa": FIRST.encode(), "bb": SECOND.encode()})


def test_held_out_accuracy(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(medium_dir, "documents")
    }
    rows = records(queries.predicted_languages(spark, medium_dir))
    held_out = [row for row in rows if row["held_out"]]
    assert len(rows) == len(true_labels) and all(0 <= row["score"] <= 1 for row in rows)
    assert sum(
        row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out
    ) > 0.95 * len(held_out)


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(spark):
    texts = [
        None,
        "",
        "12 + 34 🙂",
        SECOND[:200].upper().replace(" ", "!! "),
        f"{FIRST[:9000]} {SECOND}",
    ]
    predictions = index_by_id(
        identify_languages(make_documents_df(spark, texts), IDENTIFIER)
    )
    assert [predictions[i]["language"] for i in range(5)] == [
        "und",
        "und",
        "und",
        "bb",
        "bb",
    ]
    assert [
        (predictions[i]["best_guess"], predictions[i]["score"]) for i in range(3)
    ] == [("und", 0)] * 3


def test_tie_is_undetermined_but_reports_best_guess(spark):
    [row] = records(
        identify_languages(make_documents_df(spark, ["neither"]), IDENTIFIER)
    )
    assert row == {
        "doc_id": 0,
        "language": "und",
        "best_guess": "aa",
        "score": 0.5,
        "margin": 0,
    }


def test_model_respects_size_limit_and_is_invariant_to_partitioning_and_duplicates(
    spark,
):
    rows = [(random_text(seed, 100), f"l{seed % 4}") for seed in range(200)]
    rows += [(None, "no text"), ("1", "digit"), ("x", None)]
    model = train_language_identifier(
        make_df(spark, "text string, lang string", rows), model_bytes=4096
    )
    assert sorted(model.dictionaries) == ["l0", "l1", "l2", "l3"]
    assert (
        all(model.dictionaries.values())
        and sum(map(len, model.dictionaries.values())) <= 4096
    )
    repartitioned_df = make_df(
        spark, "text string, lang string", rows[::-1] + rows[:3] * 50
    ).repartition(3)
    assert train_language_identifier(repartitioned_df, model_bytes=4096) == model


def test_empty_model_predicts_undetermined(spark):
    [row] = records(
        identify_languages(make_documents_df(spark, ["text"]), LanguageIdentifier({}))
    )
    assert (row["language"], row["best_guess"], row["score"]) == ("und", "und", 0)
