from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from replygate.llm.queries import read_table
from replygate.llm.staging import save
from tests.compare import records
from tests.helpers import read_table_rows
from tests.llm.corpora import DOCUMENT_COLUMNS, replace_random_words, random_text


def collect_stage_results(spark, data_dir: str) -> dict[str, list[dict]]:
    df = read_table(spark, data_dir, "documents")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        df = save(stage(spark, df, data_dir), name)
        results[name] = records(df)
    return results


def ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows if not row.get("start"))


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    texts = [random_text(seed, 100) for seed in range(70)]
    # The insult is synthetic. Document 2 is retained because its toxic near-duplicate is dropped before deduplication.
    texts[0] = f"{texts[2]}. You moron, you idiot!"
    texts += [
        texts[5].replace(" ", "  "),
        replace_random_words(texts[6], 0, 1),
        replace_random_words(texts[6], 1, 1),
    ]
    rows = [
        (doc_id, text, "en", "ab"[doc_id % 2], len(text))
        for doc_id, text in enumerate(texts)
    ]
    pq.write_table(
        pa.table(list(map(list, zip(*rows))), DOCUMENT_COLUMNS),
        tmp_path / "documents.parquet",
    )
    pq.write_table(pa.table({"doc_id": [1], "toxic": [0]}), tmp_path / "labels.parquet")

    results = collect_stage_results(spark, str(tmp_path))
    assert ids(results["toxicity"]) == Counter(range(1, 73))
    assert ids(results["exact_dedup"]) == Counter([*range(1, 70), 71, 72])
    assert ids(results["jaccard_join"]) == Counter(range(1, 70))
    assert Counter(row["source"] for row in results["mixing"]) == {"a": 49, "b": 20}
    assert ids(results["packing"]) == ids(results["mixing"])


def test_stages_pass_through_edge_case_rows_and_conflicting_columns(spark, repeats_dir):
    results = collect_stage_results(spark, repeats_dir)
    input_rows = read_table_rows(repeats_dir, "documents")
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert all(
            row in input_rows and list(row) == list(input_rows[0])
            for row in results[name]
        )
    assert ids(results["toxicity"]) == ids(input_rows)
    assert ids(input_rows) - ids(results["exact_dedup"]) == Counter(
        [None, 2, 9, 10, 11]
    )
    assert ids(results["exact_dedup"]) - ids(results["jaccard_join"]) == Counter(
        [5, 12, 13]
    )
    assert ids(results["mixing"]).keys() <= ids(results["jaccard_join"]).keys() - {
        -5,
        3,
    }
    assert ids(results["packing"]) == ids(results["mixing"])


def test_empty_corpus_returns_no_rows(spark, no_rows_dir):
    assert records(corpus_pipeline.run(spark, no_rows_dir)) == []
