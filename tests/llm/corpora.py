"""Small corpora for the operator tests. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.compare import records
from tests.helpers import make_df

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "block copies digest id kept key lot parcel pool row run score size tilt trains version word".split()


def words(seed: int, count: int, vocab_size: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def random_text(seed: int, count: int, vocab_size: int = 5000) -> str:
    return " ".join(words(seed, count, vocab_size))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def make_documents_df(spark: SparkSession, texts: list | dict) -> DataFrame:
    """Build a documents DataFrame from a list of texts (using the index as the ID) or a dict keyed by ID."""
    rows = list(texts.items() if isinstance(texts, dict) else enumerate(texts))
    return make_df(spark, "doc_id long, text string", rows)


def index_by_id(df: DataFrame, id_col: str = "doc_id") -> dict[int, dict]:
    rows = records(df)
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def edge_case_texts() -> list[str | None]:
    base = random_text(1, 120)
    return [
        None,
        "",
        " \t\n\x0b\x0c\r ",
        "one",
        "ONE",
        "12 34 --",
        "a\x00b \x1c\x1f\x85\xa0 c  d",
        "İstanbul ΟΔΟΣ straße 漢字かな 🙂🙂 é " * 9,
        base,
        base,
        base.replace(" ", " \n"),
        f" {base}",
        replace_random_words(base, 2, 1),
        "ab" * 3000,
        "ab" * 40,
        "the end. " * 500,
        f"{random_text(3, 40_000)} {base}",
        "Licensed under CC BY-NC 4.0. ALL rights\nreserved, cc by cc by <|endoftext|> it's",
    ]


def write_edge_case_tables(folder: Path, repeats: bool = False) -> str:
    """Write tables with nulls, extreme values and conflicting column names.

    With ``repeats``, each table also gets a duplicate row and a row with a null ID.
    """
    texts = edge_case_texts()
    ids = [-5, *range(2, len(texts)), 1 << 40]
    documents = pa.table(
        {
            "doc_id": ids,
            "text": texts,
            "lang": [[None, "en", "de"][index % 3] for index in range(len(ids))],
            "source": [
                ["b", None, "", "b", "é"][index % 5] for index in range(len(ids))
            ],
            "n_chars": [text and len(text) or None for text in texts],
        }
    )
    labels = pa.table(
        {
            "doc_id": ids,
            "toxic": pa.array([[0, 1, None][doc_id % 3] for doc_id in ids], pa.int32()),
        }
    )
    vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, float("inf")],
        [1, 2],
        [1, 2],
        [1, 2],
        [1, 2, 0],
    ]
    embeddings = pa.table(
        {
            "vec_id": range(len(vectors)),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
            "label": pa.array([1, 1, 1, 1, 1, 1, None, 1, 1, 1], pa.int32()),
        }
    )
    for name, table in {
        "documents": documents,
        "labels": labels,
        "embeddings": embeddings,
    }.items():
        if repeats:
            null_id_row = table.slice(8, 1).set_column(
                0, table.field(0), pa.nulls(1, pa.int64())
            )
            table = pa.concat_tables([table, table.slice(8, 1), null_id_row])
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(column, pa.repeat("theirs", len(table)))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
