import hashlib
import random
import re

import pytest

from replygate.llm import queries
from replygate.llm.substring_dedup import remove_duplicate_substrings
from tests.compare import assert_rows_equal
from tests.helpers import read_table_rows
from tests.llm.corpora import (
    index_by_id,
    make_documents_df,
    replace_random_words,
    random_text,
)


def brute_force_substring_dedup(
    texts: dict[int, str | None], length: int
) -> list[tuple]:
    seen, rows = set(), []
    for doc_id in sorted(texts):
        text = (texts[doc_id] or "").encode()
        windows, removal_mask = [
            text[pos : pos + length] for pos in range(len(text) - length + 1)
        ], bytearray(len(text))
        for pos, window in enumerate(windows):
            if window in seen:
                removal_mask[pos : pos + length] = b"x" * length
        seen.update(windows)
        spans = [
            {"start": match.start(), "stop": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        rows.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return rows


def test_repeated_substrings_match_brute_force(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_text),
            len(spans),
            hashlib.sha256(deduped_text).hexdigest(),
        )
        for doc_id, size, spans, deduped_text in brute_force_substring_dedup(texts, 50)
    ]
    assert_rows_equal(queries.repeated_substrings(spark, data_dir), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("length", [9, 50])
def test_deduplicates_frequent_passage_across_blocks_and_shards(spark, length):
    rng = random.Random(0)
    passage = random_text(0, 25)
    texts = [
        f"{random_text(seed, seed % 9)} {replace_random_words(passage, seed, seed % 3 // 2)} {random_text(-seed, 3)}"
        for seed in range(160)
    ]
    texts += [
        "".join(rng.choices("aé", [12, 1], k=rng.randrange(200))) for _ in range(40)
    ]
    texts = dict(zip(rng.sample(range(-999, 999), len(texts)), texts))
    result_df = remove_duplicate_substrings(
        make_documents_df(spark, texts).repartition(3),
        length,
        block_bytes=5000,
        shard_segments=500,
    )
    assert_rows_equal(result_df, brute_force_substring_dedup(texts, length))


def test_duplicate_span_boundaries(spark):
    first = "".join(map(chr, range(33, 93)))
    second = "".join(map(chr, range(122, 62, -1)))
    texts = [
        first,
        second,
        f"~{first[:49]}~",
        f"|{first[:50]}|",
        first[30:] + second[:30],
        first + second,
        "ab" * 90,
    ]
    removed_spans = {
        doc_id: row["removed"]
        for doc_id, row in index_by_id(
            remove_duplicate_substrings(make_documents_df(spark, texts))
        ).items()
    }
    assert removed_spans == {
        0: [],
        1: [],
        2: [],
        3: [{"start": 1, "stop": 51}],
        4: [],
        5: [{"start": 0, "stop": 120}],
        6: [],
    }
