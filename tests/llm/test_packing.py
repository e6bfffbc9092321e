import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from replygate.llm import queries
from replygate.llm.packing import (
    assemble_sequences,
    assign_to_sequences,
    pack_documents,
)
from replygate.llm.token_ids import TokenEncoder
from tests.compare import assert_rows_equal, records
from tests.helpers import read_table_rows
from tests.llm.corpora import index_by_id, make_documents_df, random_text

FRAGMENTS = [*" \n\t\x1c\x85\xa0 　aZ9.'éß漢🙂́\0", "  ", "'s", " the", "<|endoftext|>"]


def tokenizer_path(filename: str = queries.TOKENIZER_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def encoder() -> TokenEncoder:
    return TokenEncoder(tokenizer_path().read_text())


def reference_token_ids(encoder: TokenEncoder, text: str | None) -> list[int]:
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_same_ids(encoder: TokenEncoder, texts: list[str]) -> None:
    token_ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == [
        reference_token_ids(encoder, text) for text in texts
    ]


def assert_contiguous(
    pieces: list[dict], group_key: str, offset_key: str
) -> dict[int, int]:
    """Assert that each group's pieces are non-empty and contiguous from offset 0, and return the length per group."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_key]):
        assert (
            piece[offset_key] == end_offsets[piece[group_key]] and piece["length"] > 0
        )
        end_offsets[piece[group_key]] += piece["length"]
    return end_offsets


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, texts):
    assert encoder.by_word
    assert_same_ids(encoder, texts)


def test_batch_encoding_preserves_boundaries_across_many_empty_texts(encoder):
    assert_same_ids(
        encoder,
        [
            random_text(seed, 0 if 100 <= seed < 400 else seed % 7)
            for seed in range(600)
        ],
    )


def test_other_tokenizers_fall_back_to_full_text_encoding():
    fallback_encoder = TokenEncoder(tokenizer_path("word_bpe_49k.json").read_text())
    assert not fallback_encoder.by_word
    assert_same_ids(fallback_encoder, ["Two  Words", "", "é 漢"])


def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity():
    # With attention cost, 3 + 3 is cheaper than 5 despite being longer. In the last case, the 4 must be split to fit.
    assert [
        piece.sequence for piece in assign_to_sequences([5, 3, 3, 1], 8, attention=1)
    ] == [0, 1, 1, 1]
    assert [
        piece.sequence for piece in assign_to_sequences([5, 3, 3, 1], 8, attention=0)
    ] == [0, 1, 1, 0]
    assert [tuple(piece) for piece in assign_to_sequences([6, 5, 4], 8, 1)[2:]] == [
        (2, 0, 3, 1, 5),
        (2, 3, 1, 0, 6),
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 70)))
def test_packs_all_tokens_into_minimum_number_of_sequences(lengths):
    pieces = [piece._asdict() for piece in assign_to_sequences(lengths, 16, 0.1)]
    assert assert_contiguous(pieces, "document", "start") == dict(enumerate(lengths))
    sequence_lengths = assert_contiguous(pieces, "sequence", "offset")
    assert (
        len(sequence_lengths) == -(-sum(lengths) // 16)
        and max(sequence_lengths.values(), default=0) <= 16
    )


def test_packed_pieces_match_reference_tokenization(spark, data_dir, encoder):
    tokens_by_doc = {
        row["doc_id"]: [*reference_token_ids(encoder, row["text"]), 1]
        for row in read_table_rows(data_dir, "documents")
    }
    pieces = records(queries.packed_pieces(spark, data_dir))
    assert assert_contiguous(pieces, "doc_id", "start") == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    sequence_lengths = assert_contiguous(pieces, "sequence_id", "offset").values()
    assert (
        max(sequence_lengths) <= 2048
        and 2048 * len(sequence_lengths) - sum(sequence_lengths) < 2048
    )
    for piece in pieces:
        token_ids = np.array(tokens_by_doc[piece["doc_id"]], "<u4")
        assert piece["doc_tokens"] == len(token_ids)
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["start"] : piece["start"] + piece["length"]]
        )


def test_multi_pool_packing_round_trips_regardless_of_partitioning(spark, encoder):
    texts = [random_text(seed, seed) for seed in range(60)]
    packed_df, repartitioned_df = (
        pack_documents(
            make_documents_df(spark, texts).repartition(num_partitions),
            tokenizer_path(),
            1,
            64,
            pool_bytes=4000,
        )
        for num_partitions in (1, 4)
    )
    assert_rows_equal(packed_df, repartitioned_df)

    sequences = index_by_id(assemble_sequences(packed_df), "sequence_id")
    tokens_by_doc = defaultdict(list)
    for piece in records(packed_df.orderBy("start")):
        token_ids = np.frombuffer(sequences[piece["sequence_id"]]["ids"], "<u4")
        tokens_by_doc[piece["doc_id"]] += token_ids[
            piece["offset"] : piece["offset"] + piece["length"]
        ].tolist()
    assert [
        encoder.tokenizer.decode(tokens_by_doc[doc_id][:-1]) for doc_id in range(60)
    ] == texts
