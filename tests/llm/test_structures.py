"""The data structures that run inside tasks, against plain Python."""

import bisect
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from replygate.llm.arrays import radix_argsort, chunk_text_batches
from replygate.llm.elias_fano import (
    MonotoneSequence,
    encode_monotone,
    pack_integers,
    read_packed,
)
from replygate.llm.ngram_trie import MISSING, encode_level, open_trie, write_trie
from replygate.llm.parcels import pack_columns, unpack_columns
from replygate.llm.segments import split_anchored_segments, max_windows
from replygate.llm.shingles import intersection_sizes, shingle_sets
from replygate.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter

fast_settings = settings(max_examples=60, deadline=None, database=None)
longs = st.integers(-(2**63), 2**63 - 1)
edge_case_words = st.sampled_from(
    ["a", "A", "b", "é", "\0", "longerthaneight", "longerthaneighT!"]
)


@fast_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.integers(0, 2**64 - 1), st.integers(0, 2**33))
    )
)
def test_rows_are_sorted_stably(rows):
    columns = np.array(rows, np.uint64).reshape(-1, 3).T
    assert radix_argsort(*columns).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )


@fast_settings
@given(st.lists(st.text(max_size=30)), st.integers(1, 50))
def test_chunks_hold_every_row_once(texts, size):
    chunks = list(
        chunk_text_batches(
            [pa.record_batch({"text": pa.array(texts, pa.string())})], size
        )
    )
    assert all(map(len, chunks))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts


@fast_settings
@given(st.lists(longs), st.binary())
def test_parcels_round_trip(numbers, data):
    columns = [
        np.array(numbers, np.int64),
        np.array(sorted(numbers), np.int64),
        np.frombuffer(data, np.uint8)[:, None],
    ]
    assert [column.tolist() for column in unpack_columns(pack_columns(*columns))] == [
        column.tolist() for column in columns
    ]


@fast_settings
@given(st.lists(st.integers(0, 2**63 - 1)))
def test_packed_integers_round_trip(numbers):
    [packed] = read_packed(
        np.frombuffer(pack_integers(np.array(numbers, np.int64)), "<u8")
    )
    assert packed[np.arange(len(numbers))].tolist() == numbers


@fast_settings
@given(st.lists(st.integers(0, 300) | st.integers(0, 2**45), min_size=1, max_size=400))
def test_a_monotone_sequence_finds_successors(numbers):
    numbers.sort()
    sequence = MonotoneSequence(
        read_packed(np.frombuffer(encode_monotone(np.array(numbers)), "<u8"))
    )
    assert sequence[np.arange(len(numbers))].tolist() == numbers

    targets = [
        0,
        2**50,
        *(max(number + step, 0) for number in numbers for step in (-1, 0, 1)),
    ]
    places, equal = sequence.successor(np.array(targets))
    assert places.tolist() == [
        bisect.bisect_left(numbers, target) for target in targets
    ]
    assert equal.tolist() == [target in numbers for target in targets]


def test_a_monotone_sequence_takes_two_bits_more_than_its_gaps():
    values = np.cumsum(np.random.default_rng(0).integers(0, 64, 100_000))
    assert 8 * len(encode_monotone(values)) / len(values) < 5 + 2.1


def test_a_trie_finds_children_only_below_their_own_parent(tmp_path):
    nodes = [(0, 2), (0, 7), (2, 1), (2, 2), (3, 7)]
    parents, words = np.array(nodes).T
    write_trie(
        (tmp_path / "one.trie").as_uri(), [encode_level(5, parents, words, words * 10)]
    )
    [level] = open_trie((tmp_path / "one.trie").as_uri(), depth=1)

    asked = [(parent, word) for parent in (MISSING, *range(5)) for word in range(12)]
    expected = [nodes.index(each) if each in nodes else MISSING for each in asked]
    assert level.find(*np.array(asked).T).tolist() == expected
    assert level.values[0][np.arange(5)].tolist() == [20, 70, 10, 20, 70]


def test_the_cover_has_every_difference():
    assert {
        (first - second) % PERIOD
        for first in DIFFERENCE_COVER
        for second in DIFFERENCE_COVER
    } == set(range(PERIOD))


@pytest.mark.parametrize(
    "text",
    [
        b"x",
        bytes(300),
        b"ab" * 400,
        b"banana" * 70 + b"\xff\x00" * 50,
        bytes(random.Random(0).choices(b"ab", k=300)) * 4,
    ],
    ids=["one byte", "zeros", "periodic", "two periods", "long repeats"],
)
@pytest.mark.parametrize("stride", [1, 3])
def test_buckets_make_up_the_suffix_array(text, stride):
    positions = np.arange(0, len(text), stride)
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
        positions, bucket_size=100
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        positions, key=lambda at: text[at:]
    )


@fast_settings
@given(st.lists(st.text("ab", max_size=60), min_size=1), st.integers(8, 20))
def test_segments_hold_every_window_once_and_equal_windows_have_one_key(texts, length):
    text = "".join(texts).encode()
    bounds = np.cumsum([0, *map(len, texts)])
    segments = split_anchored_segments(np.frombuffer(text, np.uint8), bounds, length)
    keyed = [
        (start + at, key)
        for start, windows, key in zip(*segments)
        for at in range(windows)
    ]
    windows = [
        at
        for low, high in zip(bounds, bounds[1:])
        for at in range(low, high - length + 1)
    ]
    assert [at for at, _ in keyed] == windows
    assert len({(text[at : at + length], key) for at, key in keyed}) == len(
        {text[at : at + length] for at, _ in keyed}
    )
    assert segments.windows.max(initial=0) <= max_windows(length)


@fast_settings
@given(st.lists(st.lists(edge_case_words), max_size=40))
def test_overlaps_count_common_word_runs(texts):
    lowered = [[word.lower() for word in text] for text in texts]
    exact = [
        {tuple(text[at : at + 2]) for at in range(max(len(text) - 1, 1)) if text}
        for text in lowered
    ]
    sets = (
        shingle_sets(pa.array([" \n".join(text) for text in texts], pa.string()), 2)
        if texts
        else []
    )
    assert intersection_sizes(sets, sets[1:]).tolist() == [
        [len(left & right) for right in exact[1:]] for left in exact
    ]


def test_overlaps_count_shingles_that_most_sets_hold():
    chance = random.Random(0)
    exact = [
        {*chance.sample(range(3000), 2500), *chance.sample(range(3000, 9000), 300)}
        for _ in range(30)
    ]
    sets = [np.array(sorted(each), np.uint64) for each in exact]
    assert intersection_sizes(sets, sets).tolist() == [
        [len(left & right) for right in exact] for left in exact
    ]
