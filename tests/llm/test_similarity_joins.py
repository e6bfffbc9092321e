"""Test the Jaccard and cosine similarity joins and their connected components against brute-force references."""

import math
import random
from collections.abc import Callable, Iterable
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from replygate.llm import queries
from replygate.llm.components import connected_components
from replygate.llm.embedding_dedup import assign_cells, find_embedding_duplicates
from replygate.llm.jaccard_join import drop_near_duplicates, find_jaccard_clusters
from replygate.llm.lsh_forest import LSHForest, find_candidate_edges
from replygate.llm.regrouping import split_groups
from replygate.llm.shingles import shingle_sets
from replygate.llm.tiles import RESIDENT, VISITOR, link_within_groups
from tests.compare import assert_rows_equal
from tests.helpers import make_df, settings, read_table_rows
from tests.llm.corpora import (
    index_by_id,
    make_documents_df,
    replace_random_words,
    random_text,
    words,
)


def min_id_by_component(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_components(items: dict, is_similar: Callable) -> list[tuple]:
    """Compare all pairs and return (ID, degree, component ID, keep flag) for each item."""
    edges = [
        (left, right)
        for left, right in combinations(items, 2)
        if is_similar(items[left], items[right])
    ]
    roots = min_id_by_component(items, edges)
    return [
        (node, sum(node in edge for edge in edges), roots[node], node == roots[node])
        for node in items
    ]


def brute_force_jaccard(texts: dict[int, str | None]) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        tokens = (text or "").lower().encode().split()
        return {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens
        }

    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    rows = brute_force_components(
        shingles,
        lambda left, right: left
        and 9 * len(left & right) >= 4 * (len(left) + len(right)),
    )
    return [
        (doc_id, component, degree, keep) for doc_id, degree, component, keep in rows
    ]


def brute_force_cosine(rows: list[tuple]) -> list[tuple]:
    def is_valid(vector: list | None) -> bool:
        return any(vector or ()) and all(
            value is not None and math.isfinite(value) for value in vector
        )

    def is_similar(left: tuple, right: tuple) -> bool:
        (left_vec, left_label), (right_vec, right_label) = left, right
        if (
            left_label is None
            or left_label != right_label
            or not (is_valid(left_vec) and is_valid(right_vec))
        ):
            return False
        return (
            len(left_vec) == len(right_vec)
            and np.dot(left_vec, right_vec)
            / math.hypot(*left_vec)
            / math.hypot(*right_vec)
            >= 0.98
        )

    return brute_force_components(
        {vec_id: (vector, label) for vec_id, vector, label in rows}, is_similar
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(120), 120)),
        *((999, leaf) for leaf in range(900, 999)),
        (7000, 7000),
    ]
    edges += [(rng.randrange(-400, 0), rng.randrange(-400, 0)) for _ in range(200)]
    rng.shuffle(edges)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        components_df = connected_components(
            make_df(spark, "id long, peer long", edges).coalesce(2)
        )
    roots = min_id_by_component({node for edge in edges for node in edge}, edges)
    assert_rows_equal(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_jaccard_clusters_match_brute_force(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    assert_rows_equal(
        queries.near_duplicate_classes(spark, data_dir), brute_force_jaccard(texts)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_jaccard_join_handles_large_cluster_chain_and_exact_threshold(spark):
    base_text = random_text(0, 150)
    chain = [random_text(1, 100)]
    tokens = words(2, 104, 10**9)
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 2))
    texts = (
        [replace_random_words(base_text, seed, seed % 5) for seed in range(70)]
        + chain
        + [random_text(seed, 30) for seed in range(10, 40)]
    )
    # The two truncated texts share 80 and 79 of the full text's 100 shingles, respectively.
    texts += [" ".join(tokens), " ".join(tokens[:84]), " ".join(tokens[21:])]
    texts = dict(zip(random.Random(3).sample(range(-500, 500), len(texts)), texts))

    expected = brute_force_jaccard(texts)
    assert [degree for _, _, degree, _ in expected[-3:]] == [1, 1, 0]
    documents_df = make_documents_df(spark, texts).repartition(3)
    assert_rows_equal(find_jaccard_clusters(documents_df, block_rows=16), expected)
    assert_rows_equal(
        drop_near_duplicates(documents_df, block_rows=16),
        [(row[0], texts[row[0]]) for row in expected if row[3]],
    )


def run_split_groups(spark, texts: list[str]) -> dict[int, dict]:
    rows = [(doc_id, 0, RESIDENT, text) for doc_id, text in enumerate(texts)]
    return index_by_id(
        split_groups(
            make_df(spark, "id long, component long, role int, payload string", rows),
            0.8,
            5,
        ),
        "id",
    )


def test_group_sharing_only_boilerplate_splits_into_near_duplicate_pairs(spark):
    texts = [f"{random_text(0, 170)} {random_text(seed, 30)}" for seed in range(1, 61)]
    assignments = run_split_groups(
        spark, texts + [f"{text} more" for text in texts[:20]]
    )
    assert {doc_id: row["component"] for doc_id, row in assignments.items()} == {
        doc_id: doc_id % 60 for doc_id in [*range(20), *range(60, 80)]
    }


def test_sparse_cluster_is_compared_only_against_members_that_can_match(spark):
    base_text = random_text(0, 170)
    assignments = run_split_groups(
        spark,
        [base_text, *(f"{base_text} {random_text(seed, 30)}" for seed in range(1, 40))],
    )
    assert [
        (assignments[doc_id]["component"], assignments[doc_id]["role"])
        for doc_id in range(40)
    ] == [
        (0, RESIDENT),
        *[(0, VISITOR)] * 39,
    ]


def test_group_splitting_preserves_edges_at_exact_threshold(spark):
    prefix = words(0, 84, 10**9)
    # With 80 shared shingles, 20 extra on one side or 10 extra on each give a Jaccard similarity of exactly 0.8.
    suffixes = [
        words(seed + 1, size, 10**9)
        for seed, size in enumerate([0, 20, 21, 10, 10, 11, 11, *range(1, 40, 2)])
    ]
    texts = {
        doc_id: " ".join(prefix + suffix)
        for doc_id, suffix in enumerate(suffixes + suffixes[:5])
    }
    expected = brute_force_jaccard(texts)
    documents_df = make_documents_df(spark, texts)
    assert_rows_equal(find_jaccard_clusters(documents_df, block_rows=4), expected)
    assert_rows_equal(
        drop_near_duplicates(documents_df, block_rows=4),
        [(row[0], texts[row[0]]) for row in expected if row[3]],
    )


def test_large_group_core_is_linked_without_pairwise_comparison(spark):
    class ScalarDistanceMetric:
        def linked(self, points, left, right):
            left_points = points.to_numpy()[left]
            right_points = points.to_numpy()[right]
            assert (np.abs(left_points) > 5).all() or (np.abs(right_points) > 5).all()
            return np.abs(left_points[:, None] - right_points) <= 10

        def centre(self, points):
            return b"zero"

        def in_core(self, points, centre):
            return np.abs(points) <= 5

    points = [i % 11 - 5 for i in range(110)] + [15, 25, 40]
    rows = [
        (0, point_id, 1, 0.1, RESIDENT, point) for point_id, point in enumerate(points)
    ]
    members_df = make_df(
        spark,
        "cell int, id long, copies long, load double, role int, payload long",
        rows,
    )
    degrees_df = (
        link_within_groups(members_df, ["cell"], ScalarDistanceMetric())
        .groupBy("id")
        .sum("links")
    )
    expected = brute_force_components(
        dict(enumerate(points)), lambda left, right: abs(left - right) <= 10
    )
    assert_rows_equal(degrees_df, [row[:2] for row in expected if row[1]])


def test_candidate_edge_count_is_linear_in_lsh_bucket_size(spark):
    forest = LSHForest(trees=8, depth=6, recall=0.9)
    signatures_df = make_df(
        spark,
        "id long, signature binary",
        [(doc_id, bytes(48)) for doc_id in range(500)],
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            8 * 499
            <= find_candidate_edges(signatures_df, forest, 0.8).count()
            <= 8 * 501
        )


def test_shortens_lowest_cost_prefixes_until_target_recall_is_met():
    forest = LSHForest()
    depths = forest.prefix_depths({(3, 9): 10**6, (5, 7): 10**5}, 0.8)
    assert (depths[3], depths[5]) == (10, 8)
    assert (
        (1 - forest.recall) * 0.9
        < math.prod(1 - 0.8**depth for depth in depths)
        <= 1 - forest.recall
    )
    assert min(forest.prefix_depths({}, 0.95)) == 10


def test_signature_match_rate_approximates_jaccard_similarity():
    token_lists = [words(seed, 104, 10**9) for seed in range(200)]
    sets = shingle_sets(
        pa.array(
            [" ".join(tokens[:size]) for tokens in token_lists for size in (104, 84)]
        ),
        5,
    )
    signatures = np.array([list(LSHForest().signature(shingles)) for shingles in sets])
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(0.8, abs=0.01)
    assert match_rates.std() == pytest.approx(math.sqrt(0.8 * 0.2 / 320), rel=0.2)


def test_embedding_components_match_brute_force(spark, data_dir):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_table_rows(data_dir, "embeddings")
    ]
    assert_rows_equal(
        queries.embedding_components(spark, data_dir), brute_force_cosine(rows)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_finds_embedding_duplicates_across_cells_and_within_skewed_cell(spark):
    rng = np.random.default_rng(0)
    vectors = [
        *rng.normal(size=(220, 3)),
        *rng.normal([3, 1, 2], 0.3, (80, 3)),
        *[np.array([1.0, 2, 3])] * 30,
    ]
    rows = [(-i, vector.tolist(), "ab"[i % 5 == 0]) for i, vector in enumerate(vectors)]
    embeddings_df = make_df(
        spark, "vec_id long, embedding array<double>, label string", rows
    )
    assert_rows_equal(
        find_embedding_duplicates(embeddings_df, block_rows=25),
        brute_force_cosine(rows),
    )


def test_cosine_threshold_is_inclusive_at_any_magnitude(spark):
    rows = [(1, [4.0, 3.0], 0), (2, [2.0**900, 0.0], 0), (3, [0.0, 2.0**-900], 0)]
    embeddings_df = make_df(
        spark, "vec_id long, embedding array<double>, label int", rows
    )
    assert_rows_equal(
        find_embedding_duplicates(embeddings_df, threshold=0.8),
        [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)],
    )


def test_only_points_near_boundary_are_replicated_to_another_cell():
    angles = np.radians([5, 40, 50, 85])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    assignments = assign_cells(points, np.eye(2), np.full(4, 2), radius=0.2)
    assert list(zip(*assignments)) == [
        (0, 0, False),
        (1, 0, False),
        (2, 0, True),
        (2, 1, False),
        (3, 1, False),
    ]
