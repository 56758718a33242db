"""Tests that similarity joins match a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col, collect_list, sort_array

from feedops import settings
from feedops.execution import counted
from feedops.operators.components import connected_components, build_radius_edges
from feedops.operators.distances import DistancePrefilter
from feedops.operators.nearest import CandidateFilter, find_nearest_neighbors
from feedops.operators.overlap import find_most_similar, build_candidate_join_keys
from tests.helpers import (
    assert_same_rows,
    create_df,
    create_session_with_options,
    to_sorted_tuples,
)

MATRICES = arrays(
    np.float64,
    st.tuples(st.integers(1, 40), st.just(3)),
    elements=st.floats(width=32, allow_nan=False, allow_infinity=False),
)


def create_session_with_tile_rows(spark, tile_rows):
    return create_session_with_options(spark, {settings.TILE_ROWS.key: tile_rows})


def compute_pairwise_squared_distances(left, right):
    return np.square(left[:, None, :] - right[None, :, :]).sum(axis=2)


def generate_grid_points(seed, count):
    """Generate points on a coarse grid to force distance ties; a third duplicate one point."""
    points = np.random.default_rng(seed).integers(-6, 7, (count, 3)) / 2
    points[::3] = points[0]
    return points


def collect_components(labels):
    members = labels.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    return sorted(nodes for (nodes,) in to_sorted_tuples(members.select("nodes")))


@example_settings(deadline=None, database=None, derandomize=True)
@given(MATRICES, MATRICES, st.integers(1, 12))
def test_prefilter_has_no_false_negatives_at_any_magnitude(query_vectors, points, k):
    k = np.full(len(query_vectors), min(k, len(points)))
    distances = compute_pairwise_squared_distances(query_vectors, points)
    radius = np.sort(distances, axis=1)[np.arange(len(query_vectors)), k - 1]
    expected_pairs = set(zip(*np.nonzero(distances <= radius[:, None])))
    prefilter = DistancePrefilter(query_vectors, points)
    for (candidates,) in (
        prefilter.shortlists(np.inf, k),
        prefilter.shortlists(radius),
    ):
        assert expected_pairs <= set(zip(*candidates))


def test_prefilter_handles_distances_below_single_precision():
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(3, 32)).repeat(200, axis=0) + rng.normal(size=(600, 32)) * 1e-9
    )
    candidate_batches = DistancePrefilter(points, points).shortlists(
        np.inf, np.full(600, 1), np.not_equal
    )
    expected_pairs = set(
        enumerate(
            compute_pairwise_squared_distances(points, points).argsort(axis=1)[:, 1]
        )
    )
    assert expected_pairs <= {
        pair for batch in candidate_batches for pair in zip(*batch)
    }


def test_prefilter_stays_selective_with_large_outlier_vector():
    points = np.random.default_rng(0).normal(size=(3_000, 32))
    points[-1] *= 1e6
    query_indices, _ = next(
        DistancePrefilter(points[:50], points).shortlists(np.inf, np.full(50, 3))
    )
    assert len(query_indices) < 50 * 4


@pytest.mark.parametrize(
    "tile_rows", [3, 50, 8_192], ids=["cells", "tiles", "one tile"]
)
def test_nearest_neighbors_are_exact(spark, tile_rows):
    spark = create_session_with_tile_rows(spark, tile_rows)
    query_vectors = generate_grid_points(1, 150)
    points = generate_grid_points(2, 110)
    k_values = [0, 1, 4, 4, 200] * 30
    queries = [
        (query_id, query_vectors[query_id].tolist(), k)
        for query_id, k in enumerate(k_values)
    ]
    queries = create_df(spark, "query_id int, vector array<double>, depth int", queries)
    items = create_df(
        spark, "item_id int, vector array<float>", list(enumerate(points.tolist()))
    )
    expected = [
        (query, rank, item, distances[item])
        for query, distances in enumerate(
            compute_pairwise_squared_distances(query_vectors, points)
        )
        for rank, item in enumerate(
            distances.argsort(stable=True)[: k_values[query]], 1
        )
    ]
    assert_same_rows(find_nearest_neighbors(queries, items, col("depth")), expected)


@pytest.mark.parametrize("tile_rows", [3, 50], ids=["cells", "tiles"])
def test_join_keys_and_filters_apply_before_top_k(spark, tile_rows):
    spark = create_session_with_tile_rows(spark, tile_rows)
    query_vectors = generate_grid_points(3, 100)
    points = generate_grid_points(4, 200)
    join_keys = [[0], [0, 1], [5], [1, 0]] * 25
    queries = create_df(
        spark,
        "query_id int, vector array<double>, shelf array<int>",
        list(zip(range(100), query_vectors.tolist(), join_keys)),
    )
    items = create_df(
        spark, "item_id int, vector array<float>", list(enumerate(points.tolist()))
    )
    items = items.withColumn("shelf", col("item_id") % 2)
    expected = []
    for query, distances in enumerate(
        compute_pairwise_squared_distances(query_vectors, points)
    ):
        by_distance = distances.argsort(stable=True)
        eligible = [
            item
            for item in by_distance
            if item % 2 in join_keys[query] and item > query
        ]
        expected += [
            (query, rank, item, distances[item])
            for rank, item in enumerate(eligible[:3], 1)
        ]
    greater_id_filter = CandidateFilter("item_id", np.greater, "query_id")
    assert_same_rows(
        find_nearest_neighbors(
            queries, items, 3, on=["shelf"], where=[greater_id_filter]
        ),
        expected,
    )


@pytest.mark.parametrize("tile_rows", [3, 20], ids=["routed", "tiles"])
def test_top_k_jaccard_matches_are_exact(spark, tile_rows):
    spark = create_session_with_tile_rows(spark, tile_rows)
    rng = random.Random(0)
    token_sets = [
        set(rng.choices("aaabcdefghijklmnop", k=rng.randrange(5))) for _ in range(120)
    ]
    rows = [(set_id, sorted(tokens)) for set_id, tokens in enumerate(token_sets)]
    queries = create_df(spark, "query_id int, tokens array<string>", rows[40:])
    items = create_df(spark, "item_id int, tokens array<string>", rows[:40])
    expected = []
    for query, query_tokens in enumerate(token_sets[40:], 40):
        scores = {
            i: len(query_tokens & s) / len(query_tokens | s)
            for i, s in enumerate(token_sets[:40])
            if query_tokens & s
        }
        top_items = sorted(scores, key=scores.get, reverse=True)[:3]
        expected += [
            (query, rank, item, scores[item]) for rank, item in enumerate(top_items, 1)
        ]
    assert_same_rows(find_most_similar(queries, items, 3), expected)


def test_candidate_join_skips_token_common_to_all_sets(spark):
    rows = [
        (set_id, ["common", f"a{set_id // 3}", f"b{set_id // 3}"])
        for set_id in range(300)
    ]
    queries, items = (
        create_df(spark, f"{side}_id int, tokens array<string>", rows)
        for side in ("query", "item")
    )
    query_keys, postings = build_candidate_join_keys(queries, items, 3)
    assert query_keys.join(postings, ["token", "size_class"]).count() == 3 * len(rows)


def test_long_chain_and_star_each_form_one_component(as_if_large):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(1_000, leaf) for leaf in range(1_001, 1_200)],
        (-1, -1),
    ]
    graph = create_df(as_if_large, "node bigint, other bigint", edges)
    labels = connected_components(graph, edges_per_task=10)
    assert collect_components(labels) == [
        [-1],
        list(range(300)),
        list(range(1_000, 1_200)),
    ]


@pytest.mark.parametrize("tile_rows", [16, 64], ids=["cells", "tiles"])
def test_radius_edge_components_match_transitive_closure(spark, tile_rows):
    spark = create_session_with_tile_rows(spark, tile_rows)
    points = generate_grid_points(5, 200)
    nodes = create_df(
        spark, "node bigint, vector array<float>", list(enumerate(points.tolist()))
    )
    reachability = compute_pairwise_squared_distances(points, points) <= 1.0
    for _ in range(8):
        reachability = reachability @ reachability
    expected = {tuple(np.flatnonzero(row)) for row in reachability if row.sum() > 1}
    labels = connected_components(build_radius_edges(counted(nodes), 1.0))
    assert collect_components(labels) == sorted(map(list, expected))
