"""Exact search compares more pairs as data grows, but row replication must stay bounded."""

import numpy as np
from pyspark.sql.functions import col

from feedops.operators.nearest import find_nearest_neighbors
from tests.costs import collect_stage_metrics
from tests.helpers import assert_same_rows, create_df
from tests.test_similarity import (
    compute_pairwise_squared_distances,
    create_session_with_tile_rows,
)


def test_query_is_not_replicated_for_every_unpruned_cell(spark):
    spark = create_session_with_tile_rows(spark, 24)
    num_points = 1_000
    points = np.random.default_rng(0).normal(size=(num_points, 32))
    items_df = create_df(
        spark, "item_id int, vector array<double>", list(enumerate(points.tolist()))
    )
    queries_df = items_df.select(col("item_id").alias("query_id"), "vector")
    expected = [
        (query_id, rank, item_id, distances[item_id])
        for query_id, distances in enumerate(
            compute_pairwise_squared_distances(points, points)
        )
        for rank, item_id in enumerate(distances.argsort(stable=True)[:2], 1)
    ]
    metrics = collect_stage_metrics(
        spark,
        lambda: assert_same_rows(
            find_nearest_neighbors(queries_df, items_df, 2), expected
        ),
    )
    assert metrics.shuffled_rows < 80 * num_points
