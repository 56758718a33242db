"""K-means clustering of the collection into topic cells."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit

from feedops.execution import materialize
from feedops.functions.columns import evaluate_once
from feedops.functions.vectors import mean_vector, squared_distance
from feedops.operators.cells import Cells

_INITIAL_ITERATIONS = 15


def train_topic_cells(
    collection: DataFrame, num_cells: int = 32, tolerance: float = 0.03
) -> tuple[DataFrame, DataFrame]:
    """Return centroids (`cell`, `centre`) and the collection with `cell` and centroid `distance`.

    Each centroid is the exact mean of its cell's articles. Training stops once the fraction of
    articles closer to another centroid than to their own is at most `tolerance`.
    """
    articles = materialize(collection).withColumn("vector", col("embedding"))
    # A plain literal as the join key would turn the join below into a nested loop join.
    assignments = articles.withColumn("cell", evaluate_once(lit(0)))
    if num_cells > 1 and not articles.isEmpty():
        assignments = _refine_until_converged(
            articles, Cells.train(articles, num_cells, _INITIAL_ITERATIONS), tolerance
        )
    centroids = materialize(_compute_centroids(assignments))
    distance = squared_distance("vector", "centre").alias("distance")
    # Safe to broadcast: there are at most `MAX_CELLS` centroids, regardless of collection size.
    with_centroids = assignments.join(broadcast(centroids), "cell")
    return centroids, with_centroids.select(*collection.columns, "cell", distance)


def _refine_until_converged(
    articles: DataFrame, cells: Cells, tolerance: float
) -> DataFrame:
    """Run Lloyd's algorithm until at most a `tolerance` fraction of articles would change cells."""
    while True:
        assignments = materialize(articles.withColumn("cell", cells.cell_of("vector")))
        centroids = np.copy(cells.centres)
        for cell, centroid in _compute_centroids(assignments).collect():
            centroids[cell] = centroid
        cells = Cells(centroids)
        is_reassigned = (
            (cells.cell_of("vector") != col("cell")).cast("int").alias("moves")
        )
        if assignments.select(is_reassigned).agg(avg("moves")).first()[0] <= tolerance:
            return assignments


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("cell").agg(mean_vector("vector").alias("centre"))
