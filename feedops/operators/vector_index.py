"""An inverted-file (IVF) index for approximate nearest neighbor search.

A query probes only the cells with the nearest centroids. The number of probes required depends on
the data, so it is calibrated: an exact search on a sample of queries determines how many cells
must be probed to reach the target recall.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, expr, lit, pmod, xxhash64

from feedops.execution import counted, materialize
from feedops.functions.vectors import from_matrix, to_matrix
from feedops.operators.cells import MAX_CELLS, Cells, select_cells
from feedops.operators.distances import squared_distances
from feedops.operators.nearest import find_nearest_neighbors
from feedops.operators.tiles import iter_chunk_slices

_CELLS_SCHEMA = "cell int, centre array<double>, size bigint"
_TRAINING_ITERATIONS = 6

# Calibration runs an exact search for this factor times sqrt(n) of the n queries, so the cost of
# measuring recall grows at the same rate as the search itself.
_CALIBRATION_FACTOR = 20


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index of `members` (`item_id`, `vector`, `cell`), with its cells and their sizes."""

    members: DataFrame
    cells: Cells
    sizes: np.ndarray

    @classmethod
    def build(cls, items: DataFrame, cell_count: int | None = None) -> "VectorIndex":
        """Build an index over `item_id` and `vector` with `cell_count` cells trained on all rows.

        `cell_count` defaults to sqrt(row count) / 3, capped at `MAX_CELLS`.
        """
        items, item_count = counted(items.select("item_id", "vector"))
        if item_count == 0:
            return cls(
                items.withColumn("cell", lit(0)), Cells(np.empty((0, 0))), np.empty(0)
            )
        cell_count = cell_count or min(
            max(round(math.sqrt(item_count) / 3), 2), MAX_CELLS
        )
        cells = Cells.train(items, cell_count, _TRAINING_ITERATIONS, "random")
        members = materialize(items.withColumn("cell", cells.cell_of("vector")))
        sizes = dict(members.groupBy("cell").count().collect())
        return cls(
            members, cells, np.array([sizes.get(cell, 0) for cell in range(len(cells))])
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VectorIndex":
        rows = sorted(
            spark.read.schema(_CELLS_SCHEMA).parquet(f"{path}/cells").collect()
        )
        cells = Cells(np.array([row.centre for row in rows]))
        return cls(
            spark.read.parquet(f"{path}/members"),
            cells,
            np.array([r.size for r in rows]),
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory, with members clustered by cell."""
        cell_ids = np.arange(len(self.cells))
        centroids = from_matrix(self.cells.centres)
        table = pa.table({"cell": cell_ids, "centre": centroids, "size": self.sizes})
        cells = self.members.sparkSession.createDataFrame(table, _CELLS_SCHEMA)
        cells.coalesce(1).write.parquet(f"{path}/cells")
        by_cell = self.members.hint("rebalance", "cell").sortWithinPartitions("cell")
        by_cell.write.parquet(f"{path}/members")

    def probes_needed(
        self, queries: DataFrame, k: int, recall: float, share: float | None = None
    ) -> int:
        """Estimate the number of cells to probe to reach the target `recall` at `k`.

        `share` is the fraction of queries used for calibration, sampled by the hash of `query_id`.
        """
        share = share or _CALIBRATION_FACTOR / math.sqrt(max(queries.count(), 1))
        is_sampled = pmod(xxhash64("query_id"), 2**32) < share * 2**32
        sample = materialize(queries.select("query_id", "vector").filter(is_sampled))
        exact_hits = find_nearest_neighbors(
            sample, self.members, k, carry=["cell"], prune=False
        )
        cell_ranks = exact_hits.join(sample, "query_id").select(
            self._place_of_cell().alias("place")
        )
        quantile = expr(f"percentile_disc({recall}) WITHIN GROUP (ORDER BY place)")
        return int(cell_ranks.agg(quantile).first()[0] or 1)

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Find each query's `k` nearest neighbors in its `probes` nearest cells, or enough to hold `k`."""
        routed_queries = queries.withColumn("cell", self._cells_to_visit(k, probes))
        return find_nearest_neighbors(
            routed_queries, self.members, k, on=["cell"], prune=False
        )

    def _place_of_cell(self) -> Column:
        """Rank a row's `cell` by counting the centroids that are at least as close to its `vector`."""
        centroids = self.cells.centres

        @arrow_udf("bigint")
        def rank_cells(vectors: pa.Array, cells: pa.Array) -> pa.Array:
            points = to_matrix(vectors)
            cell_ids = cells.to_numpy()[:, None]
            ranks = []
            for chunk in iter_chunk_slices(len(points)):
                distances = squared_distances(points[chunk], centroids)
                ranks.append(
                    (
                        distances <= np.take_along_axis(distances, cell_ids[chunk], 1)
                    ).sum(axis=1)
                )
            return pa.array(np.concatenate(ranks))

        return rank_cells("vector", "cell")

    def _cells_to_visit(self, k: int, probes: int) -> Column:
        centroids, sizes = self.cells.centres, self.sizes
        if len(centroids) == 0:
            return array().cast("array<int>")

        @arrow_udf("array<int>")
        def find_nearest_cells(vectors: pa.Array) -> pa.Array:
            points = to_matrix(vectors)

            def build_probe_mask(chunk: slice) -> np.ndarray:
                order = squared_distances(points[chunk], centroids).argsort(axis=1)
                items_before = sizes[order].cumsum(axis=1) - sizes[order]
                should_probe = (np.arange(len(centroids)) < probes) | (items_before < k)
                return np.take_along_axis(should_probe, order.argsort(axis=1), axis=1)

            return select_cells(len(points), build_probe_mask)

        return find_nearest_cells("vector")
