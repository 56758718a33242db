"""K-means partitioning of vector space into cells, with distance bounds for pruning cells."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from feedops.functions.columns import ColumnOrName
from feedops.functions.vectors import to_matrix
from feedops.operators.distances import (
    ROUNDING_TOLERANCE,
    squared_distances,
    squared_norms,
)
from feedops.operators.tiles import iter_chunk_slices

# Limits the number of centroids, which are collected to the driver and sent to every task.
MAX_CELLS = 16_384

_ANGLE_TOLERANCE = 1e-6
_SAMPLED_ROWS_PER_CELL = 100
_SAMPLE_ITERATIONS = 6


@dataclass(frozen=True)
class Cells:
    """Voronoi cells indexed by row of `centres`. Vectors are assigned to the nearest centroid."""

    centres: np.ndarray

    def __len__(self) -> int:
        return len(self.centres)

    @classmethod
    def train(
        cls, df: DataFrame, num_cells: int, max_iter: int, init_mode: str = "k-means||"
    ) -> "Cells":
        """Fit up to `num_cells` (at least 2) cells on the `vector` column of a non-empty `df`."""
        if num_cells > MAX_CELLS:
            raise ValueError(
                f"at most {MAX_CELLS} cells can be learned, not {num_cells}"
            )
        features = df.select(array_to_vector("vector").alias("features"))
        k_means = KMeans(k=num_cells, maxIter=max_iter, initMode=init_mode, seed=0)
        return cls(np.array(k_means.fit(features).clusterCenters()))

    @classmethod
    def from_sample(cls, df: DataFrame, row_count: int, num_cells: int) -> "Cells":
        """Fit approximate cells on a sample. Their quality does not affect exact search results."""
        num_cells = min(num_cells, MAX_CELLS)
        fraction = min(_SAMPLED_ROWS_PER_CELL * num_cells / row_count, 1.0)
        sample = df.sample(fraction=fraction, seed=0)
        return cls.train(sample, num_cells, _SAMPLE_ITERATIONS, "random")

    def cell_of(self, vector_col: ColumnOrName) -> Column:
        @arrow_udf("int")
        def assign_cell(vectors: pa.Array) -> pa.Array:
            return pa.array(self._nearest(to_matrix(vectors)), pa.int32())

        return assign_cell(vector_col)

    def with_placement(self, df: DataFrame) -> DataFrame:
        """Add each `vector`'s `cell`, `length` (L2 norm) and `angle` to the cell's centroid."""

        @arrow_udf("cell int, length double, angle double")
        def compute_placement(vectors: pa.Array) -> pa.Array:
            points = to_matrix(vectors)
            cell_ids = self._nearest(points)
            cosines = np.einsum(
                "ij,ij->i",
                _normalize_rows(points),
                _normalize_rows(self.centres[cell_ids]),
            )
            fields = [
                cell_ids.astype(np.int32),
                np.sqrt(squared_norms(points)),
                _cosines_to_angles(cosines),
            ]
            return pa.StructArray.from_arrays(fields, ["cell", "length", "angle"])

        return df.withColumn("_placement", compute_placement("vector")).select(
            *df.columns, "_placement.*"
        )

    def _nearest(self, points: np.ndarray) -> np.ndarray:
        distance_chunks = (
            squared_distances(points[chunk], self.centres)
            for chunk in iter_chunk_slices(len(points))
        )
        return np.concatenate(
            [distances.argmin(axis=1) for distances in distance_chunks]
        )


@dataclass(frozen=True)
class CellBounds:
    """Bounding region of each cell's vectors: a range of norms within a cone."""

    cells: Cells
    is_occupied: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray
    widest_angle: np.ndarray

    @classmethod
    def measure(cls, cells: Cells, assignments: DataFrame) -> "CellBounds":
        """Compute per-cell bounds from `assignments`, the output of `Cells.with_placement`."""
        extents = np.zeros((len(cells), 4))
        cell_stats = assignments.groupBy("cell").agg(
            F.min("length"), F.max("length"), F.max("angle")
        )
        for cell, *extent in cell_stats.collect():
            extents[cell] = [1, *extent]
        return cls(cells, extents[:, 0] > 0, *extents[:, 1:].T)

    def cells_within(
        self, vector_col: ColumnOrName, squared_radius: ColumnOrName
    ) -> Column:
        """Return an array of candidate cells, a superset of those with a vector in the radius."""

        @arrow_udf("array<int>")
        def find_candidate_cells(
            vectors: pa.Array, squared_radii: pa.Array
        ) -> pa.Array:
            points = to_matrix(vectors)
            limits = squared_radii.to_numpy()

            def build_mask(chunk: slice) -> np.ndarray:
                return self.is_occupied & (
                    self.lower_bounds(points[chunk]) <= limits[chunk, None]
                )

            return select_cells(len(points), build_mask)

        return find_candidate_cells(vector_col, squared_radius)

    def lower_bounds(self, points: np.ndarray) -> np.ndarray:
        """Return a lower bound on the squared distance from each point to each cell's vectors."""
        max_squared_norm = max(
            squared_norms(self.cells.centres).max(), self.longest.max() ** 2
        )
        margin = ROUNDING_TOLERANCE * (
            squared_norms(points)[:, None] + max_squared_norm
        )
        return (
            np.maximum(self._to_cones(points), self._to_borders(points, margin))
            - margin
        )

    def _to_cones(self, points: np.ndarray) -> np.ndarray:
        norms = np.sqrt(squared_norms(points))[:, None]
        angles = _cosines_to_angles(
            _normalize_rows(points) @ _normalize_rows(self.cells.centres).T
        )
        projections = norms * np.cos(
            np.maximum(angles - self.widest_angle - _ANGLE_TOLERANCE, 0)
        )
        closest_norms = np.clip(projections, self.shortest, self.longest)
        return norms**2 + closest_norms**2 - 2 * closest_norms * projections

    def _to_borders(self, points: np.ndarray, margin: np.ndarray) -> np.ndarray:
        """Compute lower bounds from the bisector of each centroid and the point's nearest one."""
        centroids = self.cells.centres
        distances = squared_distances(points, centroids)
        excess = np.maximum(
            distances - distances.min(axis=1, keepdims=True) - margin, 0
        )
        separation = (
            squared_distances(centroids[distances.argmin(axis=1)], centroids) + margin
        )
        return np.divide(
            excess**2,
            4 * separation,
            out=np.zeros_like(separation),
            where=separation > 0,
        )


def select_cells(
    row_count: int, mask_fn: Callable[[slice], np.ndarray]
) -> pa.ListArray:
    """Return the selected cell IDs per row. `mask_fn` maps a row slice to a row-by-cell mask."""
    sizes, cell_ids = [[0]], []
    for chunk in iter_chunk_slices(row_count):
        mask = mask_fn(chunk)
        sizes.append(mask.sum(axis=1))
        cell_ids.append(mask.nonzero()[1])
    offsets = np.cumsum(np.concatenate(sizes), dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(cell_ids).astype(np.int32))


def _normalize_rows(points: np.ndarray) -> np.ndarray:
    norms = np.sqrt(squared_norms(points))[:, None]
    return np.divide(points, norms, out=np.zeros_like(points), where=norms > 0)


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))
