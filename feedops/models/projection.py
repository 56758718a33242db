"""Dimensionality reduction with principal component analysis (PCA)."""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, count

from feedops.functions.columns import ColumnOrName
from feedops.functions.vectors import (
    DIMENSIONS,
    from_matrix,
    mean_vector,
    sum_vector,
    to_matrix,
)
from feedops.operators.distances import squared_norms
from feedops.sources.files import SharedPath


@dataclass(frozen=True)
class Projection:
    """PCA model with the training `mean` and one orthonormal component per row of `directions`."""

    mean: np.ndarray
    directions: np.ndarray

    @classmethod
    def train(
        cls, df: DataFrame, vector_col: str, num_components: int = DIMENSIONS // 2
    ) -> "Projection":
        """Fit the top `num_components` principal components. Scans `df` twice."""
        row_count, mean = df.agg(count("*"), mean_vector(vector_col)).first()
        if row_count == 0:
            return cls(np.zeros(DIMENSIONS), np.eye(num_components, DIMENSIONS))
        mean = np.array(mean)
        return cls(
            mean,
            np.linalg.svd(_compute_scatter_matrix(df, vector_col, mean)).Vh[
                :num_components
            ],
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Projection":
        params = json.loads(SharedPath(spark, f"{folder}/projection.json").read_text())
        return cls(np.array(params["mean"]), np.array(params["directions"]))

    def save(self, spark: SparkSession, folder: str) -> None:
        params = {"mean": self.mean.tolist(), "directions": self.directions.tolist()}
        SharedPath(spark, f"{folder}/projection.json").create_text(json.dumps(params))

    def apply(self, vector_col: ColumnOrName) -> Column:
        """Return a struct of `reduced` coordinates and `residual` (squared reconstruction error)."""

        @arrow_udf("reduced array<double>, residual double")
        def project(vectors: pa.Array) -> pa.Array:
            centred = to_matrix(vectors) - self.mean
            reduced = centred @ self.directions.T
            residual = squared_norms(centred - reduced @ self.directions)
            fields = [from_matrix(reduced), pa.array(residual)]
            return pa.StructArray.from_arrays(fields, ["reduced", "residual"])

        return project(vector_col)


def _compute_scatter_matrix(
    df: DataFrame, vector_col: str, mean: np.ndarray
) -> np.ndarray:
    """Sum the outer products of the centred vectors, using one partial matrix per partition."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((DIMENSIONS, DIMENSIONS))
        for batch in batches:
            centred = to_matrix(batch[vector_col]) - mean
            total += centred.T @ centred
        yield pa.record_batch(
            {"axis": np.arange(DIMENSIONS), "products": from_matrix(total)}
        )

    partial_sums = df.select(vector_col).mapInArrow(
        aggregate_partition, "axis bigint, products array<double>"
    )
    sums = partial_sums.groupBy("axis").agg(sum_vector("products")).collect()
    return np.array([products for _, products in sorted(sums)])
