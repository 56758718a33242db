"""Vector arithmetic on array columns, and their conversion to and from NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    expr,
    forall,
    lit,
    size,
    sqrt,
    try_divide,
    when,
    zip_with,
)

from feedops.functions.columns import ColumnOrName, column, is_true
from feedops.functions.numbers import is_finite

DIMENSIONS = 32


def is_usable(vector: ColumnOrName, dimensions: int | None = DIMENSIONS) -> Column:
    """Check that a vector has exactly `dimensions` elements (at least one if None), all finite."""
    has_valid_size = (
        size(vector) > 0 if dimensions is None else size(vector) == dimensions
    )
    return is_true(has_valid_size & forall(vector, is_finite))


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    return _array_sum(zip_with(left, right, lambda x, y: x.cast("double") * y))


def squared_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the squared Euclidean distance in double precision."""
    return squared_norm(zip_with(left, right, lambda x, y: x.cast("double") - y))


def squared_norm(vector: ColumnOrName) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def cosine(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the cosine similarity, or null if either vector is null or zero."""
    return try_divide(dot(left, right), sqrt(squared_norm(left) * squared_norm(right)))


def l2_normalize(vector: ColumnOrName) -> Column:
    """Scale a vector to unit length in double precision, returning null for a zero vector."""
    norm = sqrt(squared_norm(vector))
    divisors = array_repeat(norm, size(vector))
    return when(norm > 0, zip_with(vector, divisors, lambda x, divisor: x / divisor))


def sum_vector_array(vectors: ColumnOrName) -> Column:
    """Sum a non-empty array of vectors in array order, using double precision."""
    zero = array_repeat(lit(0.0), size(column(vectors)[0]))
    return aggregate(vectors, zero, lambda acc, v: zip_with(acc, v, lambda x, y: x + y))


def mean_vector(vector: str, dimensions: int = DIMENSIONS) -> Column:
    """Aggregate a vector column into its element-wise mean."""
    return _aggregate_elementwise("avg", vector, dimensions)


def sum_vector(vector: str, dimensions: int = DIMENSIONS) -> Column:
    """Aggregate a vector column into its element-wise sum."""
    return _aggregate_elementwise("sum", vector, dimensions)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert non-empty, equal-length Arrow lists to the rows of a float64 matrix."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to Arrow lists."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _aggregate_elementwise(agg_func: str, vector: str, dimensions: int) -> Column:
    agg_exprs = (f"{agg_func}(`{vector}`[{index}])" for index in range(dimensions))
    return expr(f"array({', '.join(agg_exprs)})")
