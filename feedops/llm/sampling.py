"""Deterministic, size-limited sampling of training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod

from feedops.operators.keyed import Measured, lookup

_SAMPLING_RESOLUTION = 2**52


def balanced_sample(
    df: DataFrame,
    counts: DataFrame,
    row_hash: Column,
    rows_per_class: int,
    max_rows: int,
) -> DataFrame:
    """Sample about `rows_per_class` rows per class (all of a smaller class), up to `max_rows` total.

    `counts` holds the class column and each class's `count`. Rows are filtered map-side by
    `row_hash`, so even the largest class is not shuffled. If the sample would exceed `max_rows`,
    that limit is split evenly across the classes.
    """
    joined = lookup(
        df, Measured.of(counts).broadcast_if_small(), counts.columns[:1], "inner"
    )
    expected_rank = (
        pmod(row_hash, lit(_SAMPLING_RESOLUTION)) / _SAMPLING_RESOLUTION * col("count")
    )
    sampled = joined.filter(expected_rank < rows_per_class).orderBy(
        expected_rank, *df.columns
    )
    return sampled.limit(max_rows).drop("count")
