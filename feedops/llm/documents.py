"""Helpers for joining operator results back to documents that may have arbitrary extra columns."""

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract,
    shiftleft,
    xxhash64,
)

from feedops.functions.columns import all_of
from feedops.operators.keyed import Measured


def text_or_empty() -> Column:
    """Return `text` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def text_hash() -> Column:
    """Hash `text` to distinguish rows that share a `doc_id` without carrying the full text."""
    return xxhash64("text").alias("text_hash")


def storage_order(docs: DataFrame) -> Column:
    """Return a sort key for Spark's Parquet write order, or `doc_id` without file metadata."""
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return col("doc_id")
    part_number = regexp_extract(metadata["file_name"], r"^part-(\d+)", 1).try_cast(
        "bigint"
    )
    return shiftleft(coalesce(part_number, lit(0)), 32) + metadata["row_index"]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_annotations(
    docs: DataFrame, annotations: DataFrame, join_keys: Mapping[str, Column], how: str
) -> DataFrame:
    """Join narrow `annotations` to wide `docs`, shuffling `docs` only if `annotations` is large.

    `join_keys` maps annotation columns to expressions over `docs`, compared with null-safe
    equality. These annotation columns are dropped from the result.
    """
    aliases = {key: unique_column_name(docs, f"_{key}") for key in join_keys}
    annotations = Measured.of(
        annotations.withColumnsRenamed(aliases)
    ).broadcast_if_small()
    join_condition = all_of(
        expr.eqNullSafe(col(aliases[key])) for key, expr in join_keys.items()
    )
    return docs.join(annotations, join_condition, how).drop(*aliases.values())
