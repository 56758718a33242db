"""Skew-tolerant joins and per-key row selection."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from feedops import settings
from feedops.execution import materialize, observe_metrics
from feedops.functions.columns import ColumnOrName, all_of

_HASH_BYTES = 8


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame and its size, estimated from its JSON-serialized rows.

    Spark cannot estimate the size of a computed table. It would only detect that the table is
    small enough to broadcast after shuffling the large side of the join.
    """

    rows: DataFrame
    row_count: int
    size_bytes: int

    @classmethod
    def of(cls, rows: DataFrame) -> "Measured":
        size_bytes = F.sum(octet_length(to_json(struct(*rows.columns))))
        observed, metrics = observe_metrics(rows, row_count=count("*"), size=size_bytes)
        return cls(
            materialize(observed), metrics.get["row_count"], metrics.get["size"] or 0
        )

    def broadcast_if_small(self) -> DataFrame:
        return (
            broadcast(self.rows)
            if fits_broadcast(self.rows, self.size_bytes)
            else self.rows
        )


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in the `rank` column.

    Spark plans this as a window group limit: each map task keeps at most `n` rows per key
    before the shuffle, so no single task receives all the rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ranked = rows.withColumn(rank, row_number).filter(col(rank) <= n)
    return ranked.withColumn(rank, col(rank).cast("bigint"))


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order`."""
    return top_per_key(rows, keys, order, 1, rank="_place").drop("_place")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join `rows`, whose join keys may be skewed, to a lookup `table` with few rows per key.

    Adaptive query execution splits a skewed partition only if both join inputs come directly from
    a shuffle and nothing downstream relies on the join's partitioning. Neither holds next to an
    aggregation on the same keys. Adding the keys' hash to the join condition satisfies both. A
    small table is still broadcast, based on Spark's own size check.
    """
    aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    table = table.select(
        *[col(key).cast(rows.schema[key].dataType).alias(aliases[key]) for key in keys],
        *[name for name in table.columns if name not in aliases],
    )
    keys_match = all_of(
        col(key).eqNullSafe(col(alias)) if match_nulls else col(key) == col(alias)
        for key, alias in aliases.items()
    )
    hashes_match = xxhash64(*keys) == xxhash64(*aliases.values())
    return rows.join(table, keys_match & hashes_match, how).drop(*aliases.values())


def fits_broadcast(rows: DataFrame, size_bytes: int) -> bool:
    return size_bytes <= settings.BROADCAST_BYTES.get(rows.sparkSession)


def prefilter_by_batch_keys(
    target: DataFrame, batch: DataFrame, key: str, batch_row_count: int | None = None
) -> DataFrame:
    """Prefilter a large table to a superset of the rows whose join key appears in `batch`.

    If the batch's key hashes are small enough to broadcast, the table is filtered during the scan,
    so only the remaining rows need a shuffle. Otherwise the whole table is returned. The batch is
    counted unless `batch_row_count` is given.
    """
    if target.isEmpty():
        return target
    batch_row_count = batch.count() if batch_row_count is None else batch_row_count
    if not fits_broadcast(batch, batch_row_count * _HASH_BYTES):
        return target
    key_hashes = broadcast(batch.select(xxhash64(key).alias("_hash")).distinct())
    return target.join(key_hashes, xxhash64(key) == col("_hash"), "left_semi")


def filter_by_batch_keys(
    target: DataFrame, batch: DataFrame, key: str, batch_row_count: int
) -> DataFrame:
    """Return exactly the rows of a large table whose join key appears in `batch`."""
    candidates = prefilter_by_batch_keys(target, batch, key, batch_row_count)
    return lookup(candidates, batch.select(key).distinct(), [key], "left_semi")
