"""Pairwise comparison of two DataFrames in bounded-size tiles.

A similarity search evaluates many pairs but returns few, so pairs are never materialized as rows.
Each task receives a panel (a block of queries and a block of items from one group) and returns only
the selected matches. Skewed groups are split into many panels to distribute them across the
cluster, and only block counts are broadcast.

A row is shuffled once for each panel it belongs to. The panel count therefore scales with the core
count rather than the row count, which keeps shuffle size linear in the input. Tasks spill large
panels to local disk and process them tile by tile, so memory usage stays bounded.

The query and item DataFrames must have a `query_id` and an `item_id` column, respectively.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from tempfile import SpooledTemporaryFile
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

from feedops import settings
from feedops.execution import CountedDataFrame, observe_metrics
from feedops.operators.keyed import Measured, lookup

# Takes a query tile and the item tiles to compare it with, and yields the selected matches.
Kernel = Callable[[pa.Table, Iterable[pa.Table]], Iterable[pa.Table]]

# Number of queries a kernel scores at once, so that their scores for one tile fit in the CPU cache.
_CHUNK_ROWS = 64

_PANELS_PER_CORE = 3

# Blocks larger than this spill to the task's local disk.
_MAX_BUFFER_BYTES = 32 * 1024**2


def match_all(
    queries: CountedDataFrame,
    items: CountedDataFrame,
    kernel: Kernel,
    schema: StructType | str,
) -> DataFrame:
    """Apply `kernel` to every query-item pair exactly once."""
    panel_size = _compute_panel_size(
        queries.rows.sparkSession, queries.size * items.size
    )
    counts = _block_counts(lit(queries.size), lit(items.size), panel_size)
    return _apply_kernel(
        queries.rows.withColumns(counts), items.rows.withColumns(counts), kernel, schema
    )


def match_groups(
    queries: DataFrame,
    items: DataFrame,
    on: Sequence[str],
    kernel: Kernel,
    schema: StructType | str,
) -> DataFrame:
    """Apply `kernel` exactly once to every query-item pair with matching join keys `on`.

    Join keys must be integers. A query may instead use arrays of distinct integers to match
    multiple groups. Both DataFrames are read twice and should be materialized.
    """
    for key in on:
        if isinstance(queries.schema[key].dataType, ArrayType):
            queries = queries.withColumn(key, explode(key))
    query_count = col("_queries")
    item_count = col("_items")
    pair_count = F.sum(query_count.cast("double") * item_count)
    group_sizes, metrics = observe_metrics(
        _compute_group_sizes(queries, items, on), pairs=pair_count
    )
    grid = Measured.of(group_sizes).broadcast_if_small()
    panel_size = _compute_panel_size(queries.sparkSession, metrics.get["pairs"] or 0)
    grid = grid.withColumns(_block_counts(query_count, item_count, panel_size)).drop(
        "_queries", "_items"
    )
    with_block_counts = (lookup(df, grid, on, "inner") for df in (queries, items))
    return _apply_kernel(*with_block_counts, kernel, schema, on)


def iter_chunk_slices(row_count: int) -> Iterator[slice]:
    """Yield consecutive slices of `_CHUNK_ROWS` rows that cover `row_count` rows."""
    return (
        slice(start, start + _CHUNK_ROWS) for start in range(0, row_count, _CHUNK_ROWS)
    )


def top_k_pair_indices(
    query_idx: np.ndarray, item_idx: np.ndarray, cost: np.ndarray, k: np.ndarray | int
) -> np.ndarray:
    """Return the indices of each query's `k` lowest-cost pairs, breaking ties by lowest item index."""
    order = np.lexsort((item_idx, cost, query_idx))
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order)) - np.searchsorted(
        query_idx[order], query_idx[order]
    )
    return np.flatnonzero(rank < k)


def top_k_rows(
    matches: pa.Table, order: Sequence[tuple[str, str]], k: np.ndarray
) -> pa.Table:
    """Return the first `k[_query]` rows for each query index, sorted by `_query` and `order`."""
    matches = matches.sort_by([("_query", "ascending"), *order])
    query_idx = matches["_query"].to_numpy()
    return matches.filter(
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k[query_idx]
    )


class _SpilledBlock:
    """A panel's query or item block, buffered in `file` for repeated iteration in tiles."""

    def __init__(self, file: BinaryIO, tile_rows: int):
        self._file, self._tile_rows = file, tile_rows
        self._tile_bytes, self._rest = [], None

    def add(self, structs: pa.StructArray) -> None:
        if structs.null_count == len(structs):
            return
        table = pa.Table.from_struct_array(structs.drop_null())
        table = table if self._rest is None else pa.concat_tables([self._rest, table])
        while table.num_rows > self._tile_rows:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema) as writer:
                writer.write_table(table[: self._tile_rows])
            self._tile_bytes.append(self._file.write(sink.getvalue()))
            table = table[self._tile_rows :]
        self._rest = table

    def __bool__(self) -> bool:
        return self._rest is not None

    def __iter__(self) -> Iterator[pa.Table]:
        self._file.seek(0)
        for size in self._tile_bytes:
            yield pa.ipc.open_stream(self._file.read(size)).read_all()
        if self:
            yield self._rest


def _compute_panel_size(spark: SparkSession, pair_count: float) -> int:
    """Return the rows per side of square panels that divide the pairs evenly, at least one tile."""
    panel_count = _PANELS_PER_CORE * spark.sparkContext.defaultParallelism
    return max(
        math.ceil(math.sqrt(pair_count / panel_count)), settings.TILE_ROWS.get(spark)
    )


def _block_counts(
    query_count: Column, item_count: Column, panel_size: int
) -> dict[str, Column]:
    return {
        name: greatest(ceil(row_count / panel_size), lit(1)).cast("int")
        for name, row_count in (
            ("_query_blocks", query_count),
            ("_item_blocks", item_count),
        )
    }


def _compute_group_sizes(
    queries: DataFrame, items: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Count `_queries` and `_items` for each group present in both DataFrames."""
    is_query = col("_is_query")
    return (
        queries.select(*on, lit(True).alias("_is_query"))
        .union(items.select(*on, lit(False)))
        .groupBy(*on)
        .agg(count_if(is_query).alias("_queries"), count_if(~is_query).alias("_items"))
        .filter("_queries > 0 AND _items > 0")
    )


def _apply_kernel(
    queries: DataFrame,
    items: DataFrame,
    kernel: Kernel,
    schema: StructType | str,
    on: Sequence[str] = (),
) -> DataFrame:
    tile_rows = settings.TILE_ROWS.get(queries.sparkSession)

    def match_panel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with SpooledTemporaryFile(
            _MAX_BUFFER_BYTES
        ) as query_file, SpooledTemporaryFile(_MAX_BUFFER_BYTES) as item_file:
            query_block = _SpilledBlock(query_file, tile_rows)
            item_block = _SpilledBlock(item_file, tile_rows)
            for batch in batches:
                query_block.add(batch["query"])
                item_block.add(batch["item"])
            # Rows are hash-partitioned into blocks, so a block may be empty.
            for query_tile in query_block if item_block else ():
                for matches in kernel(query_tile, item_block):
                    yield from matches.to_batches()

    panels = _replicate_to_panels(queries, on, own="query", other="item").unionByName(
        _replicate_to_panels(items, on, own="item", other="query"),
        allowMissingColumns=True,
    )
    return panels.groupBy(*on, "_query_block", "_item_block").applyInArrow(
        match_panel, schema
    )


def _replicate_to_panels(
    df: DataFrame, on: Sequence[str], own: str, other: str
) -> DataFrame:
    """Hash each row to a block on the `own` side and replicate it for every `other` block."""
    own_block = pmod(F.hash(f"{own}_id"), col(f"_{own}_blocks"))
    other_blocks = explode(sequence(lit(0), col(f"_{other}_blocks") - 1))
    return df.select(
        *on,
        struct(*df.drop("_query_blocks", "_item_blocks").columns).alias(own),
        own_block.alias(f"_{own}_block"),
        other_blocks.alias(f"_{other}_block"),
    )
