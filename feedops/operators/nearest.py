"""Exact k-nearest-neighbor join by squared Euclidean distance, with per-query filters.

When the queries, or the items of a group, fit in a few dozen tiles, every query is compared with
every item in its group and the cost is linear in the larger side. For larger inputs the items are
partitioned into cells. Each query searches its own cell first, then probes only the cells that
could contain a closer item. If there are too many such cells, it scans its whole group instead,
which replicates the query fewer times.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, lit, size, when
from pyspark.sql.types import DoubleType, StructType

from feedops import settings
from feedops.execution import CountedDataFrame, counted, run_in_parallel, materialize
from feedops.functions.columns import evaluate_once
from feedops.functions.vectors import to_matrix
from feedops.operators.cells import CellBounds, Cells
from feedops.operators.distances import DistancePrefilter
from feedops.operators.keyed import top_per_key
from feedops.operators.tiles import (
    Kernel,
    top_k_pair_indices,
    top_k_rows,
    match_all,
    match_groups,
)
from feedops.operators.timeline import Running, Timeline

# Below this many tiles on the smaller side, pruning cells costs more than it saves.
_MAX_UNPRUNED_TILES = 32

# A query is replicated to at most this many cells besides its own.
_MAX_CELL_PROBES = 4

# Queries with a larger k than this are ranked separately.
_MAX_SMALL_K = 100


@dataclass(frozen=True)
class CandidateFilter:
    """Restricts candidates with `holds(item values, query values)`, a predicate on NumPy arrays.

    Neither column may be null. String columns support only equality and inequality.
    """

    item_column: str
    holds: Callable[[np.ndarray, np.ndarray], np.ndarray]
    query_column: str

    def operands(
        self, queries: pa.Table, items: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a tile's item and query values, with strings dictionary-encoded as integers."""
        columns = items[self.item_column], queries[self.query_column]
        if not pa.types.is_primitive(columns[0].type):
            columns = [
                pc.index_in(column, pc.unique(columns[0])).fill_null(-1)
                for column in columns
            ]
        return columns[0].to_numpy(), columns[1].to_numpy()


def find_nearest_neighbors(
    queries: DataFrame | CountedDataFrame,
    items: DataFrame | CountedDataFrame,
    k: Column | int,
    on: Sequence[str] = (),
    where: Sequence[CandidateFilter] = (),
    carry: Sequence[str] = (),
    prune: bool = True,
) -> DataFrame:
    """Return the `k` nearest items for each query, breaking ties by lowest `item_id`.

    `queries` has a unique `query_id` and a `vector`; `items` has `item_id` and `vector`. Vectors
    must be finite and of equal length. Candidates must match the query on the integer columns `on`,
    for which a query may list several values in an array, and pass every filter in `where`. The
    result has `query_id`, `rank`, `item_id`, `distance` and the item's `carry` columns. Disable
    `prune` if the groups already partition the vector space, or if few cells can be pruned.

    Each input is materialized and counted first, unless it is already a `CountedDataFrame`, whose
    count may be approximate.
    """
    query_columns = dict.fromkeys(
        ["query_id", "vector", *on, *(c.query_column for c in where)]
    )
    item_columns = dict.fromkeys(
        ["item_id", "vector", *on, *carry, *(c.item_column for c in where)]
    )
    counted_queries, counted_items = run_in_parallel(
        _as_dataframe(queries).sparkSession,
        lambda: _project_and_count(
            queries, [*query_columns, lit(k).cast("int").alias("k")], col("k") > 0
        ),
        lambda: _project_and_count(items, list(item_columns), lit(True)),
    )
    max_small_k, max_k = (
        (k, k) if isinstance(k, int) else _get_max_k_values(counted_queries.rows)
    )

    fields = [
        *counted_queries.rows["query_id", "k"].schema,
        *counted_items.rows["item_id", *carry].schema,
    ]
    search = _KnnSearch(
        kernel=lambda query_tile, item_tiles: _search_tiles(
            query_tile, item_tiles, where, carry
        ),
        schema=StructType(fields).add("distance", DoubleType()),
        short_k=min(max(max_small_k or 1, 1), _MAX_SMALL_K),
        has_long_lists=(max_k or 0) > _MAX_SMALL_K,
    )
    if prune and (cells := _build_cells_if_large(counted_queries, counted_items, on)):
        hits = search.through_cells(counted_queries.rows, counted_items.rows, on, cells)
    elif on:
        hits = search.within_groups(counted_queries.rows, counted_items.rows, on)
    else:
        hits = match_all(counted_queries, counted_items, search.kernel, search.schema)
    return search.ranked(hits).select("query_id", "rank", "item_id", "distance", *carry)


@dataclass(frozen=True)
class _KnnSearch:
    kernel: Kernel
    schema: StructType
    short_k: int
    has_long_lists: bool

    def within_groups(
        self, queries: DataFrame, items: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        """Return each query's top `k` hits from every panel of its groups."""
        return match_groups(queries, items, on, self.kernel, self.schema)

    def through_cells(
        self, queries: DataFrame, items: DataFrame, on: Sequence[str], cells: Cells
    ) -> DataFrame:
        """Return a superset of each query's top `k`, from its cell and those within its radius."""
        group_keys = [*on, "cell"]
        items = materialize(cells.with_placement(items))
        bounds = CellBounds.measure(cells, items)
        queries = materialize(queries.withColumn("cell", cells.cell_of("vector")))
        own_cell_hits = materialize(
            self.ranked(self.within_groups(queries, items, group_keys))
        )

        radii = own_cell_hits.filter("rank = k").select(
            "query_id", col("distance").alias("radius")
        )
        queries = queries.join(radii, "query_id", "left").fillna({"radius": math.inf})
        other_cells = array_remove(bounds.cells_within("vector", "radius"), col("cell"))
        queries = queries.withColumn("cell", evaluate_once(other_cells))
        probe_cells = when(size("cell") <= _MAX_CELL_PROBES, col("cell"))
        queries = materialize(queries.withColumn("cell", probe_cells))
        probe_queries = queries.filter("cell IS NOT NULL")
        full_scan_queries = queries.filter("cell IS NULL")
        full_scan_inputs = (
            side.withColumn("cell", lit(0)) for side in (full_scan_queries, items)
        )
        return (
            own_cell_hits.drop("rank")
            .join(probe_queries, "query_id", "left_semi")
            .unionByName(self.within_groups(probe_queries, items, group_keys))
            .unionByName(
                self.within_groups(*map(materialize, full_scan_inputs), group_keys)
            )
        )

    def ranked(self, hits: DataFrame) -> DataFrame:
        """Rank each query's hits and keep the top `k`.

        Small-k results are limited before the shuffle. Large-k ones are ranked in slices if needed.
        """
        keys = ["query_id"]
        order = ["distance", "item_id"]
        if not self.has_long_lists:
            return top_per_key(hits, keys, order, self.short_k).filter("rank <= k")
        hits = materialize(hits)
        is_large_k = col("k") > _MAX_SMALL_K
        small_k_hits = top_per_key(hits.filter(~is_large_k), keys, order, self.short_k)
        large_k_hits = hits.filter(is_large_k)
        large_k_hits = Timeline.fit(large_k_hits, keys, order).with_columns(
            large_k_hits, {"rank": Running.count()}
        )
        return small_k_hits.unionByName(large_k_hits).filter("rank <= k")


def _as_dataframe(df: DataFrame | CountedDataFrame) -> DataFrame:
    return df.rows if isinstance(df, CountedDataFrame) else df


def _project_and_count(
    df: DataFrame | CountedDataFrame, columns: list, condition: Column
) -> CountedDataFrame:
    projected = _as_dataframe(df).select(*columns).filter(condition)
    return (
        CountedDataFrame(projected, df.size)
        if isinstance(df, CountedDataFrame)
        else counted(projected)
    )


def _get_max_k_values(queries: DataFrame) -> tuple[int | None, int | None]:
    """Return the largest `k` not exceeding `_MAX_SMALL_K`, and the largest `k` overall."""
    return queries.agg(
        F.max(when(col("k") <= _MAX_SMALL_K, col("k"))), F.max("k")
    ).first()


def _build_cells_if_large(
    queries: CountedDataFrame, items: CountedDataFrame, on: Sequence[str]
) -> Cells | None:
    """Build cells that split a typical item's group into half tiles, or None if a side is small."""
    tile_rows = settings.TILE_ROWS.get(items.rows.sparkSession)
    pruning_threshold = _MAX_UNPRUNED_TILES * tile_rows
    if min(queries.size, items.size) <= pruning_threshold:
        return None
    group_counts = items.rows.groupBy(*on).count()
    group_size = group_counts.agg(F.sum(F.pow("count", 2))).first()[0] / items.size
    if group_size <= pruning_threshold:
        return None
    return Cells.from_sample(
        items.rows, items.size, math.ceil(2 * group_size / tile_rows)
    )


def _search_tiles(
    queries: pa.Table,
    item_tiles: Iterable[pa.Table],
    where: Sequence[CandidateFilter],
    carry: Sequence[str],
) -> Iterator[pa.Table]:
    """Yield each query's top `k` hits across all tiles, tightening its radius after each tile."""
    queries, top_hits = queries.sort_by("k"), []
    k = queries["k"].to_numpy()
    radius = np.full(queries.num_rows, np.inf)
    if "radius" in queries.column_names:
        radius[:] = queries["radius"].to_numpy()
    for items in item_tiles:
        candidates = pa.concat_tables(
            [*top_hits, _search_tile(queries, radius, items, where, carry)]
        )
        top_hits = [
            top_k_rows(
                candidates, [("distance", "ascending"), ("item_id", "ascending")], k
            )
        ]
        hit_counts = np.bincount(top_hits[0]["_query"].to_numpy(), minlength=len(k))
        has_k_hits = hit_counts == k
        radius[has_k_hits] = top_hits[0]["distance"].to_numpy()[
            hit_counts.cumsum()[has_k_hits] - 1
        ]
    for hits in top_hits:
        query_columns = {
            name: queries[name].take(hits["_query"]) for name in ("query_id", "k")
        }
        yield pa.table(
            query_columns
            | {name: hits[name] for name in ("item_id", *carry, "distance")}
        )


def _search_tile(
    queries: pa.Table,
    radius: np.ndarray,
    items: pa.Table,
    where: Sequence[CandidateFilter],
    carry: Sequence[str],
) -> pa.Table:
    """Prefilter candidates with a matrix product, then rerank them by exact distance.

    This gives equal vectors equal distances in every tile, which tie-breaking depends on.
    """
    items = items.sort_by("item_id")
    k = np.minimum(queries["k"].to_numpy(), items.num_rows)
    filters = [
        (condition.holds, *condition.operands(queries, items)) for condition in where
    ]

    def passes_filters(query_idx: np.ndarray, item_idx: np.ndarray) -> np.ndarray:
        return np.all(
            [
                predicate(left[item_idx], right[query_idx])
                for predicate, left, right in filters
            ],
            axis=0,
        )

    prefilter = DistancePrefilter(
        to_matrix(queries["vector"]), to_matrix(items["vector"])
    )
    hits = []
    for query_idx, item_idx in prefilter.shortlists(
        radius, k, passes_filters if where else None
    ):
        distance = prefilter.exact(query_idx, item_idx)
        top_idx = top_k_pair_indices(query_idx, item_idx, distance, k[query_idx])
        hits.append((query_idx[top_idx], item_idx[top_idx], distance[top_idx]))

    query_idx, item_idx, distance = map(np.concatenate, zip(*hits))
    item_columns = {name: items[name].take(item_idx) for name in ("item_id", *carry)}
    return pa.table({"_query": query_idx, **item_columns, "distance": distance})
