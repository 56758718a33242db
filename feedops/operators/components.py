"""Connected components of general graphs and of radius-neighbor graphs over vectors."""

import math
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from feedops import settings
from feedops.execution import CountedDataFrame, counted, materialize
from feedops.functions.vectors import to_matrix
from feedops.operators.cells import CellBounds, Cells
from feedops.operators.distances import DistancePrefilter
from feedops.operators.keyed import lookup
from feedops.operators.tiles import match_all, match_groups

_EDGE_SCHEMA = "node bigint, other bigint"

# Target number of edges per task, and number of Arrow batches a task contracts at a time.
_EDGES_PER_TASK = 500_000
_BATCHES_PER_CHUNK = 100

# Up to this many tiles of vectors, cell pruning costs more than it saves.
_MAX_UNPRUNED_TILES = 4
_CELLS_PER_TILE = 4


def connected_components(
    edges: DataFrame, edges_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Return a `component` label for every `node` in the bigint edge list (`node`, `other`).

    Each iteration assigns new pseudorandom node priorities. Tasks contract their local edges, then
    every node merges into the highest-priority root that any task assigned to it. This shrinks the
    graph by a constant factor in expectation (Lacki, Mirrokni and Wlodarczyk, "Connected Components
    at Scale via Local Contractions", 2018). A graph that fits in one task takes one iteration.
    """
    label_maps, (edges, edge_count) = [], counted(edges.distinct())
    while edge_count or not label_maps:
        seed = lit(len(label_maps))
        edges = edges.coalesce(edge_count // edges_per_task + 1)
        hashed_edges = edges.select(
            "node", "other", xxhash64("node", seed), xxhash64("other", seed)
        )
        star_edges = materialize(
            hashed_edges.mapInArrow(_contract_locally, _EDGE_SCHEMA)
        )
        root = min_by("other", xxhash64("other", seed)).alias("component")
        label_maps.append(materialize(star_edges.groupBy("node").agg(root)))
        edges = _relabel_nodes(
            _relabel_nodes(star_edges, "node", label_maps[-1]), "other", label_maps[-1]
        )
        edges, edge_count = counted(edges.filter("node != other").distinct())

    labels = label_maps.pop()
    while label_maps:
        labels = materialize(_relabel_nodes(label_maps.pop(), "component", labels))
    return labels


def build_radius_edges(nodes: CountedDataFrame, squared_radius: float) -> DataFrame:
    """Build edges with the same components as the radius graph of `nodes` (`node`, `vector`).

    Each tile emits a spanning forest rather than all its pairs, so dense clusters yield few edges.
    """
    queries = nodes.rows.select(col("node").alias("query_id"), "vector")
    items = nodes.rows.select(col("node").alias("item_id"), "vector")

    def build_tile_edges(
        query_tile: pa.Table, item_tiles: Iterable[pa.Table]
    ) -> Iterator[pa.Table]:
        return (
            _build_spanning_edges(query_tile, tile, squared_radius)
            for tile in item_tiles
        )

    num_tiles = nodes.size / settings.TILE_ROWS.get(items.sparkSession)
    if num_tiles <= _MAX_UNPRUNED_TILES:
        return match_all(
            CountedDataFrame(queries, nodes.size),
            CountedDataFrame(items, nodes.size),
            build_tile_edges,
            _EDGE_SCHEMA,
        )

    cells = Cells.from_sample(items, nodes.size, math.ceil(num_tiles * _CELLS_PER_TILE))
    items = materialize(cells.with_placement(items))
    candidate_cells = CellBounds.measure(cells, items).cells_within(
        "vector", lit(float(squared_radius))
    )
    # Edges are undirected, so search each pair of cells only from the lower cell ID.
    cells_to_search = F.filter("reach", lambda cell: cell >= col("cell"))
    cell_queries = items.withColumn("reach", candidate_cells).select(
        col("item_id").alias("query_id"), "vector", cells_to_search.alias("cell")
    )
    return match_groups(
        materialize(cell_queries), items, ["cell"], build_tile_edges, _EDGE_SCHEMA
    )


def _relabel_nodes(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `node_col` with their labels, leaving unlabelled nodes unchanged."""
    mapping = labels.select(
        col("node").alias(node_col), col("component").alias("_label")
    )
    return (
        lookup(df, mapping, [node_col])
        .withColumn(node_col, coalesce("_label", node_col))
        .drop("_label")
    )


def _contract_locally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each chunk of edges into star graphs rooted at each component's lowest-hash node."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        columns = [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        endpoints = np.concatenate(columns[:2])
        hashes = np.concatenate(columns[2:])
        nodes, first_idx, node_idx = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        hash_order = hashes[first_idx].argsort()
        nodes = nodes[hash_order]
        node_idx = hash_order.argsort()[node_idx]
        roots = union_trees(np.arange(len(nodes)), *np.split(node_idx, 2))
        yield pa.record_batch({"node": nodes, "other": nodes[roots]})


def _build_spanning_edges(
    queries: pa.Table, items: pa.Table, squared_radius: float
) -> pa.Table:
    probes = to_matrix(queries["vector"])
    points = to_matrix(items["vector"])
    endpoints = np.concatenate(
        [queries["query_id"].to_numpy(), items["item_id"].to_numpy()]
    )
    nodes, node_idx = np.unique(endpoints, return_inverse=True)
    query_to_node, item_to_node = np.split(node_idx, [len(probes)])

    prefilter = DistancePrefilter(probes, points)
    roots = np.arange(len(nodes))
    for query_idx, item_idx in prefilter.shortlists(squared_radius):
        is_disjoint = roots[query_to_node[query_idx]] != roots[item_to_node[item_idx]]
        query_idx = query_idx[is_disjoint]
        item_idx = item_idx[is_disjoint]
        in_range = prefilter.exact(query_idx, item_idx) <= squared_radius
        roots = union_trees(
            roots, query_to_node[query_idx[in_range]], item_to_node[item_idx[in_range]]
        )
    has_parent = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[has_parent], "other": nodes[roots[has_parent]]})


def union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge union-find trees along edges. `roots` maps each node to the lowest node in its tree."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
