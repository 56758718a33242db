"""Approximate nearest neighbour search with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree hashes vectors to 64-bit labels of hyperplane signs and stores them in a sorted array, so
a prefix maps to a contiguous range. A query descends each tree to its longest matching prefix, then
ascends all trees in sync, one bit at a time, computing exact distances to new candidates. The
search stops once any row as close as the current k-th neighbour would have been found with the
target probability (Aumüller et al., "PUFFINN", 2019), so no training or tuning is needed.

Vectors are hash-partitioned into shards of bounded size, each with its own forest. Queries run in
blocks, and each task emits only its shard's top hits. A short first pass over all shards sets each
query's search radius. Larger tables give smaller radii, letting the second pass stop earlier.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from feedops.execution import materialize_in_parallel, materialize
from feedops.functions.numbers import is_finite
from feedops.functions.vectors import to_matrix
from feedops.llm.batches import concat_ranges, run_starts
from feedops.operators.keyed import top_per_key
from feedops.operators.tiles import iter_chunk_slices

_LABEL_BITS = 64

# The mask at index d selects the bits after a prefix of length d.
_SUFFIX_MASKS = np.array(
    [2 ** (_LABEL_BITS - depth) - 1 for depth in range(_LABEL_BITS + 1)], np.uint64
)

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double, examined double"


@dataclass(frozen=True)
class ForestSearch:
    """LSH forest search that finds each true neighbour with probability at least `recall`."""

    k: int = 10
    recall: float = 0.95
    trees: int = 128
    shard_rows: int = 16_384
    block_queries: int = 4_096
    seed: int = 0

    def neighbours(self, queries: DataFrame, vectors: DataFrame) -> DataFrame:
        """Return up to `k` nearest neighbours for each query, excluding the query's own id.

        Both DataFrames need `vec_id` and `embedding` columns. The result has `query_id`, a 1-based
        `rank`, `vec_id`, `score` (exact Euclidean distance) and `examined` (the fraction of the
        hit's shard that was scanned). Ties are broken by ascending id.

        Rows with a null id or a null, empty, zero or non-finite vector are ignored. Only vectors of
        the same dimension are compared. Rows are deduplicated deterministically by id and
        dimension.
        """
        valid_queries, corpus = materialize_in_parallel(
            _filter_valid_vectors(queries), _filter_valid_vectors(vectors)
        )
        block_spec = (
            "block",
            max(math.ceil(valid_queries.size / self.block_queries), 1),
        )
        shard_spec = ("shard", max(math.ceil(corpus.size / self.shard_rows), 1))

        def search_shards(query_df: DataFrame, recall: float) -> DataFrame:
            def search(block: pa.Table, shard: pa.Table) -> pa.Table:
                has_pairs = len(block) and len(shard)
                return (
                    self._search_shard(block, shard, recall)
                    if has_pairs
                    else pa.table({})
                )

            shards = _partition_and_replicate(corpus.rows, shard_spec, block_spec)
            return (
                _partition_and_replicate(query_df, block_spec, shard_spec)
                .cogroup(shards)
                .applyInArrow(search, _HITS_SCHEMA)
            )

        first_pass = search_shards(
            valid_queries.rows.withColumn("radius", lit(math.inf)), recall=0
        )
        first_pass = materialize(self._ranked(first_pass))
        radii = first_pass.filter(col("rank") == self.k).select("query_id", "score")
        bounded_queries = valid_queries.rows.join(
            radii.toDF("vec_id", "radius"), "vec_id", "left"
        )
        second_pass = search_shards(
            bounded_queries.fillna({"radius": math.inf}), self.recall
        )
        hits = second_pass.unionByName(first_pass.drop("rank")).groupBy(
            "query_id", "vec_id", "score"
        )
        return self._ranked(hits.agg(F.max("examined").alias("examined")))

    def _ranked(self, hits: DataFrame) -> DataFrame:
        top_k = top_per_key(hits, ["query_id"], ["score", "vec_id"], self.k)
        return top_k.select(
            "query_id", col("rank").cast("int"), "vec_id", "score", "examined"
        )

    def _search_shard(
        self, block: pa.Table, shard: pa.Table, recall: float
    ) -> pa.Table:
        block, shard, results = _deduplicate_by_id(block), _deduplicate_by_id(shard), []
        points = to_matrix(shard["embedding"])
        forest = Forest(shard["vec_id"].to_numpy(), points, self.trees, self.seed)
        for chunk in (
            block[chunk_slice] for chunk_slice in iter_chunk_slices(len(block))
        ):
            probes = to_matrix(chunk["embedding"])
            queries = map(
                Query, chunk["vec_id"].to_numpy(), probes, chunk["radius"].to_numpy()
            )
            for query, *ranges in zip(queries, *forest.descend(probes)):
                results.append(forest.ascend(query, *ranges, self.k, recall))
        ids, distances, examined = zip(*results)
        hit_counts = list(map(len, ids))
        return pa.table(
            {
                "query_id": np.repeat(block["vec_id"].to_numpy(), hit_counts),
                "vec_id": np.concatenate(ids),
                "score": np.concatenate(distances),
                "examined": np.repeat(examined, hit_counts),
            }
        )


class Query(NamedTuple):
    """A query vector whose `k` nearest neighbours, excluding its own `id`, lie within `radius`."""

    id: int
    probe: np.ndarray
    radius: float


class Forest:
    """LSH forest index for one shard. Input rows must be sorted by id."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, n_trees: int, seed: int):
        self._ids, self._points = ids, points
        rng = np.random.default_rng(seed)
        self._planes = rng.standard_normal(
            (n_trees, points.shape[1], _LABEL_BITS), np.float32
        )
        labels = self._label(points)
        self._rows = labels.argsort(axis=1)
        self._labels = np.take_along_axis(labels, self._rows, axis=1)
        norms = np.linalg.norm(points, axis=1)
        self._shortest = norms.min()
        self._longest = norms.max()

    def descend(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each prefix match in the concatenated trees.

        Both arrays are indexed by (probe, prefix length, tree).
        """
        starts, ends = [], []
        for tree, (labels, probe_labels) in enumerate(
            zip(self._labels, self._label(probes))
        ):
            offset = tree * len(labels)
            starts.append(
                offset
                + labels.searchsorted(probe_labels[:, None] & ~_SUFFIX_MASKS, "left")
            )
            ends.append(
                offset
                + labels.searchsorted(probe_labels[:, None] | _SUFFIX_MASKS, "right")
            )
        return np.stack(starts, axis=2), np.stack(ends, axis=2)

    def ascend(
        self, query: Query, starts: np.ndarray, ends: np.ndarray, k: int, recall: float
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the top-k neighbour ids, their distances and the fraction of rows examined."""
        sizes = ends - starts
        seen = self._ids == query.id
        radius = query.radius
        longest_match = np.flatnonzero(sizes.any(axis=1))[-1]
        candidates = np.empty(0, np.int64)
        distances = np.empty(0)
        for depth in range(longest_match, -1, -1):
            n_trees = self._trees_to_widen(query.probe, radius, depth, recall)
            if n_trees == 0:
                break
            in_range = np.zeros_like(seen)
            in_range[
                self._rows.take(
                    concat_ranges(starts[depth, :n_trees], sizes[depth, :n_trees])
                )
            ] = 1
            new_candidates = np.flatnonzero(in_range & ~seen)
            seen |= in_range
            diff = self._points[new_candidates] - query.probe
            candidates = np.concatenate([candidates, new_candidates])
            distances = np.concatenate(
                [distances, np.sqrt(np.square(diff, out=diff).sum(axis=1))]
            )
            selected = np.flatnonzero(distances <= radius)
            selected = selected[
                np.lexsort((candidates[selected], distances[selected]))[:k]
            ]
            candidates = candidates[selected]
            distances = distances[selected]
            radius = distances[-1] if len(candidates) == k else radius
        return self._ids[candidates], distances, seen.mean()

    def _label(self, points: np.ndarray) -> np.ndarray:
        unit_vectors = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(
            np.float32
        )
        signs = [
            np.packbits(unit_vectors @ planes > 0, axis=1) for planes in self._planes
        ]
        return np.stack(signs).view(">u8")[..., 0].astype(np.uint64)

    def _trees_to_widen(
        self, probe: np.ndarray, radius: float, depth: int, recall: float
    ) -> int:
        """Return how many trees to search at `depth` to reach `recall` for rows within `radius`.

        The per-bit collision probability is 1 - angle / pi. The law of cosines gives the maximum
        angle to a vector within the radius, given the range of norms in the shard.
        """
        n_trees = len(self._planes)
        probe_norm = np.linalg.norm(probe)
        if radius == math.inf or depth == _LABEL_BITS:
            return n_trees
        tangent_sq = probe_norm**2 - radius**2
        worst_norm = min(
            max(math.sqrt(max(tangent_sq, 0)), self._shortest), self._longest
        )
        cosine = np.clip(
            (tangent_sq + worst_norm**2) / (2 * probe_norm * worst_norm), -1, 1
        )
        p_collision = 1 - math.acos(cosine) / math.pi
        n_widened = np.arange(n_trees)
        p_miss = (1 - p_collision**depth) ** n_widened * (
            1 - p_collision ** (depth + 1)
        ) ** (n_trees - n_widened)
        return np.count_nonzero(p_miss > 1 - recall)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_valid = forall("embedding", is_finite) & exists(
        "embedding", lambda value: value != 0
    )
    return (
        df.select(col("vec_id").cast("bigint"), "embedding").dropna().filter(is_valid)
    )


def _partition_and_replicate(
    df: DataFrame, partition_spec: tuple[str, int], replica_spec: tuple[str, int]
) -> GroupedData:
    """Hash-partition rows by id and replicate them for each partition of the other cogroup side.

    Every column is aliased because cogroup rejects inputs that share a column's expression id.
    """
    (partition_col, n_partitions), (replica_col, n_replicas) = (
        partition_spec,
        replica_spec,
    )
    return df.select(
        *[col(name).alias(name) for name in df.columns],
        xxhash64("embedding").alias("content"),
        size("embedding").alias("dimensions"),
        pmod(F.hash("vec_id"), lit(n_partitions)).alias(partition_col),
        explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col),
    ).groupBy("dimensions", "block", "shard")


def _deduplicate_by_id(table: pa.Table) -> pa.Table:
    table = table.sort_by([("vec_id", "ascending"), ("content", "ascending")])
    return table.take(run_starts(table["vec_id"].to_numpy()))
