"""Exact top-k join of token sets by Jaccard similarity.

When the queries fit in a few tiles, each is compared with all items and the cost is linear in the
items. For larger inputs, a query is first scored against the smallest items containing each of its
tokens, which gives a lower bound on its k-th best similarity. Its tokens are then looked up from
rarest to most frequent, with prefix and length filtering. An item first found under a later token
can share only the remaining tokens, so it must be small to reach the bound, and the most frequent
tokens need no lookup at all (Xiao et al., "Top-k Set Similarity Joins", 2009).
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructType

from feedops import settings
from feedops.execution import materialize_in_parallel, materialize
from feedops.functions.columns import evaluate_once
from feedops.operators.keyed import lookup, top_per_key
from feedops.operators.tiles import (
    top_k_pair_indices,
    top_k_rows,
    match_all,
    match_groups,
    iter_chunk_slices,
)

# Up to this many query tiles, replicating each item per tile is cheaper than per token.
_MAX_UNROUTED_TILES = 16
_BUCKETS_PER_TILE = 4

# Items are grouped into size classes that grow by this ratio.
_SIZE_RATIO = 1.2
_ROUNDING_TOLERANCE = 1e-9


def find_most_similar(
    queries: DataFrame, items: DataFrame, k: int, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the `k` most similar items for each query, breaking ties by lowest `item_id`.

    Both DataFrames have an id (`query_id`, `item_id`) and `tokens`, an array of distinct strings.
    Items that share no token with a query are not returned. The result has `query_id`, `rank`,
    `item_id`, `similarity` and the item's `carry` columns.
    """
    tokens = evaluate_once(col("tokens")).alias("tokens")
    has_tokens = F.size("tokens") > 0
    queries = queries.select("query_id", tokens).filter(has_tokens)
    items = items.select("item_id", *carry, tokens).filter(has_tokens)
    counted_queries, counted_items = materialize_in_parallel(queries, items)
    fields = [queries.schema["query_id"], *items.drop("tokens").schema]
    schema = StructType(fields).add("similarity", DoubleType())

    def search_tiles(
        query_tile: pa.Table, item_tiles: Iterable[pa.Table]
    ) -> Iterator[pa.Table]:
        return _search_tiles(query_tile, item_tiles, k, carry)

    tile_rows = settings.TILE_ROWS.get(queries.sparkSession)
    if counted_queries.size <= _MAX_UNROUTED_TILES * tile_rows:
        hits = match_all(counted_queries, counted_items, search_tiles, schema)
    else:
        sides = materialize_in_parallel(
            *build_candidate_join_keys(counted_queries.rows, counted_items.rows, k)
        )
        bucket_count = (
            math.ceil(sum(side.size for side in sides) / tile_rows + 1)
            * _BUCKETS_PER_TILE
        )
        bucket = pmod(xxhash64("token", "size_class"), bucket_count)
        bucketed_sides = (
            materialize(
                side.rows.withColumn("bucket", bucket).dropDuplicates(
                    ["bucket", id_column]
                )
            )
            for side, id_column in zip(sides, ("query_id", "item_id"))
        )
        hits = match_groups(
            *bucketed_sides, ["bucket"], search_tiles, schema
        ).distinct()
    top_hits = top_per_key(hits, ["query_id"], [desc("similarity"), "item_id"], k)
    return top_hits.select("query_id", "rank", "item_id", "similarity", *carry)


def build_candidate_join_keys(
    queries: DataFrame, items: DataFrame, k: int
) -> tuple[DataFrame, DataFrame]:
    """Explode both inputs by the (`token`, `size_class`) join keys that can yield a top-k pair."""
    postings = items.select(
        "*", F.size("tokens").alias("size"), explode("tokens").alias("token")
    )
    query_tokens = queries.select("*", explode("tokens").alias("token"))
    token_stats = postings.groupBy("token").agg(
        count("*").alias("holders"), F.max("size").alias("most")
    )
    by_frequency = sort_array(collect_list(struct("holders", "token", "most"))).alias(
        "known"
    )
    matched_tokens = (
        lookup(query_tokens, token_stats, ["token"], "inner")
        .groupBy("query_id")
        .agg(by_frequency)
    )

    query_size = F.size("tokens")
    lower_bound = coalesce("floor", lit(0)) * (1 - _ROUNDING_TOLERANCE)
    max_overlap = F.size("known") - col("place")
    min_size = greatest(lower_bound * query_size, lit(1))
    max_size = least(
        try_divide(max_overlap, lower_bound) + max_overlap - query_size, "entry.most"
    )
    size_classes = explode(
        sequence(_size_class(min_size), _size_class(max_size))
    ).alias("size_class")
    probes = materialize(
        queries.join(matched_tokens, "query_id")
        .join(
            _compute_similarity_lower_bounds(query_tokens, postings, k),
            "query_id",
            "left",
        )
        .select("*", posexplode("known").alias("place", "entry"))
        .filter(min_size <= least(max_overlap, max_size))
        .select(*queries.columns, "entry.token", size_classes)
    )
    join_keys = ["token", "size_class"]
    postings = postings.withColumn("size_class", _size_class("size"))
    return probes, lookup(
        postings, probes.select(*join_keys).distinct(), join_keys, "left_semi"
    )


def _compute_similarity_lower_bounds(
    query_tokens: DataFrame, postings: DataFrame, k: int
) -> DataFrame:
    """Return each query's `k`-th best similarity among the `k` smallest items per query token."""
    smallest_items = top_per_key(postings, ["token"], ["size", "item_id"], k)
    seeds = smallest_items.select("token", "item_id", col("tokens").alias("held"))
    similarity = F.size(array_intersect("tokens", "held")) / F.size(
        array_union("tokens", "held")
    )
    candidates = lookup(query_tokens, seeds, ["token"], "inner")
    candidates = candidates.select(
        "query_id", "item_id", similarity.alias("floor")
    ).distinct()
    top_hits = top_per_key(candidates, ["query_id"], [desc("floor")], k)
    return top_hits.filter(col("rank") == k).select("query_id", "floor")


def _size_class(size: Column | str) -> Column:
    return floor(log(_SIZE_RATIO, size))


def _search_tiles(
    queries: pa.Table, item_tiles: Iterable[pa.Table], k: int, carry: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield each query's top `k` hits across all tiles."""
    order = [("similarity", "descending"), ("item_id", "ascending")]
    top_hits = []
    for items in item_tiles:
        candidates = pa.concat_tables(
            [*top_hits, _search_tile(queries, items, k, carry)]
        )
        top_hits = [top_k_rows(candidates, order, np.full(queries.num_rows, k))]
    for hits in top_hits:
        yield hits.set_column(0, "query_id", queries["query_id"].take(hits["_query"]))


def _search_tile(
    queries: pa.Table, items: pa.Table, k: int, carry: Sequence[str]
) -> pa.Table:
    """Find each query's top `k` hits in a tile, counting shared tokens with an inverted index."""
    items = items.sort_by("item_id")
    query_tokens, item_tokens = (
        queries["tokens"].combine_chunks(),
        items["tokens"].combine_chunks(),
    )
    query_sizes, item_sizes = (
        side.value_lengths().to_numpy() for side in (query_tokens, item_tokens)
    )
    encoded = query_tokens.flatten().dictionary_encode()
    query_tokens = pa.ListArray.from_arrays(query_tokens.offsets, encoded.indices)
    postings = _postings(item_tokens, encoded.dictionary)

    hits = []
    for chunk in iter_chunk_slices(len(query_tokens)):
        posting_lists = postings.take(query_tokens[chunk].flatten())
        chunk_query_idx = (
            query_tokens[chunk]
            .value_parent_indices()
            .take(posting_lists.value_parent_indices())
        )
        pairs = (
            chunk_query_idx.to_numpy() * len(item_tokens)
            + posting_lists.flatten().to_numpy()
        )
        pairs, overlap = np.unique(pairs, return_counts=True)
        query_idx, item_idx = np.divmod(pairs, len(item_tokens))
        query_idx += chunk.start
        similarity = overlap / (query_sizes[query_idx] + item_sizes[item_idx] - overlap)
        top_idx = top_k_pair_indices(query_idx, item_idx, -similarity, k)
        hits.append((query_idx[top_idx], item_idx[top_idx], similarity[top_idx]))

    query_idx, item_idx, similarity = map(np.concatenate, zip(*hits))
    item_columns = {name: items[name].take(item_idx) for name in ("item_id", *carry)}
    return pa.table({"_query": query_idx, **item_columns, "similarity": similarity})


def _postings(token_sets: pa.ListArray, vocabulary: pa.Array) -> pa.ListArray:
    """Build a posting list for each vocabulary token: the indices of the sets containing it."""
    token_ids = (
        pc.index_in(token_sets.flatten(), vocabulary)
        .fill_null(len(vocabulary))
        .to_numpy()
    )
    order = token_ids.argsort()
    offsets = np.searchsorted(token_ids[order], np.arange(len(vocabulary) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, token_sets.value_parent_indices().take(order)
    )
