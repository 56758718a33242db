"""Recommendations for current users. Users with the same profile embedding share one search."""

import math
from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    first,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from feedops import settings
from feedops.execution import materialize
from feedops.functions.columns import is_true
from feedops.functions.times import to_utc
from feedops.functions.vectors import squared_distance
from feedops.operators.keyed import Measured, lookup, top_per_key
from feedops.operators.nearest import CandidateFilter, find_nearest_neighbors
from feedops.operators.scd import END
from feedops.operators.vector_index import VectorIndex
from feedops.plans.collection import to_search_items
from feedops.plans.query_vectors import profile_query, embed_queries, with_query_ids
from feedops.plans.search import DEFAULT_HITS

# Extra hits fetched per shared query to replace those a user has already seen.
_OVERFETCH_HITS = 13


@dataclass(frozen=True)
class Audience:
    """`users` (`user_id`, `query_id`) and their distinct `queries` (`query_id`, `vector`)."""

    users: DataFrame
    queries: DataFrame

    @classmethod
    def of(cls, profiles: DataFrame, term_vectors: DataFrame) -> "Audience":
        texts = profiles.select(
            col("id").alias("user_id"), profile_query().alias("query")
        )
        users = materialize(with_query_ids(texts, "user_id", term_vectors))
        return cls(users, materialize(embed_queries(users, term_vectors)))

    def hand_out(self, hits: DataFrame) -> DataFrame:
        """Join each user to the hits for their query."""
        url = col("item_id").alias("url")
        return self.per_user(hits.select("query_id", "rank", url, "distance"))

    def per_user(self, query_results: DataFrame) -> DataFrame:
        """Fan out each query's rows to its users, replacing `query_id` with `user_id`."""
        lookup_df = Measured.of(query_results).broadcast_if_small()
        return lookup(self.users, lookup_df, ["query_id"], "inner").drop("query_id")


def compute_query_demand(history: DataFrame) -> DataFrame:
    """Count profile versions, users and current users for each query text in the user history."""
    return history.groupBy(profile_query().alias("query")).agg(
        count("*").alias("versions"),
        count_distinct("id").alias("users"),
        count_if(col(END).isNull()).alias("current_users"),
    )


def coverage(
    audience: Audience, candidates: DataFrame, n: int = DEFAULT_HITS
) -> DataFrame:
    """Count the users each candidate is recommended to, and those for whom it ranks first."""
    items = materialize(to_search_items(candidates))
    user_counts = audience.users.groupBy("query_id").count()
    reach = materialize(
        find_nearest_neighbors(audience.queries, items, n)
        .join(user_counts, "query_id")
        .groupBy("item_id")
        .agg(
            F.sum("count").alias("users"),
            F.sum(when(col("rank") == 1, col("count"))).alias("first_choice"),
        )
    )
    total = reach.agg(F.sum("users")).first()[0]
    return (
        items.join(reach, "item_id", "left")
        .select(col("item_id").alias("url"), "title", "users", "first_choice")
        .fillna(0, subset=["users", "first_choice"])
        .withColumn("share", col("users") / lit(total).cast("double"))
    )


def compute_staleness(
    audience: Audience,
    candidates: DataFrame,
    snapshot_at: datetime,
    n: int = DEFAULT_HITS,
) -> DataFrame:
    """Compare each user's live results with a search limited to articles stored by `snapshot_at`."""
    is_live = col("query_id.is_live")
    queries = audience.queries.withColumn(
        "is_live", explode(lit([True, False]))
    ).select(
        struct(col("query_id").alias("terms"), "is_live").alias("query_id"),
        "vector",
        "is_live",
    )
    items = to_search_items(candidates).withColumn(
        "is_new", col("stored_at") > to_utc(snapshot_at)
    )
    new_only_if_live = CandidateFilter("is_new", np.less_equal, "is_live")
    live_ids = collect_list(when(is_live, col("item_id")))
    snapshot_ids = collect_list(when(~is_live, col("item_id")))
    comparison = (
        find_nearest_neighbors(queries, items, n, where=[new_only_if_live])
        .groupBy(col("query_id.terms").alias("terms"))
        .agg(
            size(array_except(live_ids, snapshot_ids)).cast("bigint").alias("missed"),
            avg(when(is_live, col("distance"))).alias("live_distance"),
            avg(when(~is_live, col("distance"))).alias("snapshot_distance"),
        )
        .withColumnRenamed("terms", "query_id")
    )
    query_metrics = audience.queries.select("query_id").join(
        comparison, "query_id", "left"
    )
    return audience.per_user(query_metrics.fillna({"missed": 0}))


def recommend_diversified(
    audience: Audience,
    candidates: DataFrame,
    n: int = DEFAULT_HITS,
    pool_size: int = 20,
    novelty_weight: float = 0.5,
) -> DataFrame:
    """Greedily select `n` of each user's nearest articles, favouring those far from earlier selections."""
    window = Window.partitionBy("query_id")
    item_id = col("item_id")
    selected_rank = col("picked_in")
    hits = find_nearest_neighbors(
        audience.queries, to_search_items(candidates), pool_size, carry=["vector"]
    ).withColumns(
        {"picked_in": when(col("rank") == 1, col("rank")), "novelty": lit(math.inf)}
    )
    for rank in range(2, n + 1):
        previous_vector = first(
            when(selected_rank == rank - 1, col("vector")), ignorenulls=True
        )
        score = col("distance") - novelty_weight * col("novelty")
        best_id = min_by(
            item_id, when(selected_rank.isNull(), struct(score, item_id))
        ).over(window)
        hits = (
            hits.withColumn("last_pick", previous_vector.over(window))
            .withColumn(
                "novelty", least("novelty", squared_distance("vector", "last_pick"))
            )
            .withColumn(
                "picked_in", when(item_id == best_id, rank).otherwise(selected_rank)
            )
        )
    return audience.hand_out(
        hits.filter(selected_rank.isNotNull()).withColumn("rank", selected_rank)
    )


def recommend_approximate(
    audience: Audience, index: VectorIndex, n: int = DEFAULT_HITS, recall: float = 0.97
) -> DataFrame:
    """Return `n` articles per user from an approximate search calibrated to the target `recall`."""
    user_queries = lookup(audience.users, audience.queries, ["query_id"], "inner")
    probes = index.probes_needed(
        user_queries.withColumn("query_id", col("user_id")), n, recall
    )
    return audience.hand_out(index.search(audience.queries, n, probes))


def recommend_unseen(
    audience: Audience, candidates: DataFrame, served: DataFrame, n: int = DEFAULT_HITS
) -> DataFrame:
    """Return each user's `n` nearest candidates, excluding URLs already `served` to them.

    Overfetching on the shared query covers most users. Those who have seen too many of its hits
    fall back to a per-user search, so results are exact regardless of how much a user has seen.
    """
    fetch_count = n + _OVERFETCH_HITS
    items = materialize(to_search_items(candidates).select("item_id", "vector"))
    served_items = served.select("user_id", col("url").alias("item_id")).distinct()
    seen = materialize(
        lookup(served_items, items.select("item_id"), ["item_id"], "left_semi")
    )
    hits = materialize(find_nearest_neighbors(audience.queries, items, fetch_count))

    hits_by_query = hits.groupBy("query_id").agg(
        sort_array(collect_list(struct("rank", "item_id", "distance"))).alias("hits")
    )
    seen_ranks = (
        lookup(seen, audience.users, ["user_id"], "inner")
        .transform(lookup, hits, ["query_id", "item_id"], "inner")
        .groupBy("user_id")
        .agg(collect_list("rank").alias("seen_ranks"))
    )
    users = materialize(audience.users.join(seen_ranks, "user_id", "left"))
    needs_fallback = is_true(array_size("seen_ranks") > _OVERFETCH_HITS)

    unseen_hits = F.filter(
        "hits", lambda hit: ~is_true(array_contains("seen_ranks", hit.rank))
    )
    recommendations = (
        lookup(users.filter(~needs_fallback), hits_by_query, ["query_id"], "inner")
        .select("user_id", posexplode(F.slice(unseen_hits, 1, n)).alias("index", "hit"))
        .withColumn("rank", col("index").cast("bigint") + 1)
        .select("user_id", "rank", "hit.item_id", "hit.distance")
    )
    if not users.filter(needs_fallback).isEmpty():
        fallback_users = lookup(
            users.filter(needs_fallback), audience.queries, ["query_id"], "inner"
        )
        recommendations = recommendations.unionByName(
            _search_with_overfetch(fallback_users, items, seen, n)
        )
    return recommendations.withColumnRenamed("item_id", "url")


def _search_with_overfetch(
    users: DataFrame, items: DataFrame, seen: DataFrame, n: int
) -> DataFrame:
    """Return each user's top `n` unseen items, overfetching per shard by their seen count in it."""
    shard_count = math.ceil(items.count() / settings.TILE_ROWS.get(items.sparkSession))
    shard = pmod(xxhash64("item_id"), shard_count).cast("int").alias("shard")
    queries = (
        users.withColumn("shard", explode(sequence(lit(0), lit(shard_count - 1))))
        .join(seen.groupBy("user_id", shard).count(), ["user_id", "shard"], "left")
        .withColumn("query_id", struct("user_id", "shard"))
    )
    fetch_count = n + coalesce("count", lit(0))
    unseen_hits = (
        find_nearest_neighbors(
            queries, items.select("*", shard), fetch_count, on=["shard"], prune=False
        )
        .select("query_id.user_id", "item_id", "distance")
        .join(seen, ["user_id", "item_id"], "left_anti")
    )
    return top_per_key(unseen_hits, ["user_id"], ["distance", "item_id"], n)
