"""Incrementally maintain recommendations from the user change and news streams.

Both streams feed one query, so they share a checkpoint and never write concurrently. Each user's
search is stored once, as are the top hits of each distinct search; `live_recommendations` is a
view that joins the two. A user change therefore writes one row, and a new article writes one row
per search whose top hits it enters. Existing searches are scored against new articles only. The
full recent collection is scanned only for new searches and for those with an expired hit.
"""

from collections import Counter
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    forall,
    lit,
    nullif,
    sort_array,
    struct,
    when,
)

from feedops import schemas
from feedops.execution import counted, run_in_parallel, materialize
from feedops.functions.columns import is_distinct_from
from feedops.functions.ids import apply_with_packed_id
from feedops.functions.times import to_utc
from feedops.operators.keyed import (
    Measured,
    lookup,
    prefilter_by_batch_keys,
    top_per_key,
)
from feedops.operators.nearest import find_nearest_neighbors
from feedops.plans.collection import (
    SOURCE_COLUMNS,
    to_search_items,
    build_collection,
    is_recent,
)
from feedops.plans.query_vectors import add_query_ids, profile_query, embed_queries
from feedops.plans.search import DEFAULT_HITS
from feedops.plans.user_changes import USER_LOG, anonymize, typed
from feedops.sources.keyed_table import KeyedTable
from feedops.sources.tables import Load, Metrics, Table
from feedops.sources.warehouse import Warehouse
from feedops.streaming.runner import process_available_batches
from feedops.streaming.user_state import UserMerge

_NEW_ARTICLES, _ALL_ARTICLES = 0, 1
_AGEING_JOB = "age_recommendations"


@dataclass(frozen=True)
class _LiveTables:
    articles: Table
    profiles: KeyedTable
    searches: KeyedTable

    @classmethod
    def open(cls, warehouse: Warehouse) -> "_LiveTables":
        profiles = KeyedTable(warehouse, schemas.LIVE_PROFILES, ["id"])
        searches = KeyedTable(warehouse, schemas.LIVE_SEARCHES, ["query_id"])
        warehouse.define_view(
            "live_recommendations",
            f"""SELECT id AS user_id, index + 1L AS rank, hit.url, hit.distance
                FROM ({profiles.query()}) JOIN ({searches.query()}) USING (query_id)
                LATERAL VIEW posexplode(hits) AS index, hit""",
        )
        return cls(warehouse.table(schemas.LIVE_ARTICLES), profiles, searches)


def update_recommendations(
    warehouse: Warehouse,
    raw_changes: DataFrame,
    news: DataFrame,
    title_vectors: DataFrame,
    term_vectors: DataFrame,
    now: datetime,
) -> Counter:
    """Refresh `live_recommendations` as of `now`, even with no new input. `now` must not decrease."""
    tables = _LiveTables.open(warehouse)
    all_hits_recent = forall(
        "hits", lambda hit: is_recent(now, epoch=hit.published_epoch)
    )

    def append_new_articles(df: DataFrame, load: Load) -> int:
        df, row_count = counted(df)
        existing = prefilter_by_batch_keys(
            tables.articles.read_before(load), df, "url", row_count
        )
        articles = build_collection(
            df, prefilter_by_batch_keys(title_vectors, df, "title", row_count)
        )
        return tables.articles.append(articles.join(existing, "url", "left_anti"), load)

    def merge_profiles(df: DataFrame, load: Load) -> tuple[DataFrame, Metrics]:
        merge = UserMerge.plan(tables.profiles, df, load)
        changed = load.stage("profiles", _with_query_ids(merge.winners, term_vectors))
        tables.profiles.revise(changed, load)
        return changed.select("query_id").dropna(), merge.metrics

    def refresh_searches(query_ids: DataFrame, load: Load) -> Metrics:
        existing = tables.searches.read_before(load)
        new_queries = embed_queries(
            query_ids.distinct().join(existing, "query_id", "left_anti"), term_vectors
        )
        changed = _compute_changed_searches(
            standing=existing.filter(all_hits_recent),
            afresh=new_queries.unionByName(
                existing.filter(~all_hits_recent).drop("hits")
            ),
            new_articles=tables.articles.read_load(load).filter(is_recent(now)),
            all_articles=tables.articles.read().filter(is_recent(now)),
        )
        return {"changed_searches": tables.searches.revise(changed, load)}

    def process_batch(batch: DataFrame, load: Load) -> Metrics:
        added_count, (query_ids, merge_metrics) = run_in_parallel(
            warehouse.spark,
            lambda: append_new_articles(
                batch.filter("article IS NOT NULL").select("article.*"), load
            ),
            lambda: merge_profiles(
                batch.filter("change IS NOT NULL").select("change.*"), load
            ),
        )
        return {
            **merge_metrics,
            **refresh_searches(query_ids, load),
            "added_articles": added_count,
        }

    def refresh_stale_searches(load: Load) -> Metrics:
        return refresh_searches(
            tables.searches.read().select("query_id").limit(0), load
        )

    changes = anonymize(typed(raw_changes), to_utc(now).year).select(
        struct("*").alias("change")
    )
    events = changes.unionByName(
        news.select(struct(*SOURCE_COLUMNS).alias("article")), allowMissingColumns=True
    )
    warehouse.finish_interrupted_load(_AGEING_JOB, refresh_stale_searches)
    totals = process_available_batches(
        warehouse, "update_recommendations", events, process_batch
    )
    if not tables.searches.read().filter(~all_hits_recent).isEmpty():
        totals.update(warehouse.apply_next_load(_AGEING_JOB, refresh_stale_searches))
    return totals


def emit_list_changes(warehouse: Warehouse, now: datetime) -> Metrics:
    """Append to `recommendation_feed` each URL whose rank for a user changed since the last call.

    `emitted_lists` stores each user's last emitted list, so no change is emitted twice.
    """
    tables = _LiveTables.open(warehouse)
    feed = warehouse.table(schemas.RECOMMENDATION_FEED)
    emitted = KeyedTable(warehouse, schemas.EMITTED_LISTS, ["user_id"])

    def get_url_rank(urls_column: str) -> Column:
        return nullif(array_position(urls_column, col("url")), lit(0))

    def join_old_and_new_lists(users: DataFrame, old_lists: DataFrame) -> DataFrame:
        """Look up hits after the user join, so its shuffle carries query IDs instead of hits."""
        lists = Measured.of(
            tables.searches.read().selectExpr("query_id", "hits.url AS urls")
        )
        joined = users.join(old_lists, "user_id", "full")
        url_columns = [
            coalesce(name, array()).alias(name) for name in ("urls", "old_urls")
        ]
        return lookup(joined, lists.broadcast_if_small(), ["query_id"]).select(
            "user_id", *url_columns
        )

    def save_emitted_lists(
        user_lists: DataFrame, changed: DataFrame, load: Load
    ) -> int:
        changed_count = changed.count()
        if emitted.is_bulk(load, changed_count):
            emitted.replace(user_lists, load)
        else:
            emitted.revise(changed, load)
        return changed_count

    def process_load(load: Load) -> Metrics:
        users = tables.profiles.read().selectExpr("id AS user_id", "query_id").dropna()
        old_lists = emitted.read_before(load).withColumnRenamed("urls", "old_urls")
        user_lists = load.stage(
            "lists",
            apply_with_packed_id(
                join_old_and_new_lists, users, old_lists, key="user_id"
            ),
        )
        changed = user_lists.filter("urls != old_urls")
        rank_changes = (
            changed.withColumn("url", explode(array_union("old_urls", "urls")))
            .withColumns(
                {"old_rank": get_url_rank("old_urls"), "new_rank": get_url_rank("urls")}
            )
            .filter(is_distinct_from("old_rank", "new_rank"))
        )
        emitted_count, changed_count = run_in_parallel(
            warehouse.spark,
            lambda: feed.append(
                rank_changes.withColumn("run_at", _get_first_run_time(load, now)), load
            ),
            lambda: save_emitted_lists(user_lists, changed, load),
        )
        return {"emitted_rows": emitted_count, "changed_lists": changed_count}

    return warehouse.apply_next_load("emit_list_changes", process_load)


def _get_first_run_time(load: Load, now: datetime) -> Column:
    """Return the timestamp of the load's first attempt, which stays the same across retries."""
    return lit(datetime.fromisoformat(load.once("run_at", to_utc(now).isoformat)))


def _with_query_ids(profiles: DataFrame, term_vectors: DataFrame) -> DataFrame:
    """Add each profile's `query_id`, which is null for deletes and profiles with no known term."""
    query_text = when(~USER_LOG.is_delete, profile_query())
    return add_query_ids(profiles, query_text, "query_id", term_vectors)


def _compute_changed_searches(
    standing: DataFrame,
    afresh: DataFrame,
    new_articles: DataFrame,
    all_articles: DataFrame,
) -> DataFrame:
    """Return new and changed searches with their top hits.

    Searches in `afresh` are scored against `all_articles` and always returned. Those in `standing`
    are scored against `new_articles` and returned only if they gain a hit.
    """
    queries = standing.withColumn("scope", lit(_NEW_ARTICLES)).unionByName(
        afresh.withColumn("scope", lit(_ALL_ARTICLES)), allowMissingColumns=True
    )
    queries = materialize(queries)
    items = new_articles.withColumn("scope", lit(_NEW_ARTICLES)).unionByName(
        all_articles.select(*new_articles.columns, lit(_ALL_ARTICLES).alias("scope"))
    )
    neighbors = find_nearest_neighbors(
        queries,
        to_search_items(items),
        DEFAULT_HITS,
        on=["scope"],
        carry=["published_epoch"],
    )
    hit = struct("distance", col("item_id").alias("url"), "published_epoch").alias(
        "hit"
    )
    top_hits = (
        neighbors.select("query_id", hit)
        .union(queries.select("query_id", explode("hits")))
        .transform(top_per_key, ["query_id"], ["hit"], DEFAULT_HITS)
        .groupBy("query_id")
        .agg(sort_array(collect_list("hit")).alias("best"))
    )
    hits = coalesce("best", array())
    changed = queries.join(top_hits, "query_id", "left").filter(
        is_distinct_from("hits", hits)
    )
    return changed.select("query_id", "vector", hits.alias("hits"))
