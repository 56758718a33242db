"""Queries that search the article collection, for ad-hoc requests and for user profiles.

A text is embedded as the L2-normalised sum of its term vectors. Articles are ranked by squared
Euclidean distance, then by url. Recent articles are those from the last three days before `now`.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedops.execution import run_in_parallel, materialize, spread
from feedops.functions.times import to_utc
from feedops.jobs import recommendations as jobs
from feedops.jobs.collection import publish_index
from feedops.models.onnx_encoder import OnnxEncoder
from feedops.models.search_model import SearchModel
from feedops.operators.vector_index import VectorIndex
from feedops.plans import recommendations, search, served_reports
from feedops.plans.collection import build_collection, embed_collection, is_recent
from feedops.plans.recommendations import Audience
from feedops.plans.user_changes import (
    PROFILE_COLUMNS,
    USER_LOG,
    get_anonymized_changes,
    get_current_profiles,
)
from feedops.queries.calendar import FIRST_RUN, LAST_RUN, NOW, SEARCH_SNAPSHOT
from feedops.session import new_scratch_path
from feedops.sources.dataset import Dataset
from feedops.sources.result_json import explode_served_hits
from feedops.sources.warehouse import Warehouse
from feedops.streaming.recommendations import emit_list_changes, update_recommendations


def news_search_hits(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Return the exact nearest articles for each request, using its limit and recency window."""
    dataset = Dataset(spark, folder)
    requests = dataset.read("search_requests")
    term_vectors = dataset.read("term_vectors")
    return search.search_recent_articles(
        requests, _load_collection(dataset), term_vectors, now
    )


def news_search_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's point-in-time hits, for backtests without look-ahead bias."""
    dataset = Dataset(spark, folder)
    requests = dataset.read("search_requests")
    term_vectors = dataset.read("term_vectors")
    return search.replay_searches(requests, _load_collection(dataset), term_vectors)


def news_text_search(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Return the recent titles that best match each request's text, without using embeddings.

    Uses Jaccard similarity on character bigrams, which suits text that has no spaces.
    """
    dataset = Dataset(spark, folder)
    return search.search_by_text(
        dataset.read("search_requests"), dataset.read("news"), now
    )


def news_free_text_search(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Run a semantic search over the articles for each request's free-text query.

    The stored encoder embeds the titles and is published with them. The loaded snapshot embeds
    the queries with the same encoder and applies each request's limit and recency window.
    """
    dataset = Dataset(spark, folder)
    encoder = OnnxEncoder(dataset.read("embedding_model"))
    model = SearchModel(embed_collection(dataset.read("news"), encoder), encoder)
    model_path = jobs.publish_search_model(Warehouse.scratch(spark), model)
    hits = SearchModel.load(spark, model_path).hits(
        dataset.read("search_requests"), now
    )
    return hits.drop("published_epoch")


def news_search_model(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Publish the search model, then use it to search the last two days' news for each request.

    Hits are returned as a JSON string and as a list of urls; both are empty if nothing matches.
    """
    dataset = Dataset(spark, folder)
    model_path = jobs.publish_search_model(
        Warehouse.scratch(spark), _build_search_model(dataset)
    )
    requests = dataset.read("search_requests").select("request_id", "query")
    return SearchModel.load(spark, model_path).answer(
        requests, "query", now, n=3, n_days_ago=2
    )


def news_recommendations(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Recommend three recent articles, as JSON, for each version in the anonymised user history.

    The search query is built from the version's age decade, gender, location and category.
    """
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    history = USER_LOG.versions(
        get_anonymized_changes(dataset.read("users_cdc_raw"), now)
    )
    history = materialize(history.select("id", *PROFILE_COLUMNS))
    jobs.recommend_for_history(warehouse, history, _build_search_model(dataset), now)
    return warehouse.read("news_recommendations")


def recommended_title_popularity(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Count each title in newly generated recommendations, to preview what a run will serve."""
    return served_reports.rank_titles_from_json(
        news_recommendations(spark, folder, now)
    )


def user_news_recommendations(
    spark: SparkSession,
    folder: str,
    now: datetime = NOW,
    model_folder: str | None = None,
) -> DataFrame:
    """Recommend three recent articles per current user, using only gender, location and category.

    The output excludes id and age. Without a `model_folder`, a search model is published first.
    """
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    users, model_path = run_in_parallel(
        spark,
        lambda: materialize(_load_profiles(dataset, now).drop("id", "generations")),
        lambda: model_folder
        or jobs.publish_search_model(warehouse, _build_search_model(dataset)),
    )
    jobs.recommend_for_users(warehouse, users, model_path, now)
    return warehouse.read("user_news_recommendations")


def recommendations_unseen(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Recommend three recent articles per current user, excluding any already served to them."""
    dataset = Dataset(spark, folder)
    served_hits = explode_served_hits(spread(dataset.read("served_results")))
    return recommendations.recommend_unseen(
        _build_audience(dataset, now), _load_candidates(dataset, now), served_hits
    )


def recommendations_diversified(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Recommend three articles per current user, re-ranked for diversity to avoid near-duplicates.

    They are selected greedily from the 20 nearest, with a bonus for distance from earlier picks.
    """
    dataset = Dataset(spark, folder)
    return recommendations.recommend_diversified(
        _build_audience(dataset, now), _load_candidates(dataset, now)
    )


def recommendations_approx(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Recommend three recent articles per current user by approximate nearest neighbour search.

    A stored index avoids most comparisons. Distances are exact, but a few hits fall outside the
    user's true top three.
    """
    dataset = Dataset(spark, folder)
    audience, index_path = run_in_parallel(
        spark,
        lambda: _build_audience(dataset, now),
        lambda: publish_index(Warehouse.scratch(spark), _load_candidates(dataset, now)),
    )
    return recommendations.recommend_approximate(
        audience, VectorIndex.load(spark, index_path)
    )


def recommendation_coverage(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Compute each recent article's share of today's recommendations, including zero shares."""
    dataset = Dataset(spark, folder)
    return recommendations.coverage(
        _build_audience(dataset, now), _load_candidates(dataset, now)
    )


def recommendation_staleness(
    spark: SparkSession,
    folder: str,
    now: datetime = NOW,
    snapshot_at: datetime = SEARCH_SNAPSHOT,
) -> DataFrame:
    """Measure per-user quality loss from a stale model snapshot, to decide when to refresh it."""
    dataset = Dataset(spark, folder)
    return recommendations.compute_staleness(
        _build_audience(dataset, now), _load_candidates(dataset, now), snapshot_at
    )


def stream_recommendations(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Maintain each current user's top three articles from the user CDC and news streams.

    A profile update recomputes the list, a nearer article replaces a hit, and a user delete
    removes the list.
    """
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    changes = dataset.stream("users_cdc_raw")
    news = dataset.stream("news")
    title_vectors = dataset.read("title_vectors")
    term_vectors = dataset.read("term_vectors")
    update_recommendations(warehouse, changes, news, title_vectors, term_vectors, now)
    return warehouse.read("live_recommendations")


def daily_recommendation_feed(
    spark: SparkSession,
    folder: str,
    first: datetime = FIRST_RUN,
    last: datetime = LAST_RUN,
) -> DataFrame:
    """Build a change feed of each user's top three articles over daily runs, `first` to `last`.

    Before each run, the changes and articles that arrived since the previous run are delivered to
    its input streams. Each row holds a url's old and new rank, null where the url is not in the
    list, so replaying the feed in order rebuilds every run's lists.
    """
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    title_vectors = dataset.read("title_vectors")
    term_vectors = dataset.read("term_vectors")
    inbox = Dataset(spark, new_scratch_path(spark, "inbox"))
    prev_run_at = None
    arrival_cols = {"users_cdc_raw": col("dropped_at"), "news": col("stored_at")}
    for run_at in (
        to_utc(first) + timedelta(days=day) for day in range((last - first).days + 1)
    ):
        for table, arrival_col in arrival_cols.items():
            arrived = dataset.read(table).filter(arrival_col <= run_at)
            inbox.deliver(
                table,
                arrived.filter(arrival_col > prev_run_at) if prev_run_at else arrived,
            )
        changes = inbox.stream("users_cdc_raw")
        news = inbox.stream("news")
        update_recommendations(
            warehouse, changes, news, title_vectors, term_vectors, run_at
        )
        emit_list_changes(warehouse, run_at)
        prev_run_at = run_at
    return warehouse.read("recommendation_feed")


def _load_collection(dataset: Dataset) -> DataFrame:
    return build_collection(dataset.read("news"), dataset.read("title_vectors"))


def _load_candidates(dataset: Dataset, now: datetime) -> DataFrame:
    return _load_collection(dataset).filter(is_recent(now))


def _build_search_model(dataset: Dataset) -> SearchModel:
    return SearchModel(_load_collection(dataset), dataset.read("term_vectors"))


def _load_profiles(dataset: Dataset, now: datetime) -> DataFrame:
    return get_current_profiles(dataset.read("users_cdc_raw"), now)


def _build_audience(dataset: Dataset, now: datetime) -> Audience:
    return Audience.of(_load_profiles(dataset, now), dataset.read("term_vectors"))
