"""Batch jobs that publish the search model and write recommendations and derived tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from feedops import schemas
from feedops.execution import observe_metrics
from feedops.models.search_model import SearchModel
from feedops.plans.query_vectors import profile_query
from feedops.plans.served_reports import build_daily_user_sketches, migrate_results
from feedops.sources.result_json import explode_served_hits
from feedops.sources.tables import Metrics
from feedops.sources.warehouse import Warehouse

SEARCH_MODEL = "search"


def publish_search_model(warehouse: Warehouse, model: SearchModel) -> str:
    """Save a new snapshot of the search model and return its directory."""
    return warehouse.save_model(SEARCH_MODEL, model.save)


def recommend_for_history(
    warehouse: Warehouse, history: DataFrame, model: SearchModel, now: datetime
) -> Metrics:
    """Overwrite `news_recommendations` with one list per user version in the anonymised history."""
    queries_df = history.select(
        col("id").alias("user_id"), profile_query().alias("query")
    )
    row_count = warehouse.publish(
        "news_recommendations", model.answer(queries_df, "query", now)
    )
    return warehouse.report("recommend_for_history", {"lists": row_count})


def recommend_for_users(
    warehouse: Warehouse, users: DataFrame, model_dir: str, now: datetime
) -> Metrics:
    """Overwrite `user_news_recommendations` with one list per user, omitting user id and age."""
    queries_df = users.select(profile_query(with_age=False).alias("query"))
    results_df = SearchModel.load(warehouse.spark, model_dir).answer(
        queries_df, "query", now
    )
    results_df = results_df.withColumnRenamed("result", "recommendations")
    row_count = warehouse.publish("user_news_recommendations", results_df)
    return warehouse.report("recommend_for_users", {"lists": row_count})


def migrate_served_results(warehouse: Warehouse, served_df: DataFrame) -> Metrics:
    """Write `served_results_migrated`, with all valid results converted to the new schema."""
    statuses = ("converted", "kept", "invalid")
    counters = {
        f"{status}_rows": count_if(col("status") == status) for status in statuses
    }
    migrated_df, observation = observe_metrics(migrate_results(served_df), **counters)
    warehouse.publish("served_results_migrated", migrated_df)
    return warehouse.report("migrate_served_results", observation.get)


def store_reach_sketches(warehouse: Warehouse, served_df: DataFrame) -> Metrics:
    """Overwrite only the `title_reach_sketches` partitions for the days in `served_df`."""
    table = warehouse.table(schemas.TITLE_REACH_SKETCHES)
    sketches = table.clustered(
        build_daily_user_sketches(explode_served_hits(served_df))
    )
    row_count = table.replace_partitions(sketches)
    return warehouse.report("store_reach_sketches", {"sketches": row_count})
