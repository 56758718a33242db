"""Queries on served recommendation lists."""

from pyspark.sql import DataFrame, SparkSession

from feedops.execution import spread
from feedops.jobs import recommendations as jobs
from feedops.plans import served_reports
from feedops.plans.user_changes import get_anonymized_changes
from feedops.queries.calendar import NOW
from feedops.sources import result_json
from feedops.sources.dataset import Dataset
from feedops.sources.warehouse import Warehouse
from feedops.streaming.served import update_title_counts


def served_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the stored lists, in either JSON schema, into one row per served article."""
    return result_json.explode_served_hits(_read_served_results(spark, folder))


def title_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Rank titles by how often they occur in lists with the legacy JSON schema."""
    return served_reports.rank_titles(
        result_json.extract_legacy_titles(_read_served_results(spark, folder))
    )


def served_results_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate legacy lists to the current JSON schema, so readers only need to support one."""
    warehouse = Warehouse.scratch(spark)
    jobs.migrate_served_results(warehouse, _read_served_results(spark, folder))
    return warehouse.read("served_results_migrated")


def served_publisher_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each publisher's daily share of served articles."""
    news = Dataset(spark, folder).read("news")
    return served_reports.compute_publisher_exposure(served_hits(spark, folder), news)


def served_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the day-to-day turnover of each user's recommendations."""
    return served_reports.compute_turnover(served_hits(spark, folder))


def served_top_titles_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three served titles per location and age decade, by point-in-time profile."""
    changes = get_anonymized_changes(Dataset(spark, folder).read("users_cdc_raw"), NOW)
    return served_reports.get_top_titles_by_segment(served_hits(spark, folder), changes)


def stream_title_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain rolling three-day counts per title from the stream of served lists."""
    warehouse = Warehouse.scratch(spark)
    update_title_counts(warehouse, Dataset(spark, folder).stream("served_results"))
    counts = warehouse.read("rolling_title_counts")
    return counts.select("last_day", "title", "hits", "hits_last_day")


def title_reach_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct users each title reached, from stored daily sketches."""
    warehouse = Warehouse.scratch(spark)
    jobs.store_reach_sketches(warehouse, _read_served_results(spark, folder))
    return served_reports.estimate_title_reach(warehouse.read("title_reach_sketches"))


def title_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find the titles that account for at least 0.5% of all served articles.

    Runs in bounded memory, without keeping a count for every title.
    """
    return served_reports.find_heavy_hitters(served_hits(spark, folder))


def _read_served_results(spark: SparkSession, folder: str) -> DataFrame:
    return spread(Dataset(spark, folder).read("served_results"))
