"""Query wrapper for the scheduled daily run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedops.jobs.daily_run import DailyRun, summarize_tables
from feedops.queries.calendar import AFTER_PENDING_PULLS
from feedops.session import new_scratch_path
from feedops.sources.dataset import Dataset
from feedops.sources.user_drops import land_drops
from feedops.sources.warehouse import Warehouse


def scheduled_run(
    spark: SparkSession, folder: str, now: datetime = AFTER_PENDING_PULLS
) -> DataFrame:
    """Run the user, weather, news and recommendation jobs in order and summarize their output.

    Returns one row for each of the nine tables, with its row count and its number of distinct
    locations, users or URLs.
    """
    data = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    landing_path = new_scratch_path(spark, "landing")
    land_drops(data.read("users_cdc_raw"), landing_path)
    DailyRun(warehouse, data, landing_path, now).run()
    return summarize_tables(warehouse)
