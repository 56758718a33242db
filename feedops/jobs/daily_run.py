"""Daily pipeline: ingest users, weather and news concurrently, then build downstream reports.

Each task resumes from its own saved progress, so a failed run can simply be restarted.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    posexplode_outer,
)

from feedops import schemas
from feedops.execution import run_in_parallel
from feedops.functions.ids import pack_id
from feedops.jobs.recommendations import recommend_for_history
from feedops.jobs.users import publish_locations
from feedops.jobs.weather import refresh_daily_stats
from feedops.models.onnx_encoder import OnnxEncoder
from feedops.models.search_model import SearchModel
from feedops.sources.dataset import Dataset
from feedops.sources.news_feed import stream_bodies
from feedops.sources.places import default_places
from feedops.sources.warehouse import Warehouse
from feedops.streaming.news import import_news, ingest_news, update_collection
from feedops.streaming.users import run_user_flow, read_user_history, read_current_users
from feedops.streaming.weather import import_weather, ingest_weather

# `DailyRun` methods that can also be run individually, in dependency order.
TASKS = (
    "locations",
    "users",
    "weather",
    "news",
    "vectors",
    "daily_stats",
    "recommendations",
)

# Maps each output table to an array expression of the values used for its distinct count.
_DISTINCT_COUNT_EXPRS = {
    "locations": "array(name)",
    "users_cdc_clean": "array(id)",
    "users": "array(id)",
    "users_anonymized": "array(id)",
    "weather": "array(location)",
    "daily_stats": "array(location)",
    "news": "array(url)",
    "news_vectors": "array(url)",
    "news_recommendations": "hit_urls",
}


@dataclass(frozen=True)
class DailyRun:
    """Updates a warehouse from `inputs` and the user CSV files in `landing`.

    With `news_bodies`, news responses are read from that JSON directory instead of `inputs`.
    With an `encoder`, titles and profiles are embedded instead of being looked up in
    `title_vectors` and `term_vectors`; a warehouse must always use the same embedding source.
    With `split_drops`, large CSV files are split across tasks, so fields must not contain newlines.
    """

    warehouse: Warehouse
    inputs: Dataset
    landing: str
    now: datetime
    news_bodies: str | None = None
    encoder: OnnxEncoder | None = None
    split_drops: bool = False

    def run(self) -> None:
        """Run all tasks. A failed task prevents its downstream tasks from starting."""
        spark = self.warehouse.spark
        self.locations()
        run_in_parallel(
            spark, self.users, self.weather, lambda: self.vectors(self.news())
        )
        run_in_parallel(spark, self.daily_stats, self.recommendations)

    def locations(self) -> None:
        has_locations = self.inputs.has("locations")
        locations_df = (
            self.inputs.read("locations")
            if has_locations
            else default_places(self.inputs.spark)
        )
        publish_locations(self.warehouse, locations_df)

    def users(self) -> None:
        run_user_flow(self.warehouse, self.landing, self.now, self.split_drops)

    def weather(self) -> None:
        if self.inputs.has("weather"):
            import_weather(self.warehouse, self.inputs.read("weather"))
        ingest_weather(self.warehouse, self.inputs.stream("weather_responses"))

    def news(self) -> int:
        """Merge the new responses and return the number of inserted rows."""
        if self.inputs.has("news"):
            import_news(self.warehouse, self.inputs.read("news"))
        if self.news_bodies:
            responses = stream_bodies(self.warehouse.spark, self.news_bodies)
        else:
            responses = self.inputs.stream("news_responses")
        return ingest_news(self.warehouse, responses)["num_inserted_rows"]

    def vectors(self, num_inserted_rows: int = 0) -> None:
        """Index new articles and report the backlog: rows processed minus `num_inserted_rows`.

        Runs even if nothing was inserted, as a prior run may have merged rows without indexing.
        """
        news_stream = self.warehouse.table(schemas.NEWS).stream()
        title_embedder = self.encoder or self.inputs.read("title_vectors")
        metrics = update_collection(self.warehouse, news_stream, title_embedder)
        backlog = metrics.total() - num_inserted_rows
        self.warehouse.report(
            "index_news",
            {"num_inserted_rows": num_inserted_rows, "backlog_rows": backlog},
        )

    def daily_stats(self) -> None:
        weather_df = self.warehouse.table(schemas.WEATHER).read()
        current_users_df = read_user_history(self.warehouse, only_open=True)
        refresh_daily_stats(self.warehouse, weather_df, current_users_df, self.now)

    def recommendations(self) -> None:
        collection = self.warehouse.table(schemas.NEWS_VECTORS).read()
        model = SearchModel(
            collection, self.encoder or self.inputs.read("term_vectors")
        )
        recommend_for_history(
            self.warehouse, read_user_history(self.warehouse), model, self.now
        )


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """Return each output table's row count and distinct count of locations, users or URLs."""
    # Unlike the catalog views of the same names, these skip the join when there are no revisions.
    views = {
        "users": read_current_users(warehouse),
        "users_anonymized": read_user_history(warehouse),
    }

    def explode_values(table_name: str, array_expr: str) -> DataFrame:
        exploded = posexplode_outer(expr(array_expr)).alias("index", "value")
        df = views[table_name] if table_name in views else warehouse.read(table_name)
        return df.select(lit(table_name).alias("table_name"), exploded).fillna(
            {"index": 0}
        )

    # Add an uncounted placeholder row per table so that empty tables appear in the result.
    table_names = explode(lit(list(_DISTINCT_COUNT_EXPRS))).alias("table_name")
    return (
        reduce(
            DataFrame.union,
            (explode_values(*entry) for entry in _DISTINCT_COUNT_EXPRS.items()),
        )
        .unionByName(
            warehouse.spark.range(1).select(table_names), allowMissingColumns=True
        )
        .groupBy("table_name")
        .agg(
            count_if(col("index") == 0).alias("row_count"),
            count_distinct(pack_id("value")).alias("distinct_count"),
        )
    )
