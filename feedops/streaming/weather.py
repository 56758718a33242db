"""Streaming jobs that process staged weather responses."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from feedops import schemas
from feedops.execution import run_in_parallel
from feedops.plans.weather_merge import WEATHER_UPSERT, get_latest_per_hour
from feedops.plans.weather_stats import build_daily_summary, with_tokyo_date
from feedops.sources.tables import Load, Metrics, get_partition_values
from feedops.sources.warehouse import Warehouse
from feedops.sources.weather_feed import (
    get_covered_days,
    explode_hourly_rows,
    is_well_formed,
)
from feedops.streaming.runner import process_available_batches

# For batches covering up to this many days, let each task write a file per day to avoid a second
# shuffle.
_SMALL_BATCH_MAX_DAYS = 31


def import_weather(warehouse: Warehouse, hourly_df: DataFrame) -> Metrics:
    """Bootstrap the `weather` table from existing rows before ingestion. Later calls are no-ops."""
    table = warehouse.table(schemas.WEATHER)

    def process_load(load: Load) -> Metrics:
        if warehouse.has_started("ingest_weather"):
            raise RuntimeError("importing now would overwrite hours that were ingested")
        return {
            "imported_rows": table.replace_partitions(
                table.clustered(with_tokyo_date(hourly_df))
            )
        }

    return warehouse.apply_load("import_weather", 0, process_load)


def ingest_weather(warehouse: Warehouse, responses: DataFrame) -> Counter:
    """Upsert a stream of responses into `weather` and quarantine the malformed ones.

    The table is partitioned by Tokyo date, and a batch rewrites only the partitions it covers.
    Batches are applied sequentially, and responses within a batch are applied in fetch order.
    """
    table = warehouse.table(schemas.WEATHER)
    rejects = warehouse.table(schemas.WEATHER_REJECTS)

    def upsert(batch: DataFrame, load: Load) -> Metrics:
        fetch_counts = get_covered_days(batch).groupBy("date", "location").count()
        max_fetches_by_date = dict(fetch_counts.groupBy("date").max("count").collect())
        existing = table.read_for_rewrite(
            load, col("date").isin(list(max_fetches_by_date))
        )
        merged = WEATHER_UPSERT.apply(
            existing,
            explode_hourly_rows(batch),
            max(max_fetches_by_date.values(), default=0),
        )
        hourly_df = with_tokyo_date(merged)
        return table.rewrite(
            load,
            (
                hourly_df
                if len(max_fetches_by_date) <= _SMALL_BATCH_MAX_DAYS
                else table.clustered(hourly_df)
            ),
            num_inserted_rows=count_if(col("inserted") > 0),
            num_updated_rows=coalesce(F.sum("updated"), lit(0)),
        )

    def process_batch(batch: DataFrame, load: Load) -> Metrics:
        upsert_metrics, rejected_count = run_in_parallel(
            warehouse.spark,
            lambda: upsert(batch, load),
            lambda: rejects.append(batch.filter(~is_well_formed()), load),
        )
        return {**upsert_metrics, "malformed_responses": rejected_count}

    return process_available_batches(
        warehouse, "ingest_weather", responses, process_batch
    )


def update_daily_summary(warehouse: Warehouse, responses: DataFrame) -> Counter:
    """Update `weather_daily_stats` using each hour's latest fetch, regardless of arrival order."""
    hourly_table = warehouse.table(schemas.WEATHER_LATEST)
    summary = warehouse.table(schemas.WEATHER_DAILY_STATS)

    def process_batch(batch: DataFrame, load: Load) -> Metrics:
        updates = with_tokyo_date(explode_hourly_rows(batch))
        days = get_partition_values(get_covered_days(batch), "date")
        existing = hourly_table.read_for_rewrite(load, col("date").isin(days))
        hourly_table.rewrite(
            load,
            hourly_table.clustered(get_latest_per_hour(existing.unionByName(updates))),
        )
        summary.replace_partitions(
            summary.clustered(build_daily_summary(hourly_table.read_partitions(days)))
        )
        return {"refreshed_days": len(days)}

    return process_available_batches(
        warehouse, "update_daily_summary", responses, process_batch
    )
