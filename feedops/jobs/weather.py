"""Batch jobs that write the weather reports."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from feedops import schemas
from feedops.functions.times import to_utc, tokyo_day, within_tokyo_days
from feedops.plans.weather_merge import upsert_any_change
from feedops.plans.weather_stats import (
    build_daily_report,
    build_daily_report_history,
    with_tokyo_date,
)
from feedops.sources.tables import Load, Metrics, get_partition_values
from feedops.sources.warehouse import Warehouse
from feedops.sources.weather_feed import get_covered_days


def refresh_daily_stats(
    warehouse: Warehouse, weather: DataFrame, history: DataFrame, now: datetime
) -> Metrics:
    """Overwrite `daily_stats` with the report for the Tokyo day matching the UTC date of `now`."""
    location_count = warehouse.publish(
        "daily_stats", build_daily_report(weather, history, to_utc(now).date())
    )
    return warehouse.report("refresh_daily_stats", {"places": location_count})


def backfill_daily_stats(
    warehouse: Warehouse,
    weather: DataFrame,
    changes: DataFrame,
    days: Sequence[date] = (),
) -> Metrics:
    """Backfill `daily_stats_history` for all days with weather data, or overwrite only `days`."""
    table = warehouse.table(schemas.DAILY_STATS_HISTORY)
    if days:
        weather = weather.filter(within_tokyo_days("timestamp", min(days), max(days)))
        weather = weather.filter(tokyo_day("timestamp").isin(*days))
    report = table.clustered(build_daily_report_history(weather, changes))
    written_count = table.replace_partitions(report, including=days)
    return warehouse.report("backfill_daily_stats", {"written_rows": written_count})


def revise_weather(
    warehouse: Warehouse, weather: DataFrame, responses: DataFrame
) -> Metrics:
    """Upsert responses into `weather_revised`, a copy of `weather` with every change applied.

    The first run initializes the table from `weather`. Later runs rewrite and report metrics for
    only the date partitions that their responses cover.
    """
    table = warehouse.table(schemas.WEATHER_REVISED)
    actions = ("inserted", "updated", "kept")
    counters = {
        f"{action}_rows": count_if(col("action") == action) for action in actions
    }

    def read_affected_partitions() -> DataFrame:
        return table.read_partitions(
            get_partition_values(get_covered_days(responses), "date")
        )

    def apply_load(load: Load) -> Metrics:
        existing = weather if table.was_empty(load) else read_affected_partitions()
        revised = with_tokyo_date(upsert_any_change(existing, responses))
        return table.rewrite(load, table.clustered(revised), **counters)

    return warehouse.apply_next_load("revise_weather", apply_load)
