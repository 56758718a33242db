"""Daily weather statistics. Dates use the Tokyo time zone, and non-finite measures are ignored."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, nullif, percentile_approx

from feedops.functions.numbers import finite, is_finite
from feedops.functions.times import tokyo_day, within_tokyo_days
from feedops.plans.user_counts import (
    compute_location_count_deltas,
    count_open_versions_per_location,
)

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def with_tokyo_date(hourly_rows: DataFrame) -> DataFrame:
    """Add a `date` column derived from `timestamp` in the Tokyo time zone."""
    return hourly_rows.withColumn("date", tokyo_day("timestamp"))


def build_daily_report(weather: DataFrame, history: DataFrame, day: date) -> DataFrame:
    """Return each location's temperature stats for `day` and current user count (null if zero)."""
    is_partitioned = "date" in weather.columns
    day_filter = (
        col("date") == day
        if is_partitioned
        else within_tokyo_days("timestamp", day, day)
    )
    temperatures = _aggregate_daily(
        weather.filter(day_filter), _temperature_aggregates()
    )
    report = temperatures.join(
        count_open_versions_per_location(history), "location", "left"
    )
    return report.select(*temperatures.columns, "user_count")


def build_daily_report_history(weather: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the daily report for every date, with each location's end-of-day user count."""
    temperatures = _aggregate_daily(weather, _temperature_aggregates())
    running_user_count = F.sum("step").over(
        Window.partitionBy("location").orderBy("date")
    )
    return (
        temperatures.unionByName(
            compute_location_count_deltas(changes), allowMissingColumns=True
        )
        .withColumn("users", running_user_count)
        .filter(col("step").isNull())
        .select(*temperatures.columns, nullif("users", lit(0)).alias("user_count"))
    )


def build_daily_summary(hourly_rows: DataFrame) -> DataFrame:
    """Compute the hour count, temperature statistics and total rain per date and location."""
    rain_sum = F.sum(finite("rain")).alias("rain_sum")
    return _aggregate_daily(
        hourly_rows, [count("*").alias("hours"), *_temperature_aggregates(), rain_sum]
    )


def estimate_daily_quantiles(weather: DataFrame) -> DataFrame:
    """Estimate daily temperature `QUANTILES` across all locations using mergeable sketches."""
    estimates = percentile_approx(
        "temperature_2m", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_columns = [
        col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        with_tokyo_date(weather.filter(is_finite("temperature_2m")))
        .groupBy("date")
        .agg(count("*").alias("readings"), estimates.alias("estimates"))
        .select("date", "readings", *quantile_columns)
    )


def _aggregate_daily(hourly_rows: DataFrame, aggregates: list[Column]) -> DataFrame:
    return with_tokyo_date(hourly_rows).groupBy("date", "location").agg(*aggregates)


def _temperature_aggregates() -> list[Column]:
    temperature = finite("temperature_2m")
    return [
        F.min(temperature).alias("temp_min"),
        F.max(temperature).alias("temp_max"),
        F.round(avg(temperature), 2).alias("temp_avg"),
    ]
