"""Queries on the hourly weather table and the API responses that update it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedops.jobs import training
from feedops.jobs import weather as jobs
from feedops.plans import weather_merge, weather_series, weather_stats
from feedops.plans.user_changes import build_anonymized_history, get_applicable_changes
from feedops.queries.calendar import NOW, TRAINING_CUTOFF, WEATHER_END, WEATHER_START
from feedops.sources.dataset import Dataset
from feedops.sources.warehouse import Warehouse
from feedops.sources.weather_feed import explode_hourly_rows
from feedops.streaming import weather as streams


def ingest_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert staged responses into the weather table, updating a row only if both measures differ.

    The result is equivalent to merging the responses sequentially in fetch order.
    """
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    streams.import_weather(warehouse, dataset.read("weather"))
    streams.ingest_weather(warehouse, dataset.stream("weather_responses"))
    return warehouse.read("weather").drop("date")


def daily_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Return each hourly reading with its Tokyo date, as the base for ad-hoc daily reports."""
    hourly_df = weather_stats.with_tokyo_date(_read_weather(spark, folder))
    return hourly_df.select(
        "date", "location", hourly_df.temperature_2m.alias("temp"), "rain"
    )


def daily_stats(spark: SparkSession, folder: str, now: datetime = NOW) -> DataFrame:
    """Compute today's min, max and mean temperature and the current user count per location.

    Today is the Tokyo day with the UTC date of `now`. The count is null for locations with no users.
    """
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    history_df = build_anonymized_history(dataset.read("users_cdc_raw"), now)
    jobs.refresh_daily_stats(warehouse, dataset.read("weather"), history_df, now)
    return warehouse.read("daily_stats")


def daily_stats_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the daily report for all past days, with point-in-time user counts per location."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    changes_df = get_applicable_changes(dataset.read("users_cdc_raw"))
    jobs.backfill_daily_stats(warehouse, dataset.read("weather"), changes_df)
    return _move_date_first(warehouse.read("daily_stats_history"))


def stream_weather_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update daily statistics per location as responses revise earlier hours."""
    warehouse = Warehouse.scratch(spark)
    streams.update_daily_summary(
        warehouse, Dataset(spark, folder).stream("weather_responses")
    )
    return _move_date_first(warehouse.read("weather_daily_stats"))


def weather_upsert_any_change(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert weather rows when either measure changes, labeling each row with its merge action."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    jobs.revise_weather(
        warehouse, dataset.read("weather"), dataset.read("weather_responses")
    )
    return warehouse.read("weather_revised").drop("date")


def temperature_forecast(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict temperatures three hours ahead, as a fallback for failed fetches.

    The model is trained on readings before `cutoff`. Each later reading (`actual`) is returned with
    its prediction and with the reading three hours earlier (`baseline`).
    """
    warehouse = Warehouse.scratch(spark)
    training.train_temperature_model(warehouse, _read_weather(spark, folder), cutoff)
    return warehouse.read("temperature_forecasts")


def weather_hourly_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each well-formed response into one row per timestamp."""
    return explode_hourly_rows(_responses(spark, folder))


def weather_response_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each response is well-formed and its coordinates match its location."""
    dataset = Dataset(spark, folder)
    return weather_merge.audit_responses(
        dataset.read("weather_responses"), dataset.read("locations")
    )


def weather_merge_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that the upsert inserted, updated, left unchanged and blocked per response."""
    return weather_merge.compute_merge_metrics(
        _read_weather(spark, folder), _responses(spark, folder)
    )


def weather_forecast_error(spark: SparkSession, folder: str) -> DataFrame:
    """Compute temperature forecast errors against the actuals reported later, by lead time."""
    return weather_merge.compute_forecast_errors(_responses(spark, folder))


def weather_gaps(
    spark: SparkSession,
    folder: str,
    start: datetime = WEATHER_START,
    end: datetime = WEATHER_END,
) -> DataFrame:
    """Find gaps in each location's hourly temperature series that need to be refetched."""
    locations_df = Dataset(spark, folder).read("locations")
    return weather_series.find_gaps(
        _read_weather(spark, folder), locations_df, start, end
    )


def weather_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Return each location's temperatures, with short gaps filled by linear interpolation."""
    return weather_series.interpolate_temperatures(_read_weather(spark, folder))


def weather_rolling_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compute temperature and rain statistics over a trailing 24-hour window for each hour."""
    return weather_series.compute_rolling_24h_stats(_read_weather(spark, folder))


def weather_rain_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive rainy hours per location, with duration, total and peak rainfall."""
    return weather_series.find_rain_spells(_read_weather(spark, folder))


def weather_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find outliers that would distort the daily range: over 10 degrees from that hour's median."""
    return weather_series.find_outliers(_read_weather(spark, folder))


def weather_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate daily temperature quantiles across all locations."""
    return weather_stats.estimate_daily_quantiles(_read_weather(spark, folder))


def users_rain_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's rain exposure, using their location at the time of each reading."""
    history_df = build_anonymized_history(
        Dataset(spark, folder).read("users_cdc_raw"), NOW
    )
    return weather_series.compute_rain_exposure(
        history_df, _read_weather(spark, folder)
    )


def _read_weather(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).read("weather")


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).read("weather_responses")


def _move_date_first(df: DataFrame) -> DataFrame:
    return df.select("date", *df.drop("date").columns)
