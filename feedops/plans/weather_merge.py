"""Merge weather responses into the hourly table, and compute merge, forecast and audit reports."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    sqrt,
    struct,
    when,
)

from feedops.functions.numbers import ceil_div, finite, is_finite
from feedops.functions.times import HOUR_MICROS, micros_between
from feedops.operators.guarded_upsert import OUTCOME_CODES, GuardedUpsert
from feedops.operators.keyed import first_per_key, lookup
from feedops.operators.merge import upsert_latest
from feedops.operators.nearest import CandidateFilter, find_nearest_neighbors
from feedops.sources.weather_feed import (
    KEYS,
    MEASURES,
    PULL_ORDER,
    explode_hourly_rows,
    is_well_formed,
)

WEATHER_UPSERT = GuardedUpsert(keys=KEYS, measures=MEASURES, order=PULL_ORDER)

# A location matches a point if latitude and longitude each differ by less than this tolerance.
TOLERANCE_DEGREES = 0.1


def get_latest_per_hour(hourly_rows: DataFrame) -> DataFrame:
    """Return the row from the latest response for each location and timestamp."""
    return first_per_key(hourly_rows, KEYS, [desc(name) for name in PULL_ORDER])


def upsert_any_change(weather: DataFrame, responses: DataFrame) -> DataFrame:
    """Upsert each hour's values from its latest response and add an `action` column."""
    target = weather.withColumns({name: finite(name) for name in MEASURES})
    return upsert_latest(
        target, explode_hourly_rows(responses), KEYS, MEASURES, PULL_ORDER
    )


def compute_merge_metrics(weather: DataFrame, responses: DataFrame) -> DataFrame:
    """Count the hourly rows of each well-formed response by guarded upsert outcome."""
    outcomes = WEATHER_UPSERT.outcomes(weather, explode_hourly_rows(responses))
    valid_response_ids = responses.filter(is_well_formed()).select("response_id")
    return (
        outcomes.select("response_id", "outcome")
        .unionByName(valid_response_ids, allowMissingColumns=True)
        .groupBy("response_id")
        .agg(*[count_if(col("outcome") == name).alias(name) for name in OUTCOME_CODES])
    )


def compute_forecast_errors(responses: DataFrame) -> DataFrame:
    """Compute the bias, MAE and RMSE of temperature forecasts by lead time."""
    temperatures = (
        explode_hourly_rows(responses)
        .drop("rain")
        .filter(col("temperature_2m").isNotNull())
    )
    is_forecast = col("timestamp") > col("fetched_at")
    actuals = get_latest_per_hour(temperatures.filter(~is_forecast)).select(
        *KEYS, col("temperature_2m").alias("actual")
    )
    error = col("temperature_2m").cast("double") - col("actual")
    lead_hours = ceil_div(micros_between("fetched_at", "timestamp"), HOUR_MICROS)
    return (
        lookup(temperatures.filter(is_forecast), actuals, KEYS, "inner")
        .groupBy(lead_hours.alias("lead_hours"))
        .agg(
            count("*").alias("pairs"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )
    )


def audit_responses(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each response's validation `status` and nearest known location within tolerance."""
    location_lookup = locations.withColumnRenamed("name", "location")
    is_near = (F.abs(col("lat") - col("latitude")) < TOLERANCE_DEGREES) & (
        F.abs(col("lon") - col("longitude")) < TOLERANCE_DEGREES
    )
    status = (
        when(~col("is_well_formed"), "malformed")
        .when(col("lat").isNull(), "unknown_location")
        .when(~(is_finite("latitude") & is_finite("longitude")), "no_coordinates")
        .when(~is_near, "misplaced")
        .otherwise("ok")
    )
    joined = lookup(
        responses.withColumn("is_well_formed", is_well_formed()),
        location_lookup,
        ["location"],
    )
    enriched = lookup(
        joined, _find_nearest_locations(responses, locations), ["latitude", "longitude"]
    )
    return enriched.select(
        "response_id", "location", status.alias("status"), "nearest_location"
    )


def _find_nearest_locations(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Find each distinct point's nearest location within tolerance, using a one-degree grid."""
    points = (
        responses.filter(is_finite("latitude") & is_finite("longitude"))
        .select("latitude", "longitude")
        .distinct()
        .select(
            "*",
            struct("latitude", "longitude").alias("query_id"),
            array("latitude", "longitude").alias("vector"),
            floor("latitude").alias("row"),
            floor("longitude").alias("column"),
        )
    )
    candidates = (
        locations.filter(is_finite("lat") & is_finite("lon"))
        .select(
            col("name").alias("item_id"),
            array("lat", "lon").alias("vector"),
            "lat",
            "lon",
        )
        .withColumn("row", explode(_neighboring_grid_cells(col("lat"))))
        .withColumn("column", explode(_neighboring_grid_cells(col("lon"))))
    )
    filters = [
        CandidateFilter("lat", _is_within_tolerance, "latitude"),
        CandidateFilter("lon", _is_within_tolerance, "longitude"),
    ]
    matches = find_nearest_neighbors(
        points, candidates, k=1, on=["row", "column"], where=filters
    )
    return matches.select("query_id.*", col("item_id").alias("nearest_location"))


def _neighboring_grid_cells(coordinate: Column) -> Column:
    cells = array(
        floor(coordinate - TOLERANCE_DEGREES), floor(coordinate + TOLERANCE_DEGREES)
    )
    return array_distinct(cells)


def _is_within_tolerance(place: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.abs(place - point) < TOLERANCE_DEGREES
