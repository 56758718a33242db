"""Linear regression model that forecasts a location's temperature change three hours ahead."""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    explode,
    lit,
    sin,
    timestamp_micros,
    unix_micros,
    when,
)

from feedops.functions.times import HOUR_MICROS, tokyo_hour
from feedops.plans.weather_series import readings

LEAD_HOURS = 3

# Lags available to a forecast, in hours before the target timestamp.
_LAG_HOURS = (3, 4, 5, 24, 27, 48, 51)

# Larger changes (in degrees) between readings a few hours apart are treated as sensor faults.
_MAX_CHANGE = 10.0
_DAILY_HARMONICS = (1, 2)


def build_forecast_examples(weather: DataFrame) -> DataFrame:
    """Return each reading (`actual`) with its `baseline` from `LEAD_HOURS` earlier and `features`.

    Each reading is exploded to its few target timestamps, so no task needs a location's full series.
    """
    lag = col("lag")
    target_ts = timestamp_micros(unix_micros("timestamp") + lag * HOUR_MICROS)
    lag_cols = [
        F.max(when(lag == hours, col("temperature_2m"))).alias(f"lag_{hours}")
        for hours in (0, *_LAG_HOURS)
    ]
    return (
        readings(weather)
        .withColumn("lag", explode(lit([0, *_LAG_HOURS])))
        .withColumn("timestamp", target_ts)
        .groupBy("location", "timestamp")
        .agg(*lag_cols)
        .dropna(subset=["lag_0", f"lag_{LEAD_HOURS}"])
        .withColumn("anchor", _robust_baseline())
        .select(
            "location",
            "timestamp",
            col("lag_0").alias("actual"),
            col(f"lag_{LEAD_HOURS}").alias("baseline"),
            "anchor",
            array(*_build_features()).alias("features"),
        )
    )


def train(examples: DataFrame) -> LinearRegressionModel:
    """Fit the change from the baseline. A synthetic zero-change example handles empty input."""
    labelled = examples.select(
        "features", (col("actual") - col("anchor")).alias("label")
    )
    prior = examples.sparkSession.range(1).select(
        lit([0.0] * len(_build_features())), lit(0.0)
    )
    training = labelled.filter(F.abs("label") <= _MAX_CHANGE).union(prior)
    return LinearRegression(solver="normal", regParam=1e-4).fit(
        _vectorize_features(training)
    )


def predict(model: LinearRegressionModel, examples: DataFrame) -> DataFrame:
    predicted = (col("anchor") + col("prediction")).alias("predicted")
    scored = model.transform(_vectorize_features(examples))
    return scored.select("location", "timestamp", "actual", "baseline", predicted)


def _lagged_reading(lag_hours: int) -> Column:
    return col(f"lag_{lag_hours}").cast("double")


def _robust_baseline() -> Column:
    """Return the latest available reading, or the previous one if the latest is an isolated spike."""
    latest, second, third = (_lagged_reading(hours) for hours in _LAG_HOURS[:3])
    is_spike = (F.abs(latest - second) > _MAX_CHANGE) & (
        F.abs(second - third) <= _MAX_CHANGE
    )
    return when(is_spike, second).otherwise(latest)


def _build_features() -> list[Column]:
    """Build features for time of day, current trend, and same-period changes on previous days."""
    angle = tokyo_hour("timestamp") * (2 * math.pi / 24)
    fourier_terms = [
        fn(angle * harmonic) for harmonic in _DAILY_HARMONICS for fn in (sin, cos)
    ]
    anchor = col("anchor")
    deltas = [
        anchor - _lagged_reading(4),
        anchor - _lagged_reading(5),
        anchor - _lagged_reading(27),
        _lagged_reading(24) - _lagged_reading(27),
        _lagged_reading(48) - _lagged_reading(51),
    ]
    clean_deltas = [
        when(F.abs(delta) <= _MAX_CHANGE, delta).otherwise(0.0) for delta in deltas
    ]
    return fourier_terms + clean_deltas


def _vectorize_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector("features"))
