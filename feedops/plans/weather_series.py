"""Hourly weather time series per location: gaps, rolling statistics, rain spells and outliers."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    inline,
    lit,
    log2,
    sequence,
    struct,
    timestamp_micros,
    timestamp_seconds,
    try_divide,
    unix_micros,
    when,
)

from feedops.execution import materialize
from feedops.functions.columns import is_true
from feedops.functions.numbers import ceil_div, finite, floor_div, is_finite
from feedops.functions.times import (
    DAY_MICROS,
    HOUR_MICROS,
    HOUR_SECONDS,
    to_epoch_seconds,
    to_utc,
    micros_between,
    tokyo_hour,
)
from feedops.operators.keyed import lookup
from feedops.operators.ranking import median_per_key
from feedops.operators.scd import END, START
from feedops.operators.timeline import Running, Timeline
from feedops.sources.weather_feed import KEYS

# Rain is summed exactly in fixed point, with one integer sum per band of 32 binary exponents found
# in the data. A band's unit is the lowest of the 24 significand bits of its smallest float.
_BAND_BITS = 32
_UNIT_BITS = _BAND_BITS // 2 + 25


def readings(weather: DataFrame) -> DataFrame:
    """Return the location, timestamp and temperature of rows with a finite temperature."""
    valid_rows = weather.filter(is_finite("temperature_2m"))
    return valid_rows.select("location", "timestamp", "temperature_2m")


def find_gaps(
    weather: DataFrame, locations: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Find ranges of missing hourly readings in [`start`, `end`) for each known location.

    A sentinel row is added at `end` for each location so that trailing gaps are also detected.
    """
    first_hour, end_hour = (
        -(-to_epoch_seconds(bound) // HOUR_SECONDS) for bound in (start, end)
    )
    known_locations = locations.select(col("name").alias("location"))
    micros = unix_micros("timestamp")
    hours = (
        readings(weather)
        .filter((col("timestamp") >= to_utc(start)) & (col("timestamp") < to_utc(end)))
        .filter(micros % HOUR_MICROS == 0)
        .select("location", floor_div(micros, HOUR_MICROS).alias("hour"))
        .unionByName(known_locations.withColumn("hour", lit(end_hour)))
    )
    return (
        Timeline.fit(hours, ["location"], ["hour"])
        .with_previous(hours, "previous", "hour")
        .withColumn("missing_from", coalesce(col("previous") + 1, lit(first_hour)))
        .filter(col("missing_from") < col("hour"))
        .transform(lookup, known_locations, ["location"], "left_semi")
        .select(
            "location",
            timestamp_seconds(col("missing_from") * HOUR_SECONDS).alias("gap_start"),
            timestamp_seconds(col("hour") * HOUR_SECONDS).alias("gap_end"),
            (col("hour") - col("missing_from")).alias("missing_hours"),
        )
    )


def interpolate_temperatures(weather: DataFrame, max_hours: int = 6) -> DataFrame:
    """Return all readings, linearly interpolating hours between those at most `max_hours` apart."""
    points = readings(weather).select(
        "location",
        unix_micros("timestamp").alias("at"),
        col("temperature_2m").cast("double").alias("value"),
    )
    micros = col("at")
    value = col("value")
    previous = col("previous")
    first_hour = floor_div(previous.at, HOUR_MICROS) + 1
    last_hour = ceil_div(micros, HOUR_MICROS) - 1
    is_short_gap = (micros - previous.at <= max_hours * HOUR_MICROS) & (
        first_hour <= last_hour
    )
    gap_times = sequence(
        first_hour * HOUR_MICROS, last_hour * HOUR_MICROS, lit(HOUR_MICROS)
    )
    timestamps = when(is_short_gap, concat(gap_times, array(micros))).otherwise(
        array(micros)
    )
    is_interpolated = col("instant") != micros
    delta = (
        (value - previous.value)
        * (col("instant") - previous.at)
        / (micros - previous.at)
    )
    temperature = when(is_interpolated, previous.value + delta).otherwise(value)
    return (
        Timeline.fit(points, ["location"], ["at"])
        .with_previous(points, "previous", struct(micros, value))
        .withColumn("instant", explode(timestamps))
        .select(
            "location",
            timestamp_micros("instant").alias("timestamp"),
            F.round(temperature, 4).alias("temperature"),
            is_interpolated.alias("filled"),
        )
    )


def compute_rolling_24h_stats(weather: DataFrame) -> DataFrame:
    """Compute temperature and rain statistics over the 24 hours up to and including each row.

    Each window spans the start of the row's UTC day and the end of the previous day. Adding a copy
    of each row shifted forward by 24 hours turns both parts into running aggregates within one
    day, so the cost per row does not grow with the number of rows in a window.
    """
    rows = (
        weather.withColumn("is_own", explode(lit([True, False])))
        .withColumn(
            "at", unix_micros("timestamp") + (~col("is_own")).cast("int") * DAY_MICROS
        )
        .withColumn("day", floor_div(col("at"), DAY_MICROS))
    )

    def build_aggs(is_original: bool) -> dict[str, Running]:
        is_included = col("is_own") == is_original
        temperature = when(is_included, finite("temperature_2m"))
        return {
            "hours": Running.count(is_included),
            "temp_min": Running.min(temperature),
            "temp_max": Running.max(temperature),
            "temp_sum": Running.sum(temperature),
            "temp_count": Running.count(temperature.isNotNull()),
            "rain_sum": Running.sum(when(is_included, finite("rain"))),
        }

    same_day_aggs = build_aggs(is_original=True)
    prev_day_aggs = {
        f"earlier_{name}": agg.in_reverse()
        for name, agg in build_aggs(is_original=False).items()
    }
    window_stats = {
        name: agg.combine(col(f"earlier_{name}"), col(name))
        for name, agg in same_day_aggs.items()
    }
    return (
        Timeline.fit(rows, ["location", "day"], ["at", "is_own"], identity=KEYS)
        .with_columns(rows, {**same_day_aggs, **prev_day_aggs})
        .filter("is_own")
        .withColumns(window_stats)
        .withColumn("temp_avg", try_divide("temp_sum", "temp_count"))
        .select(
            "location",
            "timestamp",
            "hours",
            "temp_min",
            "temp_max",
            "temp_avg",
            "rain_sum",
        )
    )


def find_rain_spells(weather: DataFrame) -> DataFrame:
    """Group consecutive wet rows at most an hour apart into spells, with total and peak rain."""
    is_wet = is_true(finite("rain") > 0)
    continues_spell = is_true(micros_between("wet_before", "timestamp") <= HOUR_MICROS)
    timeline = Timeline.fit(weather, ["location"], ["timestamp"])
    wet_timestamp = when(is_wet, col("timestamp"))
    rows = timeline.with_previous(
        timeline.cluster(weather), "wet_before", wet_timestamp
    )
    spell_start = Running.max(when(~continues_spell, col("timestamp")))
    return (
        timeline.with_columns(rows.filter(is_wet), {"first_hour": spell_start})
        .groupBy("location", "first_hour")
        .agg(
            F.max("timestamp").alias("last_hour"),
            count("*").alias("hours"),
            F.sum("rain").alias("rain_total"),
            F.max("rain").alias("rain_peak"),
        )
    )


def find_outliers(
    weather: DataFrame, max_deviation: float = 10.0, min_samples: int = 5
) -> DataFrame:
    """Find readings over `max_deviation` from the median for their location and Tokyo hour."""
    group_keys = ["location", "hour"]
    rows = readings(weather).withColumn("hour", tokyo_hour("timestamp"))
    medians = (
        median_per_key(rows, group_keys, "temperature_2m")
        .filter(col("value_count") >= min_samples)
        .select(*group_keys, col("median").alias("usual"))
    )
    return (
        lookup(rows, medians, group_keys, "inner")
        .withColumn("deviation", col("temperature_2m") - col("usual"))
        .filter(F.abs("deviation") > max_deviation)
        .drop("hour")
    )


def compute_rain_exposure(history: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute each user's total hours and rainfall, based on where they lived at the time.

    A range join of user versions to hourly rows would fan out. Instead, each version contributes
    the difference between its location's running totals at its end and at its start. The totals
    are exact, so even extreme rainfall outside a version's validity interval cannot affect it.
    """
    hourly_rows = weather.filter(is_finite("rain")).select(
        "location",
        unix_micros("timestamp").alias("at"),
        "rain",
        lit(True).alias("is_hour"),
    )
    band = coalesce(F.round(log2(F.abs("rain")) / _BAND_BITS).cast("int"), lit(0))
    min_time, max_time, bands = hourly_rows.agg(
        F.min("at"), F.max("at"), collect_set(band)
    ).first()
    start = unix_micros(START)
    end = coalesce(unix_micros(END), lit(max_time) + 1)
    versions = history.filter(
        col("location").isNotNull() & (start <= max_time) & (end > min_time)
    )
    boundaries = array(
        struct(col("opens").alias("at"), lit(-1).alias("sign")),
        struct(col("closes").alias("at"), lit(1).alias("sign")),
    )
    interval_columns = [start.alias("opens"), end.alias("closes")]
    versions = materialize(versions.select("id", "location", *interval_columns))
    boundary_rows = versions.select(
        "id", "location", lit(False).alias("is_hour"), inline(boundaries)
    )
    rows = boundary_rows.unionByName(hourly_rows, allowMissingColumns=True)
    running_totals = {
        "hours": Running.count(col("is_hour")),
        "wet_hours": Running.count(col("rain") > 0),
    }
    rain_total = lit(0.0)
    for index, band_id in enumerate(sorted(bands)):
        name, unit = f"rain_{index}", 2.0 ** (band_id * _BAND_BITS - _UNIT_BITS)
        scaled_rain = when(
            band == band_id, (col("rain") / unit).cast("bigint")
        ).otherwise(0)
        running_totals[name] = Running.sum(scaled_rain.cast("decimal(20, 0)"))
        rain_total += F.sum(name).cast("double") * unit
    # Boundary rows sort before hourly rows with the same timestamp. The id lets ties span slices.
    return (
        Timeline.fit(rows, ["location"], ["at", "is_hour", "id"])
        .with_columns(rows, running_totals)
        .filter(~col("is_hour"))
        .groupBy("id", "location")
        .agg(*[F.sum(col("sign") * col(name)).alias(name) for name in running_totals])
        .filter(col("hours") > 0)
        .groupBy("id")
        .agg(
            F.sum("hours").alias("hours"),
            F.sum("wet_hours").alias("wet_hours"),
            count("*").alias("places"),
            rain_total.alias("rain_total"),
        )
    )
