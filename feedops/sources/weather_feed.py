"""Parse staged weather API responses: parallel arrays of measures over an implicit time axis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    ceil,
    col,
    date_from_unix_date,
    explode,
    lit,
    posexplode,
    sequence,
    timestamp_seconds,
    transform,
    try_divide,
    try_subtract,
    unix_date,
    when,
)

from feedops.functions.columns import is_true
from feedops.functions.numbers import finite
from feedops.functions.times import (
    DAY_SECONDS,
    MIN_EPOCH_SECONDS,
    MAX_EPOCH_SECONDS,
    tokyo_day,
)

KEYS = ("timestamp", "location")
MEASURES = ("temperature_2m", "rain")
PULL_ORDER = ("fetched_at", "response_id")


def is_well_formed() -> Column:
    """Whether a response has a location and one value of each measure per time step.

    The axis runs from `time_start` (inclusive) to `time_end` (exclusive), within years 1 to 9999.
    """
    start = col("time_start")
    end = col("time_end")
    step = col("interval_seconds")
    expected_length = ceil(try_divide(try_subtract(end, start), step))
    return is_true(
        col("location").isNotNull()
        & (step > 0)
        & (start >= MIN_EPOCH_SECONDS)
        & end.between(start, MAX_EPOCH_SECONDS)
        & (array_size("temperature_2m") == expected_length)
        & (array_size("rain") == expected_length)
    )


def get_covered_days(responses_df: DataFrame) -> DataFrame:
    """Return the `location` and each Tokyo `date` a response covers, using only its time axis."""
    step = col("interval_seconds").cast("bigint")
    length = array_size("rain")

    def get_date(index: Column) -> Column:
        return tokyo_day(timestamp_seconds(col("time_start") + index * step))

    day_range = sequence(unix_date(get_date(lit(0))), unix_date(get_date(length - 1)))
    sampled_days = transform("rain", lambda _, index: unix_date(get_date(index)))
    days = explode(when(step <= DAY_SECONDS, day_range).otherwise(sampled_days)).alias(
        "day"
    )
    days_df = responses_df.filter(is_well_formed() & (length > 0)).select(
        "location", days
    )
    return days_df.select("location", date_from_unix_date("day").alias("date"))


def explode_hourly_rows(responses_df: DataFrame) -> DataFrame:
    """Explode well-formed responses into one row per time step; non-finite values become null."""
    steps = posexplode(arrays_zip(*MEASURES)).alias("step", "measures")
    epoch_seconds = col("time_start") + col("step").cast("bigint") * col(
        "interval_seconds"
    )
    return (
        responses_df.filter(is_well_formed())
        .select("*", steps)
        .select(
            "response_id",
            "fetched_at",
            timestamp_seconds(epoch_seconds).alias("timestamp"),
            "location",
            *[finite(col("measures")[name]).alias(name) for name in MEASURES],
        )
    )
