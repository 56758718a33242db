"""Default locations used to seed a warehouse when none are provided."""

from pyspark.sql import DataFrame, SparkSession

from feedops import schemas

# Six places in Japan from north to south: name, latitude and longitude in degrees.
DEFAULT_PLACES = (
    ("札幌", 43.06, 141.35),
    ("東京", 35.6895, 139.69),
    ("横浜", 35.4333, 139.65),
    ("大阪", 34.6931, 135.502),
    ("福岡", 33.5908, 130.45),
    ("沖縄", 26.2042, 127.685),
)


def default_places(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(DEFAULT_PLACES, schemas.INPUTS["locations"])
