"""Generate synthetic users by sampling from lists of names, categories and locations."""

import math
from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    day,
    floor,
    last_day,
    lit,
    make_date,
    octet_length,
    rand,
    uuid,
    when,
)

from feedops.functions.json_text import constant
from feedops.functions.times import to_utc
from feedops.operators.keyed import fits_broadcast, lookup
from feedops.operators.ranking import with_row_numbers
from feedops.sources import dimension_files, user_drops
from feedops.sources.dimension_files import get_kanji_values

MALE, FEMALE = "男性", "女性"
AGES = range(18, 61)

# Birthdays use the month lengths of a non-leap year, so February 29 is never generated.
_NON_LEAP_YEAR = 2001
_ROW_OVERHEAD_BYTES = 32
_MAX_LITERAL_VALUES = 20_000

# Bounds on the number of users generated per task, and therefore per output file.
_MIN_TASK_USERS = 10_000
_MAX_TASK_USERS = 1_000_000

# A function that resolves the index column `<name>_no` to its value, and each list's index range.
ValueLookup = tuple[Callable[[DataFrame, str], DataFrame], dict[str, range]]


def generate_synthetic_users(
    entries: DataFrame, locations: DataFrame, n: int, now: datetime
) -> DataFrame:
    """Generate `n` string-typed INSERT events, sampling attributes uniformly and independently.

    `entries` holds the dimension file entries. All value lists share one index sequence, so a value
    is sampled by picking a random index in its list's range. Typical lists are inlined as an array
    literal; very large ones are joined as a lookup table.
    """
    dimensions = {
        "last names": get_kanji_values(entries, dimension_files.LAST_NAMES),
        "male first names": get_kanji_values(entries, dimension_files.MALE_FIRST_NAMES),
        "female first names": get_kanji_values(
            entries, dimension_files.FEMALE_FIRST_NAMES
        ),
        "categories": get_kanji_values(entries, dimension_files.NEWS_CATEGORIES),
        "places": locations.select(col("name").alias("value")),
    }
    labeled_dfs = (df.withColumn("list", lit(name)) for name, df in dimensions.items())
    values = reduce(DataFrame.union, labeled_dfs)
    resolve_value, ranges = _build_literal_lookup(values) or _build_table_lookup(values)
    if empty_dimensions := [name for name in dimensions if name not in ranges]:
        raise ValueError(f"cannot make users without {' or '.join(empty_dimensions)}")
    now = to_utc(now)
    month_length = day(last_day(make_date(lit(_NON_LEAP_YEAR), "month", lit(1))))
    birth_date = make_date(
        now.year - _random_index(AGES), "month", floor(rand() * month_length) + 1
    )
    male_index = _random_index(ranges["male first names"])
    female_index = _random_index(ranges["female first names"])
    users = (
        _create_row_range(entries.sparkSession, n)
        .select(
            (rand() < 0.5).alias("is_male"), _random_index(range(1, 13)).alias("month")
        )
        .select(
            lit("INSERT").alias("change_type"),
            uuid().alias("id"),
            lit(now.replace(tzinfo=None).isoformat()).alias("timestamp"),
            birth_date.cast("string").alias("date_of_birth"),
            when(col("is_male"), MALE).otherwise(FEMALE).alias("gender"),
            _random_index(ranges["last names"]).alias("last_name_no"),
            when(col("is_male"), male_index)
            .otherwise(female_index)
            .alias("first_name_no"),
            _random_index(ranges["places"]).alias("location_no"),
            _random_index(ranges["categories"]).alias("news_category_no"),
        )
    )
    sampled_cols = ("last_name", "first_name", "location", "news_category")
    return reduce(resolve_value, sampled_cols, users).select(*user_drops.COLUMNS)


def _create_row_range(spark: SparkSession, n: int) -> DataFrame:
    if n < 0:
        raise ValueError(f"cannot make {n} users")
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(n / _MAX_TASK_USERS)
    )
    return spark.range(n, numPartitions=min(num_partitions, n // _MIN_TASK_USERS + 1))


def _build_literal_lookup(values: DataFrame) -> ValueLookup | None:
    rows = values.orderBy("list", "value").limit(_MAX_LITERAL_VALUES + 1).collect()
    if len(rows) > _MAX_LITERAL_VALUES:
        return None
    value_array = constant([row.value for row in rows], "array<string>")
    list_names = [row.list for row in rows]
    offsets = {name: list_names.index(name) for name in set(list_names)}

    def resolve_value(users: DataFrame, name: str) -> DataFrame:
        return users.withColumn(name, value_array[col(f"{name}_no")])

    return resolve_value, {
        name: range(start, start + list_names.count(name))
        for name, start in offsets.items()
    }


def _build_table_lookup(values: DataFrame) -> ValueLookup:
    table = with_row_numbers(values, ["list", "value"], "number")
    size_bytes = F.sum(octet_length("value") + _ROW_OVERHEAD_BYTES)
    list_stats = (
        table.groupBy("list")
        .agg(F.min("number"), F.max("number"), size_bytes)
        .collect()
    )
    if fits_broadcast(table, sum(row[-1] for row in list_stats)):
        table = broadcast(table)

    def resolve_value(users: DataFrame, name: str) -> DataFrame:
        return lookup(
            users,
            table.select("number", "value").toDF(f"{name}_no", name),
            [f"{name}_no"],
        )

    return resolve_value, {
        name: range(first, last + 1) for name, first, last, _ in list_stats
    }


def _random_index(index_range: range) -> Column:
    return floor(rand() * len(index_range)) + index_range.start
