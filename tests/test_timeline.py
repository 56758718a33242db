"""Tests that Timeline windows match a Python reference and split hot keys across tasks."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from feedops.operators.timeline import Neighbor, Running, Timeline
from tests.helpers import assert_same_rows, create_df, get_physical_plan

COLUMNS = "key string, at int, value bigint"


def generate_skewed_rows():
    rng = random.Random(0)
    keys = ["hot"] * 120 + [None] * 50 + [f"key-{i % 30}" for i in range(70)]
    return [(key, at, rng.choice([None, -3, 0, 5, 8])) for at, key in enumerate(keys)]


def compute_reference_timeline(rows):
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1])), lambda r: r[0]
    ):
        group = list(group)
        values = [None, *(row[2] for row in group), None]
        for position, row in enumerate(group, 1):
            prefix = [value for value in values[: position + 1] if value is not None]
            suffix = [value for value in values[position:] if value is not None]
            total = sum(prefix) if prefix else None
            yield *row, values[position - 1], values[position + 1], total, min(
                suffix, default=None
            )


def create_skewed_df(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1_000)
    return spark.range(0, 60_000, 1, 4).select(key.alias("key"), col("id").alias("at"))


@pytest.mark.parametrize("slice_rows, identity", [(3, []), (20, ["at"]), (1_000, [])])
def test_results_match_reference_regardless_of_slice_boundaries(
    spark, slice_rows, identity
):
    df = create_df(spark, COLUMNS, generate_skewed_rows())
    timeline = Timeline.fit(df, ["key"], ["at"], identity, slice_rows)
    window_columns = {
        "previous": Neighbor.previous("value"),
        "next": Neighbor.next("value"),
        "total": Running.sum("value"),
        "least_to_come": Running.min("value").in_reverse(),
    }
    assert timeline.has_hot_keys == (slice_rows < 120)
    assert_same_rows(
        timeline.with_columns(df, window_columns),
        list(compute_reference_timeline(generate_skewed_rows())),
    )


def test_hot_key_is_split_into_small_window_partitions(spark):
    df = create_skewed_df(spark)
    timeline = Timeline.fit(df, ["key"], ["at"], slice_rows=1_000)
    sizes = timeline.cluster(df).groupBy(*timeline.group).count()
    assert sizes.agg(F.max("count")).first()[0] < 2_500


def test_chained_windows_share_one_shuffle_without_hot_keys(spark):
    df = create_skewed_df(spark)
    timeline = Timeline.fit(df, ["key"], ["at"], slice_rows=100_000)
    chained = timeline.with_next(
        timeline.with_previous(df, "before", "at"), "after", "before"
    )
    assert get_physical_plan(chained).count("Exchange") == 1


def test_heavily_duplicated_rows_are_not_shuffled_before_aggregation(spark):
    df = create_skewed_df(spark).withColumn("at", lit(7))
    timeline = Timeline.fit(df, ["key"], ["at"], slice_rows=1_000)
    assert "Exchange" not in get_physical_plan(timeline.cluster(df))
