"""Check physical plans for performance problems that would only appear on large data."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from feedops.operators.nearest import find_nearest_neighbors
from feedops.plans.served_reports import find_heavy_hitters
from feedops.plans.synthetic_users import generate_synthetic_users
from feedops.plans.weather_stats import with_tokyo_date
from feedops.queries.calendar import NOW
from feedops.sources.dataset import Dataset
from feedops.sources.weather_feed import get_covered_days, explode_hourly_rows
from tests.helpers import assert_same_rows, create_df, get_physical_plan
from tests.test_news_jobs import vector
from tests.test_user_jobs import create_dimension_dfs


def test_plan_guard_checks_checkpoints_and_writes(spark):
    cross_joined_df = spark.range(3).crossJoin(spark.range(3).toDF("other"))
    for action in (cross_joined_df.checkpoint, lambda: cross_joined_df.write):
        with pytest.raises(AssertionError):
            action()


def test_large_k_for_one_query_preserves_map_side_limit_for_others(spark):
    points = [(i, [float(i)]) for i in range(5)]
    queries_df = create_df(spark, "query_id int, vector array<float>", points[:2])
    items_df = create_df(spark, "item_id int, vector array<float>", points)
    neighbors_df = find_nearest_neighbors(
        queries_df, items_df, col("query_id") * 5_000 + 2
    )
    assert "row_number(), 2, Partial" in get_physical_plan(neighbors_df)
    assert neighbors_df.count() == 2 + 5


def test_title_sketches_are_merged_per_shard_before_final_merge(as_if_large):
    heavy_hitters_df = find_heavy_hitters(
        as_if_large.range(0, 2, 1, 4).select(F.hex("id").alias("title"))
    )
    plan = get_physical_plan(heavy_hitters_df)
    assert (
        "SinglePartition" not in plan and plan.count("Exchange hashpartitioning") == 2
    )
    assert_same_rows(heavy_hitters_df, [("0", 1, 2), ("1", 1, 2)])


@pytest.mark.parametrize("count, is_joined", [(2, False), (25_000, True)])
def test_synthetic_users_use_join_only_for_large_dimensions(spark, count, is_joined):
    locations = [f"町{i}" for i in range(count)]
    users_df = generate_synthetic_users(
        *create_dimension_dfs(spark, locations), 50, NOW
    )
    assert ("Join" in get_physical_plan(users_df)) == is_joined
    assert users_df.dropna().filter(col("location").startswith("町")).count() == 50


def test_covered_days_are_computed_without_exploding_hourly_rows(spark, awkward):
    responses_df = Dataset(spark, str(awkward)).read("weather_responses")
    scaled_columns = {"interval_seconds": expr("interval_seconds * 100")}
    scaled_columns["time_end"] = expr("time_start + (time_end - time_start) * 100")
    responses_df = responses_df.union(responses_df.withColumns(scaled_columns))
    days_df = get_covered_days(responses_df)
    assert "arrays_zip" not in get_physical_plan(days_df)
    assert_same_rows(
        days_df.distinct(),
        with_tokyo_date(explode_hourly_rows(responses_df))[days_df.columns].distinct(),
    )
