"""Tests for per-key selection, skew-safe joins, order statistics and data quality rules."""

import random
import statistics

import pytest
from pyspark.sql.functions import col, desc, when

from feedops import settings
from feedops.operators import quality
from feedops.operators.keyed import (
    Measured,
    lookup,
    prefilter_by_batch_keys,
    filter_by_batch_keys,
    top_per_key,
)
from feedops.operators.ranking import median_per_key, with_row_numbers
from tests.helpers import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    create_session_with_options,
)


def test_top_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 100, 1, 4).withColumn("key", col("id") % 2)
    top_df = top_per_key(df, ["key"], [desc("id")], 2)
    assert_same_rows(top_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])
    assert "Partial" in get_physical_plan(top_df).split("Exchange")[1]


def test_lookup_allows_skew_join_optimization_with_aggregated_input(spark):
    options = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    skewed_key = when(col("id") % 10 > 0, 0).otherwise(col("id"))
    df = (
        create_session_with_options(spark, options)
        .range(0, 20_000, 1, 8)
        .withColumn("key", skewed_key)
    )
    joined_df = lookup(df, df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 20_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_lookup_matches_null_keys_only_when_enabled(spark):
    df = create_df(spark, "key int", [(1,), (None,)])
    lookup_df = create_df(
        spark, "key bigint, value string", [(1, "one"), (None, "none")]
    )
    assert_same_rows(lookup(df, lookup_df, ["key"]), [(1, "one"), (None, None)])
    assert_same_rows(
        lookup(df, lookup_df, ["key"], match_nulls=True), [(1, "one"), (None, "none")]
    )


def test_batch_is_broadcast_only_within_size_limit(spark, as_if_large):
    assert_same_rows(
        prefilter_by_batch_keys(spark.range(5), spark.range(3, 9), "id"), [(3,), (4,)]
    )

    target_df = as_if_large.range(5)
    batch_df = as_if_large.range(3, 9)
    assert_same_rows(filter_by_batch_keys(target_df, batch_df, "id", 6), [(3,), (4,)])
    prefiltered_df = prefilter_by_batch_keys(target_df, batch_df, "id")
    assert prefiltered_df.count() == 5
    assert "Broadcast" not in get_physical_plan(prefiltered_df)


def test_computed_table_is_broadcast_only_within_size_limit(spark):
    options = {
        settings.BROADCAST_BYTES.key: 1_000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    spark = create_session_with_options(spark, options)
    for num_rows, is_broadcast in ((50, True), (500, False)):
        lookup_df = Measured.of(spark.range(num_rows)).broadcast_if_small()
        assert (
            "Broadcast" in get_physical_plan(lookup(spark.range(9), lookup_df, ["id"]))
        ) == is_broadcast


def test_rows_are_numbered_across_partitions(as_if_large):
    numbered_df = with_row_numbers(as_if_large.range(500), [desc("id")], "number")
    assert_same_rows(numbered_df, [(value, 500 - value) for value in range(500)])


@pytest.mark.parametrize("is_large", [False, True])
def test_medians_are_exact(spark, as_if_large, is_large):
    rng = random.Random(0)
    group_sizes = {"one": 1, "two": 2, "odd": 101, None: 200}
    groups = {key: rng.choices(range(40), k=size) for key, size in group_sizes.items()}
    groups["copies"] = [7] * 90 + [1, 9]
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    rows = create_df(as_if_large if is_large else spark, "key string, value int", rows)
    expected = [
        (key, statistics.median(values), len(values)) for key, values in groups.items()
    ]
    assert_same_rows(median_per_key(rows, ["key"], "value"), expected)


def test_quality_rule_evaluating_to_null_counts_as_failure(spark):
    df = create_df(spark, "value int", [(2,), (3,), (-2,), (None,)])
    rules = {"positive": col("value") > 0, "even": col("value") % 2 == 0}
    valid_df, metrics = quality.apply_expectations(df, rules)
    assert_same_rows(valid_df, [(2,)])
    assert metrics.get == {
        "positive_passed": 2,
        "positive_failed": 2,
        "even_passed": 2,
        "even_failed": 2,
        "kept_rows": 1,
        "dropped_rows": 3,
    }
    reasons_df = df.withColumn("reason", quality.first_violation(rules))
    assert_same_rows(
        reasons_df, [(2, None), (3, "even"), (-2, "positive"), (None, "positive")]
    )
