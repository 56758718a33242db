"""Test that approximate queries match exact results within their documented error bounds."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from feedops.operators.cells import MAX_CELLS
from feedops.operators.vector_index import VectorIndex
from feedops.plans.served_reports import find_heavy_hitters
from feedops.queries import (
    news,
    search,
    search_sql,
    served,
    served_sql,
    weather,
    weather_sql,
)
from feedops.queries.news_sql import UPDATE_NEWS_VECTORS
from tests.helpers import records, run_sql, to_sorted_tuples

parametrize_all_datasets = pytest.mark.parametrize(
    "tables", ["sample", "awkward", "empty"]
)


def collect_ranked_hits(rows, key_col, hit_col):
    """Group `(distance, hit)` pairs by key, asserting they are distinct and correctly ranked."""
    hits_by_key = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["distance"], row[hit_col])):
        hits_by_key[row[key_col]].append((row["distance"], row[hit_col]))
        assert row["rank"] == len(hits_by_key[row[key_col]])
    assert all(len(set(pairs)) == len(pairs) for pairs in hits_by_key.values())
    return hits_by_key


@parametrize_all_datasets
def test_approx_neighbors_meet_recall_at_10_threshold(spark, folders, tables):
    articles = records(run_sql(UPDATE_NEWS_VECTORS, folders[tables]))
    index_by_url = {article["url"]: i for i, article in enumerate(articles)}
    vectors = np.array([article["embedding"] for article in articles])
    rows = records(news.news_neighbors_approx(spark, str(folders[tables])))
    neighbors_by_url = collect_ranked_hits(rows, "url", "neighbor_url")

    assert {
        url: len(pairs) for url, pairs in neighbors_by_url.items()
    } == dict.fromkeys(index_by_url, 10)
    true_positives = 0
    for url, pairs in neighbors_by_url.items():
        distances = np.square(vectors - vectors[index_by_url[url]]).sum(axis=1)
        tenth_distance = np.sort(distances)[10]
        for distance, neighbor_url in pairs:
            assert (
                neighbor_url != url
                and abs(distance - distances[index_by_url[neighbor_url]]) < 1e-9
            )
            true_positives += distance <= tenth_distance + 1e-9
    assert true_positives >= 0.85 * len(rows)


@parametrize_all_datasets
def test_approx_recommendations_meet_recall_at_3_threshold(spark, folders, tables):
    exact = records(run_sql(search_sql.STREAM_RECOMMENDATIONS, folders[tables]))
    exact = collect_ranked_hits(exact, "user_id", "url")
    rows = records(search.recommendations_approx(spark, str(folders[tables])))
    approx = collect_ranked_hits(rows, "user_id", "url")

    assert {user: len(approx[user]) for user in approx} == {
        user: len(exact[user]) for user in exact
    }
    true_positives = sum(
        row["distance"] <= exact[row["user_id"]][-1][0] + 1e-9 for row in rows
    )
    assert true_positives >= 0.9 * len(rows)
    recent_urls = run_sql(search_sql.RECOMMENDATION_COVERAGE, folders[tables])[
        "url"
    ].to_pylist()
    assert {row["url"] for row in rows} <= set(recent_urls)

    user_vectors = dict(
        to_sorted_tuples(run_sql(search_sql.CURRENT_USER_VECTORS, folders[tables]))
    )
    article_vectors = dict(
        to_sorted_tuples(
            run_sql(UPDATE_NEWS_VECTORS, folders[tables]).select(["url", "embedding"])
        )
    )
    for row in rows:
        diff = np.subtract(user_vectors[row["user_id"]], article_vectors[row["url"]])
        assert abs(row["distance"] - np.square(diff).sum()) < 1e-9


def test_index_uses_requested_cell_count_and_enforces_maximum(spark):
    items_df = spark.range(200).selectExpr(
        "id AS item_id", "array(sin(id), cos(id)) AS vector"
    )
    index = VectorIndex.build(items_df, cell_count=7)
    assert (len(index.cells), index.sizes.sum()) == (7, 200)
    queries_df = items_df.withColumnRenamed("item_id", "query_id")
    assert [
        index.probes_needed(queries_df, k, recall=1.0, share=1.0) for k in (1, 200)
    ] == [1, 7]
    with pytest.raises(ValueError, match="at most"):
        VectorIndex.build(items_df, cell_count=MAX_CELLS + 1)


@parametrize_all_datasets
def test_reach_is_within_five_percent_or_two_users(spark, folders, tables):
    exact = records(run_sql(served_sql.EXACT_TITLE_COUNTS, folders[tables]))
    rows = records(served.title_reach_approx(spark, str(folders[tables])))
    assert {row["title"]: (row["days"], row["reach"]) for row in rows} == {
        row["title"]: (row["days"], pytest.approx(row["users"], rel=0.05, abs=2))
        for row in exact
    }


@parametrize_all_datasets
def test_heavy_hitters_are_titles_with_at_least_half_a_percent_of_hits(
    spark, folders, tables
):
    exact = records(run_sql(served_sql.EXACT_TITLE_COUNTS, folders[tables]))
    total_hits = sum(row["hits"] for row in exact)
    rows = records(served.title_heavy_hitters(spark, str(folders[tables])))
    assert sorted(tuple(row.values()) for row in rows) == sorted(
        (row["title"], row["hits"], total_hits)
        for row in exact
        if row["hits"] >= 0.005 * total_hits
    )


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1_000
    title = (
        when(bucket < 330, "hot")
        .when(bucket < 335, "just in")
        .when(bucket < 339, "out")
    )
    hits_df = spark.range(0, 200_000, 1, 4).select(
        title.otherwise(F.hex("id")).alias("title")
    )
    actual = {
        row["title"]: row["estimated_hits"]
        for row in records(find_heavy_hitters(hits_df))
    }
    assert actual == pytest.approx({"hot": 66_000, "just in": 1_000}, abs=100)


@parametrize_all_datasets
def test_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, folders, tables
):
    temps_by_day = defaultdict(list)
    for reading in records(run_sql(weather_sql.DAILY_WEATHER, folders[tables])):
        if reading["temp"] is not None and np.isfinite(reading["temp"]):
            temps_by_day[reading["date"]].append(reading["temp"])
    rows = records(weather.weather_quantiles_approx(spark, str(folders[tables])))

    assert {row["date"]: row["readings"] for row in rows} == {
        day: len(temps_by_day[day]) for day in temps_by_day
    }
    for row in rows:
        values = np.array(temps_by_day[row["date"]])
        for name, quantile in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert row[name] in values
            assert np.mean(values < row[name]) <= quantile + 0.01
            assert np.mean(values <= row[name]) >= quantile - 0.01
