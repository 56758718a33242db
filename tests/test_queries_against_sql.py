"""Every deterministic query must match its independent SQL reference implementation."""

import pytest

from feedops.queries import (
    daily_run_sql,
    news_sql,
    search_sql,
    served_sql,
    users_sql,
    weather_sql,
)
from feedops.queries.catalog import QUERIES
from tests.helpers import assert_same_rows, run_sql
from tests.plan_guard import assert_scalable_plan

REFERENCE_QUERIES = {
    name: getattr(module, name.upper())
    for module in (
        daily_run_sql,
        users_sql,
        weather_sql,
        news_sql,
        search_sql,
        served_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
} | {
    "news_search_model": search_sql.SEARCH_MODEL_HIT_URLS,
    "news_recommendations": search_sql.HISTORY_HIT_URLS,
    "user_news_recommendations": search_sql.CURRENT_USER_HIT_URLS,
}

# Whitespace and number formatting can vary; the search model tests cover these columns' content.
JSON_COLUMNS = ("result", "recommendations")

parametrize_all_queries = pytest.mark.parametrize("name", REFERENCE_QUERIES)


def assert_matches_reference_sql(spark, name, data_dir):
    result_df = QUERIES[name](spark, str(data_dir)).drop(*JSON_COLUMNS)
    assert_same_rows(
        assert_scalable_plan(result_df), run_sql(REFERENCE_QUERIES[name], data_dir)
    )


@parametrize_all_queries
def test_matches_sql_on_sample_tables(spark, sample, name):
    assert_matches_reference_sql(spark, name, sample)


@parametrize_all_queries
def test_matches_sql_on_edge_case_tables_in_plain_session(plain, awkward, name):
    assert_matches_reference_sql(plain, name, awkward)


@parametrize_all_queries
def test_matches_sql_on_large_data_code_paths(as_if_large, awkward, name):
    assert_matches_reference_sql(as_if_large, name, awkward)


@parametrize_all_queries
def test_matches_sql_on_empty_tables(spark, empty, name):
    assert_matches_reference_sql(spark, name, empty)
