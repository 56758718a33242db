"""Splitting a stream's input into batches and crashing on each must not change its final table."""

from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedops.plans.user_changes import typed
from feedops.queries import news_sql, search_sql, served_sql, users_sql, weather_sql
from feedops.queries.calendar import NOW
from feedops.sources.dataset import Dataset
from feedops.sources.warehouse import Warehouse
from feedops.streaming import news, recommendations, served, users, weather
from tests.crashes import CrashingWarehouse
from tests.helpers import assert_same_rows, create_temp_dir, run_sql

PARTS = 3
DROP_ORDER_BY_TABLE = {"users_cdc_raw": ["dropped_at"]}
PULL_ORDER_COLUMNS = ["fetched_at", "response_id"]


@dataclass(frozen=True)
class StreamCase:
    """A streaming job under test, with its input ordering, output table and reference SQL.

    The job reads the batches received so far from `delivered` and complete tables from `whole`.
    """

    run: Callable[[Warehouse, Dataset, Dataset], dict]
    orders: dict[str, list[str]]
    table: str
    expected: str
    prepare: Callable[[Warehouse, Dataset], object] = lambda warehouse, whole: None


def changes(delivered):
    return typed(delivered.stream("users_cdc_raw"))


def follow_both(warehouse, delivered, whole):
    input_streams = delivered.stream("users_cdc_raw"), delivered.stream("news")
    vector_dfs = whole.read("title_vectors"), whole.read("term_vectors")
    return recommendations.update_recommendations(
        warehouse, *input_streams, *vector_dfs, NOW
    )


STREAM_CASES = [
    StreamCase(
        follow_both,
        {**DROP_ORDER_BY_TABLE, "news": ["row_no"]},
        "live_recommendations",
        search_sql.STREAM_RECOMMENDATIONS,
    ),
    StreamCase(
        lambda warehouse, delivered, _: users.clean_changes(
            warehouse, delivered.stream("users_cdc_raw")
        ),
        DROP_ORDER_BY_TABLE,
        "users_cdc_clean",
        users_sql.USERS_CDC_CLEAN,
    ),
    StreamCase(
        lambda warehouse, delivered, _: users.update_users(
            warehouse, changes(delivered)
        ),
        {"users_cdc_raw": ["line_no"]},
        "users",
        users_sql.USERS_SCD1,
    ),
    StreamCase(
        lambda warehouse, delivered, _: users.update_history(
            warehouse, changes(delivered), NOW
        ),
        {"users_cdc_raw": ["line_no"]},
        "users_anonymized",
        users_sql.USERS_ANONYMIZED_SCD2,
    ),
    StreamCase(
        lambda warehouse, delivered, _: users.emit_change_feed(
            warehouse, changes(delivered)
        ),
        DROP_ORDER_BY_TABLE,
        "users_change_feed",
        users_sql.STREAM_USERS_CHANGE_FEED,
    ),
    StreamCase(
        lambda warehouse, delivered, _: users.update_segments(
            warehouse, changes(delivered)
        ),
        DROP_ORDER_BY_TABLE,
        "user_segments",
        users_sql.STREAM_USER_SEGMENTS,
    ),
    StreamCase(
        lambda warehouse, delivered, _: weather.ingest_weather(
            warehouse, delivered.stream("weather_responses")
        ),
        {"weather_responses": PULL_ORDER_COLUMNS},
        "weather",
        weather_sql.INGEST_WEATHER,
        prepare=lambda warehouse, whole: weather.import_weather(
            warehouse, whole.read("weather")
        ),
    ),
    StreamCase(
        lambda warehouse, delivered, _: weather.update_daily_summary(
            warehouse, delivered.stream("weather_responses")
        ),
        {"weather_responses": ["response_id"]},
        "weather_daily_stats",
        weather_sql.STREAM_WEATHER_DAILY_STATS,
    ),
    StreamCase(
        lambda warehouse, delivered, _: news.ingest_news(
            warehouse, delivered.stream("news_responses")
        ),
        {"news_responses": PULL_ORDER_COLUMNS},
        "news",
        news_sql.INGEST_NEWS,
        prepare=lambda warehouse, whole: news.import_news(
            warehouse, whole.read("news")
        ),
    ),
    StreamCase(
        lambda warehouse, delivered, whole: news.emit_first_seen(
            warehouse, delivered.stream("news_responses"), whole.read("news")
        ),
        {"news_responses": ["response_id"]},
        "news_first_seen",
        news_sql.STREAM_NEWS_FIRST_SEEN,
    ),
    StreamCase(
        lambda warehouse, delivered, whole: news.update_collection(
            warehouse, delivered.stream("news"), whole.read("title_vectors")
        ),
        {"news": ["row_no"]},
        "news_vectors",
        news_sql.UPDATE_NEWS_VECTORS,
    ),
    StreamCase(
        lambda warehouse, delivered, _: served.update_title_counts(
            warehouse, delivered.stream("served_results")
        ),
        {"served_results": ["user_id"]},
        "rolling_title_counts",
        served_sql.STREAM_TITLE_POPULARITY,
    ),
]


def deliver(
    source_path: Path, target_dir: Path, order_by: list[str], batch_index: int
) -> None:
    """Write one of a table's `PARTS` batches. Rows with equal `order_by` values share a batch."""
    table = pq.read_table(source_path)
    sort_keys = list(zip(*table.select(order_by).to_pydict().values()))
    ranks = {key: rank for rank, key in enumerate(sorted(set(sort_keys)))}
    batch_mask = [ranks[key] * PARTS // len(ranks) == batch_index for key in sort_keys]
    target_dir.mkdir(exist_ok=True)
    pq.write_table(table.filter(batch_mask), target_dir / f"part-{batch_index}.parquet")


@pytest.mark.parametrize("stream", STREAM_CASES, ids=lambda stream: stream.table)
def test_batching_and_crashes_do_not_change_result(spark, awkward, stream):
    warehouse = Warehouse.scratch(spark)
    input_dir = create_temp_dir(spark)
    datasets = Dataset(spark, str(input_dir)), Dataset(spark, str(awkward))
    stream.prepare(warehouse, datasets[1])
    for batch_index in range(PARTS):
        for table, order_by in stream.orders.items():
            deliver(
                awkward / f"{table}.parquet",
                input_dir / f"{table}.parquet",
                order_by,
                batch_index,
            )
        is_last = batch_index == PARTS - 1
        crashing_warehouse = (
            CrashingWarehouse(warehouse, 1) if is_last else CrashingWarehouse(warehouse)
        )
        with pytest.raises(StreamingQueryException, match="Crash"):
            stream.run(crashing_warehouse, *datasets)
        assert stream.run(warehouse, *datasets)

    assert not stream.run(warehouse, *datasets)
    expected = run_sql(stream.expected, awkward)
    assert_same_rows(
        warehouse.read(stream.table).select(expected.column_names), expected
    )
