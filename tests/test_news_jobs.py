"""Tests for the news table, vector collection and search model, using a few synthetic articles."""

import json
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, inline, length, lit, struct

from feedops import schemas
from feedops.jobs.collection import expire_articles
from feedops.jobs.recommendations import migrate_served_results, publish_search_model
from feedops.models.search_model import SearchModel
from feedops.plans.collection import build_collection
from feedops.plans.served_reports import migrate_results
from feedops.queries.calendar import NOW
from feedops.sources.dataset import Dataset
from feedops.sources.news_feed import parse_responses
from feedops.sources.result_json import explode_served_hits
from feedops.sources.warehouse import Warehouse
from feedops.streaming import news as streams
from feedops.streaming.recommendations import emit_list_changes, update_recommendations
from tests.awkward_tables import write_tables
from tests.crashes import Crash, CrashingWarehouse
from tests.helpers import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    create_temp_dir,
    records,
)


def vector(*leading_values):
    return [*leading_values, *[0.0] * (32 - len(leading_values))]


def article(row_no, url, title, published_at):
    return row_no, NOW, None, None, title, None, url, None, published_at, None


TABLES = {
    "news": [
        article(1, "u/edge", "温泉", "2024-01-12T00:00:00.9Z"),
        article(2, "u/near", '温泉 "宿"', "2024-01-12T09:00:01+09:00"),
        article(3, "u/far", "登山", "2024-01-14T12:00:00Z"),
        article(4, "u/lost", "no vector", "2024-01-14T12:00:00Z"),
    ],
    "title_vectors": [
        ("温泉", vector(1.0)),
        ('温泉 "宿"', vector(0.5)),
        ("登山", vector(0.0, 1.0)),
    ],
    "term_vectors": [("温泉", vector(2.0))],
    "users_cdc_raw": [
        ("INSERT", "reader", "2024-01-01T00:00:00", *[None] * 5, "温泉", NOW, 1)
    ],
}


def create_small_news_dataset(spark) -> Dataset:
    return Dataset(spark, str(write_tables(create_temp_dir(spark), TABLES)))


def publish_and_load_model(dataset: Dataset) -> SearchModel:
    collection_df = build_collection(
        dataset.read("news"), dataset.read("title_vectors")
    )
    model = SearchModel(collection_df, dataset.read("term_vectors"))
    return SearchModel.load(
        dataset.spark, publish_search_model(Warehouse.scratch(dataset.spark), model)
    )


def test_ingest_numbers_new_articles_in_fetch_order_and_rejects_bad_responses(spark):
    def build_response_body(*urls):
        return json.dumps({"articles": [{"url": url} for url in urls]})

    later = NOW + timedelta(hours=1)
    responses = [
        (1, later, build_response_body("u/c", "u/a")),
        (2, NOW, build_response_body("u/b", "u/far", "u/a")),
    ]
    responses += [(3, NOW, '{"articles": ['), (4, NOW, '{"status": "error"}')]
    tables = {**TABLES, "news_responses": responses}
    dataset = Dataset(spark, str(write_tables(create_temp_dir(spark), tables)))
    warehouse = Warehouse.scratch(spark)
    streams.import_news(warehouse, dataset.read("news"))

    metrics = streams.ingest_news(warehouse, dataset.stream("news_responses"))
    assert metrics == {"num_inserted_rows": 3, "rejected_responses": 2}
    inserted_df = (
        warehouse.read("news").filter("row_no > 4").select("row_no", "url", "stored_at")
    )
    assert_same_rows(inserted_df, [(5, "u/b", NOW), (6, "u/a", NOW), (7, "u/c", later)])
    rejected_df = warehouse.read("news_rejects").select("response_id", "status")
    assert_same_rows(rejected_df, [(3, "invalid"), (4, "no_articles")])


def test_collection_ignores_rewritten_rows_and_does_not_reindex_archived_urls(spark):
    dataset = create_small_news_dataset(spark)
    input_dir = create_temp_dir(spark)
    warehouse = Warehouse.scratch(spark)

    def ingest_batch(filename, rows):
        pq.write_table(create_arrow_table(schemas.ARTICLE, rows), input_dir / filename)
        stream_df = spark.readStream.schema(schemas.ARTICLE).parquet(str(input_dir))
        return streams.update_collection(
            warehouse, stream_df, dataset.read("title_vectors")
        )

    assert ingest_batch("first.parquet", TABLES["news"]) == {
        "indexed_rows": 3,
        "rejected_rows": 1,
    }
    expire_articles(warehouse, NOW)
    rewritten_row = article(4, "u/lost", "登山", "2024-01-14T12:00:00Z")
    archived_url_row = article(5, "u/edge", "登山", "2024-01-14T12:00:00Z")
    assert ingest_batch("second.parquet", [rewritten_row, archived_url_row]) == {
        "indexed_rows": 0,
        "rejected_rows": 1,
    }


def test_expiry_recovers_from_crash_without_data_loss_or_duplicates(spark):
    dataset = create_small_news_dataset(spark)
    warehouse = Warehouse.scratch(spark)
    streams.update_collection(
        warehouse, dataset.stream("news"), dataset.read("title_vectors")
    )

    def assert_stored_urls(active, archived):
        for table, urls in (
            ("news_vectors", active),
            ("news_vectors_archive", archived),
        ):
            assert_same_rows(
                warehouse.read(table).select("url"), [(url,) for url in urls]
            )

    with pytest.raises(Crash):
        expire_articles(CrashingWarehouse(warehouse, writes=1), NOW)
    expire_articles(warehouse, NOW + timedelta(days=1))
    assert_stored_urls(["u/far"], ["u/edge", "u/near"])
    expire_articles(warehouse, NOW + timedelta(days=9))
    assert_stored_urls([], ["u/edge", "u/far", "u/near"])


def test_recommendations_expire_without_input_and_articles_update_only_affected_searches(
    spark,
):
    source = Dataset(spark, str(create_temp_dir(spark)))
    warehouse = Warehouse.scratch(spark)
    vectors = [("温泉", vector(1.0)), ("登山", vector(0.0, 1.0))]
    vectors = [
        create_df(spark, schemas.INPUTS[f"{kind}_vectors"], vectors)
        for kind in ("title", "term")
    ]
    users = [
        ("INSERT", topic, "2024-01-01T00:00:00", *[None] * 5, topic)
        for topic in ("温泉", "登山")
    ]
    changes = [(*user, NOW, line_no) for line_no, user in enumerate(users)]
    source.deliver("users_cdc_raw", create_df(spark, schemas.RAW_CHANGE, changes))

    def run_batch(now, *articles):
        if articles:
            source.deliver("news", create_df(spark, schemas.ARTICLE, articles))
        input_streams = source.stream("users_cdc_raw"), source.stream("news")
        changed_searches = update_recommendations(
            warehouse, *input_streams, *vectors, now
        )["changed_searches"]
        with pytest.raises(Crash):
            emit_list_changes(CrashingWarehouse(warehouse), now)
        emit_list_changes(warehouse, now + timedelta(hours=1))
        return changed_searches

    def make_article(row_no, title, day):
        return article(row_no, f"u/{row_no}", title, f"2024-01-{day}T12:00:00Z")

    first_batch = [make_article(row_no, "温泉", 14) for row_no in (1, 2, 3)]
    first_batch += [
        make_article(5, "登山", 12),
        make_article(6, "登山", 14),
        make_article(7, "登山", 14),
    ]
    later = NOW + timedelta(hours=2)
    next_day = NOW + timedelta(days=1)
    assert [
        run_batch(NOW, *first_batch),
        run_batch(later, make_article(60, "登山", 14)),
        run_batch(next_day),
    ] == [2, 1, 1]

    recommendations_df = (
        warehouse.read("live_recommendations")
        .filter("user_id = '登山'")
        .select("rank", "url")
    )
    assert_same_rows(recommendations_df, [(1, "u/6"), (2, "u/60"), (3, "u/7")])
    rank_changes = [
        (later, "u/60", None, 3),
        (later, "u/7", 3, None),
        (next_day, "u/5", 1, None),
    ]
    rank_changes += [
        (next_day, "u/6", 2, 1),
        (next_day, "u/60", 3, 2),
        (next_day, "u/7", None, 3),
    ]
    feed_df = warehouse.read("recommendation_feed")
    assert_same_rows(feed_df.filter(col("run_at") > NOW).drop("user_id"), rank_changes)
    assert feed_df.count() == 2 * 3 + len(rank_changes)


def test_article_is_indexed_when_its_vector_arrives_with_custom_dimensions(spark):
    dataset = create_small_news_dataset(spark)
    warehouse = Warehouse.scratch(spark)

    def index_and_get_urls(*titles):
        vectors_df = create_df(
            spark,
            schemas.INPUTS["title_vectors"],
            [(title, [0.5] * 384) for title in titles],
        )
        streams.update_collection(
            warehouse, dataset.stream("news"), vectors_df, dimensions=384
        )
        return sorted(row["url"] for row in records(warehouse.read("news_vectors")))

    assert index_and_get_urls("登山") == ["u/far"]
    assert (
        index_and_get_urls("登山", "no vector")
        == index_and_get_urls("登山", "no vector")
        == ["u/far", "u/lost"]
    )


def test_response_with_very_long_field_keeps_all_articles(plain):
    body = expr(
        """'{"articles": [{"content": "' || repeat('x', id) || '"}, {"content": "b"}]}'"""
    )
    responses_df = plain.range(25_000_000, 25_000_001).withColumn("body", body)
    parsed_df = parse_responses(responses_df).select("status", inline("articles"))
    assert_same_rows(
        parsed_df.select("status", length("content")), [("ok", 1), ("ok", 25_000_000)]
    )


def test_search_model_returns_non_null_json(spark):
    queries_df = create_df(
        spark, "query string", [("温泉 unknown",), ("unknown",), (None,)]
    )
    results_df = publish_and_load_model(create_small_news_dataset(spark)).answer(
        queries_df, "query", NOW
    )
    results_by_query = {
        row["query"]: (row["result"], row["hit_urls"]) for row in records(results_df)
    }

    assert results_by_query["unknown"] == results_by_query[None] == ("[]", [])
    result_json, urls = results_by_query["温泉 unknown"]
    assert urls == ["u/near", "u/far"] and "登山" in result_json
    hits = json.loads(result_json)
    assert {tuple(hit) for hit in hits} == {("id", "title", "publishedAt", "distance")}
    assert [tuple(hit.values()) for hit in hits] == [
        ("u/near", '温泉 "宿"', "2024-01-12T00:00:01", 0.25),
        ("u/far", "登山", "2024-01-14T12:00:00", 2.0),
    ]


def test_search_model_accepts_overrides_and_structs_and_rejects_invalid_types(spark):
    model = publish_and_load_model(create_small_news_dataset(spark))
    queries_df = create_df(spark, "query string, number int", [("温泉", 1)])
    results_df = model.answer(
        queries_df, struct("number", "query"), NOW, n=1, n_days_ago=30
    )
    assert_same_rows(results_df.select("hit_urls"), [(["u/edge"],)])
    for invalid_input in (
        "number",
        struct("number"),
        struct(col("number").alias("query")),
    ):
        with pytest.raises(TypeError, match="expected text"):
            model.answer(queries_df, invalid_input, NOW)


def test_migration_aligns_parallel_arrays_in_legacy_format(spark):
    legacy_result = {
        "ids": [["u/1"], ["u/2"]],
        "documents": [["温泉", None, "c"]],
        "metadatas": [[{"publishedAt": 1705276801}, None]],
        "distances": [[0.25]],
    }
    served_df = create_df(
        spark,
        schemas.INPUTS["served_results"],
        [("a", NOW.date(), json.dumps(legacy_result))],
    )
    (row,) = records(migrate_results(served_df))
    assert (row["status"], row["hit_urls"]) == ("converted", ["u/1", "u/2", None])
    assert "温泉" in row["result"]
    assert json.loads(row["result"]) == [
        {
            "id": "u/1",
            "title": "温泉",
            "publishedAt": "2024-01-15T00:00:01",
            "distance": 0.25,
        },
        {"id": "u/2", "title": None, "publishedAt": None, "distance": None},
        {"id": None, "title": "c", "publishedAt": None, "distance": None},
    ]


def test_migration_preserves_hits_and_unconverted_results_and_is_idempotent(
    spark, awkward
):
    served_df = Dataset(spark, str(awkward)).read("served_results")
    warehouse = Warehouse.scratch(spark)
    counts = migrate_served_results(warehouse, served_df)
    migrated_df = warehouse.read("served_results_migrated")
    results_df = migrated_df.select(served_df.columns)

    assert min(counts.values()) > 0 and sum(counts.values()) == served_df.count()
    assert_same_rows(
        explode_served_hits(results_df),
        explode_served_hits(served_df).withColumn("shape", lit("new")),
    )
    assert_same_rows(migrate_results(results_df).select(served_df.columns), results_df)
    unconverted_df = migrated_df.filter("status != 'converted'").select(
        served_df.columns
    )
    assert unconverted_df.exceptAll(served_df).isEmpty()
    for row in records(migrated_df):
        is_valid = row["status"] != "invalid"
        expected_urls = (
            [hit.get("id") for hit in json.loads(row["result"])] if is_valid else None
        )
        assert row["hit_urls"] == expected_urls
