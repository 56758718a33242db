"""Test that batch search runs once per distinct set of terms. All articles are synthetic."""

from functools import partial

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    pmod,
    sha2,
    when,
    xxhash64,
)

from feedops import schemas
from feedops.functions.times import to_epoch_seconds
from feedops.models.search_model import SearchModel
from feedops.plans.query_vectors import add_query_ids
from feedops.queries.calendar import NOW
from feedops.sources.warehouse import Warehouse
from tests.costs import collect_stage_metrics
from tests.helpers import assert_same_rows, create_df
from tests.test_news_jobs import vector


def create_term_vectors(spark, terms):
    return create_df(
        spark, schemas.INPUTS["term_vectors"], [(term, vector(1.0)) for term in terms]
    )


@pytest.mark.parametrize("count", [3, 3_000], ids=["constant", "joined"])
def test_query_id_is_built_from_known_terms(spark, count):
    terms_df = create_term_vectors(spark, ["", *(f"t{i}" for i in range(count))])
    expected = [
        ("t2  x t1 t2", "t1 t2 t2"),
        ("t0", "t0"),
        ("t0", "t0"),
        ("x", None),
        (None, None),
    ]
    df = create_df(spark, "text string, search string", expected).drop("search")
    assert_same_rows(add_query_ids(df, col("text"), "search", terms_df), expected)


def test_queries_differing_only_in_unknown_terms_are_not_shuffled(spark):
    articles = [("u", "a title", to_epoch_seconds(NOW), vector(1.0), 1, NOW)]
    model = SearchModel(
        create_df(spark, schemas.COLLECTION_ENTRY, articles),
        create_term_vectors(spark, ["rain"]),
    )
    queries_df = spark.range(5_000).select(
        format_string("rain place-%d", "id").alias("query")
    )

    def run_search() -> None:
        assert_same_rows(
            model.answer(queries_df, "query", NOW).select("hit_urls"),
            [(["u"],)] * 5_000,
        )

    assert collect_stage_metrics(spark, run_search).shuffled_rows < 200


def test_published_table_dictionary_encodes_repeated_long_values(spark):
    value_id = when(col("id") % 2 == 0, pmod(xxhash64("id"), 4_000)).otherwise(0)
    value = concat(
        *[sha2(concat_ws("-", value_id, lit(part)), 512) for part in range(5)]
    )
    df = spark.range(0, 80_000, 1, 1)
    warehouse = Warehouse.scratch(spark)
    publish = partial(warehouse.publish, "lists", df.select(value.alias("result")))
    # Retry because Parquet's dictionary size setting is shared across the JVM: another test
    # opening a file concurrently can reset it.
    assert any(
        collect_stage_metrics(spark, publish).written_bytes < 4_000 * 640
        for _ in range(5)
    )
