"""Test that updating most recommendation lists avoids repeated shuffles. All rows are synthetic."""

from feedops import schemas
from feedops.queries.calendar import NOW
from feedops.sources.dataset import Dataset
from feedops.sources.warehouse import Warehouse
from feedops.streaming.recommendations import emit_list_changes, update_recommendations
from tests.costs import collect_stage_metrics
from tests.helpers import (
    assert_same_rows,
    create_df,
    create_temp_dir,
    create_session_with_options,
)
from tests.test_answer_costs import create_term_vectors
from tests.test_news_jobs import vector
from tests.test_storage_costs import changes


def test_users_and_previous_recommendations_are_each_shuffled_once(spark):
    spark = create_session_with_options(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    )
    dataset = Dataset(spark, str(create_temp_dir(spark)))
    warehouse = Warehouse.scratch(spark)
    title_vectors = [("far", vector(3.0)), ("near", vector(1.0))]
    vector_dfs = create_df(
        spark, schemas.INPUTS["title_vectors"], title_vectors
    ), create_term_vectors(spark, ["gender"])

    def add_article(row_no: int, title: str) -> None:
        row = (row_no, NOW, None, None, title, None, title, None, NOW.isoformat(), None)
        dataset.deliver("news", create_df(spark, schemas.ARTICLE, [row]))
        sources = dataset.stream("users_cdc_raw"), dataset.stream("news")
        update_recommendations(warehouse, *sources, *vector_dfs, NOW)

    dataset.deliver("users_cdc_raw", changes(spark, 1_000))
    add_article(1, "far")
    emit_list_changes(warehouse, NOW)
    add_article(2, "near")
    assert (
        collect_stage_metrics(
            spark, lambda: emit_list_changes(warehouse, NOW)
        ).shuffled_rows
        < 2_000
    )
    assert emit_list_changes(warehouse, NOW) == {"emitted_rows": 0, "changed_lists": 0}
    rank_changes_df = (
        warehouse.read("recommendation_feed")
        .groupBy("url", "old_rank", "new_rank")
        .count()
    )
    assert_same_rows(
        rank_changes_df,
        [("far", None, 1, 900), ("far", 1, 2, 900), ("near", None, 1, 900)],
    )
