"""Trained models must beat their baselines on held-out rows without leaking future data."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql.functions import col, when

from feedops.jobs import collection, training
from feedops.models import deletion_risk, temperature
from feedops.models.projection import Projection
from feedops.plans.collection import build_collection
from feedops.plans.user_changes import get_applicable_changes
from feedops.queries import news, news_sql, users, users_sql, weather, weather_sql
from feedops.queries.calendar import DELETION_RISK_CUTOFF, TRAINING_CUTOFF
from feedops.sources.dataset import Dataset
from feedops.sources.warehouse import Warehouse
from tests.helpers import assert_same_rows, records, run_sql

parametrize_all_datasets = pytest.mark.parametrize(
    "tables", ["sample", "awkward", "empty"]
)
parametrize_non_empty_datasets = pytest.mark.parametrize(
    "tables", ["sample", "awkward"]
)


def values(table, column):
    return np.array(table[column].to_pylist())


def collect_with_embeddings(result_df, data_dir):
    """Collect a result with one row per article and the matching embeddings, both sorted by URL."""
    rows = result_df.toArrow().sort_by("url")
    articles = run_sql(news_sql.UPDATE_NEWS_VECTORS, data_dir).sort_by("url")
    assert rows["url"].to_pylist() == articles["url"].to_pylist()
    return rows, values(articles, "embedding")


@parametrize_non_empty_datasets
def test_topic_clusters_are_compact_and_centroids_match_member_means(
    spark, folders, tables
):
    result_df = news.vector_index_training(spark, str(folders[tables]))
    rows, vectors = collect_with_embeddings(result_df, folders[tables])
    cell_ids, labels = np.unique(values(rows, "cell"), return_inverse=True)
    centroids = np.array(
        [vectors[labels == label].mean(axis=0) for label in range(len(cell_ids))]
    )
    distances = np.square(vectors[:, None] - centroids).sum(axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]

    assert set(cell_ids) <= set(range(32))
    assert values(rows, "distance") == pytest.approx(assigned_distances, abs=1e-9)
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.7 * np.square(vectors - vectors.mean(axis=0)).sum()
    )


@parametrize_non_empty_datasets
def test_compression_achieves_optimal_reconstruction_error(spark, folders, tables):
    result_df = news.vector_compression(spark, str(folders[tables]))
    rows, vectors = collect_with_embeddings(result_df, folders[tables])
    centred = vectors - vectors.mean(axis=0)
    reduced = values(rows, "reduced")
    residuals = np.square(centred).sum(axis=1) - np.square(reduced).sum(axis=1)
    optimal_error = np.square(np.linalg.svd(centred, compute_uv=False)[16:]).sum()

    assert reduced.shape == (len(vectors), 16)
    assert values(rows, "residual") == pytest.approx(residuals, abs=1e-9)
    assert residuals.sum() == pytest.approx(optimal_error, abs=1e-6)


@pytest.mark.parametrize("query", [news.vector_index_training, news.vector_compression])
def test_empty_collection_returns_no_rows(spark, empty, query):
    assert query(spark, str(empty)).isEmpty()


def test_saved_projection_reproduces_reduced_article_vectors(spark, awkward):
    dataset = Dataset(spark, str(awkward))
    warehouse = Warehouse.scratch(spark)
    articles_df = build_collection(dataset.read("news"), dataset.read("title_vectors"))
    projection = Projection.load(
        spark, collection.compress_vectors(warehouse, articles_df)
    )
    reduced_df = articles_df.select(
        "url", projection.apply("embedding").reduced.alias("reduced")
    )
    assert_same_rows(
        reduced_df, warehouse.read("news_vectors_reduced").select("url", "reduced")
    )


@parametrize_all_datasets
def test_title_encoder_beats_mean_vector_baseline_on_held_out_titles(
    spark, folders, tables
):
    titles = records(run_sql(news_sql.ENCODER_TITLES, folders[tables]))
    held_out = {
        row["title"]: row["embedding"] for row in titles if not row["is_training"]
    }
    rows = records(news.title_encoder_training(spark, str(folders[tables])))

    def cosine_similarity(left, right):
        if right is None or not any(right):
            return None
        return np.dot(left, right) / np.linalg.norm(left) / np.linalg.norm(right)

    assert sorted(row["title"] for row in rows) == sorted(held_out)
    for row in rows:
        assert len(row["predicted"]) == 32 and np.linalg.norm(
            row["predicted"]
        ) == pytest.approx(1)
        assert row["cosine"] == pytest.approx(
            cosine_similarity(row["predicted"], held_out[row["title"]])
        )
    if tables == "sample":
        mean_vector = np.mean(
            [row["embedding"] for row in titles if row["is_training"]], axis=0
        )
        scored = [row for row in rows if row["cosine"] is not None]
        gains = [
            row["cosine"] - cosine_similarity(mean_vector, held_out[row["title"]])
            for row in scored
        ]
        assert np.mean(gains) >= 0.1


@parametrize_all_datasets
def test_temperature_forecast_beats_persistence_baseline(spark, folders, tables):
    rows = weather.temperature_forecast(spark, str(folders[tables])).toArrow()
    targets = run_sql(weather_sql.FORECAST_TARGETS, folders[tables])
    actual, baseline, predicted = (
        values(rows, column) for column in rows.column_names[2:]
    )

    assert_same_rows(rows.drop_columns("predicted"), targets)
    assert np.isfinite(predicted).all()
    if tables == "sample":
        assert (
            np.abs(predicted - actual).mean() <= 0.8 * np.abs(baseline - actual).mean()
        )


def test_saved_forecast_model_ignores_last_three_hours(spark, awkward):
    hourly_df = Dataset(spark, str(awkward)).read("weather")
    warehouse = Warehouse.scratch(spark)
    training.train_temperature_model(warehouse, hourly_df, TRAINING_CUTOFF)
    model = LinearRegressionModel.load(warehouse.model_folder("temperature"))
    target_time = min(
        row["timestamp"] for row in records(warehouse.read("temperature_forecasts"))
    )
    is_too_recent = col("timestamp") > target_time - timedelta(hours=3)
    perturbed = col("temperature_2m") + when(is_too_recent, 2).otherwise(0)

    def compute_forecasts(readings_df):
        examples_df = temperature.build_forecast_examples(readings_df).filter(
            col("timestamp") == target_time
        )
        return (
            temperature.predict(model, examples_df)
            .select("location", "predicted")
            .toArrow()
        )

    expected = compute_forecasts(hourly_df)
    assert expected.num_rows > 0
    assert_same_rows(
        compute_forecasts(hourly_df.withColumn("temperature_2m", perturbed)), expected
    )


@parametrize_all_datasets
def test_deletion_risk_ranks_deleted_users_higher_and_is_calibrated(
    spark, folders, tables
):
    rows = users.user_deletion_risk(spark, str(folders[tables])).toArrow()
    outcomes = run_sql(users_sql.DELETION_OUTCOMES, folders[tables])
    deleted = values(rows, "deleted")
    risk = values(rows, "risk")

    assert_same_rows(rows.drop_columns("risk"), outcomes)
    assert ((risk >= 0) & (risk <= 1)).all()
    if tables == "sample":
        area_under_roc = (np.sign(risk[deleted, None] - risk[~deleted]).mean() + 1) / 2
        assert area_under_roc >= 0.65
        assert risk.mean() == pytest.approx(deleted.mean(), abs=0.05)


def test_deletion_risk_ignores_changes_after_cutoff(spark, awkward):
    changes_df = get_applicable_changes(
        Dataset(spark, str(awkward)).read("users_cdc_raw")
    )
    pre_cutoff_df = changes_df.filter(col("timestamp") <= DELETION_RISK_CUTOFF)
    warehouse = Warehouse.scratch(spark)
    training.train_deletion_model(warehouse, changes_df, DELETION_RISK_CUTOFF)
    saved_model = LogisticRegressionModel.load(warehouse.model_folder("deletion_risk"))

    pre_cutoff_model = deletion_risk.train(pre_cutoff_df, DELETION_RISK_CUTOFF)
    risks_df = deletion_risk.score(
        saved_model,
        deletion_risk.build_user_examples(pre_cutoff_df, DELETION_RISK_CUTOFF),
    )
    assert pre_cutoff_model.coefficients.toArray() == pytest.approx(
        saved_model.coefficients.toArray(), abs=1e-6
    )
    assert_same_rows(
        risks_df.drop("deleted"), warehouse.read("deletion_risks").drop("deleted")
    )
