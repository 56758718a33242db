"""Batch jobs that maintain the article collection and its embeddings."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from feedops import schemas
from feedops.execution import materialize, observe_metrics
from feedops.models.projection import Projection
from feedops.models.topic_cells import train_topic_cells
from feedops.operators.vector_index import VectorIndex
from feedops.plans.collection import (
    DEFAULT_DAYS,
    TextEncoder,
    to_search_items,
    is_recent,
)
from feedops.sources.tables import LOAD_ID_COLUMN, Load, Metrics, get_partition_values
from feedops.sources.warehouse import Warehouse


def embed_new_texts(
    warehouse: Warehouse, texts: DataFrame, encoder: TextEncoder
) -> Metrics:
    """Embed and append each distinct non-null `text` that is not yet in `text_vectors`."""
    table = warehouse.table(schemas.TEXT_VECTORS)

    def apply_load(load: Load) -> Metrics:
        distinct_df = texts.select("text").dropna().distinct()
        new_texts_df = distinct_df.join(table.read_before(load), "text", "left_anti")
        return {"embedded_texts": table.append(encoder.encode(new_texts_df), load)}

    return warehouse.apply_next_load("embed_new_texts", apply_load)


def expire_articles(
    warehouse: Warehouse, now: datetime, days: int = DEFAULT_DAYS
) -> Metrics:
    """Move articles older than `days` from `news_vectors` to `news_vectors_archive`.

    Only partitions that contain expired articles are rewritten.
    """
    collection = warehouse.table(schemas.NEWS_VECTORS)
    archive = warehouse.table(schemas.NEWS_VECTORS_ARCHIVE)

    def apply_load(load: Load) -> Metrics:
        is_expired = ~is_recent(now, days)
        affected_partitions = get_partition_values(
            collection.read().filter(is_expired), LOAD_ID_COLUMN
        )
        flagged_df = collection.read_partitions(affected_partitions).withColumn(
            "is_expired", is_expired
        )
        flagged_df = load.stage("judged", flagged_df)
        archived_count = archive.append(flagged_df.filter("is_expired"), load)
        retained_df = flagged_df.filter("NOT is_expired")
        collection.replace_partitions(
            retained_df, including=get_partition_values(flagged_df, LOAD_ID_COLUMN)
        )
        return {"archived_rows": archived_count}

    return warehouse.apply_next_load("expire_articles", apply_load)


def publish_index(warehouse: Warehouse, collection: DataFrame) -> str:
    """Build and save an approximate nearest neighbour index, and return its directory."""
    return warehouse.save_model(
        "vector_index", VectorIndex.build(to_search_items(collection)).save
    )


def partition_by_topic(
    warehouse: Warehouse, collection: DataFrame, num_cells: int = 32
) -> Metrics:
    """Write `topic_centres` and `news_vectors_by_cell`, the collection partitioned by topic."""
    centroids_df, assignments_df = train_topic_cells(collection, num_cells)
    metrics = {
        "cells": warehouse.publish("topic_centres", centroids_df),
        "articles": warehouse.publish(
            "news_vectors_by_cell", assignments_df, partition="cell"
        ),
    }
    return warehouse.report("partition_by_topic", metrics)


def compress_vectors(warehouse: Warehouse, collection: DataFrame) -> str:
    """Write `news_vectors_reduced` and return the model directory for projecting query vectors."""
    articles = materialize(collection)
    projection = Projection.train(articles, "embedding")
    model_dir = warehouse.save_model(
        "projection", partial(projection.save, warehouse.spark)
    )
    projected_df = articles.withColumn("projected", projection.apply("embedding"))
    reduced_df = projected_df.select("url", "title", "published_epoch", "projected.*")
    reduced_df, observation = observe_metrics(reduced_df, mean_residual=avg("residual"))
    warehouse.publish("news_vectors_reduced", reduced_df)
    warehouse.report("compress_vectors", observation.get)
    return model_dir
