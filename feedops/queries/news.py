"""Queries on the headline feed, the news table and the article vector collection."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from feedops import schemas
from feedops.execution import spread
from feedops.functions.times import from_epoch, parse_timestamp, tokyo_day
from feedops.jobs import collection as jobs
from feedops.jobs import training
from feedops.models.onnx_encoder import OnnxEncoder
from feedops.plans import articles, news_reports
from feedops.plans.collection import (
    build_collection,
    parse_news_entries,
    with_index_status,
)
from feedops.plans.search import build_title_bigram_vectors
from feedops.queries.calendar import NOW, TRAINING_CUTOFF
from feedops.sources import dimension_files
from feedops.sources.dataset import Dataset
from feedops.sources.news_feed import ARTICLE_COLUMNS, TEXT_KEYS, extract_articles
from feedops.sources.tables import LOAD_ID_COLUMN, get_partition_values
from feedops.sources.warehouse import Warehouse
from feedops.streaming import news as streams


def ingest_news(spark: SparkSession, folder: str) -> DataFrame:
    """Insert articles with new URLs from the staged responses and return the news table.

    Equivalent to one insert-only SQL MERGE per response: duplicates of a new URL within a response
    are all inserted, and articles with a null URL are always inserted. Existing rows never change.
    """
    data = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    streams.import_news(warehouse, data.read("news"))
    streams.ingest_news(warehouse, data.stream("news_responses"))
    return warehouse.read("news").select(*ARTICLE_COLUMNS)


def stream_news_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the responses and emit each previously unseen URL once."""
    data = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    streams.emit_first_seen(warehouse, data.stream("news_responses"), data.read("news"))
    return warehouse.read("news_first_seen")


def news_response_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each response into one row per article."""
    return extract_articles(_responses(spark, folder)).select(
        "response_id",
        "position",
        col("source.id").alias("source_id"),
        col("source.name").alias("source_name"),
        *TEXT_KEYS,
        parse_timestamp("published_at").alias("published_time"),
    )


def news_merge_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parse status and the source and inserted row counts for each response."""
    return news_reports.compute_merge_metrics(
        _read_news(spark, folder), _responses(spark, folder)
    )


def news_publisher_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return article counts, field completeness and ingestion delay per publisher and day."""
    return news_reports.compute_publisher_daily_stats(_read_news(spark, folder))


def news_headline_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each article's lifetime and best position in the headline feed."""
    return news_reports.compute_headline_lifetimes(_responses(spark, folder))


def news_missed_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Find articles whose title changed after ingestion, which the insert-only merge ignores."""
    return news_reports.find_missed_edits(
        _read_news(spark, folder), _responses(spark, folder)
    )


def update_news_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Build the searchable vector collection by streaming from the news table.

    Each URL is indexed once, using its first row with a valid timestamp and title vector.
    """
    collection = _build_indexed_warehouse(spark, folder).read("news_vectors")
    return collection.select("url", "title", "published_epoch", "embedding")


def headlines_to_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Build the vector collection incrementally, embedding titles with the stored model.

    Run 1 streams the initial news table. New articles from the feed are then merged into it, and
    run 2 resumes and embeds only those. The `run` column records which run added each URL.
    """
    data = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    encoder = OnnxEncoder(data.read("embedding_model"))
    news = warehouse.table(schemas.NEWS)
    collection = warehouse.table(schemas.NEWS_VECTORS)
    streams.import_news(warehouse, data.read("news"))
    streams.update_collection(warehouse, news.stream(), encoder)
    run_number = when(
        col(LOAD_ID_COLUMN).isin(
            get_partition_values(collection.read(), LOAD_ID_COLUMN)
        ),
        1,
    ).otherwise(2)
    streams.ingest_news(warehouse, data.stream("news_responses"))
    streams.update_collection(warehouse, news.stream(), encoder)
    return collection.read().select(
        "url", "title", "published_epoch", "embedding", run_number.alias("run")
    )


def vector_collection_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each news row's index status: either indexed or the reason it was excluded."""
    data = Dataset(spark, folder)
    audited = with_index_status(
        parse_news_entries(data.read("news")), data.read("title_vectors")
    )
    return audited.select("row_no", "url", "status")


def vector_collection_expiry(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Archive articles outside the recency window and return the active and archived tiers."""
    warehouse = _build_indexed_warehouse(spark, folder)
    jobs.expire_articles(warehouse, now)
    active = warehouse.read("news_vectors").withColumn("tier", lit("active"))
    archived = warehouse.read("news_vectors_archive").withColumn(
        "tier", lit("archived")
    )
    published_day = tokyo_day(from_epoch("published_epoch")).alias("published_day")
    return active.unionByName(archived).select(
        "url", "published_epoch", published_day, "tier"
    )


def news_related_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Find each article's three most similar articles published within a few days of it."""
    return articles.related_articles(_load_collection(spark, folder))


def news_category_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Tag each article with the news category nearest to its title embedding."""
    data = Dataset(spark, folder)
    entries = dimension_files.parse_lines(data.read("dimension_lines"))
    categories = dimension_files.get_kanji_values(
        entries, dimension_files.NEWS_CATEGORIES
    )
    return articles.category_tags(
        _load_collection(spark, folder), categories, data.read("term_vectors")
    )


def news_story_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group articles and their near-duplicates (reprints and rewrites) into stories.

    A story is a connected component of near-identical vectors, identified by its smallest URL.
    """
    return articles.story_groups(_load_collection(spark, folder))


def news_neighbors_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Build an approximate nearest neighbor graph with ten neighbors per article."""
    return articles.approximate_neighbors(_load_collection(spark, folder))


def vector_index_training(spark: SparkSession, folder: str) -> DataFrame:
    """Partition the collection by learned topic cluster and return each article's `cell`."""
    warehouse = Warehouse.scratch(spark)
    jobs.partition_by_topic(warehouse, _load_collection(spark, folder))
    return warehouse.read("news_vectors_by_cell").select("url", "cell", "distance")


def vector_compression(spark: SparkSession, folder: str) -> DataFrame:
    """Project each article vector to half its dimensions and report the reconstruction error."""
    warehouse = Warehouse.scratch(spark)
    jobs.compress_vectors(warehouse, _load_collection(spark, folder))
    return warehouse.read("news_vectors_reduced").select("url", "reduced", "residual")


def title_ngram_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each title as a sparse character bigram vector, which requires no model."""
    return build_title_bigram_vectors(spread(_read_news(spark, folder)))


def title_encoder_training(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train a local title encoder and return its predicted vectors for unseen titles.

    It is trained on titles stored before `cutoff`, as a fallback when the external model is down.
    """
    data = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    news = data.read("news")
    title_vectors = data.read("title_vectors")
    training.train_title_encoder(warehouse, news, title_vectors, cutoff)
    return warehouse.read("title_predictions")


def embed_texts_with_model(
    spark: SparkSession, folder: str, model_folder: str | None = None
) -> DataFrame:
    """Embed every distinct title and search query and return the stored vectors.

    The pretrained model is loaded from `model_folder` if given, else the `embedding_model` table.
    """
    data = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    if model_folder:
        encoder = OnnxEncoder.from_folder(spark, model_folder)
    else:
        encoder = OnnxEncoder(data.read("embedding_model"))
    texts = (
        data.read("news")
        .select("title")
        .union(data.read("search_requests").select("query"))
    )
    jobs.embed_new_texts(warehouse, texts.toDF("text"), encoder)
    return warehouse.read("text_vectors")


def _load_collection(spark: SparkSession, folder: str) -> DataFrame:
    return build_collection(
        _read_news(spark, folder), Dataset(spark, folder).read("title_vectors")
    )


def _build_indexed_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    data = Dataset(spark, folder)
    warehouse = Warehouse.scratch(spark)
    streams.update_collection(
        warehouse, data.stream("news"), data.read("title_vectors")
    )
    return warehouse


def _read_news(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).read("news")


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).read("news_responses")
