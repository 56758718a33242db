"""Build the searchable collection: one entry per URL, with its title embedding."""

from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, unix_seconds, when

from feedops.execution import materialize
from feedops.functions.times import DAY_SECONDS, to_epoch_seconds, parse_timestamp
from feedops.functions.vectors import DIMENSIONS, is_usable
from feedops.operators.keyed import first_per_key, lookup
from feedops.operators.quality import Rules, drop_violations, first_violation

SOURCE_COLUMNS = ("row_no", "stored_at", "url", "title", "published_at")
ENTRY_COLUMNS = ("url", "title", "published_epoch", "embedding", "row_no", "stored_at")
VECTOR_ERROR_STATUSES = ("no_vector", "bad_vector")
DEFAULT_DAYS = 3


class TextEncoder(Protocol):
    """Interface for encoders that map distinct `text` rows to (`text`, `embedding`) rows."""

    def encode(self, texts: DataFrame) -> DataFrame: ...


def build_collection(
    news: DataFrame, title_vectors: DataFrame, dimensions: int | None = DIMENSIONS
) -> DataFrame:
    """Return the first news row per URL with a parseable timestamp and a valid title vector.

    A valid vector is finite and has `dimensions` elements. Pass None to allow any length.
    """
    entries = _with_vectors(parse_news_entries(news), title_vectors, dimensions)
    valid_entries = drop_violations(entries, _entry_rules())
    return first_per_key(valid_entries, ["url"], ["row_no"]).select(*ENTRY_COLUMNS)


def embed_collection(news: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Build the collection, using `encoder` to embed each title."""
    articles = materialize(get_first_complete_rows(parse_news_entries(news)))
    return lookup(articles, encode_titles(articles, encoder), ["title"]).select(
        *ENTRY_COLUMNS
    )


def parse_news_entries(news: DataFrame) -> DataFrame:
    """Convert news rows to entries without embeddings. `published_epoch` is null if unparseable."""
    epoch = unix_seconds(parse_timestamp("published_at")).alias("published_epoch")
    return news.select("url", "title", epoch, "row_no", "stored_at")


def get_first_complete_rows(entries: DataFrame) -> DataFrame:
    """Return the first `parse_news_entries` row per URL that has a title and a timestamp."""
    complete = entries.dropna(subset=["url", "title", "published_epoch"])
    return first_per_key(complete, ["url"], ["row_no"])


def encode_titles(df: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Return each distinct `title` with its `embedding`."""
    return encoder.encode(df.select("title").distinct().toDF("text")).toDF(
        "title", "embedding"
    )


def with_index_status(
    entries: DataFrame,
    title_vectors: DataFrame,
    indexed_urls: DataFrame | None = None,
    dimensions: int | None = DIMENSIONS,
) -> DataFrame:
    """Add `embedding` and `status` (`indexed` or a rejection reason) to `parse_news_entries` rows."""
    entries = _with_vectors(entries, title_vectors, dimensions)
    entries = entries.withColumn("fault", first_violation(_entry_rules()))
    first_valid = (
        entries.filter("fault IS NULL")
        .groupBy("url")
        .agg(F.min("row_no").alias("winner"))
    )
    if indexed_urls is not None:
        first_valid = first_valid.join(indexed_urls, "url", "left_anti")
    dedup_status = when(col("row_no") == col("winner"), "indexed").otherwise(
        "duplicate"
    )
    status = coalesce("fault", dedup_status).alias("status")
    return lookup(entries, first_valid, ["url"]).select(*ENTRY_COLUMNS, status)


def with_encoded_status(
    entries: DataFrame, encoder: TextEncoder, indexed_urls: DataFrame
) -> DataFrame:
    """Like `with_index_status`, but compute embeddings only for the rows being indexed."""
    new_entries = materialize(
        get_first_complete_rows(entries).join(indexed_urls, "url", "left_anti")
    )
    vectors = lookup(
        new_entries, encode_titles(new_entries, encoder), ["title"]
    ).select("row_no", "embedding")
    dedup_status = when(col("embedding").isNotNull(), "indexed").otherwise("duplicate")
    status = coalesce(first_violation(_row_rules()), dedup_status).alias("status")
    return entries.join(vectors, "row_no", "left").select(*ENTRY_COLUMNS, status)


def is_recent(
    now: datetime, days: int = DEFAULT_DAYS, epoch: Column | None = None
) -> Column:
    """Check whether `epoch` (default `published_epoch`) is strictly after `now` minus `days` days."""
    epoch = col("published_epoch") if epoch is None else epoch
    return epoch > to_epoch_seconds(now) - days * DAY_SECONDS


def to_search_items(collection: DataFrame) -> DataFrame:
    """Rename the collection's columns to those expected by the search operators."""
    return collection.withColumnsRenamed({"url": "item_id", "embedding": "vector"})


def _row_rules() -> Rules:
    """Return the validation rules a row must pass to be indexed, keyed by rejection reason."""
    return {
        "no_url": col("url").isNotNull(),
        "bad_time": col("published_epoch").isNotNull(),
        "no_title": col("title").isNotNull(),
    }


def _entry_rules() -> Rules:
    usable = col("is_usable")
    return {
        **_row_rules(),
        **dict(zip(VECTOR_ERROR_STATUSES, (usable.isNotNull(), usable))),
    }


def _with_vectors(
    entries: DataFrame, title_vectors: DataFrame, dimensions: int | None
) -> DataFrame:
    flagged_vectors = title_vectors.withColumn(
        "is_usable", is_usable("embedding", dimensions)
    )
    return lookup(entries, flagged_vectors, ["title"])
