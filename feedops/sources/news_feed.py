"""Read and parse staged headline feed responses: JSON bodies with an `articles` array."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode_outer, when, xxhash64

from feedops.functions.json_text import JsonField, with_json_fields
from feedops.sources.files import ANY_FILE_AGE

PULL_ORDER = ("fetched_at", "response_id")
LISTING_ORDER = (*PULL_ORDER, "position")

# Maps each string column of an article to its source JSON key.
TEXT_KEYS = {
    "author": "author",
    "title": "title",
    "description": "description",
    "url": "url",
    "url_to_image": "urlToImage",
    "published_at": "publishedAt",
    "content": "content",
}
ARTICLE_COLUMNS = ("source", *TEXT_KEYS)

_TEXT_FIELDS = ", ".join(f"{key}: string" for key in TEXT_KEYS.values())
_ARTICLES_TYPE = (
    f"array<struct<source: struct<id: string, name: string>, {_TEXT_FIELDS}>>"
)
_BODY_FIELDS = {"articles": JsonField("articles", _ARTICLES_TYPE)}


def stream_bodies(spark: SparkSession, path: str) -> DataFrame:
    """Stream one response per `.json` file, using its modification time as `fetched_at`."""
    reader = spark.readStream.options(pathGlobFilter="*.json", **ANY_FILE_AGE)
    return reader.text(path, wholetext=True).select(
        xxhash64("_metadata.file_path").alias("response_id"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        col("value").alias("body"),
    )


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Add `articles` and `status`: `ok`, `no_articles` for other JSON, or `invalid`.

    Array elements that are not objects become null, so the others keep their positions.
    """
    status = (
        when(col("_body").isNull(), "invalid")
        .when(col("articles").isNull(), "no_articles")
        .otherwise("ok")
    )
    return (
        with_json_fields(responses_df, "body", "_body", _BODY_FIELDS)
        .withColumn("articles", col("_body.articles"))
        .withColumn("status", status)
        .drop("_body")
    )


def explode_articles(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed responses into one row per article, with its 1-based `position`."""
    return (
        parsed_df.select(
            *PULL_ORDER, posexplode_outer("articles").alias("index", "article")
        )
        .filter(col("article").isNotNull())
        .select(
            *PULL_ORDER,
            (col("index").cast("bigint") + 1).alias("position"),
            "article.source",
            *[col("article")[key].alias(name) for name, key in TEXT_KEYS.items()],
        )
    )


def extract_articles(responses_df: DataFrame) -> DataFrame:
    """Parse responses and return one row per article."""
    return explode_articles(parse_responses(responses_df))
