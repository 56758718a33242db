"""Reports on the news table and headline feed responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    lit,
    posexplode,
    struct,
    when,
)

from feedops.execution import materialize
from feedops.functions.columns import is_distinct_from
from feedops.functions.times import (
    SECOND_MICROS,
    micros_between,
    parse_timestamp,
    tokyo_day,
)
from feedops.operators.keyed import first_per_key, lookup
from feedops.operators.merge import get_rows_to_insert
from feedops.operators.ranking import median_per_key, with_row_numbers
from feedops.operators.timeline import Timeline
from feedops.sources.news_feed import (
    LISTING_ORDER,
    PULL_ORDER,
    extract_articles,
    parse_responses,
)


def deduplicate_by_url(news: DataFrame) -> DataFrame:
    """Return the earliest stored row for each non-null URL."""
    return first_per_key(news.filter(col("url").isNotNull()), ["url"], ["row_no"])


def compute_merge_metrics(news: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each response's `status`, article count and rows added by the insert-only merge."""
    pulls = materialize(
        parse_responses(responses).select(
            *PULL_ORDER, "status", array_compact("articles").url.alias("urls")
        )
    )
    source_df = pulls.select(*PULL_ORDER, explode("urls").alias("url"))
    insert_counts = (
        get_rows_to_insert(news, source_df, "url", PULL_ORDER)
        .groupBy("response_id")
        .count()
    )
    return pulls.join(insert_counts, "response_id", "left").select(
        "response_id",
        "status",
        coalesce(array_size("urls"), lit(0)).cast("bigint").alias("num_source_rows"),
        coalesce("count", lit(0)).alias("num_inserted_rows"),
    )


def compute_publisher_daily_stats(news: DataFrame) -> DataFrame:
    """Compute volume, completeness and median ingestion delay by publisher and Tokyo publication date."""
    group_cols = ["publisher", "date"]
    articles = materialize(
        deduplicate_by_url(news.withColumn("has_content", col("content") != ""))
        .withColumn("published", parse_timestamp("published_at"))
        .select(
            col("source.name").alias("publisher"),
            tokyo_day("published").alias("date"),
            "title",
            (col("author") != "").alias("has_author"),
            "has_content",
            micros_between("published", "stored_at").alias("delay"),
        )
    )
    counts = articles.groupBy(*group_cols).agg(
        count("*").alias("articles"),
        count_distinct("title").alias("titles"),
        count_if("has_author").alias("with_author"),
        count_if("has_content").alias("with_content"),
    )
    delays = median_per_key(articles, group_cols, "delay").select(
        *group_cols, (col("median") / SECOND_MICROS).alias("median_delay_seconds")
    )
    return lookup(counts, delays, group_cols, match_nulls=True)


def compute_headline_lifetimes(responses: DataFrame) -> DataFrame:
    """Compute each URL's first and last seen times, response count, best position and streak count."""
    pulls = materialize(
        parse_responses(responses)
        .filter(exists("articles", lambda article: article.isNotNull()))
        .select(*PULL_ORDER, col("articles.url").alias("urls"))
    )
    listings = (
        with_row_numbers(pulls, PULL_ORDER, "pull_no")
        .select("pull_no", "fetched_at", posexplode("urls").alias("index", "url"))
        .filter(col("url").isNotNull())
    )
    pull_gap = coalesce(col("pull_no") - col("listed_before"), lit(2))
    return (
        Timeline.fit(listings, ["url"], ["pull_no", "index"])
        .with_previous(listings, "listed_before", "pull_no")
        .groupBy("url")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            count_if(pull_gap > 0).alias("responses"),
            (F.min("index").cast("bigint") + 1).alias("best_position"),
            count_if(pull_gap > 1).alias("stints"),
        )
    )


def find_missed_edits(news: DataFrame, responses: DataFrame) -> DataFrame:
    """Find URLs whose latest feed title differs from the first stored (or else first listed) title."""
    listing = struct(*LISTING_ORDER, "title")
    listings = (
        extract_articles(responses)
        .filter(col("url").isNotNull())
        .groupBy("url")
        .agg(F.min(listing).alias("first"), F.max(listing).alias("last"))
    )
    stored = deduplicate_by_url(news).select("url", "row_no", "title")
    stored_title = when(col("row_no").isNull(), col("first.title")).otherwise(
        col("title")
    )
    return (
        listings.join(stored, "url", "left")
        .select(
            "url",
            stored_title.alias("stored_title"),
            col("last.title").alias("latest_title"),
            "last.response_id",
        )
        .filter(is_distinct_from("stored_title", "latest_title"))
    )


def get_first_listings(responses: DataFrame) -> DataFrame:
    """Return the first listing of each non-null URL, by response ID and then position."""
    listings = extract_articles(responses).filter(col("url").isNotNull())
    return first_per_key(listings, ["url"], ["response_id", "position"]).select(
        "url",
        "response_id",
        "fetched_at",
        "title",
        col("source.name").alias("publisher"),
        parse_timestamp("published_at").alias("published_time"),
    )
