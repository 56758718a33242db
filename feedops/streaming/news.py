"""Jobs that ingest headline feed articles into `news` and index them in the vector collection."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, when

from feedops import schemas
from feedops.execution import (
    counted,
    run_in_parallel,
    materialize,
    observe_metrics,
    spread,
)
from feedops.functions.vectors import DIMENSIONS
from feedops.operators.keyed import prefilter_by_batch_keys
from feedops.operators.merge import get_rows_to_insert
from feedops.operators.ranking import with_row_numbers
from feedops.plans.collection import (
    SOURCE_COLUMNS,
    VECTOR_ERROR_STATUSES,
    TextEncoder,
    parse_news_entries,
    with_encoded_status,
    with_index_status,
)
from feedops.plans.news_reports import get_first_listings
from feedops.sources.news_feed import (
    LISTING_ORDER,
    PULL_ORDER,
    explode_articles,
    parse_responses,
)
from feedops.sources.tables import Load, Metrics
from feedops.sources.warehouse import Warehouse
from feedops.streaming.runner import process_available_batches


def import_news(warehouse: Warehouse, articles_df: DataFrame) -> Metrics:
    """Seed the `news` table with existing rows, before any ingestion. Later calls are no-ops."""
    news_table = warehouse.table(schemas.NEWS)

    def import_articles(load: Load) -> Metrics:
        if warehouse.has_started("ingest_news"):
            raise RuntimeError(
                "importing now would reuse the row numbers of ingested articles"
            )
        return {"imported_rows": news_table.append(articles_df, load)}

    return warehouse.apply_load("import_news", 0, import_articles)


def ingest_news(warehouse: Warehouse, responses_df: DataFrame) -> Counter:
    """Append articles with new URLs to `news`, and quarantine responses with no `articles` array.

    Row numbers continue from the existing maximum, in fetch order and then by position in the
    response. The returned metrics include `num_inserted_rows`.
    """
    news_table = warehouse.table(schemas.NEWS)
    rejects = warehouse.table(schemas.NEWS_REJECTS)
    is_rejected = col("status") != "ok"

    def insert_new_articles(
        articles_df: DataFrame, article_count: int, load: Load
    ) -> int:
        existing_df = news_table.read_before(load)
        prefiltered_df = prefilter_by_batch_keys(
            existing_df, articles_df, "url", article_count
        )
        new_df = get_rows_to_insert(prefiltered_df, articles_df, "url", PULL_ORDER)
        last_row_no = existing_df.agg(F.max("row_no")).first()[0] or 0
        numbered_df = with_row_numbers(new_df, LISTING_ORDER, "row_no").withColumns(
            {"row_no": col("row_no") + last_row_no, "stored_at": col("fetched_at")}
        )
        return news_table.append(numbered_df, load)

    def process_batch(batch_df: DataFrame, load: Load) -> Metrics:
        parsed_df = parse_responses(spread(batch_df))
        parsed_df, observation = observe_metrics(
            parsed_df, size=F.sum(array_size("articles"))
        )
        parsed_df = materialize(
            parsed_df.withColumn("body", when(is_rejected, col("body")))
        )
        inserted_count, rejected_count = run_in_parallel(
            warehouse.spark,
            lambda: insert_new_articles(
                explode_articles(parsed_df), observation.get["size"] or 0, load
            ),
            lambda: rejects.append(parsed_df.filter(is_rejected), load),
        )
        return {
            "num_inserted_rows": inserted_count,
            "rejected_responses": rejected_count,
        }

    return process_available_batches(
        warehouse, "ingest_news", responses_df, process_batch
    )


def update_collection(
    warehouse: Warehouse,
    news_df: DataFrame,
    title_vectors: DataFrame | TextEncoder,
    dimensions: int = DIMENSIONS,
) -> Counter:
    """Append the first eligible row for each URL in a news stream to `news_vectors`.

    `title_vectors` is a table of vectors with `dimensions` elements, or an encoder of any dimension
    that embeds the new titles. Other rows go to `news_vectors_rejects` with their status; those that
    lacked only a vector are retried on every later run. A `row_no` that was already processed comes
    from a rewritten file and is skipped.
    """
    collection = warehouse.table(schemas.NEWS_VECTORS)
    archive = warehouse.table(schemas.NEWS_VECTORS_ARCHIVE)
    rejects = warehouse.table(schemas.NEWS_VECTORS_REJECTS)

    def classify_rows(
        df: DataFrame, indexed_df: DataFrame, row_count: int
    ) -> DataFrame:
        indexed_urls_df = prefilter_by_batch_keys(
            indexed_df.select("url"), df, "url", row_count
        )
        if not isinstance(title_vectors, DataFrame):
            return with_encoded_status(df, title_vectors, indexed_urls_df)
        vectors_df = prefilter_by_batch_keys(title_vectors, df, "title", row_count)
        return with_index_status(df, vectors_df, indexed_urls_df, dimensions)

    def classify_batch(df: DataFrame, load: Load) -> DataFrame:
        indexed_df = collection.read_before(load).unionByName(archive.read_before(load))
        seen_df = indexed_df.select("row_no").union(
            rejects.read_before(load).select("row_no")
        )
        if isinstance(title_vectors, DataFrame) and seen_df.isEmpty():
            return with_index_status(df, title_vectors, dimensions=dimensions)
        row_count, first_row_no = df.agg(count("*"), F.min("row_no")).first()
        # The range predicate lets the scan skip nearly all old files.
        new_df = df.join(
            seen_df.filter(col("row_no") >= first_row_no), "row_no", "left_anti"
        )
        return classify_rows(new_df, indexed_df, row_count)

    def process_batch(batch_df: DataFrame, load: Load) -> Metrics:
        classified_df = materialize(classify_batch(parse_news_entries(batch_df), load))
        # Sorted files let a search's recency filter skip older articles.
        indexed_df = classified_df.filter("status = 'indexed'").sortWithinPartitions(
            "published_epoch"
        )
        indexed_count, rejected_count = run_in_parallel(
            warehouse.spark,
            lambda: collection.append(indexed_df, load),
            lambda: rejects.append(classified_df.filter("status != 'indexed'"), load),
        )
        return {"indexed_rows": indexed_count, "rejected_rows": rejected_count}

    def retry_rejects() -> None:
        retry_df = (
            rejects.read()
            .filter(col("status").isin(*VECTOR_ERROR_STATUSES))
            .drop("status")
        )
        classified_df = classify_rows(
            retry_df, collection.read().unionByName(archive.read()), retry_df.count()
        )
        recovered = counted(classified_df.filter("status = 'indexed'"))

        def append_recovered(load: Load) -> Metrics:
            # An interrupted load is completed first and may already have added some of these rows.
            existing_df = prefilter_by_batch_keys(
                collection.read_before(load), recovered.rows, "url", recovered.size
            )
            staged_df = load.stage(
                "late", recovered.rows.join(existing_df, "url", "left_anti")
            )
            return {"indexed_rows": collection.append(staged_df, load)}

        if recovered.size:
            warehouse.apply_next_load("retry_rejects", append_recovered)

    if not rejects.is_unwritten():
        retry_rejects()
    return process_available_batches(
        warehouse, "update_collection", news_df.select(*SOURCE_COLUMNS), process_batch
    )


def emit_first_seen(
    warehouse: Warehouse, responses_df: DataFrame, news_df: DataFrame
) -> Counter:
    """Append the first occurrence of each URL that is not in `news_df` to `news_first_seen`.

    The output table doubles as the deduplication state, so seen URLs never expire.
    """
    first_seen_table = warehouse.table(schemas.NEWS_FIRST_SEEN)

    def process_batch(batch_df: DataFrame, load: Load) -> Metrics:
        listings_df, row_count = counted(get_first_listings(spread(batch_df)))
        urls_df = news_df.select("url").union(
            first_seen_table.read_before(load).select("url")
        )
        seen_df = prefilter_by_batch_keys(urls_df, listings_df, "url", row_count)
        return {
            "emitted_rows": first_seen_table.append(
                listings_df.join(seen_df, "url", "left_anti"), load
            )
        }

    return process_available_batches(
        warehouse, "emit_first_seen", responses_df, process_batch
    )
