"""Ad-hoc article search by vector distance and by character bigram similarity."""

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    unix_micros,
    unix_seconds,
    when,
)

from feedops.execution import materialize
from feedops.functions.columns import evaluate_once
from feedops.functions.numbers import floor_div
from feedops.functions.text import character_ngrams
from feedops.functions.times import DAY_SECONDS, to_epoch_seconds
from feedops.functions.vectors import squared_norm
from feedops.operators.keyed import lookup, top_per_key
from feedops.operators.nearest import CandidateFilter, find_nearest_neighbors
from feedops.operators.overlap import find_most_similar
from feedops.plans.collection import (
    DEFAULT_DAYS,
    to_search_items,
    parse_news_entries,
    get_first_complete_rows,
    is_recent,
)
from feedops.plans.query_vectors import Embedder, embed_queries, with_query_ids

DEFAULT_HITS = 3

_PUBLISHED_IN_WINDOW = CandidateFilter("published_epoch", np.greater, "published_after")

# A replay buckets articles by publication day. Articles published at least this many days before
# the first request share a single bucket.
_MAX_DAILY_BUCKETS = 7

# Bucket for articles whose publication day is later than the day they were stored.
_POSTDATED_BUCKET = 1 << 40


def search_recent_articles(
    requests: DataFrame, collection: DataFrame, embedder: Embedder, now: datetime
) -> DataFrame:
    """Return each request's `n` nearest articles, looking back `n_days_ago` days from `now`.

    Articles are bucketed by age in powers of two, so a search scans at most twice its own
    lookback window, regardless of the windows of other requests.
    """

    def age_bucket(epoch_col: str) -> Column:
        return ceil(
            log2(
                greatest((to_epoch_seconds(now) - col(epoch_col)) / DAY_SECONDS, lit(1))
            )
        )

    search_key = struct(
        col("query_id").alias("terms"),
        (to_epoch_seconds(now) - col("window_seconds")).alias("published_after"),
        "n",
    )
    prepared = _prepared(requests, embedder).withColumn("search", search_key)
    earliest_cutoff = prepared.agg(F.min("search.published_after")).first()[0]
    searches = prepared.select("query_id", "search").distinct()
    queries = lookup(
        searches, embed_queries(prepared, embedder), ["query_id"], "inner"
    ).select(
        col("search").alias("query_id"),
        "vector",
        "search.published_after",
        "search.n",
        sequence(lit(0), age_bucket("search.published_after")).alias("age"),
    )
    candidates = collection.filter(col("published_epoch") > earliest_cutoff)
    items = to_search_items(candidates).withColumn("age", age_bucket("published_epoch"))
    detail_cols = ["title", "published_epoch"]
    hits = find_nearest_neighbors(
        queries, items, col("n"), ["age"], [_PUBLISHED_IN_WINDOW], carry=detail_cols
    )
    hits = hits.withColumnsRenamed({"query_id": "search", "item_id": "url"})
    results = lookup(prepared, hits, ["search"], "inner")
    return results.select("request_id", "rank", "url", *detail_cols, "distance")


def replay_searches(
    requests: DataFrame, collection: DataFrame, embedder: Embedder
) -> DataFrame:
    """Return each request's point-in-time hits, using only articles stored by the request time.

    A request scans only the daily buckets in its lookback window, plus the postdated bucket.
    """
    prepared = _prepared(requests, embedder)
    requested_epoch = unix_seconds("requested_at")
    stored_epoch = unix_seconds("stored_at")
    first_day = (
        prepared.agg(F.min(requested_epoch)).first()[0] or 0
    ) // DAY_SECONDS - _MAX_DAILY_BUCKETS

    def day_bucket(epoch: Column) -> Column:
        return greatest(floor_div(epoch, DAY_SECONDS), lit(first_day))

    published_after = requested_epoch - col("window_seconds")
    window_days = sequence(
        day_bucket(least(published_after, requested_epoch)), day_bucket(requested_epoch)
    )
    queries = lookup(
        prepared, embed_queries(prepared, embedder), ["query_id"], "inner"
    ).select(
        col("request_id").alias("query_id"),
        "vector",
        "n",
        published_after.alias("published_after"),
        unix_micros("requested_at").alias("requested"),
        array_append(window_days, _POSTDATED_BUCKET).alias("day"),
    )
    published_day = day_bucket(col("published_epoch"))
    bucket = when(
        published_day > day_bucket(stored_epoch), _POSTDATED_BUCKET
    ).otherwise(published_day)
    items = to_search_items(collection).withColumns(
        {"stored": unix_micros("stored_at"), "day": bucket}
    )
    filters = [
        _PUBLISHED_IN_WINDOW,
        CandidateFilter("stored", np.less_equal, "requested"),
    ]
    hits = find_nearest_neighbors(queries, items, col("n"), on=["day"], where=filters)
    return hits.withColumnsRenamed({"query_id": "request_id", "item_id": "url"})


def search_by_text(
    requests: DataFrame, news: DataFrame, now: datetime, n: int = DEFAULT_HITS
) -> DataFrame:
    """Return each request's top `n` recent articles by character bigram similarity to the title."""
    recent_news = get_first_complete_rows(parse_news_entries(news)).filter(
        is_recent(now)
    )
    # Among articles with the same title, only the first `n` URLs can be hits.
    items = top_per_key(recent_news, ["title"], ["url"], n).select(
        col("url").alias("item_id"), "title", _distinct_bigrams("title")
    )
    queries = requests.select(col("query").alias("query_id")).distinct()
    hits = find_most_similar(
        queries.select("*", _distinct_bigrams("query_id")), items, n, carry=["title"]
    )
    hits = hits.withColumnsRenamed({"query_id": "query", "item_id": "url"})
    results = lookup(requests, hits, ["query"], "inner")
    return results.select("request_id", "rank", "url", "title", "similarity")


def build_title_bigram_vectors(news: DataFrame) -> DataFrame:
    """Encode each title as a sparse unit vector of character bigram counts, without a shuffle."""
    grams = col("grams")
    run_ends = col("run_ends")

    def mark_run_end(gram: Column, index: Column) -> Column:
        return when(~gram.eqNullSafe(get(grams, index + 1)), index)

    def encode_run(run_end: Column, index: Column) -> Column:
        run_length = run_end - coalesce(get(run_ends, index - 1), lit(-1))
        return struct(
            grams[run_end].alias("gram"), run_length.cast("bigint").alias("occurrences")
        )

    return (
        news.select(
            "row_no",
            evaluate_once(sort_array(character_ngrams("title"))).alias("grams"),
        )
        .withColumn(
            "run_ends", evaluate_once(array_compact(transform(grams, mark_run_end)))
        )
        .withColumn("runs", evaluate_once(transform(run_ends, encode_run)))
        .withColumn("length", sqrt(squared_norm("runs.occurrences")))
        .select("row_no", "length", inline("runs"))
        .withColumn("weight", col("occurrences") / col("length"))
        .drop("length")
    )


def _prepared(requests: DataFrame, embedder: Embedder) -> DataFrame:
    """Fill in defaults, add `query_id` and `window_seconds`, and drop requests that cannot match."""
    query_ids = with_query_ids(requests.select("query").distinct(), "query", embedder)
    with_defaults = requests.fillna(
        {"n": DEFAULT_HITS, "n_days_ago": DEFAULT_DAYS}
    ).filter("n > 0")
    window_seconds = (col("n_days_ago").cast("bigint") * DAY_SECONDS).alias(
        "window_seconds"
    )
    matched = lookup(with_defaults, query_ids, ["query"], "inner")
    return materialize(
        matched.select("request_id", "requested_at", "query_id", "n", window_seconds)
    )


def _distinct_bigrams(text_col: str) -> Column:
    bigrams = array_distinct(character_ngrams(text_col))
    return F.filter(bigrams, lambda bigram: ~bigram.contains(" ")).alias("tokens")
