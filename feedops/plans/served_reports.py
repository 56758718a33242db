"""Reports on served recommendations. `hits` has one row per served article."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    last,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from feedops.execution import materialize
from feedops.functions.times import minus_one_microsecond, utc_day
from feedops.operators.keyed import lookup, top_per_key
from feedops.operators.ranking import with_row_numbers
from feedops.plans.news_reports import deduplicate_by_url
from feedops.plans.user_changes import USER_LOG
from feedops.sources.result_json import format_hits, parse_results, explode_served_hits

# A user sketch has 2^14 registers: at most 16 KB, with a standard error of 0.8%.
_SKETCH_BITS = 14

# The error of a frequent-items sketch with c counters is less than 3 / c of the total count.
_COUNTERS_PER_HITTER = 30
_SKETCH_SHARDS = 512


def rank_titles(recommendations: DataFrame) -> DataFrame:
    """Count rows per `title` and rank from 1 by descending count, breaking ties by title."""
    return _ranked(recommendations.groupBy("title").count())


def rank_titles_from_json(results: DataFrame) -> DataFrame:
    """Rank titles like `rank_titles`, from a `result` column of old- or new-format JSON lists.

    Many users share a list, so each distinct list is parsed once and weighted by its frequency.
    """
    hits = explode_served_hits(
        results.groupBy("result").agg(count("*").alias("copies"))
    )
    return _ranked(hits.groupBy("title").agg(F.sum("copies").alias("count")))


def migrate_results(served: DataFrame) -> DataFrame:
    """Convert old-format `result` values to the new format and add each row's migration `status`."""
    shape = col("shape")
    status = (
        when(shape == "old", "converted")
        .when(shape == "new", "kept")
        .otherwise("invalid")
    )
    return parse_results(served).select(
        "user_id",
        "served_on",
        status.alias("status"),
        when(shape == "old", format_hits("hits"))
        .otherwise(col("result"))
        .alias("result"),
        col("hits.url").alias("hit_urls"),
    )


def compute_publisher_exposure(hits: DataFrame, news: DataFrame) -> DataFrame:
    """Count hits, users and articles per day and publisher, with the share of that day's hits."""
    publishers = deduplicate_by_url(news).select(
        "url", col("source.name").alias("publisher")
    )
    exposure = materialize(
        lookup(hits, publishers, ["url"])
        .groupBy("served_on", "publisher")
        .agg(
            count("*").alias("hits"),
            count_distinct("user_id").alias("users"),
            count_distinct("url").alias("articles"),
        )
    )
    daily_totals = exposure.groupBy("served_on").agg(F.sum("hits").alias("day_hits"))
    share = col("hits") / col("day_hits")
    return (
        lookup(exposure, daily_totals, ["served_on"])
        .withColumn("share", share)
        .drop("day_hits")
    )


def compute_turnover(hits: DataFrame) -> DataFrame:
    """Count the recommended URLs kept, added and removed since each user's previous served day.

    Both windows have at most one row per day in each partition, regardless of a user's hit count.
    """
    url_window = Window.partitionBy("user_id", "url").orderBy("served_on")
    user_window = Window.partitionBy("user_id").orderBy("served_on")
    repeats = col("repeats")
    kept_count = when(
        repeats.seen_on == col("previous.served_on"), repeats.urls
    ).otherwise(0)
    return (
        hits.filter(col("url").isNotNull())
        .select("user_id", "served_on", "url")
        .distinct()
        .withColumn("seen_on", lag("served_on").over(url_window))
        .groupBy("user_id", "served_on", "seen_on")
        .agg(count("*").alias("urls"))
        .groupBy("user_id", "served_on")
        .agg(
            F.sum("urls").alias("size"),
            F.max(struct("seen_on", "urls")).alias("repeats"),
        )
        .withColumn("previous", lag(struct("served_on", "size")).over(user_window))
        .filter(col("previous").isNotNull())
        .select(
            "user_id",
            "served_on",
            col("previous.served_on").alias("previous_on"),
            kept_count.alias("kept"),
            (col("size") - kept_count).alias("added"),
            (col("previous.size") - kept_count).alias("removed"),
        )
    )


def get_top_titles_by_segment(
    hits: DataFrame, anonymized: DataFrame, n: int = 3
) -> DataFrame:
    """Return the top `n` titles per location and age decade, using profiles as of the day served."""
    segment_cols = ["location", "generations"]
    user_day_keys = ["user_id", "served_on"]
    daily_hits = materialize(
        hits.filter(col("title").isNotNull()).groupBy(*user_day_keys, "title").count()
    )
    profiles = _join_segments_as_of(
        daily_hits.select(*user_day_keys).distinct(), anonymized, segment_cols
    )
    counts = (
        lookup(daily_hits, profiles, user_day_keys, "inner")
        .groupBy(*segment_cols, "title")
        .agg(F.sum("count").alias("hits"), count_distinct("user_id").alias("users"))
    )
    top_titles = top_per_key(counts, segment_cols, [desc("hits"), "title"], n)
    return top_titles.select(*segment_cols, "rank", "title", "hits", "users")


def rolling_title_counts(hits: DataFrame, days: int = 3) -> DataFrame:
    """Count hits per title in each non-empty rolling window of `days` days, keyed by `last_day`."""
    return (
        hits.filter(col("title").isNotNull())
        .groupBy("served_on", "title")
        .count()
        .withColumn("age", explode(lit(list(range(days)))))
        .groupBy(date_add("served_on", "age").alias("last_day"), "title")
        .agg(
            F.sum("count").alias("hits"),
            F.sum(when(col("age") == 0, col("count")).otherwise(0)).alias(
                "hits_last_day"
            ),
        )
    )


def build_daily_user_sketches(hits: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the users reached per title and day."""
    sketch = hll_sketch_agg(xxhash64("user_id"), _SKETCH_BITS).alias("sketch")
    return (
        hits.filter(col("title").isNotNull()).groupBy("title", "served_on").agg(sketch)
    )


def estimate_title_reach(sketches: DataFrame) -> DataFrame:
    """Count days served and estimate distinct users per title from any subset of daily sketches."""
    reach = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.groupBy("title").agg(count("*").alias("days"), reach.alias("reach"))


def find_heavy_hitters(hits: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find titles with at least `min_share` of all hits, using a single-pass frequent-items sketch.

    The sketch never underestimates, and overestimates by less than a tenth of `min_share`, so there
    are no false negatives and any false positives are just below the threshold. Per-task sketches
    are merged in two stages to bound the number of inputs to the final merge.
    """
    max_titles = math.ceil(2 / min_share)
    num_counters = math.ceil(_COUNTERS_PER_HITTER / min_share)
    sketch = expr(f"approx_top_k_accumulate(title, {num_counters})").alias("sketch")
    top_titles = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {max_titles})"
    )
    return (
        hits.filter(col("title").isNotNull())
        .groupBy(spark_partition_id() % _SKETCH_SHARDS)
        .agg(sketch, count("*").alias("hits"))
        # Use an always-true key: in a global aggregate, an empty task would fail on its empty sketch.
        .groupBy(col("hits") > 0)
        .agg(top_titles.alias("leaders"), F.sum("hits").alias("total_hits"))
        .select(inline("leaders").alias("title", "estimated_hits"), "total_hits")
        .filter(col("estimated_hits") / col("total_hits") >= min_share)
    )


def _ranked(counts: DataFrame) -> DataFrame:
    return with_row_numbers(counts, [desc("count"), asc_nulls_last("title")], "rank")


def _join_segments_as_of(
    user_days: DataFrame, anonymized: DataFrame, segment_cols: list[str]
) -> DataFrame:
    """Join `segment_cols` as of the start of each UTC day, dropping users who did not exist then."""
    dated_changes = anonymized.withColumn(
        "served_on", date_add(utc_day(minus_one_microsecond("timestamp")), 1)
    )
    state = struct(USER_LOG.is_delete.alias("is_deleted"), *segment_cols)
    daily_states = USER_LOG.latest(dated_changes, per=["served_on"]).select(
        col("id").alias("user_id"), "served_on", state.alias("change")
    )
    user_window = Window.partitionBy("user_id").orderBy("served_on")
    return (
        user_days.unionByName(daily_states, allowMissingColumns=True)
        .withColumn("state", last("change", ignorenulls=True).over(user_window))
        .filter(col("change").isNull() & ~col("state.is_deleted"))
        .select("user_id", "served_on", *[f"state.{name}" for name in segment_cols])
    )
