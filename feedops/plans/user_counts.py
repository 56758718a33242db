"""User counts by location, segment and time.

Time series reports first reduce the log to one change per user and day or week. Window partitions
therefore have at most one row per calendar period, regardless of how often a user changed.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_diff,
    date_sub,
    explode,
    format_string,
    greatest,
    grouping_id,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    sequence,
    size,
    struct,
    when,
)

from feedops.functions.columns import is_true
from feedops.functions.times import (
    to_utc,
    minus_one_microsecond,
    tokyo_day,
    tokyo_week_start,
    utc_day,
    utc_midnight,
)
from feedops.operators.keyed import top_per_key
from feedops.operators.scd import END
from feedops.plans.user_changes import PROFILE_COLUMNS, USER_LOG

QUASI_IDENTIFIERS = ("generations", "gender", "location")


def count_open_versions_per_location(history: DataFrame) -> DataFrame:
    """Return the `user_count` of each location that has current users."""
    return history.filter(col(END).isNull()).groupBy("location").agg(_user_count())


def reconcile_location_counts(users: DataFrame, history: DataFrame) -> DataFrame:
    """Count current users, open versions and closed versions per location.

    The query fails if a location's user count differs from its number of open versions.
    """
    kind = col("kind")
    version_kind = when(col(END).isNull(), "open").otherwise("closed")
    combined = users.select("location", lit("user").alias("kind")).unionByName(
        history.select("location", version_kind.alias("kind"))
    )
    counts_match = col("user_count") == col("open_versions")
    error_message = format_string(
        "location %s has %d users but %d open versions",
        "location",
        "user_count",
        "open_versions",
    )
    return (
        combined.groupBy("location")
        .agg(
            count_if(kind == "user").alias("user_count"),
            count_if(kind == "open").alias("open_versions"),
            count_if(kind == "closed").alias("closed_versions"),
        )
        .filter(assert_true(counts_match, error_message).isNull())
    )


def compute_location_count_deltas(changes: DataFrame) -> DataFrame:
    """Compute the daily delta (`step`) in each location's end-of-day user count, in Tokyo time."""
    dated_changes = changes.withColumn(
        "date", tokyo_day(minus_one_microsecond("timestamp"))
    )
    next_change_date = lead("date").over(Window.partitionBy("id").orderBy("date"))
    increment = struct("date", lit(1).alias("step"))
    decrement = struct(col("until").alias("date"), lit(-1).alias("step"))
    return (
        USER_LOG.latest(dated_changes, per=["date"])
        .withColumn("until", next_change_date)
        .filter(~USER_LOG.is_delete)
        .select("location", inline(array(increment, decrement)))
        .filter(col("date").isNotNull())
        .groupBy("location", "date")
        .agg(F.sum("step").alias("step"))
    )


def compute_daily_location_counts(
    changes: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count users per location at the end of each Tokyo day in the range, omitting zero counts."""
    location_window = Window.partitionBy("location").orderBy("date")
    running_totals = compute_location_count_deltas(changes).select(
        "location",
        F.sum("step").over(location_window).alias("user_count"),
        greatest("date", lit(first_day)).alias("first"),
        least(date_sub(lead("date").over(location_window), 1), lit(last_day)).alias(
            "last"
        ),
    )
    return running_totals.filter(
        (col("user_count") > 0) & (col("first") <= col("last"))
    ).select(explode(sequence("first", "last")).alias("date"), "location", "user_count")


def compute_restated_counts(
    changes: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count live users at the start of each UTC day, as reported then and restated for late data."""
    effective_day = _next_midnight(col("timestamp"), first_day)
    known_day = _next_midnight(greatest("timestamp", "dropped_at"), first_day)
    change_days = array(
        struct(effective_day.alias("day"), lit(False).alias("is_known")),
        struct(known_day.alias("day"), lit(True).alias("is_known")),
    )
    user_window = Window.partitionBy("id").orderBy("day")
    intervals = (
        changes.select("id", USER_LOG.precedence.alias("change"), inline(change_days))
        .filter(col("day") <= last_day)
        .groupBy("id", "day")
        .agg(
            F.max(when(col("is_known"), col("change"))).alias("known"),
            F.max("change").alias("actual"),
        )
        .select(
            "day",
            coalesce(date_sub(lead("day").over(user_window), 1), lit(last_day)).alias(
                "last"
            ),
            is_true(~F.max("known").over(user_window).is_delete).alias("reported"),
            is_true(~F.max("actual").over(user_window).is_delete).alias("restated"),
        )
        .groupBy("day", "last", "reported", "restated")
        .agg(count("*").alias("users"))
    )
    date_range = changes.sparkSession.range(1).select(
        lit(first_day).alias("day"), lit(last_day).alias("last")
    )

    def count_users_if(condition: Column) -> Column:
        return F.sum(when(condition, col("users")).otherwise(0))

    reported = col("reported")
    restated = col("restated")
    return (
        intervals.unionByName(date_range, allowMissingColumns=True)
        .withColumn("day", explode(sequence("day", "last")))
        .groupBy(utc_midnight("day").alias("as_of"))
        .agg(
            count_users_if(reported).alias("reported"),
            count_users_if(restated).alias("restated"),
            count_users_if(restated & ~reported).alias("missed"),
            count_users_if(reported & ~restated).alias("stale"),
        )
    )


def compute_cohort_retention(changes: DataFrame, now: datetime) -> DataFrame:
    """Count the users in each weekly sign-up cohort who had an account at the end of each week."""
    user_window = Window.partitionBy("id").orderBy("week")
    signed_up_at = F.min("first_version").over(user_window)
    is_live = max_by(~USER_LOG.is_delete, "timestamp").cast("int")
    weekly_deltas = (
        USER_LOG.settled(changes, USER_LOG.timeline(changes))
        .groupBy(
            "id", tokyo_week_start(minus_one_microsecond("timestamp")).alias("week")
        )
        .agg(
            is_live.alias("is_live"),
            F.min(when(~USER_LOG.is_delete, col("timestamp"))).alias("first_version"),
        )
        .select(
            "week",
            tokyo_week_start(signed_up_at).alias("cohort_week"),
            (col("first_version") == signed_up_at).alias("is_sign_up"),
            (col("is_live") - lag("is_live", default=0).over(user_window)).alias(
                "step"
            ),
        )
        .filter(col("cohort_week").isNotNull())
        .groupBy(
            "cohort_week", greatest(_cohort_age(col("week")), lit(0)).alias("first")
        )
        .agg(count_if("is_sign_up").alias("sign_ups"), F.sum("step").alias("step"))
    )
    cohort_window = Window.partitionBy("cohort_week").orderBy("first")
    current_week_no = _cohort_age(tokyo_week_start(lit(to_utc(now))))
    running_totals = weekly_deltas.withColumns(
        {
            "cohort_size": F.sum("sign_ups").over(cohort_window),
            "retained": F.sum("step").over(cohort_window),
            "last": least(lead("first").over(cohort_window), current_week_no) - 1,
        }
    )
    return running_totals.filter(col("first") <= col("last")).select(
        "cohort_week",
        explode(sequence("first", "last")).alias("week_no"),
        "cohort_size",
        "retained",
        (col("retained") / col("cohort_size")).alias("retention"),
    )


def build_segment_cube(profiles: DataFrame) -> DataFrame:
    """Count users per segment with all subtotals; `rolled_up` is the grouping ID bitmask."""
    segments = profiles.groupBy(*PROFILE_COLUMNS).agg(_user_count())
    return (
        segments.cube(*PROFILE_COLUMNS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("user_count").alias("total"),
        )
        .select("rolled_up", *PROFILE_COLUMNS, col("total").alias("user_count"))
    )


def find_k_anonymity_violations(
    profiles: DataFrame, min_group_size: int = 5
) -> DataFrame:
    """Find users whose age decade, gender and location group is smaller than `min_group_size`.

    The first `min_group_size` members prove that a group is k-anonymous, so the rest are not shuffled.
    """
    group_window = Window.partitionBy(*QUASI_IDENTIFIERS)
    category_count = size(collect_set("news_category").over(group_window)).cast(
        "bigint"
    )
    return (
        top_per_key(profiles, QUASI_IDENTIFIERS, ["id"], min_group_size)
        .withColumns(
            {
                "group_size": count("*").over(group_window),
                "distinct_categories": category_count,
            }
        )
        .filter(col("group_size") < min_group_size)
        .select("id", *QUASI_IDENTIFIERS, "group_size", "distinct_categories")
    )


def _user_count() -> Column:
    return count("*").alias("user_count")


def _next_midnight(timestamp: Column, first_day: date) -> Column:
    """Return the date of the first UTC midnight at or after `timestamp`, no earlier than `first_day`."""
    return greatest(
        date_add(utc_day(minus_one_microsecond(timestamp)), 1), lit(first_day)
    )


def _cohort_age(week: Column) -> Column:
    return (date_diff(week, "cohort_week") / 7).cast("bigint")
