"""Views of how individual users changed over time."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    greatest,
    inline,
    least,
    lit,
    max_by,
    struct,
    when,
)

from feedops.functions.columns import is_distinct_from
from feedops.functions.times import to_utc
from feedops.operators.keyed import lookup
from feedops.operators.scd import END, START
from feedops.operators.timeline import Neighbor, Running
from feedops.plans.user_changes import (
    ATTRIBUTE_COLUMNS,
    ENVELOPE_COLUMNS,
    PII_COLUMNS,
    PROFILE_COLUMNS,
    USER_LOG,
    get_applicable_changes,
)


def get_profiles_as_of(anonymized: DataFrame, as_of: datetime) -> DataFrame:
    """Return each user's profile version at `as_of`, with its validity period."""
    versions = USER_LOG.as_of(anonymized, lit(to_utc(as_of)))
    validity_cols = [col(START).alias("valid_from"), col(END).alias("valid_to")]
    return versions.select("id", *PROFILE_COLUMNS, *validity_cols)


def life_summaries(history: DataFrame, users: DataFrame) -> DataFrame:
    """Summarize each user's version count and time span, adding current details unless deleted."""
    summaries = history.groupBy("id").agg(
        count("*").alias("versions"),
        F.min(START).alias("first_start"),
        max_by(END, START).alias("last_end"),
        max_by("generations", START).alias("generations"),
    )
    details = users.select("id", "last_name", "first_name", "location", "news_category")
    return summaries.join(details, "id", "left")


def compute_net_changes(changes: DataFrame, since: datetime) -> DataFrame:
    """Compute the net change per ID needed to bring a users snapshot taken at `since` up to date."""
    state = when(~USER_LOG.is_delete, struct(*ATTRIBUTE_COLUMNS))
    in_snapshot = col("timestamp") <= to_utc(since)
    before, after = col("before"), col("after")
    action = (
        when(before.isNull(), "INSERT")
        .when(after.isNull(), "DELETE")
        .otherwise("UPDATE")
    )
    changed_fields = [
        when(is_distinct_from(before[field], after[field]), field)
        for field in ATTRIBUTE_COLUMNS
    ]
    return (
        changes.groupBy("id")
        .agg(
            max_by(state, when(in_snapshot, USER_LOG.precedence)).alias("before"),
            max_by(state, USER_LOG.precedence).alias("after"),
            F.max("timestamp").alias("timestamp"),
        )
        .filter(is_distinct_from(before, after))
        .select(
            "id",
            action.alias("action"),
            when(action == "UPDATE", concat_ws(",", *changed_fields)).alias(
                "changed_fields"
            ),
            "timestamp",
        )
    )


def compact_history(anonymized: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history that closes a period only when the profile changes or is deleted.

    Changes are numbered, then no-op changes are dropped. Each remaining change derives its end
    time and version count from the next one.
    """
    timeline = USER_LOG.timeline(anonymized)
    state = when(~USER_LOG.is_delete, struct(*PROFILE_COLUMNS)).alias("state")
    states = USER_LOG.settled(anonymized, timeline).select(
        *timeline.group, "timestamp", state
    )
    window_cols = {
        "previous": Neighbor.previous("state"),
        "changes_left": Running.count().in_reverse(),
    }
    transitions = timeline.with_columns(states, window_cols).filter(
        is_distinct_from("state", "previous")
    )
    version_count = col("changes_left") - coalesce("next.changes_left", lit(0))
    return (
        timeline.with_next(transitions, "next", struct("timestamp", "changes_left"))
        .filter(col("state").isNotNull())
        .select(
            "id",
            "state.*",
            col("timestamp").alias("valid_from"),
            col("next.timestamp").alias("valid_to"),
            version_count.alias("versions"),
        )
    )


def get_field_changes(raw: DataFrame) -> DataFrame:
    """Return an audit trail with one row per update and changed field, with raw old and new values."""
    changes = get_applicable_changes(raw.withColumn("sent", struct(*ATTRIBUTE_COLUMNS)))
    with_previous = USER_LOG.with_previous(
        changes.select(*ENVELOPE_COLUMNS, "sent.*"), ATTRIBUTE_COLUMNS
    )
    comparisons = [
        struct(
            lit(field).alias("field"),
            col("previous")[field].alias("old_value"),
            col(field).alias("new_value"),
        )
        for field in ATTRIBUTE_COLUMNS
    ]
    return (
        with_previous.filter(~USER_LOG.is_delete & col("previous").isNotNull())
        .select("id", col("timestamp").alias("changed_at"), inline(array(*comparisons)))
        .filter(is_distinct_from("old_value", "new_value"))
    )


def count_location_moves(changes: DataFrame) -> DataFrame:
    """Count moves, distinct users and net moves for each origin-destination pair."""
    origin = col("from_location")
    destination = col("to_location")
    pair_window = Window.partitionBy(
        least(origin, destination), greatest(origin, destination)
    )
    reverse_moves = F.sum("moves").over(pair_window) - col("moves")
    return (
        USER_LOG.with_previous(changes, ["location"])
        .filter(~USER_LOG.is_delete & (col("previous.location") != col("location")))
        .groupBy(
            col("previous.location").alias("from_location"),
            col("location").alias("to_location"),
        )
        .agg(count("*").alias("moves"), count_distinct("id").alias("users"))
        .withColumn("net_moves", col("moves") - reverse_moves)
    )


def compact_change_log(changes: DataFrame, cutoff: datetime) -> DataFrame:
    """Compact each user's changes up to `cutoff` into one row and null out attributes on deletes."""
    attributes = [
        when(~USER_LOG.is_delete, col(name)).alias(name) for name in ATTRIBUTE_COLUMNS
    ]
    compacted = USER_LOG.compact(changes, lit(to_utc(cutoff)))
    return compacted.select(
        "change_type", "id", "timestamp", *attributes, *USER_LOG.arrival
    )


def deleted_ids(raw: DataFrame) -> DataFrame:
    """Return the IDs whose latest change is a delete."""
    return (
        USER_LOG.latest(get_applicable_changes(raw))
        .filter(USER_LOG.is_delete)
        .select("id")
    )


def purge_pii(log: DataFrame, ids: DataFrame) -> DataFrame:
    """Null out the names and birth dates of `ids` in a raw log and flag their rows as `erased`."""
    should_purge = col("is_due").isNotNull()
    redacted_cols = {name: when(~should_purge, col(name)) for name in PII_COLUMNS}
    return (
        lookup(log, ids.withColumn("is_due", lit(True)), ["id"])
        .withColumns({**redacted_cols, "erased": col("erased") | should_purge})
        .drop("is_due")
    )


def build_change_feed(baseline: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the net change per user for each file drop in `changes`.

    `baseline` holds each user's latest change before these drops. Changes are first reduced to one
    per user and drop, which bounds the window partition size.
    """
    user_state = when(~USER_LOG.is_delete, struct("timestamp", *ATTRIBUTE_COLUMNS))
    change = struct(
        USER_LOG.precedence.alias("precedence"), user_state.alias("user")
    ).alias("change")
    latest_per_drop = USER_LOG.latest(changes, per=["dropped_at"]).select(
        "id", "dropped_at", change
    )
    combined = latest_per_drop.unionByName(
        baseline.select("id", change), allowMissingColumns=True
    )

    def get_state_at(offset: int) -> Column:
        user_window = Window.partitionBy("id").orderBy(asc_nulls_first("dropped_at"))
        return (
            F.max("change")
            .over(user_window.rowsBetween(Window.unboundedPreceding, offset))
            .user
        )

    before, after = col("before"), col("after")
    action = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return (
        combined.withColumns({"before": get_state_at(-1), "after": get_state_at(0)})
        .filter(col("dropped_at").isNotNull() & is_distinct_from(before, after))
        .select(
            "dropped_at",
            "id",
            action.alias("action"),
            "after.timestamp",
            "after.location",
            "after.news_category",
        )
    )
