"""Data quality reports for the raw user change log: invalid rows, conflicts and late arrivals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from feedops.functions.numbers import floor_div
from feedops.functions.times import (
    DAY_MICROS,
    SECOND_MICROS,
    micros_between,
    parse_date,
    parse_timestamp,
)
from feedops.operators.keyed import lookup
from feedops.operators.quality import first_violation, build_rule_report
from feedops.operators.timeline import Running, Timeline
from feedops.plans.user_changes import (
    ARRIVAL_COLUMNS,
    ATTRIBUTE_COLUMNS,
    USER_LOG,
    applicability_rules,
    get_applicable_changes,
)


def compute_quality_per_drop(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Count passing and failing rows per file drop and rule. Every rule is evaluated on every row."""
    known_locations = locations.select(
        col("name").alias("location"), lit(True).alias("is_listed")
    )
    birth_date = col("date_of_birth")
    rules = {
        **applicability_rules(),
        "readable_birth_date": birth_date.isNull() | parse_date(birth_date).isNotNull(),
        "known_location": col("location").isNull() | col("is_listed"),
    }
    parsed = raw.withColumn("timestamp", parse_timestamp("timestamp"))
    rule_inputs = parsed.select(
        "dropped_at", "location", "change_type", "id", "timestamp", birth_date
    )
    return build_rule_report(
        lookup(rule_inputs, known_locations, ["location"]), rules, by=["dropped_at"]
    )


def with_rejection_reason(raw: DataFrame) -> DataFrame:
    """Add a `reason` column with each raw row's first validation failure, or null if it is valid."""
    rules = applicability_rules()
    rules_by_reason = {
        "bad_change_type": rules["valid_change_type"],
        "missing_id": rules["id_present"],
        "bad_timestamp": parse_timestamp("timestamp").isNotNull(),
    }
    return raw.withColumn("reason", first_violation(rules_by_reason))


def find_sequence_anomalies(raw: DataFrame) -> DataFrame:
    """Find invalid user lifecycle transitions and conflicting rows with the same ID and timestamp."""
    changes = get_applicable_changes(
        raw.withColumn("text", struct("change_type", *ATTRIBUTE_COLUMNS))
    )
    timeline = USER_LOG.timeline(changes)
    deduplicated = (
        timeline.cluster(changes)
        .groupBy(*timeline.group, "timestamp")
        .agg(
            max_by("change_type", USER_LOG.precedence).alias("change_type"),
            (F.min("text") != F.max("text")).alias("rivals_disagree"),
        )
    )
    change_type = col("change_type")
    was_live = coalesce("was_live", lit(False))
    anomalies = array(
        when((change_type == "INSERT") & was_live, "insert_on_live"),
        when((change_type == "UPDATE") & ~was_live, "update_on_absent"),
        when((change_type == "DELETE") & ~was_live, "delete_on_absent"),
        when(col("rivals_disagree"), "conflict"),
    )
    return (
        timeline.with_previous(deduplicated, "was_live", ~USER_LOG.is_delete)
        .select("id", "timestamp", explode(anomalies).alias("anomaly"))
        .filter(col("anomaly").isNotNull())
    )


def compute_lateness_per_drop(raw: DataFrame) -> DataFrame:
    """Count the applicable rows per file drop that are duplicates, out of order or over a day late.

    A user's rows are ordered by drop and then by timestamp, so a preceding row with a later
    timestamp must come from an earlier drop. Every row after the first for an ID and timestamp
    counts as a duplicate.
    """
    changes = get_applicable_changes(raw).select("id", "timestamp", *ARRIVAL_COLUMNS)
    timeline = Timeline.fit(
        changes, ["id"], ["dropped_at", "timestamp", "line_no"], ARRIVAL_COLUMNS
    )
    delay_micros = micros_between("timestamp", "dropped_at")
    drop_stats = (
        timeline.with_columns(changes, {"newest": Running.max("timestamp")})
        .groupBy("dropped_at")
        .agg(
            count("*").alias("valid_rows"),
            count_if(col("newest") > col("timestamp")).alias("out_of_order"),
            count_if(delay_micros > DAY_MICROS).alias("over_one_day"),
            floor_div(F.max(delay_micros), SECOND_MICROS).alias("max_delay_seconds"),
        )
    )
    first_seen_counts = (
        changes.groupBy("id", "timestamp")
        .agg(F.min("dropped_at").alias("dropped_at"))
        .groupBy("dropped_at")
        .agg(count("*").alias("first_copies"))
    )
    duplicate_count = (col("valid_rows") - coalesce("first_copies", lit(0))).alias(
        "repeated"
    )
    return drop_stats.join(first_seen_counts, "dropped_at", "left").select(
        "dropped_at",
        "valid_rows",
        duplicate_count,
        "out_of_order",
        "over_one_day",
        "max_delay_seconds",
    )
