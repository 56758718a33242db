"""Transform raw user changes into typed changes, current users and anonymized history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from feedops.functions.columns import evaluate_once
from feedops.functions.times import to_utc, parse_date, parse_timestamp
from feedops.operators.quality import Rules, drop_violations
from feedops.operators.scd import END, START, ChangeLog

CHANGE_TYPES = ("INSERT", "UPDATE", "DELETE")
ARRIVAL_COLUMNS = ("dropped_at", "line_no")
ENVELOPE_COLUMNS = ("change_type", "id", "timestamp", *ARRIVAL_COLUMNS)
ATTRIBUTE_COLUMNS = (
    "date_of_birth",
    "gender",
    "last_name",
    "first_name",
    "location",
    "news_category",
)
PII_COLUMNS = ("date_of_birth", "last_name", "first_name")
PROFILE_COLUMNS = ("generations", "gender", "location", "news_category")

USER_LOG = ChangeLog(
    keys=("id",),
    sequence="timestamp",
    delete_when="change_type = 'DELETE'",
    arrival=ARRIVAL_COLUMNS,
)


def clean_log_rules() -> Rules:
    """Return the validation rules a row must pass to be included in the clean log."""
    return {"valid_change_type": col("change_type").isin(*CHANGE_TYPES)}


def applicability_rules() -> Rules:
    """Return the validation rules a typed change must pass to be applied to a user."""
    return {
        **clean_log_rules(),
        "id_present": col("id").isNotNull(),
        "readable_timestamp": col("timestamp").isNotNull(),
    }


def typed(raw: DataFrame) -> DataFrame:
    """Parse the `timestamp` and `date_of_birth` strings, setting unparseable values to null."""
    with_timestamp = raw.withColumn(
        "timestamp", evaluate_once(parse_timestamp("timestamp"))
    )
    return with_timestamp.withColumn("date_of_birth", parse_date("date_of_birth"))


def get_applicable_changes(raw: DataFrame) -> DataFrame:
    """Return the typed changes that pass validation, including duplicate and conflicting rows."""
    return drop_violations(typed(raw), applicability_rules())


def age_decade(year: Column | int) -> Column:
    """Bucket the age a user reaches in `year` by decade, e.g. 30 for ages 30 to 39."""
    return floor((lit(year) - F.year("date_of_birth")) / 10) * 10


def anonymize(changes: DataFrame, year: Column | int) -> DataFrame:
    """Drop names and replace the birth date with the age decade in `year` (`generations`)."""
    with_age_decade = changes.withColumn("generations", age_decade(year))
    return with_age_decade.select(
        "change_type", "id", "timestamp", *PROFILE_COLUMNS, *ARRIVAL_COLUMNS
    )


def get_anonymized_changes(raw: DataFrame, now: datetime) -> DataFrame:
    """Return the applicable changes, anonymized as of `now`."""
    return anonymize(get_applicable_changes(raw), to_utc(now).year)


def get_current_profiles(raw: DataFrame, now: datetime) -> DataFrame:
    """Return the `id` and anonymized profile of each current user."""
    return USER_LOG.current(get_anonymized_changes(raw, now)).select(
        "id", *PROFILE_COLUMNS
    )


def build_anonymized_history(raw: DataFrame, now: datetime) -> DataFrame:
    """Build the SCD Type 2 history of anonymized profiles, with each version's validity period."""
    versions = USER_LOG.history(get_anonymized_changes(raw, now))
    return versions.select("id", "timestamp", *PROFILE_COLUMNS, START, END)
