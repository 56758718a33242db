"""Queries on users: the CDC log, current table, history and counts.

A change is a row of `users_cdc_raw` with a known change type, an id and a parseable timestamp.
Changes with the same id and timestamp are deduplicated, preferring a delete, then the latest
arrival. A current user is an id whose latest change is not a delete. Every insert or update starts
a new version of the user, valid until their next change.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedops.functions.ids import apply_with_packed_id
from feedops.jobs import training
from feedops.jobs import users as jobs
from feedops.plans import user_counts, user_history, user_quality
from feedops.plans.recommendations import compute_query_demand
from feedops.plans.user_changes import (
    ARRIVAL_COLUMNS,
    get_anonymized_changes,
    build_anonymized_history,
    get_applicable_changes,
    get_current_profiles,
    typed,
)
from feedops.queries.calendar import (
    DELETION_RISK_CUTOFF,
    FIRST_USER_DAY,
    FIRST_USER_MIDNIGHT,
    LAST_USER_DAY,
    NEW_YEAR,
    NOW,
    TODAY,
)
from feedops.session import new_scratch_path
from feedops.sources import dimension_files, user_drops
from feedops.sources.dataset import Dataset
from feedops.sources.warehouse import Warehouse
from feedops.streaming import users as streams


def setup_locations(
    spark: SparkSession, folder: str, schema: str | None = None
) -> DataFrame:
    """Publish the `locations` table, which the user and weather jobs read.

    Overwrites the table in `schema`, which defaults to a new scratch schema.
    """
    warehouse = Warehouse(spark, schema) if schema else Warehouse.scratch(spark)
    jobs.publish_locations(warehouse, Dataset(spark, folder).read("locations"))
    return warehouse.read("locations")


def load_dimension_files(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the CSV files of names and categories, and read them as one lookup table."""
    dimensions_path = new_scratch_path(spark, "dimensions")
    dimension_files.restore_files(
        Dataset(spark, folder).read("dimension_lines"), dimensions_path
    )
    return dimension_files.read_files(spark, dimensions_path)


def create_users(spark: SparkSession, folder: str, now: datetime = NOW) -> DataFrame:
    """Write a file drop with one synthetic user per row of the CDC log, and read it back.

    These drops feed the user pipeline in demos and load tests without using real personal data.
    """
    dimensions = load_dimension_files(spark, folder)
    locations = Dataset(spark, folder).read("locations")
    landing_path = new_scratch_path(spark, "landing")
    drop_path = jobs.create_users(
        dimensions,
        locations,
        landing_path,
        now,
        n=_read_raw_changes(spark, folder).count(),
    )
    return user_drops.read_drops(spark, drop_path)


def users_cdc_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the CDC log as CSV drops and ingest them into the append-only raw table.

    Rows are neither validated nor cast, so the original data can be reprocessed after a fix.
    """
    warehouse = Warehouse.scratch(spark)
    landing_path = new_scratch_path(spark, "landing")
    user_drops.land_drops(_read_raw_changes(spark, folder), landing_path)
    streams.ingest_drops(warehouse, landing_path)
    return warehouse.read("users_cdc_raw").drop(*ARRIVAL_COLUMNS)


def users_cdc_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the CDC log: keep rows with a known change type and parse their timestamps and dates.

    Unparseable timestamps and dates become null rather than failing the stream.
    """
    warehouse = Warehouse.scratch(spark)
    streams.clean_changes(warehouse, _stream_raw_changes(spark, folder))
    return warehouse.read("users_cdc_clean")


def users_scd1(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the current users table (SCD Type 1) from the CDC stream.

    A late-arriving change never overwrites a newer one or undoes a newer delete.
    """
    warehouse = Warehouse.scratch(spark)
    streams.update_users(warehouse, typed(_stream_raw_changes(spark, folder)))
    return streams.read_current_users(warehouse)


def users_anonymized_scd2(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Maintain the anonymised user history (SCD Type 2) from the CDC stream.

    Returns one row per version, valid from `__START_AT` until `__END_AT`, with an age decade in
    place of name and birth date. Late-arriving changes are inserted in event-time order.
    """
    warehouse = Warehouse.scratch(spark)
    streams.update_history(warehouse, typed(_stream_raw_changes(spark, folder)), now)
    return streams.read_user_history(warehouse)


def users_anonymized_at_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the CDC log without PII, with each age decade computed as of the row's drop time."""
    warehouse = Warehouse.scratch(spark)
    streams.log_aged_at_ingest(warehouse, _stream_raw_changes(spark, folder))
    return warehouse.read("users_cdc_aged_at_ingest")


def users_cdc_flow(
    spark: SparkSession,
    folder: str,
    now: datetime = NOW,
    restart_at: datetime = NEW_YEAR,
) -> DataFrame:
    """Run CSV drops through all user streams, with a restart, and summarise each user's rows.

    The first run processes the drops before `restart_at`; the second processes only the rest.
    """
    warehouse = Warehouse.scratch(spark)
    landing_path = new_scratch_path(spark, "landing")
    is_before_restart = col("dropped_at") < restart_at
    for run_filter in (is_before_restart, ~is_before_restart):
        user_drops.land_drops(
            _read_raw_changes(spark, folder).filter(run_filter), landing_path
        )
        streams.run_user_flow(warehouse, landing_path, now)
    history = streams.read_user_history(warehouse)
    users = streams.read_current_users(warehouse)
    return apply_with_packed_id(user_history.life_summaries, history, users)


def stream_users_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Emit each drop's net changes to the users table as a change feed for downstream replicas.

    Returns one row per drop and inserted, updated or deleted user. Superseded changes emit nothing.
    """
    warehouse = Warehouse.scratch(spark)
    streams.emit_change_feed(warehouse, typed(_stream_raw_changes(spark, folder)))
    return warehouse.read("users_change_feed")


def stream_user_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain live user counts per location and category, decrementing on moves and deletes."""
    warehouse = Warehouse.scratch(spark)
    streams.update_segments(warehouse, typed(_stream_raw_changes(spark, folder)))
    return warehouse.read("user_segments")


def users_cdc_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid raw changes with a rejection reason, so they can be fixed and resent."""
    warehouse = Warehouse.scratch(spark)
    jobs.quarantine(warehouse, _read_raw_changes(spark, folder))
    return warehouse.read("users_cdc_quarantine")


def users_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Purge deleted users' names and birth dates from the stored raw log, and return the log.

    No rows are removed, so it still yields the same current users. Purged rows are marked `erased`.
    """
    warehouse = Warehouse.scratch(spark)
    jobs.retain_raw_log(warehouse, _read_raw_changes(spark, folder))
    jobs.erase_deleted_users(warehouse)
    return warehouse.read("users_cdc_retained")


def users_log_compaction(
    spark: SparkSession, folder: str, horizon: datetime = NEW_YEAR
) -> DataFrame:
    """Compact the CDC log by collapsing all changes up to `horizon` into one row per user.

    From `horizon` on, it yields the same users as the full log. Deletes are kept as tombstones
    with no payload.
    """
    warehouse = Warehouse.scratch(spark)
    jobs.compact_log(warehouse, _read_raw_changes(spark, folder), horizon)
    return warehouse.read("users_cdc_compacted").drop(*ARRIVAL_COLUMNS)


def user_deletion_risk(
    spark: SparkSession, folder: str, cutoff: datetime = DELETION_RISK_CUTOFF
) -> DataFrame:
    """Return each user's predicted four-week account deletion probability and actual outcome.

    Training and scoring use only the changes up to `cutoff`.
    """
    warehouse = Warehouse.scratch(spark)
    training.train_deletion_model(
        warehouse, _load_applicable_changes(spark, folder), cutoff
    )
    return warehouse.read("deletion_risks")


def users_quality_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Count passing and failing rows per drop and data quality rule, to detect bad drops."""
    locations = Dataset(spark, folder).read("locations")
    return user_quality.compute_quality_per_drop(
        _read_raw_changes(spark, folder), locations
    )


def users_sequence_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find conflicting changes and user lifecycle violations, which indicate source system bugs."""
    return user_quality.find_sequence_anomalies(_read_raw_changes(spark, folder))


def users_late_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Report late, out-of-order and duplicate changes for each drop."""
    return user_quality.compute_lateness_per_drop(_read_raw_changes(spark, folder))


def users_as_of(
    spark: SparkSession, folder: str, moment: datetime = NEW_YEAR, now: datetime = NOW
) -> DataFrame:
    """Return a snapshot of anonymised users as of `moment`, including late-arriving changes."""
    return user_history.get_profiles_as_of(
        get_anonymized_changes(_read_raw_changes(spark, folder), now), moment
    )


def users_net_changes(
    spark: SparkSession, folder: str, since: datetime = NEW_YEAR
) -> DataFrame:
    """Return the net inserts, updates and deletes needed to sync a users snapshot from `since`."""
    return user_history.compute_net_changes(
        _load_applicable_changes(spark, folder), since
    )


def users_history_compacted(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Return the anonymised history, merging consecutive versions with identical profiles."""
    return user_history.compact_history(
        get_anonymized_changes(_read_raw_changes(spark, folder), now)
    )


def users_field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return an audit trail of field-level user changes, with old and new values."""
    return user_history.get_field_changes(_read_raw_changes(spark, folder))


def users_location_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Count user moves between each pair of locations, both gross and net of reverse moves."""
    return user_history.count_location_moves(_load_applicable_changes(spark, folder))


def user_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile user counts per location in the current table and the history; they must match."""
    raw_changes = _read_raw_changes(spark, folder)
    users = get_current_profiles(raw_changes, NOW)
    history = build_anonymized_history(raw_changes, NOW)
    return user_counts.reconcile_location_counts(users, history)


def profile_queries(spark: SparkSession, folder: str, now: datetime = NOW) -> DataFrame:
    """Return the distinct search queries built from profiles, to size the embedding workload."""
    return compute_query_demand(
        build_anonymized_history(_read_raw_changes(spark, folder), now)
    )


def users_daily_counts(
    spark: SparkSession,
    folder: str,
    first_day: date = FIRST_USER_DAY,
    last_day: date = LAST_USER_DAY,
) -> DataFrame:
    """Count users per location at the end of each day (Tokyo time), even days without changes."""
    return user_counts.compute_daily_location_counts(
        _load_applicable_changes(spark, folder), first_day, last_day
    )


def users_counts_restated(
    spark: SparkSession,
    folder: str,
    first_day: date = FIRST_USER_MIDNIGHT,
    last_day: date = TODAY,
) -> DataFrame:
    """Compare the user count known at each UTC midnight with the count restated for late data."""
    return user_counts.compute_restated_counts(
        _load_applicable_changes(spark, folder), first_day, last_day
    )


def users_cohort_retention(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Compute week-by-week account retention for each weekly sign-up cohort."""
    return user_counts.compute_cohort_retention(
        _load_applicable_changes(spark, folder), now
    )


def users_segment_cube(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Count current users by age decade, gender, location and category, with all subtotals."""
    return user_counts.build_segment_cube(
        get_current_profiles(_read_raw_changes(spark, folder), now)
    )


def users_anonymity_risk(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Find current users whose age decade, gender and location violate k-anonymity (k=5)."""
    return user_counts.find_k_anonymity_violations(
        get_current_profiles(_read_raw_changes(spark, folder), now)
    )


def _read_raw_changes(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).read("users_cdc_raw")


def _stream_raw_changes(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).stream("users_cdc_raw")


def _load_applicable_changes(spark: SparkSession, folder: str) -> DataFrame:
    return get_applicable_changes(_read_raw_changes(spark, folder))
