"""User CDC pipeline: CSV drops to raw and clean logs, then to current users and their history."""

from collections import Counter
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    lit,
    trunc,
    unix_date,
    year,
)

from feedops import schemas
from feedops.execution import run_in_parallel, materialize, observe_metrics
from feedops.functions.ids import apply_with_packed_id
from feedops.functions.times import to_utc, utc_day
from feedops.operators.keyed import filter_by_batch_keys
from feedops.operators.quality import apply_expectations
from feedops.operators.scd import END, START
from feedops.plans.user_changes import (
    ATTRIBUTE_COLUMNS,
    PROFILE_COLUMNS,
    USER_LOG,
    anonymize,
    applicability_rules,
    clean_log_rules,
    typed,
)
from feedops.plans.user_history import build_change_feed
from feedops.sources.keyed_table import KeyedTable
from feedops.sources.tables import Load, Metrics, Table
from feedops.sources.user_drops import stream_drops, with_line_numbers
from feedops.sources.warehouse import Warehouse
from feedops.streaming import erasure
from feedops.streaming.runner import process_available_batches
from feedops.streaming.user_state import UserMerge

SEGMENT = ("location", "news_category")

_USER_COLUMNS = ("id", "timestamp", *ATTRIBUTE_COLUMNS)
_VERSION_COLUMNS = ("id", "timestamp", *PROFILE_COLUMNS, f"timestamp AS {START}", END)

# Sentinel partition value for open intervals; it sorts after every real month.
_OPEN_MONTH = date.max

# Each change opens one interval and closes another.
_INTERVALS_PER_CHANGE = 2


def run_user_flow(
    warehouse: Warehouse, landing_dir: str, now: datetime, split_files: bool = False
) -> None:
    """Process new CSV drops from the landing directory into `users` and `users_anonymized`."""
    warehouse.finish_interrupted_load(
        erasure.JOB, partial(erasure.purge_tables, warehouse)
    )
    ingest_drops(warehouse, landing_dir, split_files)
    clean_changes(warehouse, warehouse.table(schemas.USERS_CDC_RAW).stream())
    clean_log = warehouse.table(schemas.USERS_CDC_CLEAN)
    run_in_parallel(
        warehouse.spark,
        lambda: update_users(warehouse, clean_log.stream()),
        lambda: update_history(warehouse, clean_log.stream(), now),
    )


def purge_user_flow(warehouse: Warehouse, landing_dir: str, now: datetime) -> Metrics:
    """Run the pipeline, then purge deleted users' names and birth dates from its tables.

    Current users, the history and the files in the landing directory are not affected by the purge.
    """
    run_user_flow(warehouse, landing_dir, now)
    return warehouse.apply_next_load(
        erasure.JOB, partial(erasure.purge_tables, warehouse)
    )


def ingest_drops(
    warehouse: Warehouse, landing_dir: str, split_files: bool = False
) -> Counter:
    """Append rows from new CSV files to `users_cdc_raw` as strings, recording their arrival order.

    `split_files` lets multiple tasks read a large file. Use it only if no field has a line break.
    """
    table = warehouse.table(schemas.USERS_CDC_RAW)
    csv_stream = stream_drops(warehouse.spark, landing_dir, split_files)

    def process_batch(batch: DataFrame, load: Load) -> Metrics:
        return {"loaded_rows": table.append(with_line_numbers(batch), load)}

    return process_available_batches(
        warehouse, "ingest_drops", csv_stream, process_batch
    )


def clean_changes(warehouse: Warehouse, raw_changes: DataFrame) -> Counter:
    """Append typed rows to `users_cdc_clean`, dropping and counting unknown change types."""
    table = warehouse.table(schemas.USERS_CDC_CLEAN)
    return _append_valid_rows(warehouse, "clean_changes", typed(raw_changes), table)


def log_aged_at_ingest(warehouse: Warehouse, raw_changes: DataFrame) -> Counter:
    """Append anonymized rows to `users_cdc_aged_at_ingest`, with ages as of the year of arrival."""
    table = warehouse.table(schemas.USERS_CDC_AGED_AT_INGEST)
    anonymized = anonymize(typed(raw_changes), year(utc_day("dropped_at")))
    return _append_valid_rows(warehouse, "log_aged_at_ingest", anonymized, table)


def update_users(warehouse: Warehouse, changes: DataFrame) -> Counter:
    """Update `users` from a stream of typed changes.

    `users` is a view over `users_latest`, which retains tombstones so that a late-arriving change
    cannot restore a deleted user. A small batch writes only the users that it changes.
    """
    state = _get_user_states_table(warehouse)

    def process_batch(batch: DataFrame, load: Load) -> Metrics:
        merge = UserMerge.plan(state, batch, load)
        merge.store()
        return merge.metrics

    return process_available_batches(
        warehouse, "update_users", changes.select(state.columns), process_batch
    )


def update_history(warehouse: Warehouse, changes: DataFrame, now: datetime) -> Counter:
    """Log typed changes without PII and merge them into the SCD Type 2 history, `users_anonymized`.

    `users_anonymized` is a view over `users_intervals`, which retains tombstones. That table is
    partitioned by interval end month, so a small batch skips the months before its earliest change
    and writes only the intervals that it adds or shortens.
    """
    log = warehouse.table(schemas.USERS_CDC_ANONYMIZED)
    intervals = _get_intervals_table(warehouse)

    def process_batch(batch: DataFrame, load: Load) -> Metrics:
        valid_df, quality_metrics = apply_expectations(batch, applicability_rules())
        valid_df, month_observation = observe_metrics(
            valid_df, day=unix_date(_truncate_to_month(F.min("timestamp")))
        )
        row_count = log.append(valid_df, load)
        new_changes = log.read_load(load)
        if intervals.is_first(load):
            intervals.revise(
                _with_end_month(apply_with_packed_id(USER_LOG.intervals, new_changes)),
                load,
            )
        elif intervals.is_bulk(load, row_count * _INTERVALS_PER_CHANGE):
            merged = apply_with_packed_id(
                USER_LOG.splice, intervals.read_before(load), new_changes
            )
            intervals.replace(load.stage("spliced", _with_end_month(merged)), load)
        else:
            first_month = date_from_unix_date(lit(month_observation.get["day"]))
            candidates = intervals.read_before(load).filter(
                col("end_month") >= first_month
            )
            affected = materialize(
                filter_by_batch_keys(candidates, new_changes, "id", row_count)
            )
            intervals.revise(
                _with_end_month(USER_LOG.revised_intervals(affected, new_changes)), load
            )
        return quality_metrics.get

    return process_available_batches(
        warehouse, "update_history", anonymize(changes, to_utc(now).year), process_batch
    )


def read_current_users(warehouse: Warehouse) -> DataFrame:
    """Return the current users as of the last `update_users` run."""
    return (
        _get_user_states_table(warehouse)
        .read()
        .filter(~USER_LOG.is_delete)
        .selectExpr(*_USER_COLUMNS)
    )


def read_user_history(warehouse: Warehouse, only_open: bool = False) -> DataFrame:
    """Return the anonymized history as of the last `update_history` run.

    With `only_open`, read only the partition that holds the open versions.
    """
    versions = _get_intervals_table(warehouse).read().filter(~USER_LOG.is_delete)
    versions = (
        versions.filter(col("end_month") == _OPEN_MONTH) if only_open else versions
    )
    return versions.selectExpr(*_VERSION_COLUMNS)


def emit_change_feed(warehouse: Warehouse, changes: DataFrame) -> Counter:
    """Append the net changes of each CSV drop to `users_change_feed`.

    Drops must arrive in order and must not be split across batches.
    """
    feed = warehouse.table(schemas.USERS_CHANGE_FEED)
    state = KeyedTable(warehouse, schemas.USERS_CHANGE_FEED_STATE, USER_LOG.keys)

    def process_batch(batch: DataFrame, load: Load) -> Metrics:
        merge = UserMerge.plan(state, batch, load)
        emitted_count = load.once(
            "effects",
            lambda: feed.append(build_change_feed(merge.before, merge.changes), load),
        )
        state.revise(merge.winners, load)
        return {**merge.metrics, "emitted_rows": emitted_count}

    return process_available_batches(
        warehouse, "emit_change_feed", changes.select(state.columns), process_batch
    )


def update_segments(warehouse: Warehouse, changes: DataFrame) -> Counter:
    """Update `user_segments`: decrement a changed user's old segment and increment the new one."""
    segments = warehouse.table(schemas.USER_SEGMENTS)
    state = KeyedTable(warehouse, schemas.USER_SEGMENTS_STATE, USER_LOG.keys)

    def to_count_deltas(states: DataFrame, delta: int) -> DataFrame:
        return states.filter(~USER_LOG.is_delete).select(
            *SEGMENT, lit(delta).alias("user_count")
        )

    def process_batch(batch: DataFrame, load: Load) -> Metrics:
        merge = UserMerge.plan(state, batch, load)
        updates = materialize(merge.winners)
        counts = (
            segments.read()
            .unionByName(
                to_count_deltas(merge.before.join(updates, "id", "left_semi"), -1)
            )
            .unionByName(to_count_deltas(updates, 1))
            .groupBy(*SEGMENT)
            .agg(F.sum("user_count").alias("user_count"))
            .filter("user_count > 0")
        )
        segments.replace(load.stage("counts", counts))
        state.revise(updates, load)
        return merge.metrics

    return process_available_batches(
        warehouse, "update_segments", changes.select(state.columns), process_batch
    )


def _append_valid_rows(
    warehouse: Warehouse, job: str, stream: DataFrame, table: Table
) -> Counter:
    def process_batch(batch: DataFrame, load: Load) -> Metrics:
        valid_df, quality_metrics = apply_expectations(batch, clean_log_rules())
        table.append(valid_df, load)
        return quality_metrics.get

    return process_available_batches(warehouse, job, stream, process_batch)


def _get_user_states_table(warehouse: Warehouse) -> KeyedTable:
    states = KeyedTable(warehouse, schemas.USERS_LATEST, USER_LOG.keys)
    warehouse.define_view("users", _build_non_deleted_query(states, _USER_COLUMNS))
    return states


def _get_intervals_table(warehouse: Warehouse) -> KeyedTable:
    intervals = KeyedTable(
        warehouse, schemas.USERS_INTERVALS, [*USER_LOG.keys, USER_LOG.sequence]
    )
    warehouse.define_view(
        "users_anonymized", _build_non_deleted_query(intervals, _VERSION_COLUMNS)
    )
    return intervals


def _build_non_deleted_query(table: KeyedTable, columns: tuple[str, ...]) -> str:
    return f"SELECT {', '.join(columns)} FROM ({table.query()}) WHERE NOT ({USER_LOG.delete_when})"


def _with_end_month(intervals: DataFrame) -> DataFrame:
    return intervals.withColumn(
        "end_month", coalesce(_truncate_to_month(col(END)), lit(_OPEN_MONTH))
    )


def _truncate_to_month(timestamp: Column) -> Column:
    return trunc(utc_day(timestamp), "month")
