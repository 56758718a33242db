"""Batch jobs for user data: locations, synthetic users and CDC log maintenance."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from feedops import schemas
from feedops.execution import run_in_parallel
from feedops.operators.keyed import Measured, lookup
from feedops.plans.synthetic_users import generate_synthetic_users
from feedops.plans.user_changes import get_applicable_changes
from feedops.plans.user_history import compact_change_log, deleted_ids, purge_pii
from feedops.plans.user_quality import with_rejection_reason
from feedops.sources.tables import LOAD_ID_COLUMN, Load, Metrics, get_partition_values
from feedops.sources.user_drops import write_drop
from feedops.sources.warehouse import Warehouse

DEFAULT_USER_COUNT = 10


def publish_locations(warehouse: Warehouse, locations: DataFrame) -> Metrics:
    """Overwrite the `locations` table."""
    location_count = warehouse.publish(
        "locations", locations.select("name", "lat", "lon")
    )
    return warehouse.report("publish_locations", {"places": location_count})


def create_users(
    entries: DataFrame,
    locations: DataFrame,
    landing_dir: str,
    now: datetime,
    n: int = DEFAULT_USER_COUNT,
) -> str:
    """Write `n` synthetic users as a new file drop of INSERT events and return its path."""
    return write_drop(
        generate_synthetic_users(entries, locations, n, now), landing_dir, now
    )


def quarantine(warehouse: Warehouse, raw_log: DataFrame) -> Metrics:
    """Split a raw CDC log into `users_cdc_quarantine` (with a reason) and `users_cdc_accepted`."""
    validated = with_rejection_reason(raw_log)
    rejected = validated.filter("reason IS NOT NULL")
    accepted = validated.filter("reason IS NULL")
    quarantined_count, accepted_count = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.publish("users_cdc_quarantine", rejected),
        lambda: warehouse.publish("users_cdc_accepted", accepted.drop("reason")),
    )
    return warehouse.report(
        "quarantine",
        {"quarantined_rows": quarantined_count, "accepted_rows": accepted_count},
    )


def compact_log(warehouse: Warehouse, raw_log: DataFrame, cutoff: datetime) -> Metrics:
    """Write `users_cdc_compacted`, collapsing each user's changes up to `cutoff` into one row."""
    compacted = compact_change_log(get_applicable_changes(raw_log), cutoff)
    metrics = {
        "rows_before": raw_log.count(),
        "rows_after": warehouse.publish("users_cdc_compacted", compacted),
    }
    return warehouse.report("compact_log", metrics)


def retain_raw_log(warehouse: Warehouse, raw_log: DataFrame) -> Metrics:
    """Append raw rows to `users_cdc_retained`, the long-term log archive that no stream reads."""
    table = warehouse.table(schemas.USERS_CDC_RETAINED)

    def apply_load(load: Load) -> Metrics:
        return {
            "retained_rows": table.append(
                raw_log.withColumn("erased", lit(False)), load
            )
        }

    return warehouse.apply_next_load("retain_raw_log", apply_load)


def erase_deleted_users(warehouse: Warehouse) -> Metrics:
    """Purge the names and birth dates of deleted users from `users_cdc_retained`.

    Only partitions that still contain this PII are rewritten. The metrics are cumulative: they
    include ids and rows erased by earlier runs.
    """
    table = warehouse.table(schemas.USERS_CDC_RETAINED)

    def apply_load(load: Load) -> Metrics:
        deleted = Measured.of(deleted_ids(table.read()))
        ids = deleted.broadcast_if_small()
        affected_load_ids = get_partition_values(
            lookup(table.read().filter("NOT erased"), ids, ["id"], "semi"),
            LOAD_ID_COLUMN,
        )
        table.rewrite(
            load,
            purge_pii(
                table.read_for_rewrite(
                    load, col(LOAD_ID_COLUMN).isin(affected_load_ids)
                ),
                ids,
            ),
        )
        erased = table.read().filter("erased")
        return {"erased_ids": deleted.rows.count(), "erased_rows": erased.count()}

    return warehouse.apply_next_load("erase_deleted_users", apply_load)
