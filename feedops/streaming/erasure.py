"""Purge deleted users' PII from the tables that the user pipeline writes and streams from."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from feedops import schemas
from feedops.functions.columns import any_of
from feedops.operators.keyed import Measured, lookup
from feedops.plans.user_changes import PII_COLUMNS, USER_LOG
from feedops.plans.user_history import purge_pii
from feedops.sources.keyed_table import KeyedTable
from feedops.sources.tables import LOAD_ID_COLUMN, Load, Metrics, TableSpec
from feedops.sources.warehouse import Warehouse

JOB = "purge_user_flow"


def purge_tables(warehouse: Warehouse, load: Load) -> Metrics:
    """Null out the names and birth dates of deleted users in both CDC logs and in `users_latest`.

    The user pipeline must have caught up. Only loads that still contain this PII are rewritten, so
    no table is written if none is found.
    """
    latest_table = KeyedTable(warehouse, schemas.USERS_LATEST, USER_LOG.keys)
    deleted_users = Measured.of(
        load.stage("ids", latest_table.read().filter(USER_LOG.is_delete).select("id"))
    )
    deleted_ids_df = deleted_users.broadcast_if_small()

    def redact_pii(df: DataFrame) -> DataFrame:
        return purge_pii(df.withColumn("erased", lit(False)), deleted_ids_df).drop(
            "erased"
        )

    def purge_log(spec: TableSpec) -> int:
        log_table = warehouse.table(spec)
        pii_counts = load.once(
            f"{spec.name}-due",
            lambda: _count_pii_rows_by_load(log_table.read(), deleted_ids_df),
        )
        log_table.amend(load, pii_counts, redact_pii)
        return sum(pii_counts.values())

    raw_count = purge_log(schemas.USERS_CDC_RAW)
    clean_count = purge_log(schemas.USERS_CDC_CLEAN)
    # Every `users_latest` row comes from the clean log, so it needs purging only if that log did.
    if clean_count:
        latest_table.amend(load, redact_pii)
    return {
        "deleted_ids": deleted_users.row_count,
        "raw_rows": raw_count,
        "clean_rows": clean_count,
    }


def _count_pii_rows_by_load(log_df: DataFrame, ids_df: DataFrame) -> dict[str, int]:
    """Count the given users' rows that still contain PII, grouped by load ID."""
    pii_df = log_df.filter(any_of(col(name).isNotNull() for name in PII_COLUMNS))
    return dict(
        lookup(pii_df, ids_df, ["id"], "semi").groupBy(LOAD_ID_COLUMN).count().collect()
    )
