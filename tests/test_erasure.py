"""Test that deleted users are purged from disk and the pipeline can resume. All users are synthetic."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedops import schemas
from feedops.cli import build_parser, run_command
from feedops.queries.calendar import NOW
from feedops.sources.user_drops import write_drop
from feedops.sources.warehouse import Warehouse
from feedops.streaming.users import purge_user_flow, run_user_flow
from tests.crashes import Crash, CrashingWarehouse
from tests.helpers import assert_same_rows, create_df, create_temp_dir

# Enough users that a few revisions do not trigger automatic compaction.
RETAINED_USER_IDS = [f"user-{i}" for i in range(20)]


def write_user_drop(
    spark, landing: str, day: int, changes: list[tuple[str, str]]
) -> None:
    """Write a CDC batch to the landing folder, using each user's ID as their last name."""
    rows = [
        (
            operation,
            user_id,
            f"2024-01-0{day}T00:00:00",
            "1990-01-01",
            None,
            user_id,
            None,
            "北町",
            None,
        )
        for operation, user_id in changes
    ]
    write_drop(
        create_df(spark, schemas.USER_DROP, rows), landing, NOW + timedelta(days=day)
    )


def read_last_names_on_disk(warehouse: Warehouse) -> set[str]:
    files = Path(str(warehouse.root).removeprefix("file:")).rglob("*.parquet")
    rows = (row for file in files for row in pq.ParquetFile(file).read().to_pylist())
    return {row.get("last_name") for row in rows} - {None}


def test_purge_erases_deleted_names_from_disk_without_duplicating_rows(spark):
    warehouse = Warehouse.scratch(spark)
    landing = str(create_temp_dir(spark))
    write_user_drop(
        spark,
        landing,
        1,
        [("INSERT", user_id) for user_id in [*RETAINED_USER_IDS, "gone", "next"]],
    )
    run_user_flow(warehouse, landing, NOW)
    write_user_drop(spark, landing, 2, [("DELETE", "gone"), ("nonsense", "gone")])

    metrics = purge_user_flow(warehouse, landing, NOW)
    assert metrics == {"deleted_ids": 1, "raw_rows": 3, "clean_rows": 2}
    assert read_last_names_on_disk(warehouse) == {*RETAINED_USER_IDS, "next"}

    files = set(warehouse.read("users_cdc_raw").inputFiles())
    assert purge_user_flow(warehouse, landing, NOW)["raw_rows"] == 0
    assert set(warehouse.read("users_cdc_raw").inputFiles()) == files

    write_user_drop(spark, landing, 3, [("DELETE", "next"), ("INSERT", "gone")])
    command = ["erase", "--schema", warehouse.schema, "--landing", landing]
    run_command(spark, build_parser().parse_args(command))
    assert read_last_names_on_disk(warehouse) == {*RETAINED_USER_IDS, "gone"}
    users_df = warehouse.read("users").select("id", "last_name")
    assert_same_rows(
        users_df, [(user_id, user_id) for user_id in [*RETAINED_USER_IDS, "gone"]]
    )
    cdc_tables = ("users_cdc_raw", "users_cdc_clean", "users_cdc_anonymized")
    assert [warehouse.read(table).count() for table in cdc_tables] == [26, 25, 25]


def test_next_run_completes_interrupted_purge(spark):
    warehouse = Warehouse.scratch(spark)
    landing = str(create_temp_dir(spark))
    write_user_drop(spark, landing, 1, [("INSERT", "stays"), ("DELETE", "gone")])
    run_user_flow(warehouse, landing, NOW)
    with pytest.raises(Crash):
        purge_user_flow(CrashingWarehouse(warehouse, writes=2), landing, NOW)
    assert "gone" in read_last_names_on_disk(warehouse)

    write_user_drop(spark, landing, 2, [("INSERT", "new")])
    run_user_flow(warehouse, landing, NOW)
    assert read_last_names_on_disk(warehouse) == {"stays", "new"}
    assert_same_rows(warehouse.read("users").select("id"), [("stays",), ("new",)])
    assert warehouse.read("users_cdc_clean").count() == 3
