"""Incremental loads must write only changed rows, not the whole table. All users are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedops import schemas
from feedops.plans.user_changes import (
    USER_LOG,
    build_anonymized_history,
    get_applicable_changes,
    typed,
)
from feedops.queries.calendar import NOW
from feedops.sources.dataset import Dataset
from feedops.sources.keyed_table import KeyedTable
from feedops.sources.tables import TableSpec
from feedops.sources.warehouse import Warehouse
from feedops.streaming import users as streams
from tests.crashes import Crash, CrashingWarehouse
from tests.helpers import (
    assert_same_rows,
    create_df,
    create_temp_dir,
    get_physical_plan,
)

STOCK = TableSpec("stock", "item int, units int", "shelf", "int")


def list_data_files(warehouse: Warehouse, table: str) -> set[Path]:
    """Return the Parquet files of a table and its revisions table."""
    return set(
        Path(str(warehouse.root).removeprefix("file:")).glob(f"{table}*/**/*.parquet")
    )


def count_parquet_rows(files: set[Path]) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


def test_batch_updating_one_percent_of_users_writes_only_their_rows(spark):
    source = Dataset(spark, str(create_temp_dir(spark)))
    warehouse = Warehouse.scratch(spark)
    tables = ("users_latest", "users_intervals")
    null_attributes = [None] * 6

    def load_batch(
        changes: list[tuple[int, str]], first_line_no: int
    ) -> list[set[Path]]:
        rows = [
            (
                "UPDATE",
                f"user-{user}",
                f"{day}T00:00:00",
                *null_attributes,
                NOW,
                line_no,
            )
            for line_no, (user, day) in enumerate(changes, first_line_no)
        ]
        source.deliver("users_cdc_raw", create_df(spark, schemas.RAW_CHANGE, rows))
        streams.update_users(warehouse, typed(source.stream("users_cdc_raw")))
        streams.update_history(warehouse, typed(source.stream("users_cdc_raw")), NOW)
        return [list_data_files(warehouse, table) for table in tables]

    days = ["2023-10-20", "2023-11-20", "2023-12-20"]
    files_before = load_batch([(user, day) for user in range(1_000) for day in days], 0)
    files_after = load_batch(
        [(0, "1970-01-01"), *[(user, "2024-01-10") for user in range(1, 10)]], 5_000
    )

    assert all(old <= new for old, new in zip(files_before, files_after))
    # Nine updates each close one version and open another. The late-arriving change adds one more.
    assert [
        count_parquet_rows(new - old) for old, new in zip(files_before, files_after)
    ] == [9, 2 * 9 + 1]
    raw_df = source.read("users_cdc_raw")
    users_df = warehouse.read("users")
    assert_same_rows(
        users_df, USER_LOG.current(get_applicable_changes(raw_df))[users_df.columns]
    )
    assert_same_rows(
        warehouse.read("users_anonymized"), build_anonymized_history(raw_df, NOW)
    )

    current_df = streams.read_user_history(warehouse, only_open=True)
    assert_same_rows(
        current_df, build_anonymized_history(raw_df, NOW).filter("__END_AT IS NULL")
    )
    assert "= 9999-12-31)], PushedFilters" in get_physical_plan(current_df)


def test_revisions_merge_into_affected_partitions_despite_crashes(spark):
    warehouse, expected = Warehouse.scratch(spark), {}

    def upsert_batch(target: Warehouse, batch_id: int, rows: list[tuple]) -> None:
        table = KeyedTable(target, STOCK, ["item"])
        schema = "item int, units int, shelf int"
        expected.update({row[0]: row for row in rows})
        updates_df = create_df(spark, schema, rows)
        target.apply_load(
            "stock", batch_id, lambda load: {"rows": table.revise(updates_df, load)}
        )

    upsert_batch(
        warehouse, 0, [(0, 1, 0), *[(item, 1, 1 + item % 2) for item in range(1, 12)]]
    )
    unaffected_files = {
        file for file in list_data_files(warehouse, "stock") if "shelf=2" in str(file)
    }
    upsert_batch(warehouse, 1, [(2, 5, 1)])
    for writes_before_crash in (0, 1, 1, 2, 1):
        with pytest.raises(Crash):
            upsert_batch(
                CrashingWarehouse(warehouse, writes_before_crash),
                2,
                [(2, 6, 1), (0, 1, 3)],
            )
    upsert_batch(warehouse, 2, [(2, 6, 1), (0, 1, 3)])

    assert warehouse.read("stock_revisions").isEmpty()
    assert_same_rows(warehouse.read("stock"), list(expected.values()))
    assert unaffected_files and unaffected_files <= list_data_files(warehouse, "stock")
