"""Tests for ingesting CSV drops from external systems. All users are synthetic."""

from feedops.sources.user_drops import COLUMNS
from feedops.sources.warehouse import Warehouse
from feedops.streaming.users import ingest_drops
from tests.helpers import create_temp_dir, create_session_with_options


def test_large_files_are_split_across_tasks_and_preserve_row_order(spark):
    session = create_session_with_options(
        spark, {"spark.sql.files.maxPartitionBytes": 16_000}
    )
    warehouse = Warehouse.scratch(session)
    landing_dir = create_temp_dir(spark)
    user_ids = [f"user-{i}" for i in range(4_000)]
    landing_dir.mkdir(parents=True, exist_ok=True)
    for name, file_user_ids in (
        ("20240101000000", user_ids[:2_500]),
        ("20240102000000", user_ids[2_500:]),
    ):
        lines = [
            f'UPDATE,{user_id},2024-01-01T00:00:00,,,"a, b",,,'
            for user_id in file_user_ids
        ]
        (landing_dir / f"{name}.csv").write_text("\n".join([",".join(COLUMNS), *lines]))

    assert ingest_drops(warehouse, str(landing_dir), split_files=True)[
        "loaded_rows"
    ] == len(user_ids)
    log = warehouse.read("users_cdc_raw")
    assert len(log.inputFiles()) > 10
    assert [
        row.id for row in log.orderBy("dropped_at", "line_no").collect()
    ] == user_ids
    assert log.select("dropped_at", "line_no").distinct().count() == len(user_ids)
