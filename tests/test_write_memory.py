"""Tests that log writes do not buffer a task's rows in memory. All users are synthetic."""

from feedops.jobs.users import erase_deleted_users, retain_raw_log
from feedops.sources.warehouse import Warehouse
from tests.costs import collect_stage_metrics
from tests.helpers import create_session_with_options
from tests.test_storage_costs import changes


def test_retained_log_is_written_without_sorting(spark):
    spark = create_session_with_options(spark, {})
    warehouse = Warehouse.scratch(spark)
    raw_changes = changes(spark, 1_000)
    metrics = collect_stage_metrics(
        spark, lambda: retain_raw_log(warehouse, raw_changes)
    )
    assert metrics.written_bytes > 0 and metrics.writers_memory == 0
    assert erase_deleted_users(warehouse) == {"erased_ids": 100, "erased_rows": 100}
