"""Tests for table, model and metric durability across retries, crashes and new sessions."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from feedops.execution import run_in_parallel, materialize
from feedops.session import get_shared_dir
from feedops.sources.tables import TableSpec
from feedops.sources.warehouse import Warehouse
from feedops.streaming.runner import process_available_batches
from tests.crashes import Crash, CrashingWarehouse
from tests.helpers import assert_same_rows, create_df, create_temp_dir

LOG = TableSpec("log", "id bigint")
STOCK = TableSpec("stock", "units bigint", "shelf", "int")


def restock(warehouse, load_number, units_by_shelf):
    """Add units to the stock table with a merge that would double-count on a naive retry."""
    table = warehouse.table(STOCK)

    def merge_units(load):
        existing = table.read_for_rewrite(load, col("shelf").isin(list(units_by_shelf)))
        incoming = create_df(
            warehouse.spark, "shelf int, units bigint", list(units_by_shelf.items())
        )
        totals = (
            existing.unionByName(incoming)
            .groupBy("shelf")
            .agg(F.sum("units").alias("units"))
        )
        return table.rewrite(load, totals, shelves=count("*"))

    return warehouse.apply_load("restock", load_number, merge_units)


def test_append_is_idempotent_on_retry(spark):
    warehouse = Warehouse.scratch(spark)
    table = warehouse.table(LOG)

    def append_rows(load):
        assert table.read_before(load).isEmpty()
        return {"rows": table.append(spark.range(3), load)}

    with pytest.raises(Crash):
        CrashingWarehouse(warehouse).apply_load("fill", 0, append_rows)
    assert warehouse.apply_load("fill", 0, append_rows) == {"rows": 3}
    assert warehouse.apply_load("fill", 0, pytest.fail) == {"rows": 3}
    assert_same_rows(warehouse.read("log"), [(0,), (1,), (2,)])
    assert_same_rows(warehouse.metrics(), [("fill", 0, "rows", 3.0)])


def test_table_stream_reads_files_of_any_age(spark):
    warehouse = Warehouse.scratch(spark)
    table = warehouse.table(LOG)

    def run_stream():
        return process_available_batches(
            warehouse,
            "follow",
            table.stream(),
            lambda batch, _: {"rows": batch.count()},
        )

    def append_rows(num_rows):
        warehouse.apply_next_load(
            "fill", lambda load: {"rows": table.append(spark.range(num_rows), load)}
        )

    append_rows(1)
    assert run_stream() == {"rows": 1}
    append_rows(2)
    for file in table.read_partitions(["fill-1"]).inputFiles():
        os.utime(file.removeprefix("file:"), (1e9, 1e9))
    assert run_stream() == {"rows": 2}


def test_merge_retry_recovers_lost_partition_and_preserves_unaffected_partitions(spark):
    warehouse = Warehouse.scratch(spark)
    restock(warehouse, 0, {1: 10, 2: 20})
    table = warehouse.table(STOCK)
    unchanged_files = {path for path in table.read().inputFiles() if "shelf=2" in path}

    with pytest.raises(Crash):
        restock(CrashingWarehouse(warehouse), 1, {1: 1, 3: 3})
    table.replace_partitions(
        create_df(spark, "units bigint, shelf int", []), including=[1]
    )
    assert_same_rows(table.read(), [(20, 2), (3, 3)])

    assert restock(warehouse, 1, {1: 1, 3: 3}) == {"shelves": 2}
    assert_same_rows(table.read(), [(11, 1), (20, 2), (3, 3)])
    assert unchanged_files and unchanged_files <= set(table.read().inputFiles())


def test_completed_load_cleans_up_staging_files(spark):
    warehouse = Warehouse.scratch(spark)
    for load_number in range(2):
        restock(warehouse, load_number, {1: 1})
    staging_dir = Path(str(warehouse.root).removeprefix("file:")) / "_staging"
    assert staging_dir.exists() and not list(staging_dir.rglob("*.parquet"))


def test_existing_tables_are_discovered_without_catalog_entries(spark):
    original = Warehouse.scratch(spark)
    restock(original, 0, {1: 10})
    original.publish("report", spark.range(1))
    reopened = Warehouse(spark, f"{original.schema}_again", str(original.root))
    restock(reopened, 1, {1: 5})
    assert_same_rows(reopened.read("stock"), [(15, 1)])
    assert_same_rows(reopened.read("report"), [(0,)])


def test_publish_overwrites_entire_table(spark):
    warehouse = Warehouse.scratch(spark)
    assert [warehouse.publish("report", spark.range(size)) for size in (3, 1)] == [3, 1]
    assert_same_rows(spark.table(warehouse.qualify("report")), [(0,)])


def test_existing_schema_cannot_be_opened_at_different_location(spark):
    with pytest.raises(ValueError, match="already exists"):
        Warehouse(spark, Warehouse.scratch(spark).schema, str(create_temp_dir(spark)))


def test_latest_model_version_ignores_incomplete_saves(spark):
    def crash_on_save(model_dir):
        raise Crash

    warehouse = Warehouse.scratch(spark)
    with pytest.raises(LookupError):
        warehouse.model_folder("model")
    first, second = (
        warehouse.save_model("model", lambda model_dir: None) for _ in range(2)
    )
    with pytest.raises(Crash):
        warehouse.save_model("model", crash_on_save)
    assert (warehouse.model_folder("model", 1), warehouse.model_folder("model")) == (
        first,
        second,
    )


def test_stream_restart_fails_when_checkpoint_is_missing(spark):
    warehouse = Warehouse.scratch(spark)
    warehouse.report("follow", {})
    with pytest.raises(RuntimeError, match="checkpoint"):
        process_available_batches(
            warehouse, "follow", spark.readStream.format("rate").load(), pytest.fail
        )


def test_checkpoints_are_written_to_shared_dir(spark):
    assert materialize(spark.range(3)).count() == 3
    assert (
        get_shared_dir(spark).removeprefix("file:")
        in spark.sparkContext.getCheckpointDir()
    )


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_all_parallel_steps_finish_before_failure_is_raised(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(2).count())
        )
    assert finished == [2]
