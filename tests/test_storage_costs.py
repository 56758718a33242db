"""Tests for shuffle, write and memory costs of user jobs. All users and articles are synthetic."""

import gzip
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, md5, regexp_replace, when, xxhash64

from feedops import schemas
from feedops.functions.ids import pack_id, unpack_id
from feedops.plans.user_changes import (
    USER_LOG,
    build_anonymized_history,
    get_applicable_changes,
    typed,
)
from feedops.queries.calendar import NOW
from feedops.sources.dataset import Dataset
from feedops.sources.user_drops import land_drops
from feedops.sources.warehouse import Warehouse
from feedops.streaming import users as streams
from tests.costs import collect_stage_metrics
from tests.crashes import CrashingWarehouse
from tests.helpers import assert_same_rows, create_df, create_temp_dir
from tests.test_incremental import count_parquet_rows, list_data_files


def changes(spark, num_users: int, days_ago: int = 0) -> DataFrame:
    """Generate one CDC record per user, keyed by UUID; 10% are deletes."""
    changed_at = NOW - timedelta(days=days_ago)
    id_hash = md5(col("id").cast("string"))
    return spark.range(0, num_users, 1, 2).select(
        when(col("id") % 10 == 0, "DELETE").otherwise("UPDATE").alias("change_type"),
        regexp_replace(id_hash, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-").alias(
            "id"
        ),
        lit(changed_at.isoformat()).alias("timestamp"),
        *[
            lit(name).alias(name)
            for name in create_df(spark, schemas.USER_DROP, []).columns[3:]
        ],
        lit(changed_at).alias("dropped_at"),
        xxhash64("id").alias("line_no"),
    )


def test_packed_ids_are_compact_unique_and_round_trip(spark):
    uuid = "30313233-3435-3637-3839-616263646566"
    edge_case_ids = [
        "0123456789abcdef",
        f"ABCDEF{uuid[6:]}",
        f"{uuid}\n",
        "",
        "\0",
        "東",
    ]
    rows = [(raw_id,) for raw_id in (uuid, *edge_case_ids, None)]
    packed = create_df(spark, "id string", rows).select(pack_id("id").alias("id"))
    assert packed.distinct().count() == len(rows)
    assert packed.filter("length(id) = 16").count() == 1
    assert_same_rows(packed.select(unpack_id("id")), rows)


def test_unordered_log_is_written_sorted_and_compressed(spark):
    raw_changes = changes(spark, 20_000)
    landing_dir = create_temp_dir(spark)
    metrics = collect_stage_metrics(
        spark, lambda: land_drops(raw_changes, str(landing_dir))
    )
    assert metrics.shuffled_bytes + metrics.written_bytes < 70 * 20_000
    contents = [
        gzip.decompress(file.read_bytes())
        for file in sorted(landing_dir.glob("*/part-*"))
    ]
    written_ids = [
        line.split('"')[3]
        for content in contents
        for line in content.decode().splitlines()[1:]
    ]
    assert written_ids == [row.id for row in raw_changes.orderBy("line_no").collect()]


def test_large_batch_merges_without_revision_files_after_crash(spark):
    source = Dataset(spark, str(create_temp_dir(spark)))
    warehouse = Warehouse.scratch(spark)
    steps = [
        lambda target: streams.update_users(
            target, typed(source.stream("users_cdc_raw"))
        ),
        lambda target: streams.update_history(
            target, typed(source.stream("users_cdc_raw")), NOW
        ),
    ]
    source.deliver("users_cdc_raw", changes(spark, 50, 100).union(changes(spark, 50)))
    for step in steps:
        step(warehouse)
    source.deliver("users_cdc_raw", changes(spark, 60, 50))
    for step in steps:
        for writes_before_crash in (0, 1, 2):
            with pytest.raises(Exception, match="Crash"):
                step(CrashingWarehouse(warehouse, writes_before_crash))
        step(warehouse)

    raw_changes = source.read("users_cdc_raw")
    users = warehouse.read("users")
    assert_same_rows(
        users, USER_LOG.current(get_applicable_changes(raw_changes))[users.columns]
    )
    assert_same_rows(
        warehouse.read("users_anonymized"), build_anonymized_history(raw_changes, NOW)
    )
    assert not list_data_files(warehouse, "users_*_revisions")
    files = list_data_files(warehouse, "users_intervals")
    assert count_parquet_rows(files) == 160
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}
