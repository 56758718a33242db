"""Tests for CSV ingestion, user generation and CDC log maintenance. All users are synthetic."""

import os
import re
from collections import Counter
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from feedops import schemas, settings
from feedops.jobs import users as jobs
from feedops.plans.synthetic_users import FEMALE, MALE
from feedops.plans.user_changes import typed
from feedops.plans.user_counts import reconcile_location_counts
from feedops.queries import users as queries
from feedops.queries.calendar import NOW
from feedops.sources import dimension_files, user_drops
from feedops.sources.dataset import Dataset
from feedops.sources.warehouse import Warehouse
from feedops.streaming import users as streams
from tests.awkward_tables import write_tables
from tests.helpers import (
    assert_same_rows,
    create_df,
    create_temp_dir,
    records,
    create_session_with_options,
    utc,
)

HEADER = ",".join(user_drops.COLUMNS)
UUID4_PATTERN = re.compile(
    r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
)
DIMENSION_VALUES = {
    dimension_files.LAST_NAMES: ["甲", "乙", '丙,"丁"', None],
    dimension_files.MALE_FIRST_NAMES: ["一", "二"],
    dimension_files.FEMALE_FIRST_NAMES: ["三"],
    dimension_files.NEWS_CATEGORIES: ["温泉", "登山"],
}


def create_dimension_dfs(spark, places=("北町", "南村")):
    entries = [
        (name, kanji) for name, values in DIMENSION_VALUES.items() for kanji in values
    ]
    locations = create_df(spark, "name string", [(place,) for place in places])
    return create_df(spark, "file_name string, kanji string", entries), locations


def change(change_type, user_id, day, line_no):
    attributes = "1990-01-01", MALE, "甲", "一", "北町", "温泉"
    return change_type, user_id, f"2024-01-0{day}T00:00:00", *attributes, NOW, line_no


def test_ingest_loads_only_unprocessed_files_of_any_age_and_preserves_order(spark):
    spark = create_session_with_options(spark, {settings.DROP_BATCH_BYTES.key: 1})
    warehouse = Warehouse.scratch(spark)
    landing_dir = create_temp_dir(spark)
    (landing_dir / "20240101090000.csv").write_text(
        f'{HEADER}\nINSERT,a\n{HEADER}\nUPDATE,"b\nc"\n'
    )
    assert streams.ingest_drops(warehouse, str(landing_dir)) == {"loaded_rows": 3}
    assert not streams.ingest_drops(warehouse, str(landing_dir))
    (landing_dir / "20240102090000.csv").write_text(f"{HEADER}\nDELETE,NULL\n")
    (landing_dir / "20240103090000.csv").write_text(f"{HEADER}\nDELETE,\n")
    os.utime(landing_dir / "20240103090000.csv", (NOW.timestamp(), NOW.timestamp()))
    assert streams.ingest_drops(warehouse, str(landing_dir)) == {"loaded_rows": 2}

    first, second, third = (utc(f"2024-01-0{day}T09:00") for day in (1, 2, 3))
    expected = [("a", first, 1), ("id", first, 2), ("b\nc", first, 3)]
    expected += [("NULL", second, 1), (None, third, 1)]
    loaded = warehouse.read("users_cdc_raw")
    assert_same_rows(loaded.select("id", "dropped_at", "line_no"), expected)
    assert warehouse.metrics().count() == 3


def test_synthetic_users_are_valid_and_uniformly_distributed(spark):
    landing_dir = str(create_temp_dir(spark) / "not there yet")
    drop_path = jobs.create_users(
        *create_dimension_dfs(spark), landing_dir, NOW, n=24_000
    )
    users = records(user_drops.read_drops(spark, drop_path))
    birth_dates = [date.fromisoformat(user["date_of_birth"]) for user in users]

    def assert_uniform(values, choices):
        counts = Counter(values)
        assert counts == pytest.approx(
            dict.fromkeys(choices, counts.total() / len(choices)), 0.25
        )

    assert drop_path.endswith("20240115000000")
    assert (
        len({user["id"] for user in users if UUID4_PATTERN.fullmatch(user["id"])})
        == 24_000
    )
    assert {user["change_type"] for user in users} == {"INSERT"}
    assert {user["timestamp"] for user in users} == {"2024-01-15T00:00:00"}
    assert_uniform((user["gender"] for user in users), [MALE, FEMALE])
    assert_uniform((user["last_name"] for user in users), ["甲", "乙", '丙,"丁"'])
    assert_uniform(
        (user["first_name"] for user in users if user["gender"] == MALE), ["一", "二"]
    )
    assert_uniform(
        (user["first_name"] for user in users if user["gender"] == FEMALE), ["三"]
    )
    pairs = [
        (location, category)
        for location in ("北町", "南村")
        for category in ("温泉", "登山")
    ]
    assert_uniform(((user["location"], user["news_category"]) for user in users), pairs)
    assert_uniform(
        (2024 - birth_date.year for birth_date in birth_dates), range(18, 61)
    )
    assert_uniform((birth_date.month for birth_date in birth_dates), range(1, 13))
    assert (
        len({(birth_date.month, birth_date.day) for birth_date in birth_dates}) == 365
    )


def test_create_users_query_matches_log_row_count_and_uses_dimension_values(
    spark, sample
):
    dataset = Dataset(spark, str(sample))
    users = queries.create_users(spark, str(sample))
    entries = dimension_files.parse_lines(dataset.read("dimension_lines"))
    last_names = dimension_files.get_kanji_values(entries, dimension_files.LAST_NAMES)
    assert users.dropna().count() == dataset.read("users_cdc_raw").count()
    assert_same_rows(
        users.select("last_name").distinct().toDF("value"), last_names.distinct()
    )
    assert (
        users.select("location")
        .subtract(dataset.read("locations").select("name"))
        .isEmpty()
    )


def test_new_drop_does_not_overwrite_existing_drop(spark):
    inputs = create_dimension_dfs(spark)
    landing_dir = str(create_temp_dir(spark))
    jobs.create_users(*inputs, landing_dir, NOW)
    jobs.create_users(*inputs, landing_dir, utc("2024-01-16"), n=1)
    with pytest.raises(AnalysisException, match="already exists"):
        jobs.create_users(*inputs, landing_dir, NOW)
    assert user_drops.read_drops(spark, landing_dir).count() == 11


def test_create_users_rejects_empty_dimension(spark):
    with pytest.raises(ValueError, match="without places"):
        jobs.create_users(
            *create_dimension_dfs(spark, places=()), str(create_temp_dir(spark)), NOW
        )


def test_fully_invalid_batch_reports_metrics_and_leaves_tables_unchanged(spark):
    rows = [
        change("insert", "a", 1, 1),
        change("INSERT", None, 1, 2),
        change("INSERT", "a", 0, 3),
    ]
    dataset = Dataset(
        spark, str(write_tables(create_temp_dir(spark), {"users_cdc_raw": rows}))
    )
    warehouse = Warehouse.scratch(spark)
    changes = typed(dataset.stream("users_cdc_raw"))
    metrics = streams.update_users(warehouse, changes)
    assert streams.update_history(warehouse, changes, NOW) == metrics
    assert (
        metrics["kept_rows"],
        metrics["dropped_rows"],
        metrics["id_present_failed"],
    ) == (0, 3, 1)
    assert (
        streams.read_current_users(warehouse).isEmpty()
        and streams.read_user_history(warehouse).isEmpty()
    )


def test_erasure_is_idempotent_and_rewrites_only_affected_partitions(spark):
    warehouse = Warehouse.scratch(spark)
    reinserted_user_rows = [
        change("DELETE", "back", 1, 1),
        change("INSERT", "back", 2, 2),
    ]
    deleted_user_rows = [
        change("DELETE", "gone", 2, 3),
        change("nonsense", "gone", 3, 4),
    ]
    for rows in (reinserted_user_rows, deleted_user_rows):
        jobs.retain_raw_log(warehouse, create_df(spark, schemas.RAW_CHANGE, rows))
    files_before = set(warehouse.read("users_cdc_retained").inputFiles())

    for _ in range(2):
        assert jobs.erase_deleted_users(warehouse) == {
            "erased_ids": 1,
            "erased_rows": 2,
        }
    log = warehouse.read("users_cdc_retained")
    expected = [("back", "甲", "北町", False)] * 2 + [("gone", None, "北町", True)] * 2
    assert_same_rows(log.select("id", "last_name", "location", "erased"), expected)
    unchanged_files = {path for path in files_before if "retain_raw_log-0" in path}
    assert files_before & set(log.inputFiles()) == unchanged_files


def test_reconciliation_fails_when_user_and_history_counts_differ(spark):
    users = create_df(spark, "location string", [("北町",)])
    history = create_df(spark, "location string, __END_AT timestamp", [("北町", NOW)])
    with pytest.raises(Exception, match="1 users but 0 open versions"):
        reconcile_location_counts(users, history).collect()
