"""Tests for the storage behavior and metrics of weather jobs, beyond their output rows."""

from datetime import date

import numpy as np
import pytest

from feedops import schemas
from feedops.jobs import weather as jobs
from feedops.plans.weather_series import compute_rain_exposure
from feedops.plans.weather_stats import build_daily_report
from feedops.sources.dataset import Dataset
from feedops.sources.warehouse import Warehouse
from feedops.streaming import weather as streams
from tests.awkward_tables import write_tables
from tests.helpers import (
    assert_same_rows,
    create_df,
    create_temp_dir,
    get_physical_plan,
    create_session_with_options,
    utc,
)

MONDAY = utc("2024-01-15T03:00")
TUESDAY = utc("2024-01-16T03:00")
HOURLY_ROWS = [(MONDAY, "北町", 1.0, 0.0), (TUESDAY, "北町", 2.0, 0.0)]


def response(response_id, start, temperatures, rain):
    epoch = int(start.timestamp())
    time_axis = epoch, epoch + 3_600 * len(temperatures), 3_600
    return response_id, TUESDAY, "北町", 35.0, 139.0, *time_axis, temperatures, rain


def test_ingest_reports_metrics_and_rewrites_only_affected_date_partitions(spark):
    responses = [
        response(1, TUESDAY, [5.0, 6.0], [1.0, 1.0]),
        response(2, MONDAY, [9.0], []),
    ]
    tables = {"weather": HOURLY_ROWS, "weather_responses": responses}
    dataset = Dataset(spark, str(write_tables(create_temp_dir(spark), tables)))
    warehouse = Warehouse.scratch(spark)
    assert streams.import_weather(warehouse, dataset.read("weather")) == {
        "imported_rows": 2
    }
    files_before = set(warehouse.read("weather").inputFiles())

    metrics = streams.ingest_weather(warehouse, dataset.stream("weather_responses"))
    assert metrics == {
        "num_inserted_rows": 1,
        "num_updated_rows": 1,
        "malformed_responses": 1,
    }
    assert_same_rows(warehouse.read("weather_rejects"), responses[1:])
    (unchanged_file,) = files_before & set(warehouse.read("weather").inputFiles())
    assert "date=2024-01-15" in unchanged_file


def test_import_fails_after_ingest(spark, empty):
    dataset = Dataset(spark, str(empty))
    warehouse = Warehouse.scratch(spark)
    streams.ingest_weather(warehouse, dataset.stream("weather_responses"))
    with pytest.raises(RuntimeError, match="overwrite"):
        streams.import_weather(warehouse, dataset.read("weather"))


def test_revisions_are_cumulative_and_idempotent(spark):
    warehouse = Warehouse.scratch(spark)
    weather = create_df(spark, schemas.WEATHER_HOUR, HOURLY_ROWS)

    def apply_revision(*response_args):
        responses = create_df(
            spark, schemas.WEATHER_RESPONSE, [response(*response_args)]
        )
        return list(jobs.revise_weather(warehouse, weather, responses).values())

    assert apply_revision(1, MONDAY, [7.0], [0.0]) == [0, 1, 1]
    assert apply_revision(2, TUESDAY, [None, 3.0], [0.0, 0.0]) == [1, 1, 0]
    assert apply_revision(2, TUESDAY, [None, 3.0], [0.0, 0.0]) == [0, 0, 2]
    temperatures = warehouse.read("weather_revised").select("temperature_2m")
    assert_same_rows(temperatures, [(7.0,), (None,), (3.0,)])


def test_partial_backfill_overwrites_only_requested_dates(spark):
    warehouse = Warehouse.scratch(spark)
    changes = create_df(spark, schemas.CLEAN_CHANGE, [])

    def backfill(hourly_rows, *dates):
        weather = create_df(spark, schemas.WEATHER_HOUR, hourly_rows)
        jobs.backfill_daily_stats(warehouse, weather, changes, dates)
        return warehouse.read("daily_stats_history").select("date", "temp_max")

    backfill(HOURLY_ROWS)
    corrected = [(MONDAY, "北町", 8.0, 0.0), (TUESDAY, "北町", 9.0, 0.0)]
    expected = [(MONDAY.date(), 1.0), (TUESDAY.date(), 9.0)]
    assert_same_rows(backfill(corrected, TUESDAY.date()), expected)
    assert_same_rows(backfill([], MONDAY.date()), expected[1:])


def test_rain_outlier_does_not_corrupt_later_interval_totals(spark):
    hourly_rows = [(MONDAY, "北町", 1.0, 2.0**100), (TUESDAY, "北町", 1.0, 0.5)]
    intervals = [("early", "北町", MONDAY, TUESDAY), ("late", "北町", TUESDAY, None)]
    validity_schema = "__START_AT timestamp, __END_AT timestamp"
    history = create_df(
        spark, f"id string, location string, {validity_schema}", intervals
    )
    exposure = compute_rain_exposure(
        history, create_df(spark, schemas.WEATHER_HOUR, hourly_rows)
    )
    assert_same_rows(
        exposure.select("id", "rain_total"), [("early", 2.0**100), ("late", 0.5)]
    )


def test_daily_report_pushes_down_date_filter_and_prunes_columns(spark, awkward):
    spark = create_session_with_options(
        spark, {"spark.sql.maxMetadataStringLength": 1_000}
    )
    weather = Dataset(spark, str(awkward)).read("weather")
    history = create_df(spark, "location string, __END_AT timestamp", [("北町", None)])
    plan = get_physical_plan(build_daily_report(weather, history, date(2024, 1, 15)))
    assert "GreaterThanOrEqual(timestamp," in plan and "LessThan(timestamp," in plan
    assert "rain" not in plan.split("ReadSchema")[1]


def test_rain_outside_interval_does_not_cause_precision_loss(as_if_large):
    rain = [1e30, 3e38, 99_999.0, 0.5, 1e-40, -1e30]
    hourly_rows = [
        (utc(f"2024-01-10T0{hour}:00"), "北町", 0.0, mm) for hour, mm in enumerate(rain)
    ]
    intervals = [
        ("a", "北町", hourly_rows[2][0], hourly_rows[4][0]),
        ("b", "北町", hourly_rows[4][0], hourly_rows[5][0]),
    ]
    schema = "id string, location string, __START_AT timestamp, __END_AT timestamp"
    history = create_df(as_if_large, schema, intervals)
    exposure = compute_rain_exposure(
        history, create_df(as_if_large, schemas.WEATHER_HOUR, hourly_rows)
    )
    totals = dict(exposure.select("id", "rain_total").collect())
    assert totals == {"a": 99_999.5, "b": float(np.float32(1e-40))}
