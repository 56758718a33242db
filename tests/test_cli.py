"""Tests for the CLI, including the scheduled run against a persistent warehouse."""

import os
import shlex
import uuid

import pytest
from pyspark.errors import StreamingQueryException

from feedops import cli
from feedops.jobs.daily_run import DailyRun, summarize_tables
from feedops.queries.calendar import NOW
from feedops.queries.catalog import QUERIES
from feedops.queries.daily_run_sql import SCHEDULED_RUN
from feedops.sources import dimension_files
from feedops.sources.dataset import Dataset
from feedops.sources.places import DEFAULT_PLACES
from feedops.sources.user_drops import land_drops
from feedops.sources.warehouse import Warehouse
from feedops.streaming.users import read_current_users
from tests.awkward_tables import write_tables
from tests.helpers import assert_same_rows, create_temp_dir, run_sql


def run_cli(spark, command_line):
    cli.run_command(spark, cli.build_parser().parse_args(shlex.split(command_line)))


def test_list_shows_every_query_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()


def test_query_accepts_date_override_and_writes_output(spark, awkward):
    output = create_temp_dir(spark) / "result"
    run_cli(
        spark,
        f"query daily_stats --input {awkward} --set now=2024-01-05 --output {output}",
    )
    dates_df = spark.read.parquet(str(output)).selectExpr("string(date)").distinct()
    assert_same_rows(dates_df, [("2024-01-05",)])
    with pytest.raises(SystemExit, match="no parameter folder"):
        run_cli(spark, f"query daily_stats --input {awkward} --set folder=elsewhere")


def test_state_persists_across_commands_without_metastore(spark, awkward):
    folder = create_temp_dir(spark)
    landing = folder / "landing"
    location = folder / "warehouse"
    dimensions = create_temp_dir(spark)
    land_drops(Dataset(spark, str(awkward)).read("users_cdc_raw"), str(landing))
    for name in dimension_files.FILES:
        (dimensions / name).write_text(
            "no,kanji,alphabet\n1,仮,Kari\n\n", encoding="utf-8"
        )

    def reopen_warehouse():
        """Simulate a new process by opening the warehouse in a schema with no registered tables."""
        return Warehouse(spark, f"kept_{uuid.uuid4().hex}", str(location))

    def run_command(command_line):
        warehouse = reopen_warehouse()
        run_cli(
            spark,
            f"{command_line} --schema {warehouse.schema} --location {location} --now 2024-01-17",
        )
        return warehouse

    expected = run_sql(SCHEDULED_RUN, awkward)
    for _ in range(2):
        warehouse = run_command(f"run --input {awkward} --landing {landing}")
        assert_same_rows(summarize_tables(warehouse), expected)

    initial_user_count = read_current_users(warehouse).count()
    run_command(
        f"create-users --dimensions {dimensions} --landing {landing} --output {folder}/new"
    )
    run_command(f"run --task users --input {awkward} --landing {landing}")
    assert read_current_users(reopen_warehouse()).count() == initial_user_count + 10

    run_command("expire --days 4")
    run_command(f"publish-model --input {awkward}")
    run_command(f"search 温泉 -n 2 --output {folder}/hits")
    assert len(spark.read.parquet(f"{folder}/hits").first().hit_urls) == 2
    assert not run_command("backfill 2024-01-05").read("daily_stats_history").isEmpty()
    run_command(f"metrics --output {folder}/metrics")
    insert_metrics_df = spark.read.parquet(f"{folder}/metrics").filter(
        "metric = 'num_inserted_rows'"
    )
    inserts_by_job = dict(
        insert_metrics_df.filter("load = 0").select("job", "value").collect()
    )
    assert inserts_by_job["index_news"] == inserts_by_job["ingest_news"] > 0


def test_run_publishes_default_locations_when_input_is_missing(spark):
    warehouse = Warehouse.scratch(spark)
    empty_dir = str(create_temp_dir(spark))
    DailyRun(warehouse, Dataset(spark, empty_dir), empty_dir, NOW).locations()
    assert_same_rows(warehouse.read("locations"), list(DEFAULT_PLACES))


def test_json_response_files_are_ingested_in_modification_time_order(spark):
    warehouse = Warehouse.scratch(spark)
    folder = create_temp_dir(spark)
    for age, title in enumerate(["corrected", "original"]):
        response_file = folder / f"{title}.json"
        response_file.write_text(
            f'{{"articles": [\n{{"url": "u/1", "title": "{title}"}}\n]}}'
        )
        os.utime(response_file, (NOW.timestamp() - age, NOW.timestamp() - age))
    path_args = f"--input {folder} --landing {folder} --news-bodies {folder}"
    run_cli(spark, f"run --task news --schema {warehouse.schema} {path_args}")
    assert_same_rows(
        warehouse.read("news").select("url", "title"), [("u/1", "original")]
    )


def test_failed_task_blocks_downstream_tasks(spark):
    input_dir = write_tables(create_temp_dir(spark), {})
    warehouse = Warehouse.scratch(spark)
    # Simulate a corrupted input file.
    (input_dir / "news_responses.parquet").write_text("not Parquet")
    with pytest.raises(StreamingQueryException):
        DailyRun(
            warehouse, Dataset(spark, str(input_dir)), str(create_temp_dir(spark)), NOW
        ).run()
    assert warehouse.has_started("ingest_weather")
    assert not any(
        map(warehouse.has_started, ["update_collection", "recommend_for_history"])
    )
