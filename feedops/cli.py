"""The `feedops` command: run the jobs on a warehouse, or any ready-made query on a folder."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from feedops import schemas
from feedops.functions.times import to_utc
from feedops.jobs import collection, daily_run, recommendations, users, weather
from feedops.models.onnx_encoder import OnnxEncoder
from feedops.models.search_model import SearchModel
from feedops.plans.collection import DEFAULT_DAYS, ENTRY_COLUMNS
from feedops.queries.catalog import QUERIES, Query
from feedops.session import build_session
from feedops.sources import dimension_files, user_drops
from feedops.sources.dataset import Dataset
from feedops.sources.warehouse import Warehouse
from feedops.streaming.users import purge_user_flow

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    if arguments.command is None:
        print(describe_queries())
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("feedops").setLevel(logging.INFO)
    with build_session(dict(arguments.conf)) as spark:
        run_command(spark, arguments)


def run_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a parsed command, and write its result to `--output` or show its first rows."""
    result = arguments.command(spark, arguments)
    if result is not None and arguments.output:
        result.write.parquet(arguments.output)
    elif result is not None:
        result.show(arguments.rows, truncate=False)


def describe_queries() -> str:
    """Return the name and summary of each registered query, one per line."""
    width = max(map(len, QUERIES))
    return "\n".join(
        f"{name:{width}}  {_get_docstring_summary(query)}"
        for name, query in QUERIES.items()
    )


def build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    _add_key_value_option(common, "--conf", "a Spark setting")
    common.add_argument("--output", help="a new folder for the result, as Parquet")
    common.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )
    source = argparse.ArgumentParser(add_help=False)
    source.add_argument("--input", required=True, help="the folder of input tables")
    target = argparse.ArgumentParser(add_help=False)
    target.add_argument(
        "--schema", required=True, help="the catalog schema of the warehouse"
    )
    target.add_argument("--location", help="its folder, unless a metastore knows it")
    target.add_argument(
        "--now", type=_instant, default=datetime.now(UTC), help="the run time"
    )
    model = argparse.ArgumentParser(add_help=False)
    model.add_argument(
        "--model", help="a folder with model.onnx and tokenizer.json, to embed texts"
    )
    model.add_argument(
        "--max-tokens", type=int, help="that model's length limit, if it has one"
    )

    parser = argparse.ArgumentParser(prog="feedops", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )

    def add_command(name: str, command: Command, *parents) -> argparse.ArgumentParser:
        summary = _get_docstring_summary(command)
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=[*parents, common]
        )
        subparser.set_defaults(command=command)
        return subparser

    query = add_command("query", _query, source)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see `feedops list`"
    )
    _add_key_value_option(
        query, "--set", "a parameter of the query, such as now=2024-02-01"
    )

    run = add_command("run", _run, source, target, model)
    run.add_argument("--landing", required=True, help="the folder of CSV drops")
    run.add_argument(
        "--news-bodies", help="a folder of JSON files, in place of news_responses"
    )
    run.add_argument(
        "--split-drops",
        action="store_true",
        help="split large CSV files of one line per row",
    )
    run.add_argument("--task", choices=daily_run.TASKS, help="run only this task")

    create = add_command("create-users", _create_users, target)
    file_names = ", ".join(dimension_files.FILES)
    create.add_argument(
        "--dimensions", required=True, help=f"the folder that holds {file_names}"
    )
    create.add_argument("--landing", required=True, help="the folder of CSV drops")
    create.add_argument(
        "-n", type=int, default=users.DEFAULT_USER_COUNT, help="how many users"
    )

    erase = add_command("erase", _erase, target)
    erase.add_argument("--landing", required=True, help="the folder of CSV drops")

    add_command("publish-model", _publish_model, source, target, model)

    search = add_command("search", _search, target)
    search.add_argument("texts", nargs="+", metavar="TEXT")
    search.add_argument("-n", type=int, help="hits per text")
    search.add_argument("--days", type=int, help="the recency window")
    search.add_argument(
        "--version", type=int, help="of the model; by default the latest"
    )

    expire = add_command("expire", _expire, target)
    expire.add_argument(
        "--days", type=int, default=DEFAULT_DAYS, help="the recency window"
    )

    backfill = add_command("backfill", _backfill, target)
    backfill.add_argument("days", nargs="*", type=date.fromisoformat, metavar="DAY")

    add_command("metrics", _metrics, target)
    return parser


def _query(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run a ready-made query."""
    query = QUERIES[arguments.name]
    params = {
        name: _parse_query_parameter(query, name, text) for name, text in arguments.set
    }
    return query(spark, arguments.input, **params)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Bring all tables up to date, resuming where the last run stopped."""
    run = daily_run.DailyRun(
        warehouse=_create_warehouse(spark, arguments),
        inputs=Dataset(spark, arguments.input),
        landing=arguments.landing,
        now=arguments.now,
        news_bodies=arguments.news_bodies,
        encoder=_load_encoder(spark, arguments),
        split_drops=arguments.split_drops,
    )
    getattr(run, arguments.task or "run")()


def _create_users(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Generate synthetic users for the published locations and write them to the landing zone."""
    dimensions = dimension_files.read_files(spark, arguments.dimensions)
    locations = _create_warehouse(spark, arguments).read("locations")
    drop_path = users.create_users(
        dimensions, locations, arguments.landing, arguments.now, arguments.n
    )
    return user_drops.read_drops(spark, drop_path)


def _erase(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Purge the names and birth dates of deleted users from the pipeline's tables."""
    purge_user_flow(
        _create_warehouse(spark, arguments), arguments.landing, arguments.now
    )


def _publish_model(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Save the stored collection as the next version of the search model."""
    warehouse = _create_warehouse(spark, arguments)
    articles = warehouse.table(schemas.NEWS_VECTORS).read().select(*ENTRY_COLUMNS)
    embedder = _load_encoder(spark, arguments) or Dataset(spark, arguments.input).read(
        "term_vectors"
    )
    recommendations.publish_search_model(warehouse, SearchModel(articles, embedder))


def _search(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run text queries against a published search model."""
    warehouse = _create_warehouse(spark, arguments)
    model_dir = warehouse.model_folder(recommendations.SEARCH_MODEL, arguments.version)
    queries_df = spark.createDataFrame(
        [(text,) for text in arguments.texts], "query string"
    )
    model = SearchModel.load(spark, model_dir)
    return model.answer(queries_df, "query", arguments.now, arguments.n, arguments.days)


def _expire(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Archive articles that are older than the recency window."""
    collection.expire_articles(
        _create_warehouse(spark, arguments), arguments.now, arguments.days
    )


def _backfill(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Rebuild the daily report for the given days, or for all days by default."""
    warehouse = _create_warehouse(spark, arguments)
    hourly_weather_df = warehouse.table(schemas.WEATHER).read()
    user_changes_df = warehouse.table(schemas.USERS_CDC_ANONYMIZED).read()
    weather.backfill_daily_stats(
        warehouse, hourly_weather_df, user_changes_df, arguments.days
    )


def _metrics(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Show the metrics recorded for each job and load."""
    return (
        _create_warehouse(spark, arguments).metrics().orderBy("job", "load", "metric")
    )


def _create_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, arguments.schema, arguments.location)


def _load_encoder(
    spark: SparkSession, arguments: argparse.Namespace
) -> OnnxEncoder | None:
    if arguments.model is None:
        return None
    return OnnxEncoder.from_folder(
        spark, arguments.model, max_tokens=arguments.max_tokens
    )


def _parse_query_parameter(query: Query, name: str, text: str) -> object:
    """Parse the value of an optional query parameter according to its type annotation."""
    param = inspect.signature(query).parameters.get(name)
    if param is None or param.default is param.empty:
        raise SystemExit(f"{query.__name__} has no parameter {name} to set")
    parsers = {datetime: _instant, date: date.fromisoformat}
    return parsers.get(param.annotation, str)(text)


def _instant(text: str) -> datetime:
    return to_utc(datetime.fromisoformat(text))


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, text: str
) -> None:
    def parse_key_value(argument: str) -> tuple[str, str]:
        key, value = argument.split("=", 1)
        return key, value

    parser.add_argument(
        flag,
        action="append",
        default=[],
        type=parse_key_value,
        metavar="KEY=VALUE",
        help=text,
    )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
