"""Shared helpers for building test inputs and comparing results."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedops import schemas
from feedops.session import new_scratch_path


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_session_with_options(spark: SparkSession, options: dict) -> SparkSession:
    """Create a session in the same Spark application with the given config overrides."""
    session = spark.newSession()
    for key, value in options.items():
        session.conf.set(key, value)
    return session


def create_temp_dir(spark: SparkSession) -> Path:
    temp_dir = Path(new_scratch_path(spark, "test").removeprefix("file:"))
    temp_dir.mkdir(parents=True)
    return temp_dir


def create_arrow_table(schema_ddl: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema_ddl, rows))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    """Run DuckDB SQL over the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_name in schemas.INPUTS:
            connection.read_parquet(
                str(data_dir / f"{table_name}.parquet")
            ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def records(data: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    return sorted((tuple(row.values()) for row in records(data)), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that rows are equal, ignoring order and allowing for floating-point rounding."""
    if isinstance(expected, list):
        expected_rows = sorted(expected, key=_sort_key)
    else:
        assert actual.schema.names == expected.schema.names
        expected_rows = to_sorted_tuples(expected)
    rows = to_sorted_tuples(actual)
    for row, expected_row in zip(rows, expected_rows):
        assert _is_close(row, expected_row), f"{row} != {expected_row}"
    assert len(rows) == len(
        expected_rows
    ), f"{len(rows)} rows instead of {len(expected_rows)}"


def _sort_key(value):
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, list | tuple):
        return 2, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, round(value, 6))
    return (0,) if value is None else (2, value)


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right
