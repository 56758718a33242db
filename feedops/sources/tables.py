"""Partitioned Parquet tables with idempotent writes.

A load is one unit of input, such as a micro-batch. An append overwrites the partition for its load
ID. A merge first stages the new contents of the affected partitions and then overwrites them; a
retry reuses the staged data, so it never merges into a partially updated table.

Each table supports only one writer at a time.
"""

import json
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit, regexp_replace

from feedops.execution import observe_metrics
from feedops.sources.files import ANY_FILE_AGE, COMPRESSION, ManagedFolder, SharedPath

Metrics = dict[str, int | float | None]
Transform = Callable[[DataFrame], DataFrame]
LOAD_ID_COLUMN = "load_id"

# Load ID prefix that marks rows rewritten after they were appended.
_AMENDED_PREFIX = "amended-"

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 8


@dataclass(frozen=True)
class TableSpec:
    """A table's name, columns (as DDL) and partition column, which defaults to the load ID."""

    name: str
    columns: str
    partition: str | None = LOAD_ID_COLUMN
    partition_type: str = "string"


class Load:
    """One attempt at processing a unit of input. Retries of the same input share a name."""

    def __init__(self, spark: SparkSession, name: str, staging_dir: SharedPath):
        self.name = name
        self._spark = spark
        self._staging = staging_dir
        self._folders: list[ManagedFolder] = []

    def once(self, label: str, step: Callable[[], Any]) -> Any:
        """Run `step` and return its result, persisted as JSON so that retries skip the step."""
        marker = self._staging / f"{label}.json"
        if marker.exists():
            return json.loads(marker.read_text())
        result = step()
        marker.create_text(json.dumps(result))
        return result

    def stage(self, label: str, rows: DataFrame) -> DataFrame:
        """Stage `rows` as Parquet and read them back, reusing data already staged under `label`."""

        def write() -> str:
            folder = ManagedFolder(self._staging, label)
            self._folders.append(folder)
            rows.write.parquet(str(folder.path), compression=COMPRESSION)
            return str(folder.path)

        return self._spark.read.schema(rows.schema).parquet(self.once(label, write))

    def release(self) -> None:
        """Delete the data staged by this attempt."""
        for folder in self._folders:
            folder.remove()


class Table:
    """A catalog table that is created if absent and re-registered if only its files exist."""

    def __init__(
        self, spark: SparkSession, name: str, folder: SharedPath, spec: TableSpec
    ):
        self.name = name
        self._spark = spark
        self._folder = folder
        self._spec = spec
        if not spark.catalog.tableExists(name):
            self._register()

    @cached_property
    def columns(self) -> list[str]:
        return self.read().columns

    def read(self) -> DataFrame:
        return self._spark.table(self.name)

    def read_partitions(self, values: Iterable) -> DataFrame:
        return self.read().filter(col(self._spec.partition).isin(list(values)))

    def read_load(self, load: Load) -> DataFrame:
        """Read the rows appended by `load`."""
        return self.read_partitions([load.name]).drop(LOAD_ID_COLUMN)

    def read_before(self, load: Load) -> DataFrame:
        """Read an append-only table, excluding rows appended by any attempt at `load`."""
        previous_df = (
            self.read().filter(col(LOAD_ID_COLUMN) != load.name).drop(LOAD_ID_COLUMN)
        )
        is_first_load = all(
            name == f"{LOAD_ID_COLUMN}={load.name}" for name in self._folder.names()
        )
        # limit(0) tells Catalyst that the relation is empty, so it can eliminate joins against it.
        return previous_df.limit(0) if is_first_load else previous_df

    def read_for_rewrite(self, load: Load, partition_filter: Column) -> DataFrame:
        """Read the partitions matching `partition_filter`, which `load` is about to `rewrite`."""
        return (
            self.read().limit(0)
            if self.was_empty(load)
            else self.read().filter(partition_filter)
        )

    def is_unwritten(self) -> bool:
        return self._folder.is_empty()

    def was_empty(self, load: Load) -> bool:
        """Whether the table had no files when `load` was first attempted."""
        return load.once(f"{self._spec.name}-was-empty", self.is_unwritten)

    def stream(self) -> DataFrame:
        """Stream an append-only table. Start this only after its writer has finished cleanly."""
        reader = self._spark.readStream.schema(self._spec.columns).options(
            **ANY_FILE_AGE
        )
        stream_df = reader.option("recursiveFileLookup", True).parquet(
            str(self._folder)
        )
        return stream_df.filter(
            ~col("_metadata.file_path").contains(f"/{LOAD_ID_COLUMN}={_AMENDED_PREFIX}")
        )

    def append(self, rows: DataFrame, load: Load) -> int:
        """Append `rows` idempotently for `load` and return the row count."""
        return self._overwrite(
            rows.withColumn(LOAD_ID_COLUMN, lit(load.name)), size=count("*")
        )["size"]

    def amend(
        self, load: Load, load_ids: Collection[str], transform: Transform
    ) -> None:
        """Apply `transform` to the rows appended by the earlier loads in `load_ids`.

        Streams skip amended rows, so they must already have consumed the originals.
        Until the rewrite completes, the table may contain both versions of these rows.
        """
        if load_ids:
            amended_id = regexp_replace(
                LOAD_ID_COLUMN, f"^({_AMENDED_PREFIX})?", _AMENDED_PREFIX
            )
            amended_df = transform(self.read_partitions(load_ids)).withColumn(
                LOAD_ID_COLUMN, amended_id
            )
            self.replace_partitions(
                load.stage(self._spec.name, amended_df), including=load_ids
            )

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows for well-sized files: split large partitions and coalesce small ones."""
        return (
            rows.hint("rebalance", self._spec.partition)
            if self._spec.partition
            else rows
        )

    def rewrite(self, load: Load, rows: DataFrame, **aggregates: Column) -> Metrics:
        """Overwrite partitions with `rows` derived from `read_for_rewrite` and the input.

        The initial load, usually by far the largest, skips staging as no existing data is at risk.
        Returns the values of `aggregates`, computed over `rows`.
        """
        output_df = rows if self.was_empty(load) else load.stage(self._spec.name, rows)
        return self._overwrite(output_df, **aggregates)

    def replace_partitions(self, rows: DataFrame, including: Iterable = ()) -> int:
        """Overwrite the partitions present in `rows`, and truncate any others in `including`.

        `rows` must not read from this table. Returns the number of rows written.
        """
        partition_values = collect_set(col(self._spec.partition).cast("string"))
        metrics = self._overwrite(rows, size=count("*"), partitions=partition_values)
        for value in set(map(str, including)).difference(metrics["partitions"]):
            self.empty_partition(value)
        return metrics["size"]

    def empty_partition(self, value: str) -> None:
        target = (
            f"{self.name} PARTITION ({self._spec.partition} = {to_sql_literal(value)})"
        )
        empty_query = (
            f"SELECT {', '.join(['NULL'] * (len(self.columns) - 1))} WHERE false"
        )
        self._spark.sql(f"INSERT OVERWRITE {target} {empty_query}")

    def replace(self, rows: DataFrame) -> int:
        """Overwrite an unpartitioned or empty table with `rows`, which must not read from it."""
        return self._overwrite(rows, size=count("*"))["size"]

    def _register(self) -> None:
        columns = self._spec.columns
        partition = self._spec.partition
        partition_ddl = (
            f"PARTITIONED BY ({partition} {self._spec.partition_type})"
            if partition
            else ""
        )
        self._folder.make_folder()
        self._spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet
                OPTIONS (partitionOverwriteMode 'dynamic', compression '{COMPRESSION}')
                {partition_ddl} LOCATION {to_sql_literal(self._folder)}"""
        )
        if partition and not self._folder.is_empty():
            self._spark.catalog.recoverPartitions(self.name)

    def _overwrite(self, rows: DataFrame, **aggregates: Column) -> dict:
        _enable_concurrent_writers(rows.sparkSession)
        rows, observation = (
            observe_metrics(rows, **aggregates) if aggregates else (rows, None)
        )
        rows.select(*self.columns).write.insertInto(self.name, overwrite=True)
        self._spark.catalog.refreshTable(self.name)
        return observation.get if observation else {}


def get_partition_values(rows: DataFrame, partition_col: Column | str) -> list:
    """Collect the distinct values of a partition column: at most one per partition folder."""
    return [row[0] for row in rows.select(partition_col).distinct().collect()]


def to_sql_literal(value: object) -> str:
    """Quote `value` as an SQL string literal, for clauses that do not accept parameters."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _enable_concurrent_writers(spark: SparkSession) -> None:
    """Let a task write to several partitions at once, unless the session already sets a limit.

    By default a task first sorts all its rows by partition, even if they all belong to one.
    """
    if spark.conf.get(_OPEN_FILES_SETTING, None) is None:
        spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
