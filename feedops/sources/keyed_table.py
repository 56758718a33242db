"""Merge-on-read tables with one row per key, where a load upserts by appending only changed rows.

Parquet files are immutable, and any realistic batch has keys in every file. Upserts therefore go to
an append-only revisions table, which a view overlays on the base (settled) table. Once enough
revisions accumulate they are compacted into the base table, which amortizes the rewrite over many
loads. A load that is large enough to trigger compaction by itself rewrites the table directly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from feedops.sources.tables import (
    LOAD_ID_COLUMN,
    Transform,
    Load,
    TableSpec,
    get_partition_values,
    to_sql_literal,
)
from feedops.sources.warehouse import Warehouse

# Compact when the revisions reach this fraction of the base row count, or span this many loads.
_MAX_REVISED_SHARE = 0.25
_MAX_LOADS = 100


class KeyedTable:
    """The base table defined by `spec`, together with its `<name>_revisions` table."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec, keys: Sequence[str]):
        partition_ddl = (
            f", {spec.partition} {spec.partition_type}" if spec.partition else ""
        )
        revisions_spec = TableSpec(
            f"{spec.name}_revisions", f"{spec.columns}{partition_ddl}, revision bigint"
        )
        self._spark = warehouse.spark
        self._spec = spec
        self._keys = list(keys)
        self._settled = warehouse.table(spec)
        self._revisions = warehouse.table(revisions_spec)
        self.columns = self._settled.columns

    def query(self, before: Load | None = None) -> str:
        """Return SQL for the current rows, excluding revisions appended by the load `before`."""
        columns = ", ".join(self.columns)
        keys = ", ".join(self._keys)
        load_filter = (
            f"WHERE {LOAD_ID_COLUMN} != {to_sql_literal(before.name)}" if before else ""
        )
        revisions_sql = f"(SELECT * FROM {self._revisions.name} {load_filter})"
        return f"""
            SELECT {columns} FROM {self._settled.name} ANTI JOIN {revisions_sql} USING ({keys})
            UNION ALL
            SELECT {columns} FROM (
                SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY revision DESC) AS _age
                FROM {revisions_sql})
            WHERE _age = 1"""

    def read(self) -> DataFrame:
        return (
            self._settled.read()
            if self._is_settled()
            else self._spark.sql(self.query())
        )

    def read_before(self, load: Load) -> DataFrame:
        """Read the snapshot before `load`. Materialize any derived data before calling `revise`."""
        if self.is_first(load):
            # Avoid reading the table, so that the initial load can overwrite it without staging.
            null_columns = [
                lit(None).cast(dtype).alias(name)
                for name, dtype in self._settled.read().dtypes
            ]
            return self._spark.range(1).select(*null_columns).limit(0)
        return (
            self._settled.read()
            if self._is_settled()
            else self._spark.sql(self.query(load))
        )

    def is_first(self, load: Load) -> bool:
        return self._settled.was_empty(load)

    def revise(self, updates_df: DataFrame, load: Load) -> int:
        """Upsert `updates_df`, which must have one row per key, and return its row count."""
        name = self._spec.name
        row_count = load.once(f"{name}-written", lambda: self._write(updates_df, load))
        if not self.is_first(load) and (
            load_ids := load.once(f"{name}-due", self._loads_to_merge)
        ):
            load.once(f"{name}-merged", lambda: self._merge(load))
            self._empty_revisions(load_ids)
        return row_count

    def is_bulk(self, load: Load, changed_count: int) -> bool:
        """Whether a non-initial load should use `replace`: many changes, no pending revisions."""

        def should_replace() -> bool:
            return self._is_settled() and changed_count >= max(
                self._most_revised_rows(), 1
            )

        return not self.is_first(load) and load.once(
            f"{self._spec.name}-is-bulk", should_replace
        )

    def replace(self, staged_df: DataFrame, load: Load) -> None:
        """Overwrite the whole table with a bulk load's staged rows, one per key."""
        name = self._spec.name
        partition = self._spec.partition
        if partition is None:
            self._settled.replace(staged_df)
            return
        partition_col = col(partition).cast("string")
        existing_partitions = load.once(
            f"{name}-held",
            lambda: get_partition_values(self._settled.read(), partition_col),
        )
        self._settled.replace_partitions(staged_df, including=existing_partitions)

    def amend(self, load: Load, transform: Transform) -> None:
        """Transform the current rows of an unpartitioned table, discarding all earlier versions."""
        name = self._spec.name
        load_ids = load.once(
            f"{name}-due",
            lambda: [row[LOAD_ID_COLUMN] for row in self._revision_sizes()],
        )
        self._settled.replace(load.stage(name, transform(self.read())))
        self._empty_revisions(load_ids)

    def _is_settled(self) -> bool:
        return self._revisions.is_unwritten() or self._revisions.read().isEmpty()

    def _most_revised_rows(self) -> float:
        return _MAX_REVISED_SHARE * self._settled.read().count()

    def _empty_revisions(self, load_ids: Sequence[str]) -> None:
        # Truncate oldest first, so that a stale revision never outlives a newer one for its key.
        for load_id in load_ids:
            self._revisions.empty_partition(load_id)

    def _revision_sizes(self) -> list[Row]:
        return sorted(
            self._revisions.read().groupBy("revision", LOAD_ID_COLUMN).count().collect()
        )

    def _write(self, df: DataFrame, load: Load) -> int:
        if self.is_first(load):
            return self._settled.replace(df)
        last_revision = (
            self._revisions.read_before(load).agg(F.max("revision")).first()[0] or 0
        )
        return self._revisions.append(
            df.withColumn("revision", lit(last_revision + 1)), load
        )

    def _loads_to_merge(self) -> list[str]:
        sizes = self._revision_sizes()
        max_rows = self._most_revised_rows()
        should_compact = (
            len(sizes) >= _MAX_LOADS or sum(row["count"] for row in sizes) >= max_rows
        )
        return [row[LOAD_ID_COLUMN] for row in sizes] if should_compact else []

    def _merge(self, load: Load) -> None:
        """Compact the revisions into the base table, rewriting only the affected partitions."""
        name = self._spec.name
        partition = self._spec.partition
        if partition is None:
            self._settled.replace(load.stage(name, self.read()))
            return
        affected_partitions = load.once(f"{name}-touched", self._touched_partitions)
        merged_df = self._settled.clustered(
            self.read().filter(col(partition).isin(affected_partitions))
        )
        self._settled.replace_partitions(
            load.stage(name, merged_df), including=affected_partitions
        )

    def _touched_partitions(self) -> list[str]:
        revisions_df = self._revisions.read()
        partition = self._spec.partition
        superseded_df = self._settled.read().join(revisions_df, self._keys, "semi")
        partitions_df = superseded_df.select(partition).union(
            revisions_df.select(partition)
        )
        return get_partition_values(partitions_df, col(partition).cast("string"))
