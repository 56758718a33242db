"""Skew-tolerant window functions: lag, lead and running aggregates per key.

A standard window sends all rows of a key to one task. `Timeline` samples its input first and uses
a standard window if there are no hot keys. Otherwise it range-partitions the hot keys into slices,
evaluates the window per slice, and propagates one summary row between slices. Sampling only
determines the slice boundaries; results are exact regardless of where they fall.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    from_json,
    get,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    rand,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from feedops import settings
from feedops.functions.columns import ColumnOrName, all_of, column, evaluate_once

SLICE = "_slice"
UNSLICED = -1

# These limits bound the number of summary rows, and therefore all collected or broadcast data.
MAX_HOT_KEYS = 10_000
MAX_BOUNDARIES = 30_000

_SAMPLED_ROWS_PER_SLICE = 100
_BOUNDARIES_PER_SLICE = 4
_HASH_RANGE = 1 << 52
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class Neighbor:
    """A lag or lead value within a key, null if there is no previous or next row."""

    value: Column
    shift: str
    facing_edge: Callable[[Column, Column], Column]

    @classmethod
    def previous(cls, value: ColumnOrName) -> "Neighbor":
        return cls(column(value), "lag", max_by)

    @classmethod
    def next(cls, value: ColumnOrName) -> "Neighbor":
        return cls(column(value), "lead", min_by)

    def summary(self, order: Sequence[str]) -> Column:
        """Return the aggregate expression for the value that a slice propagates."""
        return self.facing_edge(self.value, struct(*order))

    def carry(self, summary_col: str, keys: Sequence[str]) -> Column:
        """Return the value carried into a slice, given one row with `summary_col` per slice."""
        return call_function(self.shift, summary_col).over(
            Window.partitionBy(*keys).orderBy(SLICE)
        )

    def over(
        self, partition_cols: Sequence[str], order: Sequence[str], carry: Column
    ) -> Column:
        """Return the window expression for a slice, using `carry` at the slice boundary."""
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return call_function(self.shift, self.value, lit(1), carry).over(window)


@dataclass(frozen=True)
class Running:
    """A running aggregate per key, up to the current row or, with `in_reverse`, starting from it.

    `combine` merges two partial results. See `Neighbor` for `summary`, `carry` and `over`.
    """

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[str], Column]

    @classmethod
    def sum(cls, value: ColumnOrName) -> "Running":
        return cls(column(value), F.sum, lambda a, b: coalesce(a + b, a, b), asc)

    @classmethod
    def count(cls, condition: Column | bool = True) -> "Running":
        return cls.sum(when(lit(condition), 1).otherwise(0))

    @classmethod
    def min(cls, value: ColumnOrName) -> "Running":
        return cls(column(value), F.min, least, asc)

    @classmethod
    def max(cls, value: ColumnOrName) -> "Running":
        return cls(column(value), F.max, greatest, asc)

    def in_reverse(self) -> "Running":
        return replace(self, direction=desc)

    def summary(self, order: Sequence[str]) -> Column:
        return self.aggregate(self.value)

    def carry(self, summary_col: str, keys: Sequence[str]) -> Column:
        window = Window.partitionBy(*keys).orderBy(self.direction(SLICE))
        return self.aggregate(summary_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def over(
        self, partition_cols: Sequence[str], order: Sequence[str], carry: Column
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(self.direction, order)
        )
        running_agg = self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return self.combine(carry, running_agg)


@dataclass(frozen=True)
class Slicing:
    """A hot-key predicate and the sorted range boundaries (`cuts`) on those rows' `position`.

    The boundaries are a literal, so slices are deterministic across passes and task retries.
    """

    is_hot: Column
    position: Column
    cuts: Column
    cut_count: int
    has_heavy_ties: bool

    @classmethod
    def sample(
        cls, df: DataFrame, is_hot: Column, position: Column, is_drawn: Column
    ) -> "Slicing":
        """Use sampled hot-key rows as boundaries. A frequently sampled position indicates heavy ties."""
        sampled = (
            df.filter(is_hot)
            .filter(is_drawn)
            .select(position.alias("cut"))
            .limit(MAX_BOUNDARIES)
        )
        sorted_json = to_json(sort_array(collect_list("cut")), _JSON_OPTIONS)
        summary = (
            sampled.groupBy("cut")
            .count()
            .agg(sorted_json, F.count("*"), F.max("count"))
        )
        boundaries_json, boundary_count, max_frequency = summary.first()
        boundaries = from_json(
            lit(boundaries_json),
            ArrayType(sampled.schema["cut"].dataType),
            _JSON_OPTIONS,
        )
        has_heavy_ties = (max_frequency or 0) > _BOUNDARIES_PER_SLICE
        return cls(is_hot, position, boundaries, boundary_count, has_heavy_ties)

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add `SLICE`: the number of boundaries at or before a hot-key row, otherwise `UNSLICED`.

        The binary search uses one projection per step because Spark has no codegen for lambdas.
        """
        position = col("_position")
        slice_idx = col(SLICE)
        df = df.withColumns(
            {"_position": when(self.is_hot, self.position), SLICE: lit(0)}
        )
        for bit in reversed(range(self.cut_count.bit_length())):
            reaches_boundary = position >= get(self.cuts, slice_idx + ((1 << bit) - 1))
            df = df.withColumn(
                SLICE, slice_idx + when(reaches_boundary, 1 << bit).otherwise(0)
            )
        assigned_slice = when(position.isNull(), UNSLICED).otherwise(slice_idx)
        return df.withColumn(SLICE, evaluate_once(assigned_slice)).drop("_position")


@dataclass(frozen=True)
class Timeline:
    """A window specification: partition keys, ordering (ascending, nulls first) and hot-key slices.

    A timeline applies to any DataFrame with its key and order columns, so it can be fitted on data
    that is cheap to scan and applied to derived data. Rows with equal key and order values share a
    slice; if there may be many, `cluster` them and aggregate by `group` and order first.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    slicing: Slicing | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        identity: Sequence[str] = (),
        slice_rows: int | None = None,
    ) -> "Timeline":
        """Detect keys with more than roughly `slice_rows` rows and choose their slice boundaries.

        If stored columns uniquely identify a row, pass them as `identity`. Rows are then sampled
        by hash directly at the scan, which avoids computing anything for unsampled rows.
        """
        slice_rows = slice_rows or settings.SLICE_ROWS.get(df.sparkSession)
        sample_value = (
            pmod(xxhash64(*identity), _HASH_RANGE) / _HASH_RANGE
            if identity
            else rand(0)
        )
        key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
        hot_key_counts = _estimate_hot_keys(
            df, expr(key_hash), sample_value, slice_rows
        )
        if not hot_key_counts:
            return cls(tuple(keys), tuple(order))

        # A SQL string sends the list to Spark in one call; `isin` would need several per value.
        is_hot = expr(
            f"{key_hash} IN ({', '.join(f'{value}L' for value in hot_key_counts)})"
        )
        position = struct(expr(key_hash).alias("_hash"), *order)
        fraction = min(
            _BOUNDARIES_PER_SLICE / slice_rows,
            0.9 * MAX_BOUNDARIES / sum(hot_key_counts.values()),
        )
        slicing = Slicing.sample(df, is_hot, position, is_drawn=sample_value < fraction)
        return cls(tuple(keys), tuple(order), slicing)

    @property
    def has_hot_keys(self) -> bool:
        return self.slicing is not None

    @property
    def group(self) -> tuple[str, ...]:
        """The window's partition columns."""
        return (*self.keys, SLICE) if self.slicing else self.keys

    def cluster(self, df: DataFrame) -> DataFrame:
        """Add the `group` columns and repartition by them, so finer groupings reuse one shuffle.

        Heavy ties cannot be split across slices. In that case repartitioning is skipped, so the
        next aggregation can reduce them map-side before its own shuffle.
        """
        if self.slicing is None:
            return df.repartition(*self.group)
        sliced = self.slicing.numbered(df)
        return (
            sliced if self.slicing.has_heavy_ties else sliced.repartition(*self.group)
        )

    def with_previous(self, df: DataFrame, name: str, value: ColumnOrName) -> DataFrame:
        return self.with_columns(df, {name: Neighbor.previous(value)})

    def with_next(self, df: DataFrame, name: str, value: ColumnOrName) -> DataFrame:
        return self.with_columns(df, {name: Neighbor.next(value)})

    def with_columns(
        self, df: DataFrame, specs: Mapping[str, Neighbor | Running]
    ) -> DataFrame:
        """Add any number of lag, lead and running aggregate columns with at most one shuffle."""
        if self.slicing is None:
            return self._windowed(df, specs, lambda name: lit(None))

        sliced = df if SLICE in df.columns else self.slicing.numbered(df)
        carry = struct(
            *[spec.carry(name, self.keys).alias(name) for name, spec in specs.items()]
        )
        carry_df = (
            sliced.filter(self.slicing.is_hot)
            .groupBy(*self.group)
            .agg(
                *[spec.summary(self.order).alias(name) for name, spec in specs.items()]
            )
            .select(*self.group, carry.alias("_carry"))
        )
        with_carry = self.with_slice_facts(sliced, carry_df)
        windowed = self._windowed(with_carry, specs, lambda name: col("_carry")[name])
        return windowed.select(*df.columns, *specs)

    def with_slice_facts(self, df: DataFrame, summaries: DataFrame) -> DataFrame:
        """Broadcast join `summaries`, whose size is bounded at one row per hot-key slice."""
        summaries = summaries.withColumn("_group", struct(*self.group)).drop(
            *self.group
        )
        same_slice = all_of(
            col(name).eqNullSafe(col("_group")[name]) for name in self.group
        )
        return df.join(broadcast(summaries), same_slice, "left").drop("_group")

    def _windowed(
        self,
        df: DataFrame,
        specs: Mapping[str, Neighbor | Running],
        get_carry: Callable[[str], Column],
    ) -> DataFrame:
        return df.withColumns(
            {
                name: spec.over(self.group, self.order, get_carry(name))
                for name, spec in specs.items()
            }
        )


def _estimate_hot_keys(
    df: DataFrame, key_hash: Column, sample_value: Column, slice_rows: int
) -> dict[int, float]:
    """Estimate row counts by hot-key hash. Keys beyond the limit hold under 1 / `MAX_HOT_KEYS` of rows each."""
    fraction = min(_SAMPLED_ROWS_PER_SLICE / slice_rows, 1.0)
    hot_keys = (
        df.filter(sample_value < fraction)
        .groupBy(key_hash)
        .count()
        .filter(col("count") > slice_rows * fraction)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return {value: count / fraction for value, count in hot_keys.collect()}
