"""A conditional upsert that updates a row only when both of its measures change.

Whether an update is accepted depends on the row's current state, so each key's updates are folded
in order. The target row enters the fold as the key's first update, so any number of batches can be
merged with one shuffle and no join.

The updates of a hot key are folded in parallel slices. A slice can be summarised without knowing
its starting row: its first accepted update is one of at most five candidates, and that update
determines the rest of the fold. Chaining the summaries gives every slice its starting row.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    get,
    inline,
    lit,
    max_by,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from feedops import settings
from feedops.functions.columns import all_of, any_of, evaluate_once
from feedops.functions.numbers import finite
from feedops.operators.timeline import SLICE, UNSLICED, Timeline

# The possible outcomes of an update, mapped to the one-letter codes recorded by the fold.
OUTCOME_CODES = {"inserted": "i", "updated": "u", "unchanged": "n", "blocked": "b"}

# The fields compared by the update condition: the two measures, with non-finite values as null.
_COMPARED_FIELDS = ("_first", "_second")

# A slice is collected into a single array, so it is kept smaller than a window slice.
_MAX_SLICE_UPDATES = 4_000

# A row blocks updates that match either of its two values. Given five updates in which no value
# occurs more than twice, it can block at most four.
_MAX_FIRST_UPDATE_CANDIDATES = 5


@dataclass(frozen=True)
class GuardedUpsert:
    """Merges `updates` into `target` on `keys`, applying batches sequentially by `order`.

    New keys are inserted. An existing row is updated only if both `measures` differ and all four
    old and new values are finite. The order columns of the updates must not be null.
    """

    keys: tuple[str, ...]
    measures: tuple[str, str]
    order: tuple[str, ...]

    def apply(
        self,
        target: DataFrame,
        updates: DataFrame,
        max_updates_per_key: float = math.inf,
    ) -> DataFrame:
        """Return the merged table with `inserted` and `updated` counts for each row.

        Set `max_updates_per_key` if every key is known to have only a few updates. This skips the
        extra pass that detects hot keys.
        """
        final_measures = [
            max_by(col("row")[name], SLICE).alias(name) for name in self.measures
        ]
        is_new = col("start").isNull() & self._is_delivered(col("offers")[0])
        update_count = regexp_count("letters", lit(OUTCOME_CODES["updated"]))
        return (
            self._folded(self._slices(target, updates, max_updates_per_key))
            .groupBy(*self.keys)
            .agg(
                *final_measures,
                count_if(is_new).alias("inserted"),
                F.sum(update_count).alias("updated"),
            )
        )

    def outcomes(self, target: DataFrame, updates: DataFrame) -> DataFrame:
        """Return each update's keys, order columns and `outcome` (a key of `OUTCOME_CODES`)."""
        updates_with_codes = arrays_zip("offers", split("letters", ""))
        outcome_names = [
            when(col("letter") == code, name) for name, code in OUTCOME_CODES.items()
        ]
        order_columns = [col("offer")[name].alias(name) for name in self.order]
        return (
            self._folded(self._slices(target, updates, math.inf))
            .select(*self.keys, inline(updates_with_codes).alias("offer", "letter"))
            .filter(self._is_delivered(col("offer")))
            .select(
                *self.keys, *order_columns, coalesce(*outcome_names).alias("outcome")
            )
        )

    def _folded(self, slices: DataFrame) -> DataFrame:
        """Fold each slice's updates, adding its final `row` and its outcome codes (`letters`)."""

        def step(state: Column, update: Column) -> Column:
            def next_state(outcome: str, row: Column) -> Column:
                codes = concat(state.letters, lit(OUTCOME_CODES[outcome]))
                return struct(row.alias("row"), codes.alias("letters"))

            return (
                when(state.row.isNull(), next_state("inserted", update.row))
                .when(
                    _all_measures_differ(state.row, update.row),
                    next_state("updated", update.row),
                )
                .when(
                    _all_measures_equal(state.row, update.row),
                    next_state("unchanged", state.row),
                )
                .otherwise(next_state("blocked", state.row))
            )

        initial_state = struct(col("start").alias("row"), lit("").alias("letters"))
        folded = slices.withColumn(
            "end", evaluate_once(aggregate("offers", initial_state, step))
        )
        return folded.select(*slices.columns, "end.*")

    def _slices(
        self, target: DataFrame, updates: DataFrame, max_updates_per_key: float
    ) -> DataFrame:
        """Group by key and slice, with the sorted updates (`offers`) and starting row (`start`)."""
        slice_rows = min(
            settings.SLICE_ROWS.get(updates.sparkSession), _MAX_SLICE_UPDATES
        )
        timeline = Timeline(self.keys, self.order)
        if max_updates_per_key > slice_rows:
            timeline = Timeline.fit(
                updates, self.keys, self.order, slice_rows=slice_rows
            )
        columns = [*self.keys, *self.measures, lit(UNSLICED).alias(SLICE)]
        combined = target.select(*columns).unionByName(
            updates.select(*columns, *self.order), allowMissingColumns=True
        )
        compared = [
            finite(measure).alias(name)
            for measure, name in zip(self.measures, _COMPARED_FIELDS)
        ]
        update = struct(*self.order, struct(*compared, *self.measures).alias("row"))
        slices = (
            timeline.cluster(combined.withColumn("offer", update))
            .groupBy(*self.keys, SLICE)
            .agg(sort_array(collect_list("offer")).alias("offers"))
        )
        null_row = lit(None).cast(
            slices.schema["offers"].dataType.elementType["row"].dataType
        )
        if not timeline.has_hot_keys:
            return slices.withColumn("start", null_row)
        starting_rows = self._starting_rows(
            slices.filter(timeline.slicing.is_hot), null_row
        )
        return timeline.with_slice_facts(slices, starting_rows)

    def _starting_rows(self, slices: DataFrame, null_row: Column) -> DataFrame:
        """Compute the starting row of every slice by chaining each key's slice summaries."""

        def fold_from(position: Column | int) -> Column:
            return aggregate(
                F.slice("rows", position, size("rows")), null_row, _apply_update
            )

        def build_transition(first_update: Column) -> Column:
            position = array_position("rows", first_update).cast("int")
            return struct(
                first_update.alias("opener"), fold_from(position).alias("end")
            )

        def apply_summary(held: Column, summary: Column) -> Column:
            accepted = F.filter(
                summary.routes,
                lambda transition: _all_measures_differ(held, transition.opener),
            )
            final_row = coalesce(get(accepted, 0).end, held)
            return when(held.isNull(), summary.end_if_new).otherwise(final_row)

        transitions = transform(_first_update_candidates("rows"), build_transition)
        summary = struct(
            SLICE, fold_from(1).alias("end_if_new"), transitions.alias("routes")
        )
        return (
            slices.withColumn("rows", evaluate_once(col("offers.row")))
            .groupBy(*self.keys)
            .agg(sort_array(collect_list(summary)).alias("summaries"))
            .withColumn("start", _exclusive_scan("summaries", null_row, apply_summary))
            .select(*self.keys, inline(arrays_zip("summaries", "start")))
            .select(*self.keys, col("summaries")[SLICE].alias(SLICE), "start")
        )

    def _is_delivered(self, update: Column) -> Column:
        """True for incoming updates; false for the target row, whose null order sorts first."""
        return update[self.order[0]].isNotNull()


def _all_measures_differ(held: Column, offered: Column) -> Column:
    return all_of(held[name] != offered[name] for name in _COMPARED_FIELDS)


def _all_measures_equal(held: Column, offered: Column) -> Column:
    return all_of(held[name].eqNullSafe(offered[name]) for name in _COMPARED_FIELDS)


def _apply_update(held: Column, offered: Column) -> Column:
    return when(held.isNull() | _all_measures_differ(held, offered), offered).otherwise(
        held
    )


def _first_update_candidates(rows_column: str) -> Column:
    """Return ordered candidates that include the first accepted update for any starting row."""

    def add_candidate(candidates: Column, row: Column) -> Column:
        def value_seen_twice(name: str) -> Column:
            return (
                size(F.filter(candidates, lambda other: other[name] == row[name])) >= 2
            )

        should_skip = (
            (size(candidates) == _MAX_FIRST_UPDATE_CANDIDATES)
            | any_of(
                row[name].isNull() | value_seen_twice(name) for name in _COMPARED_FIELDS
            )
            | array_contains(candidates, row)
        )
        return when(should_skip, candidates).otherwise(array_append(candidates, row))

    return aggregate(rows_column, F.slice(rows_column, 1, 0), add_candidate)


def _exclusive_scan(
    array_column: str, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Fold an array column and return the accumulator's value before each element."""
    states = aggregate(
        array_column,
        array(initial),
        lambda acc, x: concat(acc, array(step(element_at(acc, -1), x))),
    )
    return F.slice(states, 1, size(array_column))
