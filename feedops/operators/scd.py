"""Type 1 and Type 2 slowly changing dimensions (SCD), built from out-of-order changes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, max_by, struct, when

from feedops.functions.columns import is_true
from feedops.operators.keyed import first_per_key
from feedops.operators.timeline import Timeline

START = "__START_AT"
END = "__END_AT"


@dataclass(frozen=True)
class ChangeLog:
    """Describes a change data capture (CDC) log and derives SCD tables from it.

    Every change other than a delete writes the full row. Changes are applied in `sequence` order.
    Among changes with the same key and sequence, a delete takes precedence, then the latest by
    `arrival`, the columns that identify a row. `delete_when` is an SQL condition. Keys and
    sequence must not be null.
    """

    keys: tuple[str, ...]
    sequence: str
    delete_when: str
    arrival: tuple[str, ...]

    @property
    def is_delete(self) -> Column:
        return is_true(expr(self.delete_when))

    @property
    def precedence(self) -> Column:
        """A struct that orders changes by increasing precedence; it has an `is_delete` field."""
        return struct(self.sequence, self.is_delete.alias("is_delete"), *self.arrival)

    def latest(self, changes: DataFrame, per: Sequence[str] = ()) -> DataFrame:
        """Return the latest change for each key, or each combination of key and `per` columns.

        Deletes are kept as tombstones, so the result can be merged with changes that arrive later.
        """
        return self._prevailing(changes, [*self.keys, *per])

    def winners(self, target: DataFrame, changes: DataFrame) -> DataFrame:
        """Return each key's latest new change if it supersedes `target`, a result of `latest`."""
        is_new = col("_is_new")
        combined = target.withColumn("_is_new", lit(False)).unionByName(
            changes.withColumn("_is_new", lit(True))
        )
        return (
            self._prevailing(combined, self.keys, is_new).filter(is_new).drop("_is_new")
        )

    def settled(
        self, changes: DataFrame, timeline: Timeline | None = None
    ) -> DataFrame:
        """Deduplicate on key and sequence, keeping the change with the highest precedence.

        Pass the `timeline` that will be applied to the result so both steps share one shuffle.
        """
        if timeline is None:
            return self.latest(changes, per=[self.sequence])
        return self._prevailing(
            timeline.cluster(changes), [*timeline.group, self.sequence]
        )

    def versions(self, changes: DataFrame) -> DataFrame:
        """Return the rows of `history` without validity intervals, avoiding an ordered pass."""
        return self.settled(changes).filter(~self.is_delete)

    def current(self, changes: DataFrame) -> DataFrame:
        """Build the SCD Type 1 table: the latest change for every key that is not deleted."""
        return self.latest(changes).filter(~self.is_delete)

    def timeline(self, changes: DataFrame) -> Timeline:
        return Timeline.fit(changes, self.keys, [self.sequence], identity=self.arrival)

    def with_previous(self, changes: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Deduplicate changes and add `previous`, a struct of `columns` just before each change.

        `previous` is null if the key did not exist at that point.
        """
        timeline = self.timeline(changes)
        state = when(~self.is_delete, struct(*columns))
        df = timeline.with_previous(self.settled(changes, timeline), "previous", state)
        return df.select(*changes.columns, "previous")

    def intervals(self, changes: DataFrame) -> DataFrame:
        """Deduplicate changes, keeping deletes, and set `END` to the key's next sequence value."""
        timeline = self.timeline(changes)
        df = timeline.with_next(self.settled(changes, timeline), END, self.sequence)
        return df.select(*changes.columns, END)

    def history(self, changes: DataFrame) -> DataFrame:
        """Build the SCD Type 2 table: one version per change, valid from `START` until `END`.

        A delete closes the previous version without opening a new one.
        """
        versions = self.intervals(changes).filter(~self.is_delete)
        return versions.select(*changes.columns, col(self.sequence).alias(START), END)

    def splice(self, target: DataFrame, changes: DataFrame) -> DataFrame:
        """Merge new changes, including late-arriving ones, into `target`, a result of `intervals`.

        Intervals that ended before the earliest new change cannot be affected. `target` may omit
        all intervals that ended before a cutoff no later than that change.
        """
        return self.intervals(target.select(*changes.columns).unionByName(changes))

    def revised_intervals(self, target: DataFrame, changes: DataFrame) -> DataFrame:
        """Return the rows of `splice` that are not in `target`, to be upserted on key and start."""
        interval_key = struct(*self.keys, self.sequence, *self.arrival, END)
        existing = target.select(interval_key.alias("_known"))
        return self.splice(target, changes).join(
            existing, interval_key == col("_known"), "left_anti"
        )

    def as_of(self, changes: DataFrame, point_in_time: Column) -> DataFrame:
        """Return the versions of `history` valid at `point_in_time`, using a single aggregation."""
        is_applied = col(self.sequence) <= point_in_time
        state = max_by(struct(*changes.columns), when(is_applied, self.precedence))
        end = F.min(when(~is_applied, col(self.sequence)))
        return (
            changes.groupBy(*self.keys)
            .agg(state.alias("_state"), end.alias(END))
            .filter(col("_state").isNotNull())
            .select("_state.*", col("_state")[self.sequence].alias(START), END)
            .filter(~self.is_delete)
        )

    def compact(self, changes: DataFrame, cutoff: Column) -> DataFrame:
        """Keep the deduplicated changes after `cutoff`, plus each key's latest change up to it."""
        recent_sequence = when(col(self.sequence) > cutoff, col(self.sequence))
        return self.latest(
            changes.withColumn("_recent", recent_sequence), per=["_recent"]
        ).drop("_recent")

    def _prevailing(
        self, changes: DataFrame, group_keys: Sequence[str], *tiebreakers: Column
    ) -> DataFrame:
        order = [desc(self.sequence), self.is_delete.desc(), *map(desc, self.arrival)]
        return first_per_key(changes, group_keys, [*order, *tiebreakers])
