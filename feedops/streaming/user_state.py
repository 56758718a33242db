"""State tables that hold the latest change for each user, including delete tombstones."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from feedops.execution import materialize
from feedops.functions.ids import apply_with_packed_id
from feedops.operators.keyed import filter_by_batch_keys
from feedops.operators.quality import drop_violations, rule_counters
from feedops.plans.user_changes import USER_LOG, applicability_rules
from feedops.sources.keyed_table import KeyedTable
from feedops.sources.tables import Load, Metrics


@dataclass(frozen=True)
class UserMerge:
    """A plan for merging a batch of typed changes into a state table.

    `changes` holds the batch's applicable rows, and `before` the stored state of the affected
    users. `winners` holds the changes that supersede that state, which are the only rows that need
    to be written. Evaluate `before` and `winners` before updating the table.
    """

    table: KeyedTable
    load: Load
    changes: DataFrame
    metrics: Metrics

    @classmethod
    def plan(cls, table: KeyedTable, batch: DataFrame, load: Load) -> "UserMerge":
        rules = applicability_rules()
        metrics = batch.agg(*rule_counters(rules)).first().asDict()
        return cls(table, load, drop_violations(batch, rules), metrics)

    @cached_property
    def before(self) -> DataFrame:
        existing = self._stored()
        if self.table.is_first(self.load):
            return existing
        return materialize(
            filter_by_batch_keys(
                existing, self.changes, "id", self.metrics["kept_rows"]
            )
        )

    @property
    def winners(self) -> DataFrame:
        return apply_with_packed_id(USER_LOG.winners, self.before, self.changes)

    def store(self) -> None:
        """Upsert `winners`, or merge a large batch with the full state in a single shuffle."""
        if self.table.is_bulk(self.load, self.metrics["kept_rows"]):
            states = apply_with_packed_id(
                USER_LOG.latest, self._stored().unionByName(self.changes)
            )
            self.table.replace(self.load.stage("states", states), self.load)
        else:
            self.table.revise(self.winners, self.load)

    def _stored(self) -> DataFrame:
        return self.table.read_before(self.load).select(self.changes.columns)
