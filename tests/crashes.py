"""Fault injection that simulates a process crash during a load."""

import math

from feedops.sources.warehouse import Warehouse


class Crash(Exception):
    pass


class CrashingWarehouse(Warehouse):
    """A warehouse that crashes before committing any load, or once the `writes` limit is exceeded."""

    def __init__(self, warehouse: Warehouse, writes: float = math.inf):
        super().__init__(warehouse.spark, warehouse.schema)
        self._writes_left = writes

    def table(self, spec):
        table = super().table(spec)
        original_overwrite = table._overwrite

        def overwrite_or_crash(df, **metrics):
            self._writes_left -= 1
            if self._writes_left < 0:
                raise Crash
            return original_overwrite(df, **metrics)

        table._overwrite = overwrite_or_crash
        return table

    def apply_load(self, job, batch_id, action):
        def run_then_crash(load):
            action(load)
            raise Crash

        return super().apply_load(job, batch_id, run_then_crash)
