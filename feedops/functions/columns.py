"""Small general-purpose column helpers."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, monotonically_increasing_id

ColumnOrName = Column | str

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
MAX_ROWS_PER_PARTITION = 1 << 33


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def is_true(condition: Column) -> Column:
    """Return `condition`, treating null as false."""
    return condition.eqNullSafe(True)


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test for null-safe inequality, like SQL's `IS DISTINCT FROM`."""
    return ~column(left).eqNullSafe(column(right))


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` as a top-level column that downstream filters read instead of recomputing.

    Catalyst inlines a projected expression into every filter on it, which repeats expensive
    parsing. A generator acts as an optimization barrier.
    """
    return explode(array(expr))


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return monotonically_increasing_id() % MAX_ROWS_PER_PARTITION
