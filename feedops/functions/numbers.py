"""Numeric helpers for measures that may be null, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, pmod, when

from feedops.functions.columns import ColumnOrName, column, is_true


def is_finite(value: ColumnOrName) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above all other numbers."""
    return is_true(F.abs(value) < math.inf)


def finite(value: ColumnOrName) -> Column:
    """Return `value` if it is finite, otherwise null."""
    return when(is_finite(value), column(value))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding down. Exact over the full bigint range."""
    return call_function("div", dividend - pmod(dividend, divisor), lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding up."""
    return -floor_div(-dividend, divisor)
