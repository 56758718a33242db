"""Set-based equivalents of running one MERGE statement per batch, in batch order.

`updates` contains the rows of any number of batches. Its `order` columns, which are never null,
identify the batch that each row belongs to.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from feedops.functions.columns import is_distinct_from
from feedops.operators.keyed import lookup


def get_rows_to_insert(
    target: DataFrame, updates: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Return the rows of `updates` that an insert-only merge would add to `target`.

    As in SQL, all duplicates of a new key within its first batch are inserted. A null key never
    matches, so it is always inserted.
    """
    batch_order = struct(*order)
    new_keys = (
        updates.groupBy(key)
        .agg(F.min(batch_order).alias("_first_delivery"))
        .join(target.select(key), key, "left_anti")
    )
    is_new = col(key).isNull() | (batch_order == col("_first_delivery"))
    return lookup(updates, new_keys, [key]).filter(is_new).drop("_first_delivery")


def upsert_latest(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Return `target` after upserting each key's latest `value_columns`, including nulls.

    The `action` column marks each row as `inserted`, `updated` or `kept` relative to `target`.
    """
    existing = target.select(*keys, struct(*value_columns).alias("before"))
    incoming = updates.select(
        *keys, struct(*order, struct(*value_columns).alias("row")).alias("offer")
    )
    action = (
        when(col("before").isNull(), "inserted")
        .when(is_distinct_from("before", "after"), "updated")
        .otherwise("kept")
    )
    return (
        existing.unionByName(incoming, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(F.max("before").alias("before"), F.max("offer").alias("offer"))
        .withColumn("after", coalesce("offer.row", "before"))
        .select(*keys, "after.*", action.alias("action"))
    )
