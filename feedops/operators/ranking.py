"""Exact order statistics computed without moving a whole table or group into a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, least, lit, spark_partition_id

from feedops.execution import materialize
from feedops.functions.columns import ColumnOrName, row_index_in_partition
from feedops.operators.timeline import Running, Timeline


def with_row_numbers(
    df: DataFrame, order: Sequence[ColumnOrName], output_column: str
) -> DataFrame:
    """Add 1-based row numbers by `order`, using a distributed sort and per-partition offsets."""
    position_columns = {
        "_partition": spark_partition_id(),
        output_column: row_index_in_partition() + 1,
    }
    sorted_df = materialize(df.orderBy(*order).withColumns(position_columns))
    sizes = dict(sorted_df.groupBy("_partition").count().collect())
    preceding_sizes = (
        sizes.get(partition, 0) for partition in range(max(sizes, default=0))
    )
    offsets = lit(list(accumulate(preceding_sizes, initial=0)))
    return sorted_df.withColumn(
        output_column, col(output_column) + offsets[col("_partition")]
    ).drop("_partition")


def median_per_key(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return the exact `median` and the `value_count` of each key's non-null values.

    A value is a middle value if at least half of the key's values lie on each side of it, itself
    included. Each key has one or two middle values, and the median is their mean.
    """
    df = df.select(*keys, value_column).filter(col(value_column).isNotNull())
    timeline = Timeline.fit(df, keys, [value_column])
    by_value = timeline.cluster(df).groupBy(*timeline.group, value_column)
    counts = by_value.agg(count("*").alias("_copies"))
    running_count = Running.sum("_copies")
    return (
        timeline.with_columns(
            counts, {"_up_to": running_count, "_from": running_count.in_reverse()}
        )
        .withColumn("value_count", col("_up_to") + col("_from") - col("_copies"))
        .filter(least("_up_to", "_from") * 2 >= col("value_count"))
        .groupBy(*keys)
        .agg(
            avg(value_column).alias("median"), F.max("value_count").alias("value_count")
        )
    )
