"""DataFrame execution helpers: reliable checkpoints, observed metrics and concurrent jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from feedops.session import get_shared_dir


class CountedDataFrame(NamedTuple):
    """A materialized DataFrame and its row count."""

    rows: DataFrame
    size: int


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once into a reliable checkpoint, which survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def counted(rows: DataFrame) -> CountedDataFrame:
    """Materialize `rows` and count them in the same pass."""
    observed_df, observation = observe_metrics(rows, size=count("*"))
    return CountedDataFrame(materialize(observed_df), observation.get["size"])


def materialize_in_parallel(*dfs: DataFrame) -> list[CountedDataFrame]:
    """Materialize and count independent DataFrames concurrently."""
    return run_in_parallel(dfs[0].sparkSession, *[partial(counted, df) for df in dfs])


def observe_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Return `rows` and an Observation of named aggregates computed during the first action.

    Call this after the last shuffle; in earlier stages, retried tasks can be double-counted.
    """
    observation = Observation()
    return (
        rows.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        ),
        observation,
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive per-row work.

    Such files may have fewer row groups than there are cores. Large tables are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    # Micro-batches do not expose their input files, so fall back to the partition count.
    num_files = len(df.inputFiles()) or num_partitions
    return (
        df.repartition(num_cores)
        if num_partitions <= num_cores and num_files <= num_cores // 2
        else df
    )


def run_in_parallel(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Submit independent steps to Spark concurrently and return their results.

    Waits for all steps to finish, then raises the first exception in submission order, if any.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
