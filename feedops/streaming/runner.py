"""Process a stream's available input, applying each micro-batch exactly once."""

from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame

from feedops.sources.tables import Load, Metrics
from feedops.sources.warehouse import Warehouse


def process_available_batches(
    warehouse: Warehouse,
    job: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, Load], Metrics],
) -> Counter:
    """Process the pending micro-batches for `job` and return their summed metrics.

    Progress is checkpointed in the warehouse under the job name, so the next call resumes from
    there, even after a failure.
    """
    checkpoint = warehouse.checkpoint_folder(job)
    if not checkpoint.exists() and warehouse.has_started(job):
        # Batch IDs would restart at 0, so new batches would be mistaken for committed loads.
        raise RuntimeError(
            f"{job} has run before, but its checkpoint {checkpoint} is missing"
        )
    totals = Counter()

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        totals.update(
            warehouse.apply_load(job, batch_id, lambda load: process_batch(batch, load))
        )

    query = (
        stream.writeStream.foreachBatch(apply_batch)
        .queryName(warehouse.qualify(job))
        .option("checkpointLocation", str(checkpoint))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return totals
