"""Rolling counts over the stream of served recommendation lists."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedops import schemas
from feedops.execution import materialize, spread
from feedops.plans.served_reports import rolling_title_counts
from feedops.sources.result_json import explode_served_hits
from feedops.sources.tables import Load, Metrics, get_partition_values
from feedops.sources.warehouse import Warehouse
from feedops.streaming.runner import process_available_batches


def update_title_counts(warehouse: Warehouse, served: DataFrame) -> Counter:
    """Add each batch's hits to `rolling_title_counts`, rewriting only the affected windows."""
    table = warehouse.table(schemas.ROLLING_TITLE_COUNTS)

    def process_batch(batch: DataFrame, load: Load) -> Metrics:
        increments = materialize(
            rolling_title_counts(explode_served_hits(spread(batch)))
        )
        windows = get_partition_values(increments, "last_day")
        counts = (
            table.read_for_rewrite(load, col("last_day").isin(windows))
            .unionByName(increments)
            .groupBy("last_day", "title")
            .agg(
                F.sum("hits").alias("hits"),
                F.sum("hits_last_day").alias("hits_last_day"),
            )
        )
        table.rewrite(load, table.clustered(counts))
        return {"refreshed_windows": len(windows)}

    return process_available_batches(
        warehouse,
        "update_title_counts",
        served.select("served_on", "result"),
        process_batch,
    )
