"""Tuning settings read from the Spark session. They affect job performance, not results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """A positive integer setting in the Spark session configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, not {value}")
        return value


# Skew threshold: order-dependent operations split keys with more rows than this into slices.
SLICE_ROWS = Setting("spark.feedops.sliceRows", 50_000)

# Rows from each input per tile of a similarity search.
TILE_ROWS = Setting("spark.feedops.tileRows", 8_192)

# Maximum measured size, in bytes, of the broadcast side of a join.
BROADCAST_BYTES = Setting("spark.feedops.broadcastBytes", 32 * 1024**2)

# Approximate batch size for loading a backlog of CSV files, so a failure reruns only one batch.
DROP_BATCH_BYTES = Setting("spark.feedops.dropBatchBytes", 1024**4)
