"""A directory of input tables, each a Parquet file or directory named `<table>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedops import schemas
from feedops.sources.files import ANY_FILE_AGE, COMPRESSION, SharedPath


@dataclass(frozen=True)
class Dataset:
    """Reads the tables in `schemas.INPUTS` with their declared schemas."""

    spark: SparkSession
    folder: str

    def has(self, table: str) -> bool:
        return SharedPath(self.spark, f"{self.folder}/{table}.parquet").exists()

    def read(self, table: str) -> DataFrame:
        reader = self.spark.read.schema(schemas.INPUTS[table])
        return reader.parquet(f"{self.folder}/{table}.parquet")

    def deliver(self, table: str, df: DataFrame) -> None:
        """Append rows to a table as new files, which its streaming readers pick up."""
        df.write.parquet(
            f"{self.folder}/{table}.parquet", mode="append", compression=COMPRESSION
        )

    def stream(self, table: str) -> DataFrame:
        """Read a table as a stream, using a glob because the file source rejects a file path."""
        reader = self.spark.readStream.schema(schemas.INPUTS[table]).options(
            **ANY_FILE_AGE
        )
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")
