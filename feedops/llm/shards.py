"""Deterministic sharded file output with an atomic commit.

Rows are partitioned into key ranges that depend only on the data. A task writes each file under a
temporary name and renames it to one that includes its checksum, so retried and speculative tasks
are idempotent. The manifest is renamed into place last, and readers open only the files it lists.
Tasks access the folder through PyArrow, on a shared mount, HDFS, S3 or GCS.
"""

import hashlib
import math
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    floor,
    lit,
    pmod,
    xxhash64,
)

from feedops.llm.batches import limit_batch_bytes, lengths_to_offsets, run_starts
from feedops.sources.files import SharedPath

MANIFEST_NAME = "manifest"

# Keys sampled per shard to compute the bounds. Shard sizes vary by about 1 / sqrt(samples).
_SAMPLES_PER_SHARD = 32

# Fixed per-row overhead, so that empty rows also count toward the shard size.
_ROW_BYTES = 64

_NUM_SALTS = 2**32


def default_shard_bytes(spark: SparkSession) -> int:
    """Estimate the bytes of text that one task reads from compressed files in this session."""
    return 2 * spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def compute_salt(content_col: str) -> Column:
    """Return a `salt` column that orders rows within a key, so a hot key can span many shards."""
    return pmod(xxhash64(content_col), lit(_NUM_SALTS)).alias("salt")


def compute_shard_bounds(row_sizes: DataFrame, shard_bytes: int) -> list[float]:
    """Compute bounds for shards of about `shard_bytes` from each row's `key`, `salt` and `size`.

    Rows are sampled with weights proportional to their size, rounded up or down by a hash. Unlike
    Spark's range partitioner sampling, this is deterministic and independent of input partitioning.
    """
    stride = max(shard_bytes // _SAMPLES_PER_SHARD, 1)
    jitter = pmod(xxhash64("key", "salt"), lit(stride))
    weight = floor((jitter + col("size") + _ROW_BYTES) / stride).alias("marks")
    sample = row_sizes.select(_place("key").alias("place"), weight).filter("marks > 0")
    sample = (
        sample.groupBy("place")
        .agg(F.sum("marks").alias("marks"))
        .toArrow()
        .sort_by("place")
    )
    shard_ids = (
        lengths_to_offsets(sample["marks"].to_numpy())[:-1] // _SAMPLES_PER_SHARD
    )
    return sample["place"].to_numpy()[run_starts(shard_ids)[1:]].tolist()


def shard_and_sort(
    df: DataFrame, bounds: list[float], key: str, *tiebreakers: str
) -> DataFrame:
    """Add a `shard` id, give each shard one partition and sort by `key`, `salt` and `tiebreakers`.

    Null keys sort first. Only rows with the same key and salt are guaranteed to share a shard.
    """
    limit_batch_bytes(df.sparkSession)
    shard_id = lit(0)
    if bounds:
        splits = [-math.inf, *bounds, math.inf]
        bucketizer = Bucketizer(splits=splits, inputCol="place", outputCol="shard")
        df = bucketizer.transform(df.withColumn("place", _place(key))).drop("place")
        shard_id = col("shard").cast("int")
    partitioned = df.withColumn("shard", shard_id).repartitionById(
        len(bounds) + 1, "shard"
    )
    return partitioned.sortWithinPartitions(key, "salt", *tiebreakers)


def resolve_uncommitted_folder(spark: SparkSession, folder: str) -> str:
    """Create `folder` if needed and return its qualified URI. Fail if it is already committed."""
    path = SharedPath(spark, folder)
    if (path / MANIFEST_NAME).exists():
        raise FileExistsError(f"{folder} already holds a committed output")
    path.make_folder()
    return path.qualified()


def commit_manifest(entries: DataFrame, folder: str) -> None:
    """Write the manifest to a temporary path, then rename it to commit the output atomically."""
    path = SharedPath(entries.sparkSession, folder)
    temp_path = path / f"_{MANIFEST_NAME}-{uuid.uuid4().hex}"
    entries.write.json(str(temp_path))
    temp_path.rename_to(path / MANIFEST_NAME)


def read_manifest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).json(f"{folder}/{MANIFEST_NAME}", mode="FAILFAST")


def plan_read_tasks(manifest: DataFrame, folder: str) -> DataFrame:
    """Return the manifest entries with their file URI as `address`, one partition per shard."""
    uri = concat(
        lit(f"{SharedPath(manifest.sparkSession, folder).qualified()}/"), "file"
    )
    num_shards = (manifest.agg(F.max("shard")).first()[0] or 0) + 1
    return manifest.withColumn("address", uri).repartitionById(
        num_shards, expr("int(shard)")
    )


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


class PendingFile:
    """A task's temporary output file, deleted on exiting the `with` block unless published."""

    def __init__(self, folder: str):
        self._system, self._folder = _resolve_filesystem(folder)
        self._draft = f"{self._folder}/_{uuid.uuid4().hex}.tmp"
        self._stream = self._system.open_output_stream(self._draft, buffer_size=1024**2)
        self._digest = hashlib.sha256()
        self.size = 0

    def __enter__(self) -> "PendingFile":
        return self

    def __exit__(self, *_) -> None:
        self._stream.close()
        if self._system.get_file_info(self._draft).is_file:
            self._system.delete_file(self._draft)

    @property
    def sha256(self) -> str:
        return self._digest.hexdigest()

    def write(self, data: bytes) -> None:
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)

    def publish(self, stem: str, extension: str) -> str:
        """Rename the file into place, unless another task attempt has, and return its name."""
        self._stream.close()
        name = f"{stem}-{self.sha256[:16]}.{extension}"
        if not self._system.get_file_info(f"{self._folder}/{name}").is_file:
            self._system.move(self._draft, f"{self._folder}/{name}")
        return name


def _place(key: str) -> Column:
    """Map a bigint key and its salt to a double that is monotonic in (key, salt), nulls first."""
    salt_offset = col("salt") / (2 * _NUM_SALTS)
    return coalesce(col(key).cast("double") + salt_offset, (salt_offset - 2) * 2.0**63)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")
