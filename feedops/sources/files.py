"""Small-file operations on any Hadoop-compatible file system."""

import copy
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

# By default a file stream silently skips files that are a week older than the newest it has seen.
ANY_FILE_AGE = {"maxFileAge": "36500d"}

# Parquet codec. Unlike Spark's default, it also compresses high-cardinality strings such as IDs.
COMPRESSION = "zstd"


class SharedPath:
    """A path on the cluster's file system, for marker and metadata files rather than data."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "SharedPath":
        child = copy.copy(self)
        child._path = self._new_path(self._path, name)
        return child

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, for comparing paths."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def names(self) -> Iterator[str]:
        """List the names of non-hidden entries; empty if the directory does not exist."""
        statuses = self._system.listStatus(self._path) if self.exists() else []
        names = (status.getPath().getName() for status in statuses)
        return (name for name in names if not name.startswith((".", "_")))

    def is_empty(self) -> bool:
        return not any(self.names())

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a new file by renaming a hidden temp file, so readers never see a partial write."""
        temp_path = self / f"../.draft-{uuid.uuid4().hex}"
        stream = self._system.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.rename_to(self)

    def rename_to(self, target: "SharedPath") -> None:
        """Rename this file or directory to `target`, which must not already exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(str(target))


class ManagedFolder:
    """A uniquely named directory that this process owns and can therefore safely delete."""

    def __init__(self, parent: SharedPath, prefix: str):
        self.path = parent / f"{prefix}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        self.path._system.delete(self.path._path, True)
