"""Storage for job outputs: one catalog schema and its root folder."""

import json
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode

from feedops.execution import observe_metrics
from feedops.session import new_scratch_path
from feedops.sources.files import COMPRESSION, SharedPath
from feedops.sources.tables import (
    LOAD_ID_COLUMN,
    Load,
    Metrics,
    Table,
    TableSpec,
    to_sql_literal,
)

logger = logging.getLogger(__name__)

# Many rows share long values, such as lists of hits. Once a Parquet dictionary is full (1 MiB by
# default), the writer falls back to plain encoding and each further row stores its own copy.
_LARGE_DICTIONARY_OPTIONS = {"parquet.dictionary.page.size": 16 * 1024**2}


class Warehouse:
    """A catalog schema whose folder holds tables, stream checkpoints, models and receipts.

    A receipt is a commit marker: it records a load's metrics and marks that load as complete.
    """

    def __init__(self, spark: SparkSession, schema: str, location: str | None = None):
        self.spark = spark
        self.schema = schema
        requested_path = SharedPath(spark, location).qualified() if location else None
        location_ddl = (
            f"LOCATION {to_sql_literal(requested_path)}" if requested_path else ""
        )
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS IDENTIFIER({to_sql_literal(schema)}) {location_ddl}"
        )
        self.root = SharedPath(spark, spark.catalog.getDatabase(schema).locationUri)
        if requested_path and requested_path != self.root.qualified():
            raise ValueError(
                f"schema {schema} already exists at {self.root}, not at {location}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse under the cluster's shared folder."""
        return cls(
            spark, f"feedops_{uuid.uuid4().hex}", new_scratch_path(spark, "warehouse")
        )

    def qualify(self, name: str) -> str:
        return f"{self.schema}.{name}"

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.qualify(spec.name), self.root / spec.name, spec)

    def read(self, name: str) -> DataFrame:
        """Read a table or view by name, dropping the load ID column.

        Falls back to the table's files, as a session with no metastore starts with an empty catalog.
        """
        if self.spark.catalog.tableExists(self.qualify(name)):
            return self.spark.table(self.qualify(name)).drop(LOAD_ID_COLUMN)
        return self.spark.read.parquet(str(self.root / name)).drop(LOAD_ID_COLUMN)

    def publish(self, name: str, df: DataFrame, partition: str | None = None) -> int:
        """Overwrite a fully recomputed table and return its row count."""
        df = df.hint("rebalance", partition) if partition else df
        observed_df, observation = observe_metrics(df, size=count("*"))
        observed_df.write.saveAsTable(
            self.qualify(name),
            format="parquet",
            mode="overwrite",
            partitionBy=partition,
            path=str(self.root / name),
            partitionOverwriteMode="static",
            compression=COMPRESSION,
            **_LARGE_DICTIONARY_OPTIONS,
        )
        return observation.get["size"]

    def define_view(self, name: str, query: str) -> None:
        if not self.spark.catalog.tableExists(self.qualify(name)):
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.qualify(name)} AS {query}")

    def checkpoint_folder(self, job: str) -> SharedPath:
        return self.root / f"_checkpoints/{job}"

    def save_model(self, name: str, save_fn: Callable[[str], None]) -> str:
        """Write the next version of a model with `save_fn` and return its folder.

        Earlier versions are retained, and the new one is registered only once it is fully written.
        """
        model_dir = str(self.root / f"_models/{name}/{uuid.uuid4().hex}")
        save_fn(model_dir)
        (self._releases(name) / str(self._latest_version(name) + 1)).create_text(
            model_dir
        )
        return model_dir

    def model_folder(self, name: str, version: int | None = None) -> str:
        """Return the folder of a model version (1-based), defaulting to the latest."""
        version_file = self._releases(name) / str(version or self._latest_version(name))
        if not version_file.exists():
            raise LookupError(f"{self.schema} has no such version of the model {name}")
        return version_file.read_text()

    def apply_load(
        self, job: str, load_number: int, action: Callable[[Load], Metrics]
    ) -> Metrics:
        """Run `action` as a job's load, unless already committed, and return the load's metrics."""
        commit_marker = self._receipts(job) / f"{load_number}.json"
        if commit_marker.exists():
            return json.loads(commit_marker.read_text())["metrics"]
        load = Load(
            self.spark, f"{job}-{load_number}", self._staging(job) / str(load_number)
        )
        metrics = action(load)
        commit_marker.create_text(
            json.dumps({"job": job, "load": load_number, "metrics": metrics})
        )
        load.release()
        logger.info("%s, load %d: %s", job, load_number, metrics)
        return metrics

    def apply_next_load(self, job: str, action: Callable[[Load], Metrics]) -> Metrics:
        """Run `action` as a batch job's next load, after completing any interrupted load."""
        self.finish_interrupted_load(job, action)
        return self.apply_load(job, self._next_load(job), action)

    def finish_interrupted_load(
        self, job: str, action: Callable[[Load], Metrics]
    ) -> None:
        load_number = self._next_load(job)
        if (self._staging(job) / str(load_number)).exists():
            self.apply_load(job, load_number, action)

    def has_started(self, job: str) -> bool:
        return self._receipts(job).exists() or self._staging(job).exists()

    def report(self, job: str, metrics: Metrics) -> Metrics:
        """Record the metrics of an idempotent job, which does not need to run inside a load."""
        return self.apply_next_load(job, lambda load: metrics)

    def metrics(self) -> DataFrame:
        """Return all recorded metrics, with one row per `job`, `load` and `metric`."""
        receipts_dir = self.root / "_metrics/receipts"
        receipts_dir.make_folder()
        receipts_df = self.spark.read.json(
            str(receipts_dir),
            schema="job string, load bigint, metrics map<string, double>",
            recursiveFileLookup=True,
        )
        return receipts_df.select(
            "job", "load", explode("metrics").alias("metric", "value")
        )

    def _next_load(self, job: str) -> int:
        return len(list(self._receipts(job).names()))

    def _latest_version(self, model_name: str) -> int:
        return max(map(int, self._releases(model_name).names()), default=0)

    def _releases(self, model_name: str) -> SharedPath:
        return self.root / f"_models/{model_name}/versions"

    def _receipts(self, job: str) -> SharedPath:
        return self.root / f"_metrics/receipts/{job}"

    def _staging(self, job: str) -> SharedPath:
        return self.root / f"_staging/{job}"
