"""Read and write CSV drops of user changes in a landing folder.

A drop is named by the UTC time at which it landed, as `yyyyMMddHHmmss` with optional microseconds.
It is either one file, `<name>.csv`, or a folder of numbered part files, `drop=<name>`, so that a
large drop is written and read in parallel. Every file starts with a header.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lpad,
    pmod,
    regexp_extract,
    translate,
    try_to_timestamp,
    unix_micros,
    when,
)

from feedops import schemas, settings
from feedops.functions.columns import MAX_ROWS_PER_PARTITION, row_index_in_partition
from feedops.functions.times import SECOND_MICROS, format_utc, to_utc
from feedops.operators.ranges import range_partition
from feedops.sources.files import ANY_FILE_AGE, SharedPath

COLUMNS = (
    "change_type",
    "id",
    "timestamp",
    "date_of_birth",
    "gender",
    "last_name",
    "first_name",
    "location",
    "news_category",
)

# RFC 4180 quoting, with leading and trailing whitespace preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {**_DIALECT, "quoteAll": True}
_READ_OPTIONS = {**_DIALECT, "multiLine": True, "recursiveFileLookup": True}

_DROP_NAME_PATTERN = r"[/=](\d{14}(?:\.\d{6})?)(?:\.csv)?(?:/[^/]+)?\z"
_PART_NUMBER_PATTERN = r"/part-(\d{1,9})[^/]*\z"


def write_drop(changes_df: DataFrame, landing_dir: str, dropped_at: datetime) -> str:
    """Write `changes_df` as a new drop and return its path. Fails if the drop already exists."""
    path = f"{landing_dir}/drop={to_utc(dropped_at):%Y%m%d%H%M%S}"
    changes_df.select(*COLUMNS).write.options(**_WRITE_OPTIONS).csv(
        path, mode="errorifexists"
    )
    return path


def land_drops(raw_df: DataFrame, landing_dir: str) -> None:
    """Write a raw change log as one gzipped drop per `dropped_at`, each sorted by `line_no`."""
    (
        range_partition(
            raw_df.select(*COLUMNS, "dropped_at", "line_no"), ["dropped_at", "line_no"]
        )
        .withColumn("drop", _format_drop_name(col("dropped_at")))
        .sortWithinPartitions("drop", "line_no")
        .select(*COLUMNS, "drop")
        .write.options(**_WRITE_OPTIONS)
        .partitionBy("drop")
        .csv(landing_dir, mode="append", compression="gzip")
    )


def read_drops(spark: SparkSession, path: str) -> DataFrame:
    """Read one drop or a whole landing folder, with all columns as strings."""
    return spark.read.schema(schemas.USER_DROP).options(**_READ_OPTIONS).csv(path)


def stream_drops(
    spark: SparkSession, landing_dir: str, split_files: bool = False
) -> DataFrame:
    """Stream drops as string columns, adding `dropped_at` and `origin`, the file or split offset.

    If a path has no drop timestamp, `dropped_at` falls back to the file's modification time.
    `split_files` lets many tasks read a large file, which is safe only if no field has a line break.
    """
    SharedPath(spark, landing_dir).make_folder()
    reader = spark.readStream.schema(schemas.USER_DROP).options(
        **_READ_OPTIONS, **ANY_FILE_AGE
    )
    reader = reader.option("multiLine", not split_files)
    stream_df = reader.option(
        "maxBytesPerTrigger", settings.DROP_BATCH_BYTES.get(spark)
    ).csv(landing_dir)
    path = col("_metadata.file_path")
    path_timestamp = try_to_timestamp(
        concat(regexp_extract(path, _DROP_NAME_PATTERN, 1), lit("Z")),
        lit("yyyyMMddHHmmss[.SSSSSS]X"),
    )
    part_number = coalesce(
        regexp_extract(path, _PART_NUMBER_PATTERN, 1).try_cast("bigint"), lit(0)
    )
    return stream_df.select(
        *COLUMNS,
        coalesce(path_timestamp, col("_metadata.file_modification_time")).alias(
            "dropped_at"
        ),
        (
            part_number * MAX_ROWS_PER_PARTITION + col("_metadata.file_block_start")
        ).alias("origin"),
    )


def with_line_numbers(batch_df: DataFrame) -> DataFrame:
    """Add `line_no`, the row order within the drop, to an unshuffled batch from `stream_drops`.

    A task reads a file or split sequentially, so the row index in the partition follows file order.
    A split has fewer rows than bytes, so its line numbers stay below the next split's `origin`.
    """
    return batch_df.withColumn(
        "line_no", col("origin") + row_index_in_partition() + 1
    ).drop("origin")


def _format_drop_name(dropped_at: Column) -> Column:
    micros = pmod(unix_micros(dropped_at), SECOND_MICROS)
    fraction = when(micros != 0, lpad(micros.cast("string"), 6, "0"))
    return concat_ws(".", translate(format_utc(dropped_at), "-T:", ""), fraction)
