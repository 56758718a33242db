"""Dimension CSVs of names and news categories: a number, a Japanese and a romanized spelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    from_csv,
    lit,
    trim,
    url_decode,
    url_encode,
)

from feedops.functions.numbers import floor_div

LAST_NAMES = "last_names.csv"
MALE_FIRST_NAMES = "first_names_male.csv"
FEMALE_FIRST_NAMES = "first_names_female.csv"
NEWS_CATEGORIES = "news_categories.csv"
FILES = (LAST_NAMES, MALE_FIRST_NAMES, FEMALE_FIRST_NAMES, NEWS_CATEGORIES)

_HEADER = "no,kanji,alphabet"
_SCHEMA = "no int, kanji string, alphabet string"
_DIALECT = {"escape": '"'}
_LINES_PER_PART = 1_000_000


def restore_files(lines_df: DataFrame, output_dir: str) -> None:
    """Rebuild CSV files in a new directory from a DataFrame of their raw lines.

    Each file becomes a `file=<name>` partition with one part file, including a header, per million
    lines.
    """
    records_df = _filter_data_lines(lines_df).select(
        url_encode("file_name").alias("file"),
        floor_div(col("line_no"), _LINES_PER_PART).alias("part"),
        "line_no",
        "line",
    )
    headers_df = (
        records_df.select("file", "part").distinct().withColumn("line", lit(_HEADER))
    )
    (
        records_df.unionByName(headers_df, allowMissingColumns=True)
        .repartition("file", "part")
        .sortWithinPartitions("file", "part", asc_nulls_first("line_no"))
        .drop("line_no")
        .write.partitionBy("file", "part")
        .text(output_dir)
    )


def read_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all records, with their `file_name`, from a directory of plain or restored CSV files."""
    records_df = spark.read.csv(input_dir, schema=_SCHEMA, header=True, **_DIALECT)
    is_restored = "file" in records_df.columns
    file_name = (
        col("file").cast("string") if is_restored else col("_metadata.file_name")
    )
    return records_df.select(
        url_decode(file_name).alias("file_name"), "no", "kanji", "alphabet"
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse raw CSV lines into records without writing the files out."""
    record = from_csv("line", lit(_SCHEMA), _DIALECT)
    return (
        _filter_data_lines(lines_df)
        .withColumn("entry", record)
        .select("file_name", "entry.*")
    )


def get_kanji_values(df: DataFrame, file_name: str) -> DataFrame:
    """Return the non-null Japanese spellings from one file as the column `value`."""
    filtered_df = df.filter((col("file_name") == file_name) & col("kanji").isNotNull())
    return filtered_df.select(col("kanji").alias("value"))


def _filter_data_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter((col("line_no") != 1) & (trim("line") != ""))
