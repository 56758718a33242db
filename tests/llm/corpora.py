"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators also use, added to inputs to test for name collisions.
CONFLICTING_COLUMN_NAMES = """
_doc_id _text_hash block component_id content count draw fingerprint found id key lang_pred line
lines payload position predicted rank score shard size slot stream text_hash toxic
""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts from different seeds have almost no words in common."""
    rng = random.Random(seed)
    word_chars = (
        rng.choices("abcdefghijklmnop", k=rng.randint(4, 8)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_chars))


def build_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build edge cases: null, empty and long texts, null and extreme ids, duplicate rows or ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\r\x0b\x0c"),
        (4, generate_text(4, 30)),
        (4, generate_text(4, 30)),
        (5, generate_text(5, 30)),
        (5, generate_text(55, 30)),
        (None, generate_text(6, 30)),
        (-(2**63), "ÉCOLE İstanbul ΣΊΣΥΦΟΣ 東京 🙂 a\x00b"),
        (2**63 - 1, generate_text(7, 60_000)),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that may collide with an operator's."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return create_df(spark, schema, rows).repartition(3).withColumns(extra_columns)


def read_rows(data_dir: Path, table_name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()


def write_table(data_dir: Path, table_name: str, table: pa.Table) -> Path:
    pq.write_table(table, data_dir / f"{table_name}.parquet")
    return data_dir


def run_sql(sql: str, data_dir: Path, table_name: str) -> pa.Table:
    """Run DuckDB SQL over a single table in `data_dir`."""
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / f"{table_name}.parquet")).create_view(
            table_name
        )
        return connection.sql(sql).to_arrow_table()
