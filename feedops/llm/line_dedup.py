"""Line-level deduplication across documents, for boilerplate such as menus, footers and notices."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from feedops.execution import materialize
from feedops.functions.columns import is_distinct_from, evaluate_once
from feedops.llm.documents import join_annotations, text_hash, text_or_empty
from feedops.operators.keyed import Measured, lookup

# Use two 64-bit hashes, since a single hash would have collisions at a trillion lines.
_LINE_HASH_COLUMNS = ["high", "low"]


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Remove repeated lines and return `doc_id`, the cleaned `text`, `n_lines` and `n_dropped`.

    Text is split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing
    A-Z. A normalized line with at least `min_length` characters that occurs in at least
    `min_documents` documents is removed from all but the one with the largest id, which keeps every
    occurrence.

    Counting shuffles only hashes and positions and uses map-side aggregation, so a line that occurs
    in every document does not cause skew.

    Null or empty text counts as one empty line, and text with all lines removed becomes empty. Each
    input row produces one output row. Rows with the same id count as one document; a null id sorts
    before all others.
    """
    texts = docs.select("doc_id", text_or_empty())
    line_hashes = materialize(_hash_lines(texts, min_length))
    docs_by_line = (
        line_hashes.select(*_LINE_HASH_COLUMNS, "doc_id")
        .distinct()
        .groupBy(*_LINE_HASH_COLUMNS)
    )
    duplicates = (
        docs_by_line.agg(count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        .filter(col("documents") >= min_documents)
        .drop("documents")
    )
    dropped_positions = (
        lookup(
            line_hashes,
            Measured.of(duplicates).broadcast_if_small(),
            _LINE_HASH_COLUMNS,
            "inner",
        )
        .filter(is_distinct_from("doc_id", "keeper"))
        .groupBy("doc_id", "text_hash")
        .agg(collect_set("position").alias("dropped"))
    )
    join_keys = {"doc_id": col("doc_id"), "text_hash": text_hash()}
    return _reassemble_documents(
        join_annotations(texts, dropped_positions, join_keys, "left")
    )


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    """Return the position and hashes of each normalized line of `min_length` or more characters."""
    id_cols = ["doc_id", "text_hash", "position"]
    lines = posexplode(split("text", "\n")).alias("position", "line")
    normalized_line = _ascii_lower(btrim("line", lit(string.whitespace)))
    return (
        texts.select("*", text_hash())
        .select("doc_id", "text_hash", lines)
        .select(*id_cols, evaluate_once(normalized_line).alias("key"))
        .filter(length("key") >= min_length)
        .select(
            *id_cols,
            xxhash64("key").alias("high"),
            xxhash64(lit(1), "key").alias("low")
        )
    )


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, using the much faster `lower` when the text is pure ASCII."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def _reassemble_documents(annotated_docs: DataFrame) -> DataFrame:
    dropped_positions = coalesce("dropped", array().cast("array<int>"))
    kept_positions = array_except(
        sequence(lit(0), size("lines") - 1), dropped_positions
    )
    return annotated_docs.withColumn(
        "lines", evaluate_once(split("text", "\n"))
    ).select(
        "doc_id",
        array_join(transform(kept_positions, lambda i: col("lines")[i]), "\n").alias(
            "text"
        ),
        size("lines").cast("bigint").alias("n_lines"),
        size(dropped_positions).cast("bigint").alias("n_dropped"),
    )
