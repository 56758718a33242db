"""Predefined queries for the corpus operators, each taking a Spark session and an input folder.

Queries that write files store them under the cluster's shared folder, then read them back to
produce their results.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from feedops.functions.columns import ColumnOrName, is_true
from feedops.llm.decontamination import Decontaminator
from feedops.llm.language import LanguageIdentifier
from feedops.llm.licenses import scan_licenses
from feedops.llm.line_dedup import drop_repeated_lines
from feedops.llm.lsh_forest import ForestSearch
from feedops.llm.mixing import schedule, compute_temperature_weights
from feedops.llm.simhash import SimHash
from feedops.llm.token_files import read_tokens, write_tokens
from feedops.llm.toxicity import ToxicityClassifier
from feedops.llm.warc import read_warc, write_warc
from feedops.session import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def forest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is a multiple of 100."""
    vectors = read_table(spark, folder, "embeddings")
    return ForestSearch(k=10).neighbours(
        vectors.filter(col("vec_id") % 100 == 0), vectors
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document for benchmark items, either verbatim or with different parameters."""
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return Decontaminator().report(docs, benchmark)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write tokenized documents in id order, then read them back and summarize each one."""
    return stored_token_digests(read_table(spark, folder, "documents"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total and dropped line counts and the SHA-256 of its cleaned text."""
    deduplicated = drop_repeated_lines(read_table(spark, folder, "documents"))
    kept_sha256 = sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", kept_sha256)


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive, then read back each record's metadata."""
    archive_path = new_scratch_path(spark, "warc")
    write_warc(read_table(spark, folder, "pages"), archive_path)
    return read_warc(spark, archive_path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate cluster."""
    return SimHash(shingle_words=4, max_distance=4).groups(
        read_table(spark, folder, "documents")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a mix position, weighting sources by the square root of their size."""
    docs = read_table(spark, folder, "documents")
    return schedule(docs, compute_temperature_weights(docs))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity, with one fifth `held_out` from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(0, of=5)
    model = ToxicityClassifier.train(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect known licences in each document by matching its full text, paragraphs and lines."""
    return scan_licenses(read_table(spark, folder, "documents"))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents, with one third `held_out` from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, of=3)
    model = LanguageIdentifier.train(docs.filter(~held_out))
    return model.identify(docs).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def stored_token_digests(
    docs: DataFrame, order: ColumnOrName = "doc_id", tokenizer_folder: str | None = None
) -> DataFrame:
    """Write token files and read back each document's `start`, `n_tokens` and `ids_crc32`.

    The tokenizer is loaded from the local `tokenizer_folder`, which defaults to `$TOKENIZER_DIR`.
    """
    tokenizer_path = Path(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    ).absolute()
    output_path = new_scratch_path(docs.sparkSession, "tokens")
    write_tokens(docs, output_path, f"file:{tokenizer_path}", EOS_TOKEN_ID, order)
    tokens = read_tokens(docs.sparkSession, output_path)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def _in_fold(fold: int, of: int) -> Column:
    return is_true(crc32(col("doc_id").cast("string").cast("binary")) % of == fold)
