"""Pipeline that turns raw documents into token files for training.

Each stage reads the full output of the previous stage. Outputs are written as Parquet to the
cluster's shared directory, so losing an executor recomputes at most the current stage.
"""

from pyspark.sql import DataFrame, SparkSession

from feedops.llm.decontamination import Decontaminator
from feedops.llm.documents import storage_order
from feedops.llm.language import LanguageIdentifier
from feedops.llm.mixing import mix, compute_temperature_weights
from feedops.llm.queries import read_table, stored_token_digests
from feedops.llm.simhash import SimHash
from feedops.session import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or are mostly outside the labelled languages.

    If no document has a language label, all documents are dropped.
    """
    return LanguageIdentifier.train(docs).accepted(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one document per group of near duplicates, choosing the smallest id."""
    return SimHash(shingle_words=4, max_distance=4).deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. An empty benchmark drops nothing."""
    return Decontaminator().clean(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources, weighted by the square root of their size, until one is exhausted.

    Each source, including null, has its own weight. Rows are returned in interleaved order.
    """
    return mix(docs, compute_temperature_weights(docs))


def store_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files in the mixed corpus's storage order and return a digest per document.

    Every row is written; a null or empty text produces only the end-of-document token.
    """
    return stored_token_digests(docs, order=storage_order(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", store_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input produces empty output."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
