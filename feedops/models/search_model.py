"""Batch vector search over a snapshot of the collection, with results formatted as JSON."""

import json
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    timestamp_seconds,
)
from pyspark.sql.types import StringType, StructType

from feedops import schemas
from feedops.execution import counted, run_in_parallel
from feedops.functions.columns import ColumnOrName, column
from feedops.models.onnx_encoder import OnnxEncoder
from feedops.operators.keyed import Measured, lookup
from feedops.operators.nearest import find_nearest_neighbors
from feedops.plans.collection import DEFAULT_DAYS, to_search_items, is_recent
from feedops.plans.query_vectors import add_query_ids, embed_queries
from feedops.plans.search import DEFAULT_HITS, search_recent_articles
from feedops.sources.files import SharedPath
from feedops.sources.result_json import format_hits


@dataclass(frozen=True)
class SearchModel:
    """A collection bundled with its query embedder and default search settings.

    The `embedder` is a table of term vectors, or the model that embedded the collection's titles.
    """

    collection: DataFrame
    embedder: DataFrame | OnnxEncoder
    n: int = DEFAULT_HITS
    n_days_ago: int = DEFAULT_DAYS

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SearchModel":
        def read_table(name: str, schema: str) -> DataFrame:
            return spark.read.schema(schema).parquet(f"{folder}/{name}")

        defaults = json.loads(SharedPath(spark, f"{folder}/defaults.json").read_text())
        if options := defaults.pop("encoder", None):
            embedder = OnnxEncoder(
                read_table("embedder", schemas.INPUTS["embedding_model"]), **options
            )
        else:
            embedder = read_table("embedder", schemas.INPUTS["term_vectors"])
        return cls(
            read_table("collection", schemas.COLLECTION_ENTRY), embedder, **defaults
        )

    def save(self, folder: str) -> None:
        """Save a snapshot to a new folder, writing defaults last so a partial save can't load."""
        spark, embedder = self.collection.sparkSession, self.embedder
        defaults = {"n": self.n, "n_days_ago": self.n_days_ago}
        if isinstance(embedder, OnnxEncoder):
            defaults["encoder"], embedder = {
                "max_tokens": embedder.max_tokens
            }, embedder.files
        # Sort by publication time so the pushed-down recency filter can skip older articles.
        sorted_collection = self.collection.sortWithinPartitions("published_epoch")
        run_in_parallel(
            spark,
            lambda: sorted_collection.write.parquet(f"{folder}/collection"),
            lambda: embedder.write.parquet(f"{folder}/embedder"),
        )
        SharedPath(spark, f"{folder}/defaults.json").create_text(json.dumps(defaults))

    def hits(self, requests: DataFrame, now: datetime) -> DataFrame:
        """Return one row per hit. Each request's `n` and `n_days_ago` override the defaults."""
        with_defaults = requests.fillna({"n": self.n, "n_days_ago": self.n_days_ago})
        return search_recent_articles(
            with_defaults, self.collection, self.embedder, now
        )

    def answer(
        self,
        df: DataFrame,
        query: ColumnOrName,
        now: datetime,
        n: int | None = None,
        n_days_ago: int | None = None,
    ) -> DataFrame:
        """Add `result` (hits as JSON) and `hit_urls`. Both are empty arrays if a row has no hits.

        `query` is a string column or a struct with a string field `query`. Scans `df` twice.
        """
        df = add_query_ids(df, _query_text(df, column(query)), "_search", self.embedder)
        query_ids = df.select(col("_search").alias("query_id")).dropna()
        days = self.n_days_ago if n_days_ago is None else n_days_ago
        metadata_cols = ["title", "published_epoch"]
        recent = self.collection.filter(is_recent(now, days))
        queries, items = run_in_parallel(
            df.sparkSession,
            lambda: counted(embed_queries(query_ids, self.embedder)),
            lambda: counted(
                to_search_items(recent).select("item_id", "vector", *metadata_cols)
            ),
        )
        hits = find_nearest_neighbors(
            queries, items, self.n if n is None else n, carry=metadata_cols
        )
        results = Measured.of(_format_results(hits)).broadcast_if_small()
        coalesced_cols = {
            "result": coalesce("result", lit("[]")),
            "hit_urls": coalesce("hit_urls", array()),
        }
        return (
            lookup(df, results, ["_search"]).withColumns(coalesced_cols).drop("_search")
        )


def _format_results(hits: DataFrame) -> DataFrame:
    hit = struct(
        "rank",
        col("item_id").alias("url"),
        "title",
        timestamp_seconds("published_epoch").alias("published_at"),
        "distance",
    )
    hits_by_query = hits.groupBy("query_id").agg(
        sort_array(collect_list(hit)).alias("hits")
    )
    return hits_by_query.select(
        col("query_id").alias("_search"),
        format_hits("hits").alias("result"),
        col("hits.url").alias("hit_urls"),
    )


def _query_text(df: DataFrame, query: Column) -> Column:
    dtype = df.select(query).schema[0].dataType
    text, text_type = query, dtype
    if isinstance(dtype, StructType) and "query" in dtype.names:
        text = query["query"]
        text_type = dtype["query"].dataType
    if not isinstance(text_type, StringType):
        raise TypeError(
            f"expected text or a struct with a text query, not {dtype.simpleString()}"
        )
    return text
