"""Embed query texts using a term vector lookup table or a model.

With a lookup table, a text's term vectors are summed and L2-normalized. Texts with the same known
terms have the same vector, so the sorted terms serve as `query_id` and each distinct vector is
computed and searched only once. With a model, every text can be embedded and is its own ID.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    lit,
    nullif,
    sort_array,
    split,
    struct,
)

from feedops.functions.columns import evaluate_once
from feedops.functions.vectors import sum_vector_array, is_usable, l2_normalize
from feedops.operators.keyed import Measured, lookup
from feedops.plans.collection import TextEncoder

Embedder = DataFrame | TextEncoder

_MAX_LITERAL_TERMS = 2_000


def profile_query(with_age: bool = True) -> Column:
    """Build a profile's query text, such as `30代 女性 東京 温泉`, skipping null fields."""
    age = [concat(col("generations").cast("string"), lit("代"))] if with_age else []
    return concat_ws(" ", *age, "gender", "location", "news_category")


def with_query_ids(df: DataFrame, key: str, embedder: Embedder) -> DataFrame:
    """Return the unique `key` column and `query_id` for each row whose `query` can be embedded."""
    if not isinstance(embedder, DataFrame):
        return df.select(key, col("query").alias("query_id")).dropna()
    terms = df.select(key, explode(split("query", " ")).alias("term"))
    query_id = concat_ws(" ", sort_array(collect_list("term"))).alias("query_id")
    known_terms = lookup(
        terms, _filter_usable_terms(embedder).select("term"), ["term"], "left_semi"
    )
    return known_terms.groupBy(key).agg(query_id)


def add_query_ids(
    df: DataFrame, text: Column, output_col: str, embedder: Embedder
) -> DataFrame:
    """Add the `query_id` of `text` as `output_col`, null where the text cannot be embedded.

    A small vocabulary is inlined as literals, which makes this a projection with no shuffle.
    """
    if not isinstance(embedder, DataFrame):
        return df.withColumn(output_col, text)
    vocabulary = (
        _filter_usable_terms(embedder)
        .select("term")
        .limit(_MAX_LITERAL_TERMS + 1)
        .collect()
    )
    if len(vocabulary) > _MAX_LITERAL_TERMS:
        texts = with_query_ids(
            df.select(text.alias("query")).distinct(), "query", embedder
        )
        ids = Measured.of(texts).broadcast_if_small().toDF("_text", output_col)
        return lookup(df.withColumn("_text", text), ids, ["_text"]).drop("_text")
    known_terms = F.filter(
        split(text, " "), lambda term: term.isin([row.term for row in vocabulary])
    )
    query_id = array_join(sort_array(known_terms), " ")
    df = df.withColumn(output_col, evaluate_once(query_id))
    return df.withColumn(output_col, nullif(output_col, lit("")))


def embed_queries(df: DataFrame, embedder: Embedder) -> DataFrame:
    """Compute the `vector` for each distinct `query_id`, dropping those whose terms sum to zero."""
    queries = df.select("query_id").distinct()
    if not isinstance(embedder, DataFrame):
        return embedder.encode(queries.toDF("text")).toDF("query_id", "vector")
    terms = queries.withColumn("term", explode(split("query_id", " ")))
    term_embeddings = sort_array(collect_list(struct("term", "embedding"))).alias(
        "parts"
    )
    return (
        lookup(terms, embedder, ["term"], "inner")
        .groupBy("query_id")
        .agg(term_embeddings)
        .select(
            "query_id", evaluate_once(sum_vector_array("parts.embedding")).alias("sum")
        )
        .select("query_id", evaluate_once(l2_normalize("sum")).alias("vector"))
        .filter(col("vector").isNotNull())
    )


def _filter_usable_terms(term_vectors: DataFrame) -> DataFrame:
    return term_vectors.filter((col("term") != "") & is_usable("embedding"))
