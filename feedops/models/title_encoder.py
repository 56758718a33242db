"""A local text-embedding model distilled from the stored embeddings of an external model.

A text's embedding is the mean training vector plus one offset per character trigram. A trigram's
offset is the mean deviation of the titles that contain it, shrunk toward zero when the trigram is
rare or the deviations differ in direction. Training is one aggregation and encoding is one join,
so the model is stored as a table and has no size limit.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    transform,
    try_divide,
    zip_with,
)

from feedops.functions.columns import evaluate_once
from feedops.functions.text import character_ngrams
from feedops.functions.vectors import (
    DIMENSIONS,
    mean_vector,
    squared_norm,
    sum_vector,
    l2_normalize,
)
from feedops.operators.keyed import lookup

_SCHEMA = "gram string, offset array<double>"
_NGRAM_SIZE = 3

# Sentinel n-gram added to every text; its offset is the mean training vector.
_BASE_NGRAM = ""

# Smoothing pseudocount: each trigram's mean includes this many extra titles with zero deviation.
_PRIOR_TITLES = 5


@dataclass(frozen=True)
class TitleEncoder:
    """Text encoder that sums n-gram vectors from the `offsets` table (`gram`, `offset`)."""

    offsets: DataFrame

    @classmethod
    def train(cls, examples: DataFrame) -> "TitleEncoder":
        """Fit on rows with `text` and a valid `embedding`. Scans `examples` twice."""
        mean = lit(
            [x or 0.0 for x in examples.agg(mean_vector("embedding")).first()[0]]
        )
        deviation = evaluate_once(zip_with("embedding", mean, lambda x, m: x - m))
        ngram_stats = (
            examples.select("text", deviation.alias("deviation"))
            .withColumn("spread", squared_norm("deviation"))
            .select("deviation", "spread", explode(_grams("text")).alias("gram"))
            .groupBy("gram")
            .agg(
                count("*").alias("titles"),
                F.sum("spread").alias("spread"),
                sum_vector("deviation").alias("total"),
            )
            .filter("titles > 1")
        )
        # A sum of uncorrelated deviations has a squared norm near `spread`; any excess is signal.
        signal_fraction = 1 - try_divide("spread", squared_norm("total"))
        scale = evaluate_once(signal_fraction / (col("titles") + _PRIOR_TITLES))
        offsets = (
            ngram_stats.withColumn("scale", scale)
            .filter("scale > 0")
            .select(
                "gram", transform("total", lambda x: x * col("scale")).alias("offset")
            )
        )
        base_offset = examples.sparkSession.range(1).select(lit(_BASE_NGRAM), mean)
        return cls(offsets.union(base_offset))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TitleEncoder":
        return cls(spark.read.schema(_SCHEMA).parquet(f"{folder}/offsets"))

    def save(self, folder: str) -> None:
        self.offsets.write.parquet(f"{folder}/offsets")

    def mean(self) -> list[float]:
        """Return the mean training vector, the text-independent baseline prediction."""
        return self.offsets.filter(col("gram") == _BASE_NGRAM).first().offset

    def encode(self, texts: DataFrame) -> DataFrame:
        """Return an L2-normalized `embedding` for each distinct, non-null `text`."""
        ngrams = explode(array_append(_grams("text"), _BASE_NGRAM)).alias("gram")
        fallback_vector = lit([1.0] + [0.0] * (DIMENSIONS - 1))
        return (
            lookup(texts.select("text", ngrams), self.offsets, ["gram"], "inner")
            .groupBy("text")
            .agg(sum_vector("offset").alias("total"))
            .select(
                "text",
                coalesce(l2_normalize("total"), fallback_vector).alias("embedding"),
            )
        )


def _grams(text_col: str) -> Column:
    return array_distinct(character_ngrams(text_col, _NGRAM_SIZE))
