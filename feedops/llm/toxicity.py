"""Toxicity scoring with a convolutional network over hashed word embeddings.

The network is trained on a bounded sample. Its threshold is then calibrated per language using
out-of-sample predictions for all labelled documents. The language is predicted from the text
itself.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, octet_length, xxhash64

from feedops.execution import CountedDataFrame, counted, materialize
from feedops.functions.columns import evaluate_once
from feedops.llm.batches import limit_batch_bytes
from feedops.llm.calibration import Calibration
from feedops.llm.documents import text_or_empty
from feedops.llm.language import LanguageIdentifier
from feedops.llm.sampling import balanced_sample
from feedops.llm.word_network import HashedTexts, WordNetwork
from feedops.operators.keyed import first_per_key, lookup, prefilter_by_batch_keys

# Calibration uses out-of-fold predictions for rows in the training sample.
_NUM_FOLDS = 3

# Margins are binned to this many decimals, so the histogram does not grow with the label count.
_MARGIN_DECIMALS = 2


@dataclass(frozen=True)
class ToxicityClassifier:
    """A trained network and the calibration that maps its margins to scores thresholded at 0.5."""

    words: WordNetwork
    languages: LanguageIdentifier
    calibration: Calibration

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        rows_per_class: int = 3_000,
        max_example_bytes: int = 16_000,
        steps: int = 100,
        seed: int = 0,
    ) -> "ToxicityClassifier":
        """Train on the `docs` (with a `lang`) labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

        Samples about `rows_per_class` documents per class and at most twice that in total, then
        drops texts over `max_example_bytes`. Thresholds are calibrated on all labelled documents,
        regardless of count or length. Null labels and ids are ignored, and an id with conflicting
        labels is treated as toxic. If only one class is present, all texts get a constant score
        that predicts that class.
        """
        text_hash = xxhash64("text", lit(seed)).alias("draw")
        texts = docs.select(
            col("doc_id").cast("bigint"), text_or_empty(), "lang", text_hash
        )
        unique_labels = _deduplicate_labels(labels, texts)
        examples = _sample_training_rows(
            texts, unique_labels.rows, rows_per_class, max_example_bytes, seed
        )
        identifier = LanguageIdentifier.train(
            examples, filters_per_width=6, steps=200, seed=seed
        )
        networks = _CrossFit.train(examples.toArrow(), steps, seed)
        counts = _count_margins(texts, unique_labels, networks, identifier)
        return cls(
            networks.whole,
            identifier,
            Calibration.fit(*map(np.asarray, counts.columns)),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score` (0 to 1) and `predicted` columns to `docs`, replacing them if they exist.

        Scores depend only on the text. Null and empty texts are scored as texts with no words.
        """

        @arrow_udf("double")
        def score_toxicity(texts: pa.Array) -> pa.Array:
            margins = self.words.margins(texts)
            languages = _predict_languages(texts, self.languages)
            return pa.array(self.calibration.scores(margins, languages))

        limit_batch_bytes(docs.sparkSession)
        scored_df = docs.withColumn(
            "score", evaluate_once(score_toxicity(text_or_empty()))
        )
        return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


@dataclass(frozen=True)
class _CrossFit:
    """A full-sample network, one network per held-out fold, and the sample's text hashes (`draws`).

    Duplicate texts share a hash and therefore a fold, which prevents leakage between folds.
    """

    whole: WordNetwork
    without_fold: list[WordNetwork]
    draws: np.ndarray

    @classmethod
    def train(cls, sample: pa.Table, steps: int, seed: int) -> "_CrossFit":
        sample = sample.sort_by([("draw", "ascending"), ("toxic", "ascending")])
        text_hashes = sample["draw"].to_numpy()
        labels = sample["toxic"].to_numpy()
        features = HashedTexts.of(sample["text"].combine_chunks())
        train_splits = (
            np.flatnonzero(text_hashes % _NUM_FOLDS != fold)
            for fold in range(_NUM_FOLDS)
        )
        fold_networks = [
            WordNetwork.train(features.take(split), labels[split], steps, seed)
            for split in train_splits
        ]
        return cls(
            WordNetwork.train(features, labels, steps, seed), fold_networks, text_hashes
        )

    def unseen_margins(self, texts: pa.Array, text_hashes: np.ndarray) -> np.ndarray:
        """Return out-of-fold margins for sampled texts; other texts use the full-sample network."""
        folds = np.where(
            np.isin(text_hashes, self.draws), text_hashes % _NUM_FOLDS, _NUM_FOLDS
        )
        margins = np.empty(len(texts))
        for fold, network in enumerate([*self.without_fold, self.whole]):
            margins[folds == fold] = network.margins(texts.filter(folds == fold))
        return margins


def _deduplicate_labels(labels: DataFrame, texts: DataFrame) -> CountedDataFrame:
    doc_labels = labels.select(col("doc_id").cast("bigint"), col("toxic").cast("int"))
    doc_labels = (
        doc_labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    return counted(doc_labels.join(texts.select("doc_id").distinct(), "doc_id", "semi"))


def _sample_training_rows(
    texts: DataFrame,
    labels: DataFrame,
    rows_per_class: int,
    max_example_bytes: int,
    seed: int,
) -> DataFrame:
    """Return a class-balanced training sample. Only the sampled texts are shuffled."""
    class_counts = labels.groupBy("toxic").count()
    id_hash = xxhash64("doc_id", lit(seed))
    sampled_labels = balanced_sample(
        labels, class_counts, id_hash, rows_per_class, max_rows=2 * rows_per_class
    )
    short_texts = texts.filter(octet_length("text") <= max_example_bytes)
    sampled_df = short_texts.join(broadcast(sampled_labels), "doc_id")
    return materialize(first_per_key(sampled_df, ["doc_id"], ["draw", "lang"]))


def _count_margins(
    texts: DataFrame,
    labels: CountedDataFrame,
    networks: _CrossFit,
    identifier: LanguageIdentifier,
) -> pa.Table:
    """Count labelled rows by margin, language and label without shuffling any text."""

    @arrow_udf("struct<margin: double, language: string>")
    def predict(texts: pa.Array, text_hashes: pa.Array) -> pa.Array:
        margins = networks.unseen_margins(texts, text_hashes.to_numpy()).round(
            _MARGIN_DECIMALS
        )
        fields = {
            "margin": margins,
            "language": identifier.predict(texts).field("lang_pred"),
        }
        return pa.record_batch(fields).to_struct_array()

    limit_batch_bytes(texts.sparkSession)
    candidates = prefilter_by_batch_keys(texts, labels.rows, "doc_id", labels.size)
    margins = candidates.select(
        "doc_id", evaluate_once(predict("text", "draw")).alias("found")
    )
    group_cols = ["margin", "language", "toxic"]
    labelled_df = lookup(
        margins.select("doc_id", "found.*"), labels.rows, ["doc_id"], "inner"
    )
    return (
        labelled_df.groupBy(*group_cols)
        .count()
        .toArrow()
        .sort_by([(name, "ascending") for name in group_cols])
    )


def _predict_languages(texts: pa.Array, identifier: LanguageIdentifier) -> np.ndarray:
    return np.asarray(identifier.predict(texts).field("lang_pred"))
