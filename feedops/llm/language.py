"""Language identification with a byte-level convolutional network.

Each text is split into consecutive 64-byte windows, which the network classifies. The predicted
language is the one with the highest mean probability, weighted by window length. An extra noise
class, trained on random bytes, captures windows that are in none of the known languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from feedops.functions.columns import evaluate_once
from feedops.llm.batches import flatten_bytes, limit_batch_bytes, text_slices
from feedops.llm.convnet import ConvNet, Windows, softmax
from feedops.llm.documents import text_or_empty, unique_column_name
from feedops.llm.sampling import balanced_sample

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_VOCAB_SIZE = 1 + 256
_FILTER_WIDTHS = (2, 3, 5)
_EXCERPT_CHARACTERS = 512
_BATCH_WINDOWS, _NOISE_WINDOWS = 96, 12
_LEARNING_RATE = 0.02
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, clarity: double>"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and the language labels of its classes, excluding the final noise class."""

    languages: list[str]
    network: ConvNet

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        per_language: int = 1_000,
        max_examples: int = 50_000,
        filters_per_width: int = 16,
        steps: int = 400,
        seed: int = 0,
    ) -> "LanguageIdentifier":
        """Train on the documents that have a `lang` label and at least one letter in `text`.

        Samples one random excerpt from each of about `per_language` documents per language, up to
        `max_examples` in total.
        """
        sample = _sample_excerpts(docs, per_language, max_examples, seed)
        languages = sorted(set(sample["lang"].to_pylist()))
        rng = np.random.default_rng(seed)
        network = ConvNet(
            _VOCAB_SIZE, len(languages) + 1, _FILTER_WIDTHS, filters_per_width, rng
        )
        if languages:
            labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
            batches = _batches(network, sample["excerpt"].combine_chunks(), labels, rng)
            network.fit(batches, steps, _LEARNING_RATE)
        return cls(languages, network)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and its probability `score` to `docs`, replacing columns of those names.

        Texts that are null or have no letters get `und` with score 0, as do all texts if the
        training set was empty. Ties between languages are broken alphabetically.
        """
        prediction_column = unique_column_name(docs, "found")
        columns = {
            name: col(prediction_column)[name] for name in ("lang_pred", "score")
        }
        return (
            self._with_prediction(docs, prediction_column)
            .withColumns(columns)
            .drop(prediction_column)
        )

    def accepted(self, docs: DataFrame, min_clarity: float = 0.5) -> DataFrame:
        """Return the rows of `docs`, unchanged, whose clarity is at least `min_clarity`.

        Clarity is the mean of each window's top language probability. Texts that mix known languages
        are kept, while ambiguous fragments, unknown scripts and texts without letters are dropped.
        """
        prediction_column = unique_column_name(docs, "found")
        meets_threshold = col(prediction_column)["clarity"] >= min_clarity
        return (
            self._with_prediction(docs, prediction_column)
            .filter(meets_threshold)
            .drop(prediction_column)
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's predicted language (`lang_pred`), `score` and `clarity`."""
        has_letter = np.asarray(
            pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        )
        # The first column (`und`) stays zero, so argmax selects it only if all others are zero too.
        probs = np.zeros((len(texts), 1 + len(self.languages)))
        clarity = np.zeros(len(texts))
        for row_slice in text_slices(texts):
            probs[row_slice, 1:], clarity[row_slice] = self._probabilities(
                texts[row_slice]
            )
        probs[~has_letter] = clarity[~has_letter] = 0
        predicted_langs = pa.array([UNDETERMINED, *self.languages]).take(
            probs.argmax(axis=1)
        )
        fields = {
            "lang_pred": predicted_langs,
            "score": probs.max(axis=1),
            "clarity": clarity,
        }
        return pa.record_batch(fields).to_struct_array()

    def _probabilities(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's mean language probabilities and clarity, clipped to stay above zero."""
        symbols, offsets = _encode_byte_symbols(texts)
        windows = self.network.cut(symbols, offsets[:-1], offsets[1:])
        probs = softmax(self.network.logits(self.network.features(windows)))[:, :-1]
        probs = np.column_stack([probs, probs.max(axis=1, initial=0)])
        weighted_sums = np.add.reduceat(probs * windows.filled[:, None], windows.firsts)
        means = (weighted_sums / np.maximum(np.diff(offsets), 1)[:, None]).clip(
            1e-30, 1
        )
        return means[:, :-1], means[:, -1]

    def _with_prediction(self, docs: DataFrame, output_column: str) -> DataFrame:
        @arrow_udf(_PREDICTION_SCHEMA)
        def predict_udf(texts: pa.Array) -> pa.Array:
            return self.predict(texts)

        limit_batch_bytes(docs.sparkSession)
        return docs.withColumn(
            output_column, evaluate_once(predict_udf(text_or_empty()))
        )


def _sample_excerpts(
    docs: DataFrame, per_language: int, max_examples: int, seed: int
) -> pa.Table:
    sample_hash = xxhash64("doc_id", "text", lit(seed))
    start = (
        pmod(sample_hash, greatest(length("text") - _EXCERPT_CHARACTERS, lit(0)) + 1)
        + 1
    )
    excerpt = substring("text", start.cast("int"), _EXCERPT_CHARACTERS)
    docs_with_letters = docs.filter(col("text").rlike(_LETTER_PATTERN))
    candidates = docs_with_letters.select(
        "lang", sample_hash.alias("draw"), excerpt.alias("excerpt")
    )
    lang_counts = docs.groupBy("lang").count()
    return balanced_sample(
        candidates, lang_counts, col("draw"), per_language, max_examples
    ).toArrow()


def _batches(
    network: ConvNet, excerpts: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[Windows, np.ndarray]]:
    """Yield language-balanced batches of random windows, some truncated to mimic short texts."""
    symbols, offsets = _encode_byte_symbols(excerpts)
    class_counts = np.bincount(labels)
    while True:
        indices = rng.choice(
            len(labels),
            _BATCH_WINDOWS,
            p=1 / (class_counts[labels] * len(class_counts)),
        )
        target_lengths = np.minimum(
            rng.integers(4, 2 * network.window, len(indices)), network.window
        )
        lengths = np.minimum(target_lengths, offsets[indices + 1] - offsets[indices])
        starts = rng.integers(offsets[indices], offsets[indices + 1] - lengths + 1)
        windows = network.cut(symbols, starts, starts + lengths)
        batch_labels = labels[indices]
        # Noise windows keep the original whitespace so that it cannot predict the noise class.
        noise, batch_labels[:_NOISE_WINDOWS] = windows.symbols[:_NOISE_WINDOWS], len(
            class_counts
        )
        np.copyto(
            noise, rng.integers(1, _VOCAB_SIZE, noise.shape), where=noise > ord(" ") + 1
        )
        yield windows, batch_labels


def _encode_byte_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    return data.astype(np.int16)[:, None] + 1, offsets
