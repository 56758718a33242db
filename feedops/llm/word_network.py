"""A convolutional network over hashed word embeddings for binary toxicity classification.

A word's embedding is the sum of the embeddings of its full hash and its prefix hashes, so inflected
forms share weights. Filters are max-pooled over the whole text, so an abusive phrase has the same
effect regardless of document length.

Max pooling propagates gradients only to the words with the highest activation, so a randomly
initialized network would rarely find a few toxic words among hundreds. Instead, one embedding
dimension is initialized to each bucket's log-odds, and one filter per width is initialized to
respond to that dimension.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa

from feedops.llm.batches import lengths_to_offsets, concat_ranges, text_slices
from feedops.llm.convnet import PADDING, ConvNet, Windows
from feedops.llm.words import Words

# Lengths of the prefixes hashed in addition to the full word.
_PREFIX_LENGTHS = (4, 5, 7)

# Of the 2^32 hash buckets, only those in at least this many toxic training texts get an embedding.
_MIN_DOC_FREQUENCY = 3

_FILTER_WIDTHS = (1, 2, 3)
_FILTERS_PER_WIDTH = 8
_BATCH_SIZE = 24
_LEARNING_RATE = 0.03
_DROPOUT = 0.25

# Pseudo-count used to smooth each bucket's toxic rate toward the prior.
_PRIOR_TEXTS = 8


@dataclass(frozen=True)
class HashedTexts:
    """Hash buckets for a batch of texts: one row per word (full word, prefixes) and text offsets."""

    buckets: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "HashedTexts":
        # A short word equals its own prefixes, so salt the hashes to keep their buckets distinct.
        salts = np.arange(1 + len(_PREFIX_LENGTHS), dtype=np.uint32)
        buckets = [np.empty((0, len(salts)), np.uint32)]
        lengths = []
        for text_slice in text_slices(texts):
            words = Words.of(texts[text_slice].to_pylist(), _PREFIX_LENGTHS)
            buckets.append(words.hashes.astype(np.uint32) + salts)
            lengths.extend(np.diff(words.offsets))
        return cls(np.concatenate(buckets), lengths_to_offsets(lengths))

    def take(self, text_indices: np.ndarray) -> "HashedTexts":
        lengths = np.diff(self.offsets)[text_indices]
        word_indices = concat_ranges(self.offsets[:-1][text_indices], lengths)
        return HashedTexts(self.buckets[word_indices], lengths_to_offsets(lengths))


@dataclass(frozen=True)
class WordNetwork:
    """A network and its hash bucket vocabulary; `buckets[i]` maps to embedding row i + 1."""

    buckets: pd.Index
    network: ConvNet

    @classmethod
    def train(
        cls, texts: HashedTexts, labels: np.ndarray, steps: int, seed: int
    ) -> "WordNetwork":
        """Train the network. Single-class `labels` give a constant margin predicting that class."""
        rng = np.random.default_rng(seed)
        buckets, log_odds = _select_predictive_buckets(texts, labels)
        network = ConvNet(len(buckets) + 1, 2, _FILTER_WIDTHS, _FILTERS_PER_WIDTH, rng)
        network.embedding *= 0.01
        network.embedding[1:, 0] = log_odds
        network.filters[0, ::_FILTERS_PER_WIDTH] = 1
        network.head[::_FILTERS_PER_WIDTH] = [-0.1, 0.1]
        model = cls(pd.Index(buckets), network)
        if 0 < labels.sum() < len(labels):
            network.fit(
                model._batches(texts, labels, rng), steps, _LEARNING_RATE, monotone=True
            )
        else:
            network.head[:], network.bias[int(labels.any())] = 0, 1
        return model

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each text's uncalibrated margin: the toxic logit minus the non-toxic logit."""
        margins = np.empty(len(texts))
        for text_slice in text_slices(texts):
            windows = self._windows(HashedTexts.of(texts[text_slice]))
            pooled = np.maximum.reduceat(self.network.features(windows), windows.firsts)
            margins[text_slice] = np.diff(self.network.logits(pooled))[:, 0]
        return margins

    def _windows(self, texts: HashedTexts) -> Windows:
        rows = (
            self.buckets.get_indexer(texts.buckets.ravel()).reshape(texts.buckets.shape)
            + 1
        )
        return self.network.cut(rows, texts.offsets[:-1], texts.offsets[1:])

    def _batches(
        self, texts: HashedTexts, labels: np.ndarray, rng: np.random.Generator
    ) -> Iterator[tuple[Windows, np.ndarray]]:
        """Yield random class-balanced batches, with input dropout so all embeddings get trained."""
        weights = 1 / np.bincount(labels)[labels]
        while True:
            batch_indices = rng.choice(
                len(labels), _BATCH_SIZE, p=weights / weights.sum()
            )
            windows = self._windows(texts.take(batch_indices))
            windows.symbols[rng.random(windows.symbols.shape) < _DROPOUT] = PADDING
            yield windows, labels[batch_indices]


def _select_predictive_buckets(
    texts: HashedTexts, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return buckets that occur in enough toxic texts, and their log-odds relative to the prior."""
    doc_buckets = [
        np.unique(words) for words in np.split(texts.buckets, texts.offsets[1:-1])
    ]
    buckets, doc_freq = np.unique(np.concatenate(doc_buckets), return_counts=True)
    toxic_buckets = np.concatenate([buckets[:0], *compress(doc_buckets, labels)])
    toxic_doc_freq = np.bincount(
        buckets.searchsorted(np.sort(toxic_buckets)), minlength=len(buckets)
    )
    selected = np.lexsort((-doc_freq, -toxic_doc_freq))
    selected = selected[toxic_doc_freq[selected] >= _MIN_DOC_FREQUENCY]
    prior = (labels.sum() + 1) / (len(labels) + 2)
    toxic_rate = (toxic_doc_freq[selected] + _PRIOR_TEXTS * prior) / (
        doc_freq[selected] + _PRIOR_TEXTS
    )
    return buckets[selected], np.log(
        toxic_rate / (1 - toxic_rate) * (1 - prior) / prior
    )
