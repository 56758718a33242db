"""Tests for the token model's n-gram counts and the storage format that depends on them."""

import zlib
from collections import Counter

import numpy as np
import pytest

from feedops.llm import token_codec


@pytest.mark.parametrize(
    "lanes, steps, id_bits", [(1, 1, 1), (3, 4, 2), (40, 176, 3), (9, 56, 20)]
)
def test_ngram_counts_match_reference_for_every_order(lanes, steps, id_bits):
    ids = np.random.default_rng(0).choice(
        [0, 1, 2**id_bits - 1, id_bits], (lanes, steps)
    )
    model = token_codec._ContextModel(lanes, id_bits, token_codec._REFRESH_STEPS)
    for step_ids in ids.T:
        model.learn(step_ids)
    padded = np.pad(ids, ((0, 0), (2, 0))).tolist()
    for order, actual in enumerate(
        token_codec._count_ngrams(model._seen, model.history, id_bits)
    ):
        ngrams = [
            sum(lane[end - lag] << (lag * id_bits) for lag in range(order + 1))
            for lane in padded
            for end in range(2, len(lane))
        ]
        context_counts = Counter(ngram >> id_bits for ngram in ngrams)
        assert list(zip(*actual)) == [
            (ngram, count, context_counts[ngram >> id_bits])
            for ngram, count in sorted(Counter(ngrams).items())
            if count >= token_codec._MIN_COUNTS[order]
        ]


def test_compressed_block_format_is_stable():
    ids = np.random.RandomState(0).zipf(1.3, 60_000) % 49_000
    assert zlib.crc32(token_codec.compress(ids)) == 2058643506
