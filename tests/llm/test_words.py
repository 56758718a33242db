from itertools import pairwise

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from feedops.llm.batches import text_slices, rebatch_by_key
from feedops.llm.words import Words


def test_tokenizes_words_numbers_and_single_ideographs_case_insensitively():
    words = Words.of(
        ["Straße—ÉTÉ, 1,200.50km. ", None, "", "ＡＢ東京🙂Zoë"], prefixes=[3]
    )
    expected = Words.of(["STRASSE été 1,200.50 km ab 東 京 zoë"])
    assert words.hashes[:, 0].tolist() == expected.hashes[:, 0].tolist()
    assert len(set(words.hashes[:, 0])) == 8
    assert words.offsets.tolist() == [0, 4, 4, 4, 8]
    assert words.is_number.nonzero()[0].tolist() == [2]
    assert words.is_capitalized.nonzero()[0].tolist() == [0, 7]
    assert words.hashes[0, 1] == Words.of(["str"]).hashes[0, 0]


def test_words_in_long_text_are_not_split_or_dropped():
    words = Words.of(["a", "seventy " * 100_000, "z"])
    assert words.offsets.tolist() == [0, 1, 100_001, 100_002]
    assert len(set(words.hashes[:, 0])) == 3
    assert Words.of([]).offsets.tolist() == [0]


@given(st.lists(st.text(max_size=20) | st.none()))
def test_slices_cover_all_texts_within_size_limit(texts):
    chunks = [
        texts[text_slice]
        for text_slice in text_slices(pa.array(texts, pa.string()), 16)
    ]
    assert sum(chunks, []) == texts
    assert all(
        sum(len((text or "").encode()) for text in chunk[:-1]) <= 16 for chunk in chunks
    )


@given(
    st.lists(st.integers(0, 5)).map(sorted), st.lists(st.integers(0, 30)).map(sorted)
)
def test_rebatching_never_splits_a_key_across_batches(keys, boundaries):
    batch = pa.record_batch({"key": pa.array(keys, pa.int64())})
    batches = [batch[start:end] for start, end in pairwise([0, *boundaries, len(keys)])]
    groups = [table["key"].to_pylist() for table in rebatch_by_key(batches, "key")]
    assert sum(groups, []) == keys
    assert all(previous[-1] < current[0] for previous, current in pairwise(groups))
