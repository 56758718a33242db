import io
import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedops.llm import queries, token_codec
from feedops.llm.range_coder import ALL_LANES, MAX_BITS, RangeDecoder, RangeEncoder
from feedops.llm.token_files import read_blocks, read_tokens, write_tokens
from feedops.llm.tokenizing import TextEncoder
from tests.helpers import assert_same_rows, create_temp_dir, records
from tests.llm.corpora import documents, build_edge_case_rows, generate_text, read_rows

EDGE_CASE_FRAGMENTS = [
    *"aZéÉßÿ×÷İΣ東🙂1 \n\t\r\x0b\x1c\x85\xa0　̸́.,!'#=<|",
    *["it's", "'S", "<|endoftext|>", "<|ENDOFTEXT|>", "J̌"],
]


def get_tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_expected_documents(rows: list[tuple]) -> list[tuple]:
    """Return (doc ID, start offset, token count, token bytes) for rows stored in the given order."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    starts = accumulate(map(len, ids), initial=0)
    return [
        (doc_id, start, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for (doc_id, _), token_ids, start in zip(rows, ids, starts)
    ]


@pytest.mark.parametrize(
    "name, by_word", [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(name, by_word):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = TextEncoder(Path(get_tokenizer_path(name)).read_text())
    assert encoder.by_word == by_word

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
            | st.text()
            | st.none()
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]

    assert_ids_match()


def test_range_coder_propagates_carries_through_long_runs_of_ones():
    rng = np.random.default_rng(0)
    lanes = 200
    steps = 300
    bits = rng.integers(0, MAX_BITS + 1, (steps, lanes))
    # Put most symbols at the top of their range to force carry propagation.
    starts = np.where(
        rng.random(bits.shape) < 0.8, (1 << bits) - 1, rng.integers(1 << bits)
    )
    sizes = rng.integers(1, (1 << bits) - starts + 1)
    encoder = RangeEncoder(lanes, steps)
    for symbol in zip(starts, sizes, bits):
        encoder.put(ALL_LANES, *symbol)
    data = encoder.finish()

    decoder = RangeDecoder(data, lanes)
    for start, size, scale_bits in zip(starts, sizes, bits):
        position = decoder.locate(ALL_LANES, scale_bits)
        assert ((start <= position) & (position < start + size)).all()
        decoder.consume(ALL_LANES, start, size)
    assert len(data) <= (bits - np.log2(sizes)).sum() / 8 + 7 * lanes


@settings(max_examples=30, deadline=None)
@given(st.integers(0, 3_000), st.integers(0, MAX_BITS), st.floats(1.05, 4))
def test_codec_round_trips_arbitrary_ids(count, id_bits, skew):
    ids = (2**id_bits - 1) - np.random.default_rng(count).zipf(skew, count) % 2**id_bits
    assert (
        token_codec.decompress(token_codec.compress(ids), count).tolist()
        == ids.tolist()
    )


@pytest.mark.parametrize("order", [0, 1, 2])
def test_codec_compresses_markov_source_of_each_order(order):
    rng = np.random.default_rng(order)
    transitions = rng.integers(0, 32, (32, 32, 2))
    ids = [0, 1]
    for random_bit in rng.integers(0, 2, 400_000).tolist():
        ids.append(
            transitions[ids[-2] * (order > 1), ids[-1] * (order > 0), random_bit]
        )
    ids = np.array(ids) * 1_500
    compressed = token_codec.compress(ids)
    # The source entropy is one bit per ID. A lower-order model would need more than three.
    assert 8 * len(compressed) / len(ids) < 1.8
    assert (token_codec.decompress(compressed, len(ids)) == ids).all()


@pytest.mark.parametrize("start", [180, 300])
def test_codec_adapts_to_ids_first_seen_late_in_lanes(start):
    lanes = np.zeros((200, 500), np.int64)
    lanes[:, start:] = 40_000 + np.arange(500 - start) % 7
    compressed = token_codec.compress(lanes.ravel())
    # An ID the model has not learned costs its full 16 bits plus escape overhead.
    assert 8 * len(compressed) / lanes[:, start:].size < 20
    assert (token_codec.decompress(compressed, lanes.size) == lanes.ravel()).all()


def test_decodes_legacy_blocks_with_only_early_refreshes():
    compressed = bytes.fromhex("030400a7b949031d4306aeff3fee40f4ef5dff")
    assert (token_codec.decompress(compressed, 500) == np.arange(500) % 7).all()


def test_rejects_out_of_range_token_ids():
    with pytest.raises(ValueError, match="token ids"):
        token_codec.compress(np.array([2**MAX_BITS]))


def test_edge_case_documents_round_trip_across_blocks_and_shards(spark):
    rows = build_edge_case_rows() + [
        (doc_id, generate_text(doc_id, 200)) for doc_id in range(10, 70)
    ]
    folder = str(create_temp_dir(spark))
    manifest = write_tokens(
        documents(spark, rows),
        folder,
        get_tokenizer_path(),
        2,
        block_ids=9_000,
        shard_bytes=30_000,
    )
    rows.sort(key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    assert_same_rows(read_tokens(spark, folder), compute_expected_documents(rows))
    assert manifest.count() > 2
    assert sum(entry["documents"] for entry in records(manifest)) == len(rows)


def test_empty_input_writes_no_token_files(spark):
    folder = str(create_temp_dir(spark))
    assert write_tokens(documents(spark, []), folder, get_tokenizer_path(), 2).isEmpty()
    assert read_tokens(spark, folder).isEmpty()


def test_blocks_decode_independently_and_corruption_is_detected(spark):
    folder = create_temp_dir(spark)
    docs_df = documents(spark, [(1, generate_text(1, 500))])
    (entry,) = records(
        write_tokens(docs_df, str(folder), get_tokenizer_path(), 2, block_ids=600)
    )
    data = (folder / entry["file"]).read_bytes()
    file = io.BytesIO(data)
    blocks = [(ids.tolist(), file.tell()) for ids, _ in read_blocks(file)]
    (_, second_start), (second_ids, _) = blocks[:2]
    assert next(read_blocks(io.BytesIO(data[second_start:])))[0].tolist() == second_ids

    # Simulate corruption with bit flips, then with a truncated file.
    for offset in (0, 5, 22, second_start - 1):
        corrupted = data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]
        with pytest.raises(ValueError, match="token block"):
            list(read_blocks(io.BytesIO(corrupted)))
    (folder / entry["file"]).write_bytes(data[:second_start])
    with pytest.raises(Exception, match="lacks"):
        read_tokens(spark, str(folder)).collect()


def test_round_trip_query_returns_span_and_checksum_per_document(spark, sample):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_rows(sample, "documents")
    )
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in compute_expected_documents(rows)
    ]
    assert_same_rows(queries.token_round_trip(spark, str(sample)), expected)
