"""Read and write tokenized corpora as sharded files of range-coded, checksummed blocks.

A file is a sequence of independently decodable blocks. All numbers are little-endian:

    header   b"TOK1" and five uint32 values: token count, index size in bytes, payload size in
             bytes, CRC-32 of the token ids as uint32, and CRC-32 of the rest of the block
    index    zlib-compressed entries, one per document that ends in the block: doc_id (int64),
             doc_id non-null flag (uint8) and token count (int64)
    payload  token ids compressed with `token_codec`
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from feedops.functions.columns import ColumnOrName, column
from feedops.llm import shards, token_codec
from feedops.llm.batches import unflatten_bytes, lengths_to_offsets, split_batches
from feedops.llm.documents import text_or_empty
from feedops.llm.tokenizing import TextEncoder
from feedops.sources.files import SharedPath

MANIFEST_SCHEMA = "shard bigint, file string, size bigint, sha256 string, documents bigint, tokens bigint"
MAX_BLOCK_IDS = 2**22

_MAGIC = b"TOK1"
_HEADER_FORMAT = "<4s4I"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_CHECKSUM_BYTES = 4
_ID_DTYPE = np.dtype("<u4")
_INDEX_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("ids", "<i8")])

# Contiguous token ids, and the index entries of the documents that end in the chunk.
TokenChunk = tuple[np.ndarray, np.ndarray]


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    order_by: ColumnOrName = "doc_id",
    block_ids: int = MAX_BLOCK_IDS,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Write each document's untruncated token ids followed by `eos_id`, and return the manifest.

    Documents are sorted by the numeric `order_by` column, ascending with nulls first. Ties are
    broken by text hash and then by id, which spreads equal keys across tasks. Each task writes one
    file covering about `shard_bytes` of text. Rows are not deduplicated. A null or empty text
    produces only `eos_id`, and a long text spans multiple blocks. Empty input writes no shards.
    """
    if not 0 < block_ids <= MAX_BLOCK_IDS:
        raise ValueError(f"block_ids must be from 1 to {MAX_BLOCK_IDS}")
    spark = docs.sparkSession
    folder_uri = shards.resolve_uncommitted_folder(spark, folder)
    sort_key = column(order_by).cast("bigint").alias("key")
    texts = docs.select(sort_key, col("doc_id").cast("bigint"), text_or_empty())
    texts = texts.select("*", shards.compute_salt("text"))
    sizes = texts.select("key", "salt", octet_length("text").alias("size"))
    bounds = shards.compute_shard_bounds(
        sizes, shard_bytes or shards.default_shard_bytes(spark)
    )
    tokenizer_bc = spark.sparkContext.broadcast(
        {"json": SharedPath(spark, tokenizer_path).read_text()}
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, which keeps the encoder's word cache warm.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = TextEncoder(tokenizer_bc.value["json"])
        return _write_file(
            batches, folder_uri, tokenizer_bc.value["encoder"], eos_id, block_ids
        )

    sorted_df = shards.shard_and_sort(texts, bounds, "key", "doc_id", "text")
    shards.commit_manifest(sorted_df.mapInArrow(write_shard, MANIFEST_SCHEMA), folder)
    return shards.read_manifest(spark, folder, MANIFEST_SCHEMA)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` holds packed little-endian uint32 values. A corrupt or truncated file fails the job.
    """
    manifest = shards.read_manifest(spark, folder, MANIFEST_SCHEMA)
    sizes = manifest.select("shard", "tokens").toArrow().sort_by("shard")
    shard_offsets = dict(
        zip(
            sizes["shard"].to_pylist(),
            lengths_to_offsets(sizes["tokens"].to_numpy()).tolist(),
        )
    )

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            yield from _read_file(entry, shard_offsets[entry["shard"]])

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return shards.plan_read_tasks(manifest, folder).mapInArrow(read_files, schema)


def pack_block(ids: np.ndarray, index: np.ndarray) -> bytes:
    packed_index = zlib.compress(index.tobytes())
    payload = token_codec.compress(ids)
    header = struct.pack(
        _HEADER_FORMAT,
        _MAGIC,
        len(ids),
        len(packed_index),
        len(payload),
        zlib.crc32(ids),
    )
    body = packed_index + payload
    return header + _checksum(header, body) + body


def read_blocks(file: BinaryIO) -> Iterator[TokenChunk]:
    """Decode blocks from the current file position, verifying both checksums of each block."""
    while header := file.read(_HEADER_BYTES):
        if len(header) < _HEADER_BYTES or not header.startswith(_MAGIC):
            raise ValueError("no token block begins here")
        _, num_tokens, index_bytes, payload_bytes, ids_checksum = struct.unpack(
            _HEADER_FORMAT, header
        )
        checksum = file.read(_CHECKSUM_BYTES)
        body = file.read(index_bytes + payload_bytes)
        if checksum != _checksum(header, body):
            raise ValueError("a token block does not match its checksum")
        ids = token_codec.decompress(body[index_bytes:], num_tokens).astype(
            _ID_DTYPE, copy=False
        )
        if zlib.crc32(ids) != ids_checksum:
            raise ValueError("the ids of a token block do not match their checksum")
        yield ids, np.frombuffer(
            zlib.decompress(body[:index_bytes]), _INDEX_ENTRY_DTYPE
        )


def _checksum(header: bytes, body: bytes) -> bytes:
    return zlib.crc32(body, zlib.crc32(header)).to_bytes(_CHECKSUM_BYTES, "little")


def _write_file(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: TextEncoder,
    eos_id: int,
    block_ids: int,
) -> Iterator[pa.RecordBatch]:
    batches = split_batches(batches)
    if (first_batch := next(batches, None)) is None:
        return
    shard = first_batch["shard"][0].as_py()
    num_docs = 0
    num_tokens = 0
    chunks = (
        _tokenize_batch(batch, encoder, eos_id)
        for batch in chain([first_batch], batches)
    )
    with shards.PendingFile(folder) as file:
        for ids, index in _rechunk_into_blocks(chunks, block_ids):
            file.write(pack_block(ids, index))
            num_docs, num_tokens = num_docs + len(index), num_tokens + len(ids)
        file_name = file.publish(f"tokens-{shard:07d}", "bin")
    entry = {
        "shard": shard,
        "file": file_name,
        "size": file.size,
        "sha256": file.sha256,
    }
    yield pa.RecordBatch.from_pylist(
        [{**entry, "documents": num_docs, "tokens": num_tokens}]
    )


def _tokenize_batch(
    batch: pa.RecordBatch, encoder: TextEncoder, eos_id: int
) -> TokenChunk:
    (ids, offsets), index = encoder.encode(batch["text"]), np.empty(
        len(batch), _INDEX_ENTRY_DTYPE
    )
    index["doc_id"], index["has_id"] = (
        batch["doc_id"].fill_null(0),
        batch["doc_id"].is_valid(),
    )
    index["ids"] = np.diff(offsets) + 1
    return np.insert(ids.astype(_ID_DTYPE, copy=False), offsets[1:], eos_id), index


def _rechunk_into_blocks(
    chunks: Iterable[TokenChunk], block_ids: int
) -> Iterator[TokenChunk]:
    """Rechunk complete documents into blocks of `block_ids` tokens; the last may be shorter.

    The buffer is reused, so each yielded block is only valid until the next iteration.
    """
    block = np.empty(block_ids, _ID_DTYPE)
    num_buffered = 0
    index = []
    for ids, entries in chunks:
        offset, doc_ends = 0, entries["ids"].cumsum()
        while len(segment := ids[offset : offset + block_ids - num_buffered]):
            block[num_buffered : num_buffered + len(segment)] = segment
            index.append(
                entries[(offset < doc_ends) & (doc_ends <= offset + len(segment))]
            )
            num_buffered = num_buffered + len(segment)
            offset = offset + len(segment)
            if num_buffered == block_ids:
                yield block, np.concatenate(index)
                num_buffered, index = 0, []
    if num_buffered:
        yield block[:num_buffered], np.concatenate(index)


def _read_file(entry: dict, start: int) -> Iterator[pa.RecordBatch]:
    buffer = np.empty(0, _ID_DTYPE)
    end = start + entry["tokens"]
    with shards.open_file(entry["address"]) as file:
        for ids, index in read_blocks(file):
            buffer, offsets = np.concatenate([buffer, ids]), lengths_to_offsets(
                index["ids"]
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(index["doc_id"].copy(), mask=~index["has_id"]),
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": unflatten_bytes(buffer, offsets * _ID_DTYPE.itemsize).cast(
                        "binary"
                    ),
                }
            )
            buffer, start = buffer[offsets[-1] :], start + offsets[-1]
    if start != end:
        raise ValueError(
            f"{entry['file']} lacks {end - start} of its {entry['tokens']} ids"
        )
