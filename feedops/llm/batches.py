"""Utilities for rebatching Arrow data within a task and for indexing ragged arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Bytes of text processed at a time, sized so that the derived arrays fit in the CPU cache.
SLICE_BYTES = 256 * 1024

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 2 MiB, unless a limit is already configured.

    Spark's default allows 10,000 documents per batch, and executors never release the off-heap
    buffers of their largest batches. Batch size does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "2m")


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive slices of `texts`, each at most `max_bytes` excluding its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = run_starts(lengths_to_offsets(sizes)[:-1] // max_bytes).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(texts)])]


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has about `max_bytes` in its `text` column."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in text_slices(batch["text"], max_bytes)
        )


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch input sorted by the integer column `key` so that no key spans two batches."""
    buffered = []
    for batch in filter(len, batches):
        last_group_start = run_starts(batch[key].to_numpy())[-1]
        if last_group_start or (buffered and buffered[-1][key][-1] != batch[key][0]):
            yield pa.Table.from_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, with nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets; the zero-copy inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `values[indices]`, assuming valid indices. Wrap mode is by far NumPy's fastest."""
    return values.take(indices, axis=0, mode="wrap")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous ranges, followed by the final end offset."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)
