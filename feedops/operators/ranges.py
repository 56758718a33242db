"""Range partitioning of wide text rows, shuffled as compressed Parquet payloads.

Names, dates and ids take less than half the space in columnar format compared with row format.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, rand, struct

from feedops.operators.timeline import MAX_BOUNDARIES, SLICE, Slicing

_RANGE_ROWS = 500_000
_BOUNDARIES_PER_RANGE = 16
_PACK_BUFFER_BYTES = 16 * 1024**2


def range_partition(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition `df` by `order`, so each partition's rows sort before those of the next."""
    row_count = max(df.count(), 1)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    sample_size = min(
        max(math.ceil(row_count / _RANGE_ROWS), parallelism) * _BOUNDARIES_PER_RANGE,
        0.9 * MAX_BOUNDARIES,
    )
    slicing = Slicing.sample(
        df, lit(True), struct(*order), rand(0) < sample_size / row_count
    )
    partition_id = floor(col(SLICE) / _BOUNDARIES_PER_RANGE).cast("int")
    return (
        slicing.numbered(df)
        .withColumn(SLICE, partition_id)
        .mapInArrow(_pack, "number int, parcel binary")
        .repartitionById(slicing.cut_count // _BOUNDARIES_PER_RANGE + 1, "number")
        .mapInArrow(_unpack, df.schema)
    )


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _coalesce_batches(batches):
        table = table.sort_by(SLICE)
        partition_ids, starts = np.unique(table[SLICE].to_numpy(), return_index=True)
        for partition_id, start, end in zip(
            partition_ids, starts, [*starts[1:], len(table)]
        ):
            sink = pa.BufferOutputStream()
            chunk = table[start:end].drop_columns(SLICE)
            pq.write_table(chunk, sink, compression="zstd", write_statistics=False)
            yield pa.record_batch(
                {"number": [partition_id], "parcel": [sink.getvalue().to_pybytes()]}
            )


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payload in batch["parcel"]:
            parquet_file = pq.ParquetFile(pa.BufferReader(payload.as_buffer()))
            yield from parquet_file.iter_batches(use_threads=False)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _PACK_BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
