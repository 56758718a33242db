"""Weighted interleaving of sources using proportionate-fair scheduling (Baruah et al., 1996).

Each source is shuffled and split into blocks, and each output slot holds one block. For a source
with share w, block j (0-based) is released at slot floor(j / w) and due before slot
ceil((j + 1) / w). Each slot is assigned to the released block with the earliest deadline. After any
t slots, each source's block count differs from w * t by less than one.

With integer weights, the schedule repeats with a period equal to their sum. One period is computed
and joined to the blocks to assign their slots. Long periods, caused by many or highly skewed
sources, are streamed from a single task and generated only until the sources are exhausted.
"""

import heapq
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    broadcast,
    bround,
    col,
    desc,
    expr,
    get,
    least,
    lit,
    when,
    xxhash64,
)

from feedops.execution import materialize
from feedops.functions.columns import is_true
from feedops.llm.documents import join_annotations, unique_column_name
from feedops.operators.keyed import lookup
from feedops.operators.ranking import with_row_numbers

# Integer weights, as a mapping or a DataFrame with one (`source`, `weight`) row per source.
# The None source is a catch-all that groups all unlisted sources.
Weights = Mapping[str | None, int] | DataFrame

# Maximum period to broadcast. Weights with a larger sum must be passed as a DataFrame.
MAX_PERIOD = 200_000

# Computed weights are scaled to _WEIGHT_TOTAL, or higher if the smallest would be below _MIN_WEIGHT.
_WEIGHT_TOTAL = 10_000
_MIN_WEIGHT = 100

_TURNS_PER_BATCH = 65_536


class _Cohort(NamedTuple):
    """A group of `size` streams of equal `weight`, numbered from `first`, with `turns` turns each."""

    first: int
    size: int
    weight: int
    turns: int


def compute_temperature_weights(
    docs: DataFrame, temperature: float = 2.0, max_boost: float = 1.5
) -> DataFrame:
    """Compute a `weight` per `source` by raising its share of rows to the power 1 / `temperature`.

    Before scaling, each weight is capped at `max_boost` times the source's original share so that a
    small source cannot end the mix early. Rounding changes a weight by at most 0.5%. Rows with a
    null source are treated as one source.
    """
    source_counts = materialize(docs.groupBy("source").count())
    count = col("count")
    total = source_counts.agg(F.sum(count)).first()[0] or 1
    smoothed = (count / total) ** (1 / temperature)
    target_share = least(
        smoothed / (source_counts.agg(F.sum(smoothed)).first()[0] or 1),
        count / total * max_boost,
    )
    weight_unit = least(
        F.sum(target_share) / _WEIGHT_TOTAL, F.min(target_share) / _MIN_WEIGHT
    )
    weight = bround(target_share / (source_counts.agg(weight_unit).first()[0] or 1))
    return source_counts.select("source", weight.cast("bigint").alias("weight"))


def schedule(
    docs: DataFrame, weights: Weights, block_rows: int = 4, seed: int = 0
) -> DataFrame:
    """Assign each document (`doc_id`, `source`) a position in the mix.

    The result has the source's `target_share`, the `block` (of `block_rows` documents), the block's
    `release`, `deadline` and `slot`, and the document's `position`. The mix ends at the first slot
    whose source is exhausted, since the weights can no longer be met; `in_mix` is false after that.

    A source's last block may be partial. Sources without a positive weight are not scheduled, and a
    null source is treated as unlisted. Rows are deduplicated by id and source, including null ids.
    """
    scheduler = _schedule_short_period
    if isinstance(weights, DataFrame):
        weights = weights.select("source", "weight").filter("weight > 0")
        period = weights.agg(F.sum("weight")).first()[0] or 0
        if not isinstance(period, int):
            raise ValueError("weights must be whole numbers")
        if period <= MAX_PERIOD:
            weights = dict(weights.collect())
        else:
            scheduler = _schedule_long_period
    else:
        weights = {source: weight for source, weight in weights.items() if weight > 0}
        period = sum(weights.values())

    members = docs.select("doc_id", "source").distinct()
    scheduled, end_slot = scheduler(members, weights, period, block_rows, seed)
    # Cast to decimal because block * period can overflow 64 bits for long periods.
    scaled_block = f"CAST(block AS DECIMAL(19)) * {period}"
    return scheduled.selectExpr(
        "doc_id",
        "source",
        f"weight / {max(period, 1)} AS target_share",
        "block",
        f"{scaled_block} DIV weight AS release",
        f"({scaled_block} + {period} + weight - 1) DIV weight AS deadline",
        f"block DIV weight * {period} + first_slot AS slot",
        f"slot * {block_rows} + rank % {block_rows} AS position",
    ).withColumn("in_mix", is_true(col("slot") < end_slot))


def mix(
    docs: DataFrame, weights: Weights, block_rows: int = 4, seed: int = 0
) -> DataFrame:
    """Return the documents selected by `schedule` in scheduled order, preserving all columns."""
    position_col = unique_column_name(docs, "position")
    join_keys = ["doc_id", "source"]
    positions = schedule(docs, weights, block_rows, seed).filter("in_mix")
    positions = positions.select(*join_keys, col("position").alias(position_col))
    scheduled = join_annotations(
        docs, positions, {key: col(key) for key in join_keys}, "inner"
    )
    return scheduled.orderBy(position_col).drop(position_col)


def earliest_deadline_first(weights: Sequence[int]) -> list[list[int]]:
    """Return each source's slots within one period, breaking deadline ties by source order."""
    period = sum(weights)
    if not isinstance(period, int) or period > MAX_PERIOD:
        raise ValueError(
            f"weights must be whole numbers that add up to at most {MAX_PERIOD}"
        )
    slots = [[] for _ in weights]
    cohorts = [
        _Cohort(source, 1, weight, weight) for source, weight in enumerate(weights)
    ]
    for source, _, slot in _assign_slots(cohorts, period):
        slots[source].append(slot)
    return slots


def _assign_slots(
    cohorts: Sequence[_Cohort], period: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (stream, turn, slot), earliest deadline first, breaking ties by cohort order.

    Streams in a cohort have the same release times and deadlines, so they are scheduled round-robin
    using a single counter.
    """
    pending = [(0, index) for index in range(len(cohorts))]
    ready = []
    n_assigned, slot = [0] * len(cohorts), 0
    while ready or pending:
        if not ready:
            slot = max(slot, pending[0][0])
        while pending and pending[0][0] <= slot:
            _, index = heapq.heappop(pending)
            _, size, weight, _ = cohorts[index]
            deadline = -(-(n_assigned[index] // size + 1) * period // weight)
            heapq.heappush(ready, (deadline, index))
        _, index = heapq.heappop(ready)
        first_stream, size, weight, turns = cohorts[index]
        yield first_stream + n_assigned[index] % size, n_assigned[index] // size, slot
        n_assigned[index] += 1
        slot += 1
        if n_assigned[index] < size * turns:
            heapq.heappush(
                pending, (n_assigned[index] // size * period // weight, index)
            )


def _schedule_short_period(
    members: DataFrame,
    weights: Mapping[str | None, int],
    period: int,
    block_rows: int,
    seed: int,
) -> tuple[DataFrame, int]:
    """Return `members` with `weight`, `rank`, `block` and `first_slot`, and the mix's end slot."""
    sources = sorted(weights, key=lambda source: (source is None, source))
    shares = [weights[source] for source in sources]
    slots = earliest_deadline_first(shares)

    numbered = _shuffle_and_number(
        members.withColumn("stream", _stream_index(sources)), "stream", seed
    )
    stream_stats = (
        numbered.groupBy("stream").agg(F.min("number"), F.count("*")).collect()
    )
    offsets = {stream: offset for stream, offset, _ in stream_stats}
    block_counts = {
        stream: -(-n_rows // block_rows) for stream, _, n_rows in stream_stats
    }

    def get_slot(stream: int, block: int) -> int:
        return block // shares[stream] * period + slots[stream][block % shares[stream]]

    streams = range(len(sources))
    end_slot = min(
        (get_slot(stream, block_counts.get(stream, 0)) for stream in streams), default=0
    )
    period_df = members.sparkSession.createDataFrame(_build_period_table(slots))
    rank = col("number") - _lookup_by_stream(
        [offsets.get(stream, 0) for stream in streams]
    )
    ranked = numbered.withColumns({"rank": rank, "weight": _lookup_by_stream(shares)})
    ranked = _with_turns(ranked, block_rows)
    return ranked.join(broadcast(period_df), ["stream", "turn"], "left"), end_slot


def _schedule_long_period(
    members: DataFrame, weights: DataFrame, period: int, block_rows: int, seed: int
) -> tuple[DataFrame, int]:
    """Schedule like `_schedule_short_period`, using joins to scale to any number of sources.

    Deadline ties are broken by descending weight.
    """
    weights = weights.withColumn("name", col("source"))
    named_members = lookup(members, weights.select("source", "name"), ["source"])
    numbered = _shuffle_and_number(named_members, "name", seed)
    n_blocks = expr(f"(count(*) + {block_rows - 1}) DIV {block_rows}").alias("blocks")
    stream_stats = numbered.groupBy("name").agg(
        F.min("number").alias("first_number"), n_blocks
    )
    streams = lookup(weights.drop("source"), stream_stats, ["name"], match_nulls=True)
    stream_order = [desc("weight"), asc_nulls_last("name")]
    streams = with_row_numbers(streams.fillna({"blocks": 0}), stream_order, "stream")

    turns = _schedule_required_turns(streams, period)
    unfilled_turns = streams.withColumn("turn", expr("blocks % weight")).join(
        turns, ["stream", "turn"]
    )
    end_slot = unfilled_turns.selectExpr(
        f"min(blocks DIV weight * {period} + first_slot)"
    ).first()[0]
    ranked = lookup(numbered, streams, ["name"], match_nulls=True)
    ranked = _with_turns(
        ranked.withColumn("rank", expr("number - first_number")), block_rows
    )
    return lookup(ranked, turns, ["stream", "turn"]), end_slot


def _schedule_required_turns(streams: DataFrame, period: int) -> DataFrame:
    """Assign slots to each stream's turns in the first period, up to its first missing block.

    Later turns fall after the end of the mix. The task holds one entry per distinct weight.
    """

    def generate_turns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cohorts = sorted(
            _Cohort(**row) for batch in batches for row in batch.to_pylist()
        )
        for turns in batched(_assign_slots(cohorts, period), _TURNS_PER_BATCH):
            yield pa.record_batch(
                dict(zip(("stream", "turn", "first_slot"), zip(*turns)))
            )

    cohorts_df = streams.groupBy("weight").agg(
        F.min("stream").alias("first"),
        F.count("*").alias("size"),
        least("weight", F.max("blocks") + 1).alias("turns"),
    )
    schema = "stream bigint, turn bigint, first_slot bigint"
    return materialize(cohorts_df.repartition(1).mapInArrow(generate_turns, schema))


def _shuffle_and_number(members: DataFrame, key: str, seed: int) -> DataFrame:
    """Order rows pseudorandomly within each `key` and add a global row `number`.

    Using a global sort lets a single source be spread across many tasks.
    """
    order = [key, xxhash64("doc_id", lit(seed)), "doc_id", "source"]
    return with_row_numbers(members, order, "number")


def _with_turns(ranked: DataFrame, block_rows: int) -> DataFrame:
    return ranked.selectExpr(
        "*", f"rank DIV {block_rows} AS block", "block % weight AS turn"
    )


def _build_period_table(slots: list[list[int]]) -> pa.Table:
    """Build a lookup table mapping each (stream, turn) to its slot in the first period."""
    turns = [
        {"stream": stream, "turn": turn, "first_slot": slot}
        for stream, stream_slots in enumerate(slots)
        for turn, slot in enumerate(stream_slots)
    ]
    schema = pa.schema(
        {"stream": pa.int32(), "turn": pa.int64(), "first_slot": pa.int64()}
    )
    return pa.Table.from_pylist(turns, schema)


def _stream_index(sources: Sequence[str | None]) -> Column:
    """Return the index of each row's source in `sources`. None, if present, must come last."""
    named_sources = [source for source in sources if source is not None]
    fallback_index = lit(len(named_sources) if None in sources else None)
    position = array_position(lit(named_sources).cast("array<string>"), col("source"))
    return when(position > 0, position - 1).otherwise(fallback_index).cast("int")


def _lookup_by_stream(values: list[int]) -> Column:
    return get(lit(values).cast("array<bigint>"), "stream")
