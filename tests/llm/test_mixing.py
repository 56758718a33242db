import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedops.llm import queries
from feedops.llm.mixing import (
    earliest_deadline_first,
    mix,
    schedule,
    compute_temperature_weights,
)
from tests.helpers import create_df, records
from tests.llm.corpora import documents, read_rows

DOC_SOURCES_SCHEMA = "doc_id bigint, source string"


def build_source_rows(sizes: dict) -> list[tuple]:
    return list(
        enumerate(source for source, size in sizes.items() for _ in range(size))
    )


def compute_reference_schedule(weights: list[int], num_slots: int) -> list[int]:
    """Return the source for each slot, computed sequentially without relying on periodicity."""
    shares = [Fraction(weight, sum(weights)) for weight in weights]
    counts = Counter()
    order = []
    for slot in range(num_slots):
        eligible = [
            source
            for source, share in enumerate(shares)
            if counts[source] // share <= slot
        ]
        order.append(
            min(
                eligible,
                key=lambda source: math.ceil((counts[source] + 1) / shares[source]),
            )
        )
        counts[order[-1]] += 1
    return order


def compute_max_deviation(order: list, shares: dict) -> float:
    counts, max_deviation = Counter(), 0
    for num_slots, source in enumerate(order, 1):
        counts[source] += 1
        max_deviation = max(
            max_deviation,
            *(abs(counts[name] - share * num_slots) for name, share in shares.items()),
        )
    return max_deviation


@given(st.lists(st.integers(1, 60), min_size=1, max_size=8))
def test_sources_stay_within_one_block_of_target_share(weights):
    slots_by_source = earliest_deadline_first(weights)
    order = [
        source
        for _, source in sorted(
            (t, s) for s, slots in enumerate(slots_by_source) for t in slots
        )
    ]
    shares = {source: weight / sum(weights) for source, weight in enumerate(weights)}
    assert list(map(len, slots_by_source)) == weights
    assert compute_max_deviation(order, shares) < 1


def test_schedule_matches_reference_and_mix_ends_when_a_source_is_exhausted(
    as_if_large,
):
    weights = {"a": 7, "b": 3, "c": 1, None: 2}
    sizes = {"a": 400, "b": 91, "c": 50, "d": 40, None: 40}
    rows = records(
        schedule(
            documents(as_if_large, build_source_rows(sizes), DOC_SOURCES_SCHEMA),
            weights,
            block_rows=3,
        )
    )
    order = [
        list(weights)[source]
        for source in compute_reference_schedule(list(weights.values()), 300)
    ]
    end_slot = [slot for slot, source in enumerate(order) if source == "b"][
        math.ceil(91 / 3)
    ]

    assert len({row["position"] for row in rows}) == len(rows) == sum(sizes.values())
    for row in rows:
        stream = row["source"] if row["source"] in weights else None
        assert order[row["slot"]] == stream
        assert order[: row["slot"]].count(stream) == row["block"]
        assert row["release"] <= row["slot"] == row["position"] // 3 < row["deadline"]
        assert row["in_mix"] == (row["slot"] < end_slot)


def test_mix_returns_documents_in_schedule_order_and_preserves_columns(spark):
    docs = documents(spark, build_source_rows({"a": 90, "b": 20}), DOC_SOURCES_SCHEMA)
    weights = {"a": 1, "b": 1}
    mixed_df = mix(docs, weights, block_rows=2)
    schedule_df = schedule(docs.repartition(5), weights, block_rows=2).filter("in_mix")
    assert mixed_df.columns == docs.columns
    assert [row["source"] for row in records(mixed_df)] == ["a", "a", "b", "b"] * 10 + [
        "a",
        "a",
    ]
    assert records(mixed_df.select("doc_id")) == records(
        schedule_df.orderBy("position").select("doc_id")
    )


def test_temperature_weights_downweight_dominant_source_and_tiny_source_does_not_end_mix(
    spark,
):
    docs = documents(
        spark,
        build_source_rows({"hot": 3_600, "a": 900, "b": 900, "c": 30, "tiny": 1}),
        DOC_SOURCES_SCHEMA,
    )
    weights_df = compute_temperature_weights(docs)
    weight_by_source = dict(weights_df.collect())
    assert set(weight_by_source) == {"hot", "a", "b", "c", "tiny"}
    assert weight_by_source["hot"] == pytest.approx(2 * weight_by_source["a"], abs=2)
    assert schedule(docs, weights_df).filter("in_mix").count() > 0.6 * docs.count()


def test_downweights_dominant_source_and_preserves_shares_of_many_small_sources(
    as_if_large,
):
    sizes = {"hot": 8_000, None: 5} | {
        f"s{index}": 4 + index % 9 for index in range(2_000)
    }
    docs = documents(as_if_large, build_source_rows(sizes), DOC_SOURCES_SCHEMA)
    rows = records(schedule(docs, compute_temperature_weights(docs), block_rows=1))
    sqrt_sum = sum(map(math.sqrt, sizes.values()))
    targets = {
        name: min(size**0.5 / sqrt_sum, 1.5 * size / len(rows))
        for name, size in sizes.items()
    }
    total = sum(targets.values())
    shares = {row["source"]: row["target_share"] for row in rows}
    assert shares["hot"] < 0.02
    assert shares == pytest.approx(
        {name: target / total for name, target in targets.items()}, rel=0.01
    )
    assert len({row["slot"] for row in rows}) == len(rows) == sum(sizes.values())
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)

    source_by_slot = {row["slot"]: row["source"] for row in rows if row["in_mix"]}
    counts = Counter()
    for slot in range(len(source_by_slot)):
        source = source_by_slot[slot]
        assert shares[source] * slot - 1 < counts[source] < shares[source] * (slot + 1)
        counts[source] += 1
    assert set(counts) == set(sizes)
    assert all(
        abs(counts[name] - share * len(source_by_slot)) < 1
        for name, share in shares.items()
    )


def test_schedule_with_long_period_matches_reference(spark):
    weights = {"a": 700_001, "b": 200_000, "c": 200_000, None: 99_991}
    docs = documents(
        spark,
        build_source_rows({"a": 400, "b": 91, "c": 50, "d": 20, None: 20}),
        DOC_SOURCES_SCHEMA,
    )
    weights_df = create_df(spark, "source string, weight bigint", list(weights.items()))
    rows = records(schedule(docs, weights_df, block_rows=3))
    order = [
        list(weights)[source]
        for source in compute_reference_schedule(list(weights.values()), 300)
    ]
    end_slot = [slot for slot, source in enumerate(order) if source == "c"][
        math.ceil(50 / 3)
    ]

    slot_sources = {(row["slot"], row["source"]) for row in rows if row["in_mix"]}
    slot_streams = {
        (slot, source if source in weights else None) for slot, source in slot_sources
    }
    assert slot_streams == set(enumerate(order[:end_slot]))
    assert len({row["position"] for row in rows}) == len(rows) == docs.count()


def test_duplicate_rows_share_a_slot_and_unweighted_sources_are_not_scheduled(spark):
    docs = documents(
        spark,
        [(1, "a"), (1, "a"), (None, "a"), (2, None), (3, "b")],
        DOC_SOURCES_SCHEMA,
    )
    rows = records(schedule(docs, {"a": 1, "b": 0}, block_rows=1))
    assert sorted(row["slot"] for row in rows if row["in_mix"]) == [0, 1]
    assert {row["doc_id"]: row["slot"] for row in rows if not row["in_mix"]} == {
        2: None,
        3: None,
    }
    assert mix(docs, {"a": 1}).count() == 3


def test_empty_input_returns_empty_weights_schedule_and_mix(spark):
    docs = documents(spark, [], DOC_SOURCES_SCHEMA)
    assert (
        compute_temperature_weights(docs).isEmpty()
        and schedule(docs, compute_temperature_weights(docs)).isEmpty()
    )
    assert schedule(docs, {}).isEmpty() and mix(docs, {"a": 1}).isEmpty()


def test_rejects_fractional_weights():
    with pytest.raises(ValueError, match="whole numbers"):
        earliest_deadline_first([0.5, 0.5])


def test_query_schedules_all_documents_within_one_block_of_target_shares(spark, sample):
    rows = records(queries.source_mix(spark, str(sample)))
    source_by_slot = {row["slot"]: row["source"] for row in rows if row["in_mix"]}
    shares = {row["source"]: row["target_share"] for row in rows}
    assert len(rows) == len(read_rows(sample, "documents"))
    assert (
        0
        < compute_max_deviation(
            [source_by_slot[slot] for slot in range(len(source_by_slot))], shares
        )
        < 1
    )
