"""Tests for slowly changing dimension (SCD) semantics on a generic, non-user change log."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from feedops.execution import materialize
from feedops.operators.scd import END, START, ChangeLog
from tests.helpers import assert_same_rows, create_df

LOG = ChangeLog(
    keys=("shop", "item"), sequence="at", delete_when="op = 'D'", arrival=("line",)
)

# (item, sequence value, operation, price), in arrival order
CHANGES = [
    ("late", 5, "U", 50),
    ("late", 1, "I", 10),
    ("late", 3, "U", 30),
    ("dead", 4, "D", None),
    ("dead", 2, "U", 20),
    ("back", 1, "I", 10),
    ("back", 2, "D", None),
    ("back", 6, "I", 60),
    ("rivals", 1, "I", 10),
    ("rivals", 1, "I", 11),
    ("delete wins", 1, "D", None),
    ("delete wins", 1, "U", 10),
    ("nulled", 1, "I", 10),
    ("nulled", 2, "U", None),
]


def changes(spark, events=CHANGES):
    rows = [(1, *event, line_no) for line_no, event in enumerate(events)]
    return create_df(
        spark, "shop int, item string, at int, op string, price int, line int", rows
    )


def compute_reference_history(events):
    states_by_item = {}
    for item, sequence, op, price in sorted(events, key=lambda event: event[2] == "D"):
        states_by_item.setdefault(item, {})[sequence] = op, price
    return [
        (item, states[start][1], start, end)
        for item, states in states_by_item.items()
        for start, end in pairwise([*sorted(states), None])
        if states[start][0] != "D"
    ]


def test_scd1_keeps_latest_change_per_active_key(spark):
    current_df = LOG.current(changes(spark)).select("item", "price")
    assert_same_rows(
        current_df, [("late", 50), ("back", 60), ("rivals", 11), ("nulled", None)]
    )


def test_scd2_upserts_open_versions_and_deletes_only_close_them(spark):
    expected = [
        ("late", 10, 1, 3),
        ("late", 30, 3, 5),
        ("late", 50, 5, None),
        ("dead", 20, 2, 4),
        ("back", 10, 1, 2),
        ("back", 60, 6, None),
        ("rivals", 11, 1, None),
        ("nulled", 10, 1, 2),
        ("nulled", None, 2, None),
    ]
    assert_same_rows(
        LOG.history(changes(spark)).select("item", "price", START, END), expected
    )


def test_merging_late_changes_matches_full_recompute(spark):
    changes_df = changes(spark)
    existing_df = LOG.intervals(changes_df.filter("at % 2 = 0 OR at = 5"))
    assert_same_rows(
        LOG.splice(existing_df, changes_df.filter("at % 2 = 1")),
        LOG.intervals(changes_df),
    )


@pytest.mark.parametrize("seed", range(3))
def test_random_batch_split_matches_reference_history(as_if_large, seed):
    rng, items = random.Random(seed), "aaaabcdefgh"
    events = [
        (rng.choice(items), rng.randrange(40), rng.choice("IUUD"), n)
        for n in range(200)
    ]
    changes_df = changes(as_if_large, events)
    expected = compute_reference_history(events)
    is_early = F.hash("line", lit(seed)) > 0
    early_df = changes_df.filter(is_early)
    late_df = changes_df.filter(~is_early)

    history_df = LOG.splice(materialize(LOG.intervals(early_df)), late_df).filter(
        ~LOG.is_delete
    )
    assert_same_rows(history_df.select("item", "price", "at", END), expected)
    current_df = LOG.current(LOG.latest(early_df).union(late_df)).select(
        "item", "price", "at"
    )
    assert_same_rows(
        current_df, [version[:3] for version in expected if version[3] is None]
    )


def test_validity_interval_includes_start_and_excludes_end(spark):
    versions_df = LOG.as_of(changes(spark), lit(2)).select("item", START, END)
    expected = [
        ("late", 1, 3),
        ("dead", 2, 4),
        ("rivals", 1, None),
        ("nulled", 2, None),
    ]
    assert_same_rows(versions_df, expected)


def test_compaction_keeps_tombstones_and_is_idempotent(spark):
    compacted_df = LOG.compact(changes(spark), lit(4))
    assert_same_rows(compacted_df.filter("item = 'dead'").select("op"), [("D",)])
    assert_same_rows(LOG.current(compacted_df), LOG.current(changes(spark)))
    assert_same_rows(LOG.compact(compacted_df, lit(4)), compacted_df)
