"""Set-based merges must give the same result as running one SQL MERGE per batch."""

import math
import random

import pytest

from feedops import settings
from feedops.operators.guarded_upsert import GuardedUpsert
from feedops.operators.merge import get_rows_to_insert, upsert_latest
from tests.helpers import assert_same_rows, create_df, create_session_with_options

UPSERT = GuardedUpsert(keys=("key",), measures=("a", "b"), order=("delivery",))
TARGET_SCHEMA = "key int, a double, b double"
UPDATES_SCHEMA = f"{TARGET_SCHEMA}, delivery int"


def known(row):
    return [
        value if value is not None and math.isfinite(value) else None for value in row
    ]


def compute_reference_upsert(target_rows, updates):
    table = {key: row for key, *row in target_rows}
    outcomes = []
    for key, *new_values, batch_id in updates:
        pairs = list(zip(known(table.get(key, ())), known(new_values)))
        if key not in table:
            outcome, table[key] = "inserted", new_values
        elif all(None not in pair and pair[0] != pair[1] for pair in pairs):
            outcome, table[key] = "updated", new_values
        else:
            outcome = (
                "unchanged" if all(old == new for old, new in pairs) else "blocked"
            )
        outcomes.append((key, batch_id, outcome))
    return [(key, *row) for key, row in table.items()], outcomes


@pytest.mark.parametrize("slice_rows", [4, 60, 100_000])
def test_guarded_upsert_matches_sequential_replay_for_any_hot_key_slice_size(
    spark, slice_rows
):
    spark = create_session_with_options(spark, {settings.SLICE_ROWS.key: slice_rows})
    rng = random.Random(slice_rows)
    values = [0.0] * 9 + [1.0, 2.0, 3.0] * 3 + [None, math.nan]
    target_rows = [
        (0, 1.0, 1.0),
        (1, math.nan, 1.0),
        (3, 0.0, 2.0),
        (99, math.inf, None),
    ]
    keys = [0] * 10 + [1, 2] * 5 + list(range(3, 9))
    updates = [(rng.choice(keys), *rng.choices(values, k=2), n) for n in range(700)]
    expected_rows, expected_outcomes = compute_reference_upsert(target_rows, updates)

    input_dfs = create_df(spark, TARGET_SCHEMA, target_rows), create_df(
        spark, UPDATES_SCHEMA, rng.sample(updates, len(updates))
    )
    assert_same_rows(UPSERT.apply(*input_dfs).select("key", "a", "b"), expected_rows)
    assert_same_rows(UPSERT.outcomes(*input_dfs), expected_outcomes)


def test_single_measure_change_is_applied_only_by_unguarded_upsert(spark):
    target_df = create_df(
        spark, TARGET_SCHEMA, [(1, 1.0, 1.0), (2, 1.0, 1.0), (3, 1.0, 1.0)]
    )
    updates_df = create_df(
        spark, UPDATES_SCHEMA, [(1, 2.0, 1.0, 0), (2, 2.0, 2.0, 0), (2, 1.0, 1.0, 1)]
    )
    guarded_df = UPSERT.apply(target_df, updates_df).select("key", "a", "updated")
    assert_same_rows(guarded_df, [(1, 1.0, 0), (2, 1.0, 2), (3, 1.0, 0)])
    latest_df = upsert_latest(target_df, updates_df, ["key"], ["a", "b"], ["delivery"])
    expected = [(1, 2.0, "updated"), (2, 1.0, "kept"), (3, 1.0, "kept")]
    assert_same_rows(latest_df.select("key", "a", "action"), expected)


def test_insert_only_merge_keeps_first_batch_duplicates_and_all_null_keys(spark):
    target_df = create_df(spark, "key int", [(1,), (1,), (None,)])
    source = [(1, 0), (2, 1), (2, 0), (2, 0), (None, 0), (None, 1)]
    source = create_df(spark, "key int, delivery int", source)
    inserted_df = get_rows_to_insert(target_df, source, "key", ["delivery"])
    assert_same_rows(inserted_df, [(2, 0), (2, 0), (None, 0), (None, 1)])
