from collections import Counter

import pytest
from pyspark.sql.functions import lit

from feedops.llm import shards
from tests.helpers import create_df

# Keys around the limits beyond which doubles lose integer precision.
EXTREME_KEYS = [
    -(2**63),
    *range(-(2**53) - 2, -(2**53) + 3),
    *range(2**53 - 2, 2**53 + 3),
]


@pytest.mark.parametrize("frequent_key", [None, 500])
def test_splits_skewed_key_across_shards_and_preserves_sort_order(spark, frequent_key):
    keys = [*range(2_000), *[frequent_key] * 1_000, *EXTREME_KEYS * 10]
    rows = [(key, f"text {index}") for index, key in enumerate(keys)]
    df = create_df(spark, "key bigint, text string", rows)
    df = df.select("*", shards.compute_salt("text"), lit(936).alias("size"))

    bounds = shards.compute_shard_bounds(df, shard_bytes=100_000)
    assert bounds == shards.compute_shard_bounds(df.repartition(5), shard_bytes=100_000)
    sharded = (
        shards.shard_and_sort(df, bounds, "key")
        .select("key", "salt", "shard")
        .collect()
    )
    assert len(sharded) == len(keys)
    assert sharded == sorted(
        sharded, key=lambda row: (row[0] is not None, row[0] or 0, row[1])
    )
    assert max(Counter(shard for _, _, shard in sharded).values()) < 200
