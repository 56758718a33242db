import math

import numpy as np
import pytest

from feedops.llm import queries
from feedops.llm.lsh_forest import ForestSearch
from tests.helpers import assert_same_rows, create_df, records
from tests.llm.corpora import documents, read_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def compute_recall(hits: list[dict], vectors: np.ndarray, query_ids: range) -> float:
    """Validate ranks and distances against brute-force search and return recall@10."""
    true_positives = 0
    for query_id in query_ids:
        distances = np.linalg.norm(
            vectors.astype(np.float64) - vectors[query_id], axis=1
        )
        distances[query_id] = np.inf
        query_hits = sorted(
            (hit for hit in hits if hit["query_id"] == query_id),
            key=lambda hit: hit["rank"],
        )
        ids = [hit["vec_id"] for hit in query_hits]
        scores = [hit["score"] for hit in query_hits]
        assert [hit["rank"] for hit in query_hits] == list(range(1, 11))
        assert scores == sorted(scores) == pytest.approx(distances[ids], rel=1e-12)
        true_positives += len(set(ids) & set(distances.argsort(kind="stable")[:10]))
    assert len(hits) == 10 * len(query_ids)
    return true_positives / len(hits)


def search(spark, vectors: np.ndarray, **options) -> list[dict]:
    df = create_df(spark, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    return records(ForestSearch(**options).neighbours(df.filter("vec_id % 50 = 0"), df))


def test_query_meets_recall_target_on_sample(spark, sample):
    rows = sorted(read_rows(sample, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows], np.float32)
    hits_df = queries.forest_neighbours(spark, str(sample))
    assert hits_df.dtypes[:4] == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert compute_recall(records(hits_df), vectors, range(0, len(vectors), 100)) >= 0.9


@pytest.mark.parametrize("shard_rows", [4_000, 500])
def test_search_scans_small_fraction_of_clustered_vectors(spark, shard_rows):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(100, 32))[rng.integers(100, size=4_000)]
    vectors = (vectors + 0.3 * rng.normal(size=vectors.shape)).astype(np.float32)
    hits = search(spark, vectors, shard_rows=shard_rows)
    assert compute_recall(hits, vectors, range(0, 4_000, 50)) >= 0.9
    assert np.mean([hit["examined"] for hit in hits]) < 0.03


@pytest.mark.parametrize("spread", [0.0, 1.0])
def test_meets_recall_target_across_shards_for_unclustered_vectors_of_any_norm(
    spark, spread
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3_000, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors *= rng.lognormal(0, spread, (3_000, 1))
    vectors = vectors.astype(np.float32)
    hits = search(spark, vectors, shard_rows=1_000, block_queries=25)
    assert compute_recall(hits, vectors, range(0, 3_000, 50)) >= 0.9


def test_breaks_ties_between_duplicate_vectors_by_id(spark):
    vectors = np.random.default_rng(2).normal(size=(600, 8)).astype(np.float32)
    vectors[::3] = vectors[0]
    hits = [
        hit for hit in search(spark, vectors, shard_rows=100) if hit["query_id"] == 150
    ]
    ranked = sorted((hit["rank"], hit["vec_id"]) for hit in hits)
    assert ranked == list(enumerate(range(0, 30, 3), 1))


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-2.0, 4.0]),
        (2, [1.0, 0.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    df = documents(
        spark,
        [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 3)],
        VECTORS_SCHEMA,
    )
    hits_df = ForestSearch().neighbours(df, df).drop("examined")
    assert_same_rows(hits_df, [(0, 1, 1, 5.0), (1, 1, 0, 5.0)])
    assert ForestSearch().neighbours(df, df.limit(0)).isEmpty()
    assert ForestSearch().neighbours(df.limit(0), df).isEmpty()
