import random

import numpy as np
import pytest
import xxhash

from feedops.execution import counted
from feedops.llm import queries
from feedops.llm.simhash import SimHash
from feedops.operators.components import connected_components
from tests.helpers import assert_same_rows, create_df, to_sorted_tuples
from tests.llm.corpora import documents, build_edge_case_rows, generate_text, read_rows


def compute_reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_components_brute_force(
    fingerprints: list[int], max_distance: int
) -> np.ndarray:
    """Label each fingerprint with the smallest index in its connected component."""
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels, prev_labels = np.arange(len(values)), None
    while not np.array_equal(labels, prev_labels):
        labels, prev_labels = (
            np.where(adjacency, labels, len(values)).min(axis=1),
            labels,
        )
    return labels


def compute_expected_groups(rows: list[tuple]) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    fingerprints = [compute_reference_fingerprint(text) for _, text in rows]
    root_indices = find_components_brute_force(fingerprints, 4)
    return [
        (doc_id, f"{fingerprint:016x}", rows[root_index][0])
        for (doc_id, _), fingerprint, root_index in zip(
            rows, fingerprints, root_indices
        )
    ]


def test_query_matches_brute_force_on_sample(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample, "documents")]
    assert_same_rows(
        queries.simhash_groups(spark, str(sample)), compute_expected_groups(rows)
    )


def test_groups_match_brute_force_on_edge_cases_and_near_duplicates(as_if_large):
    base_text = generate_text(1, 1_500)
    rows = build_edge_case_rows() + [
        (10, "One two"),
        (11, "one\tTWO\n"),
        (12, "one\xa0two"),
    ]
    rows += [(20 + i, f"{base_text} {generate_text(i, i)}") for i in range(30)]
    expected = compute_expected_groups(rows)
    assert len({row[1] for row in expected if row[2] == 20}) > 5
    assert_same_rows(SimHash().groups(documents(as_if_large, rows)), expected)


@pytest.mark.parametrize(
    "distance, list_length, block_rows",
    [(4, 64, 512), (4, 1, 16), (4, 1e-3, 16), (4, 1e-9, 16), (0, 1, 16), (7, 1, 64)],
)
def test_components_match_brute_force_at_any_index_depth(
    spark, distance, list_length, block_rows
):
    rng, values = random.Random(distance), set()
    for _ in range(60):
        # Build a chain whose consecutive fingerprints are at or just above the Hamming distance
        # threshold, with each flipped bit in a different byte.
        value = rng.getrandbits(64)
        for _ in range(6):
            values.add(value)
            for byte in rng.sample(range(8), distance + (rng.random() < 0.3)):
                value ^= 1 << (8 * byte + rng.randrange(8))
    values |= {
        value ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(200)
    }
    signed_values = sorted(value - 2**63 for value in values)

    nodes = counted(
        create_df(spark, "fingerprint bigint", [(value,) for value in signed_values])
    )
    edges = SimHash(4, distance, list_length, block_rows).links(nodes)
    labels = dict(to_sorted_tuples(connected_components(edges)))
    actual = [labels.get(value, value) for value in signed_values]
    assert (
        list(map(actual.index, actual))
        == find_components_brute_force(signed_values, distance).tolist()
    )


def test_deduplicate_keeps_one_document_per_group_and_preserves_columns(spark):
    rows = build_edge_case_rows() + [
        (9, generate_text(55, 30).upper()),
        (0, generate_text(5, 30)),
    ]
    docs = documents(spark, rows)
    deduped_df = SimHash().deduplicate(docs)
    duplicates = [
        (2, ""),
        rows[2],
        (5, generate_text(5, 30)),
        (9, generate_text(55, 30).upper()),
    ]
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"), list(set(rows).difference(duplicates))
    )


def test_empty_input_returns_no_groups(spark):
    assert SimHash().groups(documents(spark, [])).isEmpty()
    assert SimHash().deduplicate(documents(spark, [])).isEmpty()


def test_rejects_max_distance_too_large_to_guarantee_a_shared_byte():
    with pytest.raises(ValueError, match="max_distance"):
        SimHash(max_distance=8)
