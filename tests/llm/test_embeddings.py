"""Test LSH collision counting against brute-force pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import bag, brute_force_components, create_partitioned_df
from tillhouse.llm.embeddings import LshSearch, near_duplicate_vectors

COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def embeddings(spark, records):
    return create_partitioned_df(
        spark, records, "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"
    )


def assert_matches_brute_force(spark, vectors, labels, cell_rows):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = brute_force_components(range(len(vectors)), adjacency.item)

    embeddings_df = embeddings(
        spark, list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    )
    result_df = near_duplicate_vectors(embeddings_df, LshSearch(cell_rows=cell_rows))
    assert bag(result_df, *COLUMNS) == Counter(
        (vec_id, adjacency[vec_id].sum() - 1, min(members), vec_id == min(members))
        for vec_id, members in enumerate(components)
    )


@pytest.mark.parametrize("cell_rows", [1024, 40])
def test_links_and_components_match_brute_force(spark, cell_rows):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(60, 16))[
        np.append(rng.integers(60, size=300), [0] * 150)
    ]
    vectors = (centroids + rng.normal(size=centroids.shape) * 0.14) * rng.uniform(
        1, 9, (450, 1)
    )
    vectors = np.vstack([vectors, vectors[:20], vectors[[5] * 100]])
    assert_matches_brute_force(
        spark, vectors, rng.integers(2, size=len(vectors)), cell_rows
    )


def test_cliques_and_nearby_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centroids = rng.normal(size=16) + rng.normal(size=(3, 16)) * [[0], [0.2], [3]]
    noise_scale = rng.choice([0.02, 0.02, 0.09, 0.2], (900, 1))
    vectors = (
        centroids[rng.integers(3, size=900)] + rng.normal(size=(900, 16)) * noise_scale
    )
    vectors = np.vstack([vectors, vectors[:60], rng.normal(size=(100, 16))])
    assert_matches_brute_force(
        spark, vectors, rng.integers(2, size=len(vectors)), cell_rows=25
    )


def test_dense_cluster_avoids_all_pairs_comparison(spark):
    n_dense = 20_000
    n_comparisons = spark.sparkContext.accumulator(0)

    class CountingSearch(LshSearch):
        def links_in_tile(self, left, right):
            n_comparisons.add(len(left) * len(right))
            return super().links_in_tile(left, right)

    rng = np.random.default_rng(6)
    dense_cluster = rng.normal(size=32) + rng.normal(size=(n_dense, 32)) * 0.03
    vectors = np.vstack([dense_cluster, rng.normal(size=(1000, 32))]).tolist()
    embeddings_df = embeddings(
        spark, [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors)]
    )
    result_df = near_duplicate_vectors(embeddings_df, CountingSearch()).filter(
        "n_links > 0"
    )
    assert bag(result_df, "n_links", "component_id") == {(n_dense - 1, 0): n_dense}
    assert 0 < n_comparisons.value < n_dense**2 / 20


def test_links_only_pairs_above_similarity_threshold(spark):
    planes = np.linalg.qr(np.random.default_rng(4).normal(size=(3000, 64, 2))).Q
    records = []
    for pair_id, plane in enumerate(planes):
        cosine = 0.98 + (1e-9 if pair_id % 3 else -1e-9)
        rotated = plane @ [cosine, math.sqrt(1 - cosine**2)]
        records += [
            (2 * pair_id, plane[:, 0].tolist(), 1),
            (2 * pair_id + 1, rotated.tolist(), 1),
        ]
    linked_rows = (
        near_duplicate_vectors(embeddings(spark, records))
        .filter("n_links > 0")
        .collect()
    )
    assert all(row.vec_id // 2 % 3 and row.n_links == 1 for row in linked_rows)
    assert len(linked_rows) == 4000


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    singletons = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    singletons += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 2)]
    singletons += [(23, [1.0, 1.0, 0.0], 1), (24, [-1.0, -1.0], 1)]
    duplicates = [
        (30, [1e300, 1e300], 1),
        (31, [1e-300, 1e-300], 1),
        (31, [1e-300, 1e-300], 1),
    ]
    duplicates += [(None, [2.0, 2.0], 1)]
    assert bag(
        near_duplicate_vectors(embeddings(spark, singletons + duplicates)), *COLUMNS
    ) == Counter(
        [(vec_id, 0, vec_id, True) for vec_id, _, _ in singletons]
        + [(vec_id, 3, 30, vec_id == 30) for vec_id, _, _ in duplicates]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(embeddings(spark, [])).isEmpty()
