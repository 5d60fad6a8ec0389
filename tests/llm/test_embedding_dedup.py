from collections import Counter

import numpy as np
import pytest

from innledger.llm.embedding_dedup import find_near_duplicate_vectors
from innledger.llm.quantisation import learn_rotation
from tests.llm.corpus import reference_components, table

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def make_clustered_vectors(offset=0.0):
    """Generate pairs near the similarity threshold, plus a cluster (a third of the rows) that includes exact duplicates."""
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(300, 48)) + offset
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    cluster_ids = np.concatenate([np.arange(300), np.arange(300), np.zeros(300, int)])
    vectors = centroids[cluster_ids] + rng.normal(size=(900, 48)) * 0.0195
    vectors[-40:] = vectors[-41]
    return vectors, (cluster_ids + (np.arange(900) % 10 == 0)) % 3


def brute_force_dedup(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    return adjacency.sum(axis=1), reference_components(
        len(labels), np.argwhere(adjacency).tolist()
    )


def run(spark, vectors, labels, **kwargs):
    rows = list(zip(range(len(labels)), vectors.tolist(), labels.tolist(), strict=True))
    return (
        find_near_duplicate_vectors(table(spark, rows, SCHEMA), **kwargs)
        .orderBy("vec_id")
        .collect()
    )


def test_zero_miss_rate_with_small_blocks_matches_brute_force(spark):
    vectors, labels = make_clustered_vectors()
    expected_degrees, expected_components = brute_force_dedup(vectors, labels)
    result = run(spark, vectors, labels, miss_rate=0, block_size=50)
    assert [row.component_id for row in result] == expected_components
    assert all(row.kept == (row.vec_id == row.component_id) for row in result)
    missed_edges = expected_degrees - [row.n_links for row in result]
    assert (
        missed_edges.min() == 0 and missed_edges.sum() <= 1e-3 * expected_degrees.sum()
    )


@pytest.mark.parametrize("offset", [0.0, 1.0])
def test_recall_is_high_for_centred_and_offset_vectors(spark, offset):
    vectors, labels = make_clustered_vectors(offset)
    expected = brute_force_dedup(vectors, labels)[0]
    actual = np.array([row.n_links for row in run(spark, vectors, labels)])
    assert (actual <= expected).all()
    assert (
        actual.sum() >= 0.98 * expected.sum()
        and actual[1:300].sum() >= 0.98 * expected[1:300].sum()
    )


def test_invalid_vectors_stay_unmatched_and_duplicate_rows_match(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [1.0, None, 1.0],
        [nan, 1.0, 1.0],
        [inf, 1.0, 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    base_vector = [1.0, 2.0, 3.0]
    rows += [
        (20, base_vector, 1),
        (20, base_vector, 1),
        (None, base_vector, 1),
        (21, [1e300, 2e300, 3e300], 1),
    ]
    rows += [
        (22, base_vector, None),
        (23, base_vector, None),
        (24, base_vector, 2),
        (25, [*base_vector, 0.0], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22, 23, 24, 25)]
    expected += [
        (20, 3, 20, True),
        (20, 3, 20, True),
        (None, 3, 20, False),
        (21, 3, 20, False),
    ]
    assert Counter(
        map(tuple, find_near_duplicate_vectors(table(spark, rows, SCHEMA)).collect())
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(table(spark, [], SCHEMA)).collect() == []


def test_rotation_is_orthogonal_and_reduces_quantisation_error():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2000, 16)) * np.geomspace(3, 0.1, 16)
    rotation = learn_rotation(points, rng)
    assert np.allclose(rotation @ rotation.T, np.eye(16))
    assert np.abs(points @ rotation).sum() > 1.2 * np.abs(points).sum()
    assert np.abs((points @ rotation > 0).mean(axis=0) - 0.5).max() < 0.05
