"""Tests for the epsilon grid order join against brute-force pairwise cosine similarity."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from langcensus.llm import grid_join
from tests.llm.corpus import EDGE_CASE_VECTORS, VECTOR_SCHEMA, components, table
from tests.support import assert_rows_equal, rows


def brute_force_clusters(ids, points, min_cosine):
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine).tolist()
    assignments = components(ids, lambda i, j: adjacency[i][j])
    return [
        (vec_id, n_links, component, vec_id == component)
        for vec_id, (component, n_links) in zip(ids, assignments)
    ]


@pytest.mark.parametrize(
    ("dimensions", "min_cosine", "block_rows"), [(3, 0.998, 9), (24, 0.9, 400)]
)
def test_clusters_match_brute_force(spark, dimensions, min_cosine, block_rows):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, dimensions))
    points = (
        centres[rng.integers(40, size=600)] + rng.normal(size=(600, dimensions)) / 3
    )
    points = (
        np.vstack([points, points[:20], 4 * points[:5]])
        .astype(np.float32)
        .astype(float)
    )
    ids = rng.permutation(len(points)).tolist()
    vectors_df = table(spark, zip(ids, points.tolist()), VECTOR_SCHEMA)
    result_df = grid_join.near_duplicate_vectors(
        vectors_df, min_cosine, block_rows=block_rows
    )
    assert_rows_equal(result_df, brute_force_clusters(ids, points, min_cosine))


def test_prunes_distant_block_pairs(spark):
    block_bounds = [(n, [float(n)], [n + 0.5]) for n in range(100)]
    bounds_df = table(
        spark, block_bounds, "block long, low array<double>, high array<double>"
    )
    expected = [
        (left, right)
        for left in range(100)
        for right in (left, left + 1)
        if right < 100
    ]
    assert rows(
        grid_join._candidate_block_pairs(bounds_df, 100, 1, epsilon=0.6)
    ) == rows(expected)


def test_threshold_is_inclusive_and_invalid_vectors_are_unmatched(spark, as_if_huge):
    records = [
        (7, [3.0, 4.0]),
        (7, [3.0, 4.0]),
        (None, [3.0, 4.0]),
        (5, [5.0, 0.0]),
        (9, [-1e-40, 0.0]),
    ]
    vectors_df = table(
        spark, [*records, *enumerate(EDGE_CASE_VECTORS * 2, 100)], VECTOR_SCHEMA
    )
    vectors_df = vectors_df.withColumns(
        {name: lit("mine") for name in ("kept", "fingerprint", "node")}
    )
    expected = [
        (7, 3, 5, False),
        (7, 3, 5, False),
        (None, 3, 5, False),
        (5, 3, 5, True),
        (9, 0, 9, True),
    ]
    expected += [
        (vec_id, 0, vec_id, True) for vec_id, _ in enumerate(EDGE_CASE_VECTORS * 2, 100)
    ]
    assert_rows_equal(
        grid_join.near_duplicate_vectors(vectors_df, min_cosine=0.6), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        grid_join.near_duplicate_vectors(table(spark, [], VECTOR_SCHEMA)).count() == 0
    )
