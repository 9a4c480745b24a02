"""Test embedding near-duplicate detection against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from metrolens.llm.embeddings import find_embedding_duplicates, fit_subspaces
from tests.comparing import assert_rows
from tests.llm.corpora import VECTOR_SCHEMA, create_df, find_connected_components


@pytest.mark.parametrize(
    ("dims", "offset", "lane_rows", "threshold"),
    [
        (64, 0.0, 32_768, 0.9),
        (64, 0.0, 70, 0.9),
        (11, 1.0, 150, 0.9),
        (32, 0.0, 70, 0.99),
        (768, 0.0, 250, 0.9),
    ],
)
def test_matches_brute_force_on_chains_duplicates_and_near_threshold_pairs(
    spark, dims, offset, lane_rows, threshold
):
    rng = np.random.default_rng(dims)
    centroids = rng.normal(size=(60, dims)) + offset
    neighbors = centroids[rng.integers(60, size=340)] + math.sqrt(
        1 / threshold - 1
    ) * rng.normal(size=(340, dims))
    dense_cluster = centroids[0] + 0.05 * rng.normal(size=(200, dims))
    vectors = rng.permutation(
        np.vstack([neighbors, dense_cluster, neighbors[:30], 3 * neighbors[30:60]])
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    component_ids = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (
            vec_id,
            int(adjacency[vec_id].sum()) - 1,
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in component_ids
    ]
    vectors_df = create_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    assert_rows(
        find_embedding_duplicates(vectors_df, threshold, lane_rows=lane_rows), expected
    )


@pytest.mark.parametrize("rows", [100, 512])
@pytest.mark.parametrize(
    ("dims", "threshold", "has_cells"),
    [(64, 0.9, False), (768, 0.9, False), (32, 0.99, True)],
)
def test_probes_multiple_cells_only_when_it_reduces_candidate_pairs(
    rows, dims, threshold, has_cells
):
    sample = pa.array(np.random.default_rng(1).normal(size=(rows, dims)).tolist())
    probes = fit_subspaces(np.zeros(dims), sample, threshold, seed=0).visits(sample)[
        "visits"
    ]
    assert (len(probes.values) > rows) == has_cells


def test_edge_case_rows_and_column_name_collisions(spark):
    similar_rows = [(1, [1.0, 0.1]), (2, [1e300, 1e299]), (3, [1e-300]), (3, [1e-300])]
    unmatched_vectors = [
        None,
        None,
        [],
        [0.0, -0.0],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
        [-1.0, 0.0],
    ]
    rows = [
        (*row, 0, "x")
        for row in [*similar_rows, *enumerate(unmatched_vectors, 4), (None, [1.0, 0.1])]
    ]
    result = find_embedding_duplicates(
        create_df(spark, rows, f"{VECTOR_SCHEMA}, n_links int, vector string")
    )
    expected = [(vec_id, 2, 1, vec_id == 1) for vec_id in (1, 2, 3)] + [
        (vec_id, 0, vec_id, True) for vec_id in range(4, 13)
    ]
    assert_rows(result, expected)


def test_empty_input(spark):
    assert find_embedding_duplicates(create_df(spark, [], VECTOR_SCHEMA)).count() == 0
