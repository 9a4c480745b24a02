"""Test top-k search against brute-force scoring of every query-document pair."""

from __future__ import annotations

import math

import numpy as np
import pytest

from metrolens.llm.search import BlockMaxIndex, top_k_search
from tests.comparing import assert_rows
from tests.llm.corpora import VECTOR_SCHEMA, create_df


def brute_force_top_k(documents, queries, k, skip_own_id):
    for query_id, query in queries:
        candidates = [
            (doc_id, vector)
            for doc_id, vector in documents
            if not (skip_own_id and doc_id == query_id)
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector, strict=False)), doc_id)
            for doc_id, vector in candidates
        )
        yield from (
            (query_id, rank, doc_id, float(-neg_score))
            for rank, (neg_score, doc_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize("skip_own_id", [False, True])
def test_handles_ties_and_duplicate_vectors_across_shards_and_batches(
    spark, skip_own_id
):
    weights = np.random.default_rng(0).integers(-2, 3, (450, 6)).astype(float)
    weights[::3] = weights[0]
    documents = list(enumerate(weights.tolist(), -20))
    input_dfs = create_df(spark, documents, VECTOR_SCHEMA), create_df(
        spark, documents[::4], VECTOR_SCHEMA
    )
    result_df = top_k_search(
        *input_dfs, 7, skip_own_id=skip_own_id, block_size=4, task_weights=500
    )
    assert_rows(result_df, brute_force_top_k(documents, documents[::4], 7, skip_own_id))


def test_prunes_most_blocks_when_adjacent_rows_share_terms():
    rng = np.random.default_rng(1)
    weights = np.kron(np.eye(50), np.ones((40, 4))) * rng.integers(0, 9, (2000, 200))
    index = BlockMaxIndex(weights, 8)
    queries = weights[5::100]
    row_indices, _ = index.search(queries, 5)
    assert (
        row_indices == np.argsort(-queries @ weights.T, axis=1, kind="stable")[:, :5]
    ).all()
    assert index.blocks_scored < 0.05 * len(index) * len(queries)


def test_prunes_all_blocks_when_score_threshold_exceeds_upper_bounds():
    weights = np.random.default_rng(2).integers(0, 4, (400, 8)).astype(float)
    baseline_index = BlockMaxIndex(weights, 8)
    thresholded_index = BlockMaxIndex(weights, 8)
    query = np.ones((1, 8))
    baseline_index.search(query, 5)
    row_indices, _ = thresholded_index.search(query, 5, np.array([25.0]))
    assert (
        (row_indices == -1).all()
        and thresholded_index.blocks_scored == 0
        and baseline_index.blocks_scored > len(baseline_index) / 2
    )


def test_score_threshold_is_inclusive():
    index = BlockMaxIndex(np.array([[1.0], [2.0], [3.0], [2.0], [0.0]]), 2)
    row_indices, _ = index.search(np.ones((2, 1)), 4, np.array([2.0, -np.inf]))
    assert row_indices.tolist() == [[2, 1, 3, -1], [2, 1, 3, 0]]


@pytest.mark.parametrize("k", [1, 4, 30])
def test_handles_out_of_corpus_queries_with_empty_small_or_tied_first_shard(spark, k):
    documents = [(doc_id, [float(doc_id % 3 - 1), -1.0]) for doc_id in range(24)]
    queries = [(1000 + 7 * i, [float(i % 5 - 2), 3.0]) for i in range(30)]
    input_dfs = create_df(spark, documents, VECTOR_SCHEMA), create_df(
        spark, queries, VECTOR_SCHEMA
    )
    assert_rows(
        top_k_search(*input_dfs, k, block_size=2, task_weights=4),
        brute_force_top_k(documents, queries, k, False),
    )


def test_handles_edge_case_rows_and_column_collisions(spark):
    valid_rows = [(1, [1.0, -2.0]), (2, [3.0]), (3, []), (4, [0.0, 0.0, 5.0])]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    rows = [
        (*row, "x", 0)
        for row in [*valid_rows, *invalid_rows, valid_rows[0], (2, [-1.0])]
    ]
    vectors_df = create_df(spark, rows, f"{VECTOR_SCHEMA}, score string, vector int")
    assert_rows(
        top_k_search(vectors_df, vectors_df, 20, skip_own_id=True),
        brute_force_top_k(valid_rows, valid_rows, 20, True),
    )


def test_integer_scores_are_exact_and_saturate_on_overflow(spark):
    large_value = 2**30 + 1
    schema = "vec_id long, embedding array<long>"
    docs_df = create_df(
        spark, [(1, [large_value, 1]), (2, [2**40]), (3, [-(2**40)])], schema
    )
    result_df = top_k_search(docs_df, create_df(spark, [(0, [large_value, 2])], schema))
    assert_rows(
        result_df,
        [(0, 1, 2, 2**63 - 1), (0, 2, 1, large_value**2 + 2), (0, 3, 3, -(2**63))],
    )


def test_returns_no_rows_when_either_input_is_empty(spark):
    vectors_df = create_df(spark, [(1, [1.0])], VECTOR_SCHEMA)
    empty_df = create_df(spark, [], VECTOR_SCHEMA)
    assert (
        top_k_search(vectors_df, empty_df).count()
        == top_k_search(empty_df, vectors_df).count()
        == 0
    )
