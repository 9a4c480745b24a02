"""Test the Jaccard similarity join against brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from metrolens.llm.jaccard import (
    PrefixFilters,
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from tests.comparing import assert_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_df,
    prose,
    find_connected_components,
    words_of,
)


def brute_force_clusters(texts, similarity):
    shingle_sets = []
    shingle_size = similarity.shingle_words
    threshold_pct = round(100 * similarity.threshold)
    for text in texts:
        words = [word.encode().lower() for word in words_of(text)]
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in pairs
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id)
        for doc_id, component_id in find_connected_components(
            range(len(shingle_sets)), edges
        ).items()
    ]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(4, 0.85, shard_bytes=5000, lane_shingles=2500),
        SimilarityConfig(1, 0.5, orders=1),
    ],
)
def test_matches_brute_force_on_dense_clusters_and_chains(spark, similarity):
    rng = random.Random(5)
    base, chain = prose(rng, 120), [prose(rng, 70)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = (
        [apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(120)]
        + chain
        + [chain[3]] * 30
    )
    texts += [prose(rng, rng.randrange(1, 9), 2) for _ in range(60)] + [
        prose(rng, 50) for _ in range(30)
    ]
    texts = (
        [" ".join(words) for words in rng.sample(texts, len(texts))]
        + EDGE_CASE_TEXTS * 2
        + ["ONE", "É", "é"]
    )
    assert_rows(
        cluster_near_duplicates(create_df(spark, enumerate(texts)), similarity),
        brute_force_clusters(texts, similarity),
    )


def test_finds_cross_partition_pairs_not_involving_the_pivot(spark):
    rng = random.Random(6)
    similarity = SimilarityConfig(1, 0.8, lane_shingles=1500)
    bases = [rng.sample(range(40), 24) for _ in range(40)]
    texts = [" ".join(map(str, words)) for base in bases for words in (base, base[1:])]
    assert_rows(
        cluster_near_duplicates(create_df(spark, enumerate(texts)), similarity),
        brute_force_clusters(texts, similarity),
    )


def test_returns_each_similar_pair_of_distinct_sets_once(spark):
    rng = random.Random(14)
    word_sets = [
        frozenset(rng.sample(range(14), rng.randint(5, 12))) for _ in range(150)
    ]
    docs = create_df(
        spark,
        enumerate([" ".join(map(str, words)) for words in word_sets * 2] + [None]),
    )
    edges, members = find_similar_pairs(
        docs, SimilarityConfig(1, 0.8, lane_shingles=5000)
    )
    distinct_sets = sorted(
        {word_sets.index(words): words for words in word_sets}.items()
    )
    pairs = [
        (id_a, id_b, len(a & b), len(a | b))
        for (id_a, a), (id_b, b) in combinations(distinct_sets, 2)
    ]
    assert_rows(edges, [pair for pair in pairs if 10 * pair[2] >= 8 * pair[3]])
    assert_rows(
        members,
        [
            (doc_id, len(words), word_sets.index(words))
            for doc_id, words in enumerate(word_sets * 2)
        ]
        + [(300, 0, 300)],
    )


def test_threshold_boundary_and_very_long_texts(spark):
    words = [f"v{i}" for i in range(24)]
    long_doc = prose(random.Random(7), 100_000)
    texts = [
        words[:23],
        words[:20],
        words[4:],
        long_doc,
        long_doc[:90_000],
        long_doc[:50_000] + long_doc[::-1][:50_000],
    ]
    clusters = cluster_near_duplicates(
        create_df(spark, enumerate(map(" ".join, texts))), SimilarityConfig(4, 0.85)
    )
    assert_rows(clusters.drop("n_shingles"), enumerate([0, 0, 2, 3, 3, 5]))


def test_each_additional_prefix_ordering_prunes_false_positives():
    rng = np.random.default_rng(8)
    shingles = rng.integers(1 << 62, size=300)
    shingle_sets = pa.array(
        [
            [shingles[0], *rng.choice(shingles[1:], 39, replace=False)]
            for _ in range(200)
        ]
    )
    filters = [
        PrefixFilters(shingle_sets, np.full(200, 40), SimilarityConfig(orders=orders))
        for orders in (1, 2, 3)
    ]
    one_order_count, two_order_count, three_order_count = (
        len(prefix_filter.candidates(0, np.arange(1, 200))) for prefix_filter in filters
    )
    assert 199 == one_order_count > two_order_count > three_order_count


def test_keeps_one_complete_row_per_cluster(spark):
    rows = [
        (2, "a b", 1),
        (2, "a b", 1),
        (3, "A  b", 2),
        (4, None, 3),
        (5, None, None),
        (None, "c", 5),
    ]
    docs = create_df(
        spark,
        [(*row, "x") for row in rows],
        f"{DOCUMENT_SCHEMA}, component_id int, place string",
    )
    assert_rows(
        drop_near_duplicates(docs),
        [(2, "a b", 1, "x"), (4, None, 3, "x"), (5, None, None, "x")],
    )


def test_rows_with_duplicate_ids_are_compared_independently(spark):
    words = [f"v{i}" for i in range(60)]
    full_text = " ".join(words)
    truncated_text = " ".join(words[1:])
    docs = create_df(
        spark,
        [
            (1, "alone"),
            (1, "copied"),
            (2, "copied"),
            (2, full_text),
            (3, truncated_text),
            (3, truncated_text),
            (3, None),
        ],
    )
    assert_rows(
        drop_near_duplicates(docs),
        [(1, "alone"), (1, "copied"), (2, full_text), (3, None)],
    )
    expected_clusters = [
        (1, 1, 1),
        (1, 1, 1),
        (2, 1, 1),
        (2, 56, 2),
        (3, 55, 2),
        (3, 55, 2),
        (3, 0, 3),
    ]
    assert_rows(cluster_near_duplicates(docs), expected_clusters)


def test_empty_input(spark):
    assert cluster_near_duplicates(create_df(spark, [])).count() == 0
