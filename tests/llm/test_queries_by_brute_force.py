"""Test the search and deduplication queries end to end against brute-force Python implementations.

Expected rows are computed independently of the library and its SQL. All texts and vectors are synthetic.
"""

from __future__ import annotations

import hashlib
import math
import random
import string
from collections import Counter
from itertools import chain, combinations

import numpy as np
import pytest

from metrolens.llm import queries
from tests.comparing import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_df,
    prose,
    find_connected_components,
    words_of,
)

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
EMBEDDING_DIM = 24


def generate_texts():
    rng = random.Random(5)
    originals = [prose(rng, rng.randint(15, 160)) for _ in range(25)]
    near_duplicates = [
        apply_random_edits(rng, words, n_edits)
        for words in originals
        for n_edits in (0, 1, 3, 6)
    ]
    passage = prose(rng, 21)
    overlapping_docs = [
        prose(rng, 9) + passage[:length] + prose(rng, 4)
        for length in (19, 19, 20, 21, 21)
    ]
    # Pair 20-shingle texts with prefixes at exactly the 85% Jaccard threshold and just below it.
    boundary_docs = [
        [f"{letter}{position}" for position in range(size)]
        for letter, size in zip("bbcc", (23, 20, 23, 19))
    ]
    texts = [
        " ".join(words)
        for words in chain(
            originals,
            near_duplicates,
            overlapping_docs,
            boundary_docs,
            [["la"] * 45, passage * 3],
        )
    ]
    texts += [
        texts[0].upper(),
        "\t\r\n".join(originals[1]),
        "É b",
        "é b",
        "é B",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    return dict(zip(rng.sample(range(-50, 1000), len(texts)), texts, strict=True))


def generate_vectors():
    rng = np.random.default_rng(5)
    centroids = rng.normal(size=(12, EMBEDDING_DIM)).repeat(10, axis=0)
    noisy_vectors = (
        centroids + rng.normal(size=centroids.shape) * rng.uniform(0, 0.6, (120, 1))
    ).astype(np.float32) / 8
    invalid_vectors = [
        [value] + [0.5] * (EMBEDDING_DIM - 1)
        for value in (None, math.nan, math.inf, -math.inf)
    ]
    valid_vectors = noisy_vectors.tolist()
    return dict(
        enumerate(
            [
                None,
                *invalid_vectors,
                *valid_vectors[:15],
                [0.0] * EMBEDDING_DIM,
                *valid_vectors[15:],
                *[valid_vectors[0]] * 30,
                *invalid_vectors,
            ],
            -20,
        )
    )


TEXTS = generate_texts()
VECTORS = generate_vectors()
FINITE_VECTORS = {
    vec_id: vector
    for vec_id, vector in VECTORS.items()
    if vector is not None
    and all(value is not None and math.isfinite(value) for value in vector)
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    create_df(spark, TEXTS.items()).write.parquet(f"{corpus_dir}/documents.parquet")
    labelled_rows = [(vec_id, vector, vec_id % 3) for vec_id, vector in VECTORS.items()]
    vectors_df = create_df(
        spark, labelled_rows, "vec_id long, embedding array<float>, label int"
    )
    vectors_df.write.parquet(f"{corpus_dir}/embeddings.parquet")
    return str(corpus_dir)


def dot(left, right):
    return sum(a * b for a, b in zip(left, right, strict=True))


def test_top_matches(spark, data_dir):
    quantized = {
        vec_id: [math.floor(64 * value) for value in vector]
        for vec_id, vector in FINITE_VECTORS.items()
    }
    expected = []
    for query_id in (vec_id for vec_id in quantized if vec_id % 20 == 0):
        ranked = sorted(
            (-dot(quantized[query_id], quantized[candidate_id]), candidate_id)
            for candidate_id in quantized
            if candidate_id != query_id
        )
        expected += [
            (query_id, rank, candidate_id, -neg_score)
            for rank, (neg_score, candidate_id) in enumerate(ranked[:20], 1)
        ]
    assert_rows(queries.top_matches(spark, data_dir), expected)


def test_repeated_passage_report(spark, data_dir):
    seen, expected = set(), []
    for doc_id in sorted(TEXTS):
        words, removed_positions = words_of(TEXTS[doc_id]), set()
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            removed_positions.update(range(start, start + 20) if window in seen else ())
            seen.add(window)
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                hashlib.sha256(deduplicated_text.encode()).hexdigest(),
            )
        )
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert_rows(queries.repeated_passage_report(spark, data_dir), expected)


def test_embedding_groups(spark, data_dir):
    norms = {
        vec_id: math.sqrt(dot(vector, vector))
        for vec_id, vector in FINITE_VECTORS.items()
        if any(vector)
    }
    cosines = {
        pair: dot(*map(FINITE_VECTORS.get, pair)) / math.prod(map(norms.get, pair))
        for pair in combinations(norms, 2)
    }
    edges = [pair for pair, cosine in cosines.items() if cosine >= 0.9]
    assert {
        cosine >= 0.9 for cosine in cosines.values() if abs(cosine - 0.9) < 0.005
    } == {True, False}
    degrees = Counter(chain.from_iterable(edges))
    components = find_connected_components(VECTORS, edges)
    result_df = queries.embedding_groups(spark, data_dir).select(
        "vec_id", "n_links", "component_id", "kept"
    )
    assert_rows(
        result_df,
        [
            (vec_id, degrees[vec_id], component_id, vec_id == component_id)
            for vec_id, component_id in components.items()
        ],
    )


def test_shingle_groups(spark, data_dir):
    def extract_shingles(text):
        words = words_of((text or "").translate(ASCII_LOWER))
        return {
            tuple(words[start : start + 4]) for start in range(max(len(words) - 3, 1))
        } - {()}

    def meets_jaccard_threshold(left_id, right_id):
        return shingles[left_id] and 100 * len(
            shingles[left_id] & shingles[right_id]
        ) >= 85 * len(shingles[left_id] | shingles[right_id])

    shingles = {doc_id: extract_shingles(text) for doc_id, text in TEXTS.items()}
    components = find_connected_components(
        TEXTS,
        [pair for pair in combinations(TEXTS, 2) if meets_jaccard_threshold(*pair)],
    )
    result_df = queries.shingle_groups(spark, data_dir).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert_rows(
        result_df,
        [
            (doc_id, len(shingles[doc_id]), component_id)
            for doc_id, component_id in components.items()
        ],
    )
