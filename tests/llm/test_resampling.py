"""Test importance resampling against a brute-force implementation on synthetic texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from metrolens.llm.queries import build_importance_sample
from metrolens.llm.resampling import (
    HashedNgramFeatures,
    sample_gumbel_top_k,
    fit_importance,
    resample,
    add_importance_weights,
)
from tests.comparing import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_df, prose
from tests.settings import LARGE_DATA_CONF, get_max_partition_share, configured


def tokenize(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def hash_ngrams(text, ngram_sizes=(1, 2), n_buckets=10_000):
    words = tokenize(text)
    ngrams = [
        " ".join(words[start : start + size])
        for size in ngram_sizes
        for start in range(len(words) - size + 1)
    ]
    return [zlib.crc32(ngram.encode()) % n_buckets for ngram in ngrams]


def brute_force_resampling(docs, target_texts):
    features = [hash_ngrams(text) for _, text in docs]
    corpus_counts = Counter(
        bucket for doc_features in features for bucket in doc_features
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    smoothed_totals = corpus_counts.total() + 10_000, target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * smoothed_totals[0]
                / ((corpus_counts[b] + 1) * smoothed_totals[1])
            )
        )
        for b in corpus_counts
    }
    rows = []
    for (doc_id, _), doc_features in zip(docs, features, strict=True):
        weight = (
            sum(map(log_ratios.get, doc_features)) // len(doc_features)
            if doc_features
            else 0
        )
        uniform = (
            int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        rows.append(
            [
                doc_id,
                len(doc_features),
                weight,
                weight + math.floor(-1000 * math.log(-math.log(uniform))),
                None,
            ]
        )
    eligible = [
        row
        for row, (_, text) in zip(rows, docs, strict=True)
        if len(tokenize(text)) >= 20
    ]
    for rank, row in enumerate(
        sorted(eligible, key=lambda row: (-row[3], row[0]))[: len(eligible) // 4],
        start=1,
    ):
        row[4] = rank
    return rows


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.none()
        | st.text(st.sampled_from("aB9 .\nÉİ😀\x00_") | st.characters(codec="utf-8")),
        min_size=1,
    )
)
def test_hashed_features_match_crc32_of_ngram_strings(texts):
    for ngram_size, (buckets, codes, counts) in enumerate(
        HashedNgramFeatures(1 << 20, max_words=3).of(pa.array(texts, pa.string())), 1
    ):
        expected = [hash_ngrams(text, [ngram_size], 1 << 20) for text in texts]
        assert [
            doc_features.tolist()
            for doc_features in np.split(buckets[codes], np.cumsum(counts)[:-1])
        ] == expected


def test_full_table_importance_sample_matches_brute_force(spark, sample_dir):
    docs, target = (
        pq.read_table(f"{sample_dir}/{name}.parquet").to_pydict()
        for name in ("documents", "benchmark")
    )
    sampled_df = build_importance_sample(spark, sample_dir)
    assert sampled_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_features", "weight", "score", "rank")
    ]
    assert_rows(
        sampled_df,
        brute_force_resampling(
            list(zip(docs["doc_id"], docs["text"], strict=True)), target["text"]
        ),
    )


@pytest.mark.parametrize("targets", [["W1 w2, w3!", None, ""], []])
def test_handles_edge_cases_long_texts_and_duplicate_rows(spark, tmp_path, targets):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 300_000,
        *[" ".join(prose(rng, size, 9)) for size in (19, 20, 400_000, *range(21, 50))],
    ]
    docs = [*enumerate(texts, -3), *[(5, texts[-1])] * 30]
    create_df(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    create_df(spark, enumerate(targets), "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert_rows(
        build_importance_sample(spark, str(tmp_path)),
        brute_force_resampling(docs, targets),
    )


def test_breaks_ties_by_ascending_id_with_nulls_last(spark):
    docs_df = create_df(
        spark,
        [(doc_id, 20, 0) for doc_id in (None, 4, 3, 2, 1)],
        "doc_id long, n_words long, weight long",
    )
    tied_df = sample_gumbel_top_k(docs_df, 1).withColumn("weight", -F.col("score"))
    assert_rows(
        sample_gumbel_top_k(tied_df, 0.7).select("doc_id", "rank"),
        [(1, 1), (2, 2), (3, 3), (4, None), (None, None)],
    )


def test_resample_favours_target_distribution_and_preserves_columns(spark):
    rng = random.Random(2)
    rows = [
        (n, " ".join(prose(rng, 60, 5000 if n % 10 else 30)), "mine", "mine", "mine", n)
        for n in range(600)
    ]
    docs_df = create_df(
        spark,
        rows,
        "doc_id long, text string, Rank string, weight string, serial string, `a.b` long",
    )
    sampled_rows = resample(
        docs_df, create_df(spark, [(0, " ".join(prose(rng, 60_000, 30)))]), share=0.05
    ).collect()
    assert (
        len(sampled_rows) == 30
        and sum(row.doc_id % 10 == 0 for row in sampled_rows) > 20
    )
    assert all(
        (row.text, row.serial, row["a.b"]) == (rows[row.doc_id][1], "mine", row.doc_id)
        for row in sampled_rows
    )


def test_ranking_identical_rows_avoids_partition_skew(spark):
    duplicates_df = spark.range(6000).select(
        F.lit(1).alias("doc_id"), F.lit(20).alias("n_words"), F.lit(0).alias("weight")
    )
    with configured(spark, LARGE_DATA_CONF):
        ranked_df = sample_gumbel_top_k(duplicates_df, 1)
    assert get_max_partition_share(ranked_df) < 0.3 and sorted(
        row.rank for row in ranked_df.collect()
    ) == list(range(1, 6001))


def test_handles_empty_input(spark):
    empty_df = create_df(spark, [])
    assert not fit_importance(empty_df, empty_df).gains.any()
    assert (
        sample_gumbel_top_k(
            add_importance_weights(
                empty_df, fit_importance(empty_df, create_df(spark, [(1, "a")]))
            )
        ).collect()
        == []
    )
