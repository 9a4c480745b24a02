"""Test the external shuffle against an in-memory Fisher-Yates shuffle and verify the shard layout."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from metrolens.llm import sharding
from metrolens.llm.sharding import (
    fisher_yates,
    shuffle_into_shards,
    swap_partner,
    write_shards,
)
from tests.comparing import assert_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_df,
    get_executed_plan,
)


def assert_shards_balanced_and_contiguous(rows, n_shards):
    shard_sizes = [sum(row.shard == shard for row in rows) for shard in range(n_shards)]
    assert max(shard_sizes) - min(shard_sizes) <= 1
    expected_positions = [
        (shard, slot) for shard, size in enumerate(shard_sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_positions


def test_fisher_yates_matches_sequential_swaps(spark):
    size = F.col("size")
    swap_indices_expr = F.transform(
        F.sequence(F.lit(0), size - 1), lambda step: swap_partner(step, size)
    )
    sizes_df = create_df(
        spark, [(size,) for size in [*range(1, 40), 20_000]], "size int"
    )
    for positions, swap_indices in sizes_df.select(
        fisher_yates(size, size), swap_indices_expr
    ).collect():
        items = list(range(len(swap_indices)))
        for step, swap_index in enumerate(swap_indices):
            items[step], items[swap_index] = items[swap_index], items[step]
        assert [items[position] for position in positions] == list(
            range(len(swap_indices))
        )


def test_permutations_are_uniformly_distributed(spark):
    permutation_counts = Counter(
        tuple(row[0])
        for row in spark.range(12_000)
        .select(fisher_yates(F.lit(4), F.col("id")))
        .collect()
    )
    assert (
        len(permutation_counts) == 24
        and 400 < min(permutation_counts.values())
        and max(permutation_counts.values()) < 600
    )


def test_shuffle_order_depends_on_seed_but_not_partitioning(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(sharding, "_BUCKETS_PER_GROUP", 4)
    docs_df = create_df(
        spark,
        [
            (doc_id, "same" if doc_id % 3 else f"text {doc_id}")
            for doc_id in range(2003)
        ],
    )
    sharded_df = shuffle_into_shards(docs_df, 7, bucket_bytes=20_000, min_buckets=1)
    rows = sorted(sharded_df.collect())
    assert_shards_balanced_and_contiguous(rows, 7)
    assert (
        abs(
            np.corrcoef(range(2003), [row.shard * 287 + row.slot for row in rows])[0, 1]
        )
        < 0.1
    )
    assert not re.search("Python|Pandas|InArrow", get_executed_plan(sharded_df))
    assert_rows(
        shuffle_into_shards(
            docs_df.repartition(5), 7, bucket_bytes=20_000, min_buckets=1
        ),
        rows,
    )
    assert (
        sorted(
            shuffle_into_shards(
                docs_df, 7, bucket_bytes=20_000, min_buckets=1, seed=1
            ).collect()
        )
        != rows
    )
    write_shards(sharded_df, output_dir)
    assert_rows(spark.read.parquet(output_dir).select(*sharded_df.columns), rows)


@pytest.mark.parametrize("shards", [1, 40])
def test_handles_edge_case_rows_and_column_collisions(spark, shards):
    rows = [
        (*row, 5)
        for row in [
            *enumerate(EDGE_CASE_TEXTS),
            (None, "a"),
            (None, None),
            (99, "long " * 400_000),
        ]
        * 2
    ]
    docs_df = create_df(
        spark,
        [(*row, "old") for row in rows],
        f"{DOCUMENT_SCHEMA}, bucket int, slot string",
    )
    sharded_df = shuffle_into_shards(docs_df, shards)
    assert_shards_balanced_and_contiguous(sharded_df.collect(), shards)
    assert_rows(sharded_df.drop("shard", "slot"), rows)


def test_handles_empty_input(spark):
    assert shuffle_into_shards(create_df(spark, [])).count() == 0
