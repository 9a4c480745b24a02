"""Data skew tests: rows with a hot ID, text, vector or source must spread across tasks. All data is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from metrolens.llm.embeddings import find_embedding_duplicates
from metrolens.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from metrolens.llm.language import fit_language_model, identify_languages
from metrolens.llm.packing import bucket_sequences
from metrolens.llm.queries import build_document_pieces
from metrolens.llm.secret_scan import scan_secrets
from metrolens.llm.sharding import shuffle_into_shards
from metrolens.llm.substrings import remove_repeated_passages
from metrolens.llm.support.repeats import with_salt
from tests.comparing import assert_rows
from tests.settings import LARGE_DATA_CONF, get_max_partition_share, configured

ROWS = 20_000


def table(spark, *columns, rows=ROWS):
    """Build a skewed DataFrame from SQL expressions over ``id`` and ``hot``, which is true for 90% of rows."""
    return (
        spark.range(rows, numPartitions=8)
        .selectExpr("id", "id % 10 > 0 AS hot")
        .selectExpr(*columns)
    )


def assert_no_skew(df):
    """Assert that no partition dominates. The always-true filter reads every column to prevent join pruning."""
    assert (
        get_max_partition_share(df.filter(F.xxhash64(*df.columns) + F.rand(0) != 0.5))
        < 0.3
    )


def test_salting_preserves_rows_and_is_independent_of_partitioning(spark):
    docs = table(
        spark,
        "if(hot, NULL, id) AS doc_id",
        "map('a', id % 2) AS key",
        "'x' AS `a.b`",
        rows=1000,
    )
    rows = with_salt(docs, "doc_id", "turn").collect()
    assert_rows(docs, [row[:-1] for row in rows])
    assert len({(row.doc_id, row.turn) for row in rows}) == 1000
    assert_rows(with_salt(docs.repartition(3), "doc_id", "turn"), rows)


@pytest.mark.parametrize("hot_id", ["7", "NULL"])
def test_duplicate_rows_are_distributed_across_buckets_and_shards(spark, hot_id):
    docs = table(
        spark, f"if(hot, {hot_id}, id) AS doc_id", "'same' AS text", "hot", rows=4000
    )
    sharded = shuffle_into_shards(docs, 4, min_buckets=64)
    rows = sharded.collect()
    assert sorted((row.shard, row.slot) for row in rows) == [
        divmod(position, 1000) for position in range(4000)
    ]
    assert all(
        850 < sum(row.hot for row in rows if row.shard == shard) < 950
        for shard in range(4)
    )
    assert_no_skew(sharded)


@pytest.mark.parametrize("hot_id", ["7", "NULL"])
def test_packing_avoids_skew_on_duplicate_rows(spark, hot_id):
    docs = table(
        spark,
        f"if(hot, {hot_id}, id) AS doc_id",
        "'the same' AS text",
        "'x' AS turn",
        rows=4000,
    )
    sequences = bucket_sequences(build_document_pieces(docs))
    rows = sequences.collect()
    assert (
        len({row.sequence_id for row in rows})
        == len({(row.doc_id, row.turn, row.start) for row in rows})
        == 8000
    )
    assert len(rows) == 8000 and {(row.start, row.length) for row in rows} == {
        (0, 2),
        (2, 1),
    }
    assert_rows(bucket_sequences(build_document_pieces(docs.repartition(3))), rows)
    assert_no_skew(sequences)


def test_passage_shared_by_null_id_rows_is_kept_once(spark):
    docs = table(
        spark,
        "if(hot, NULL, id) AS doc_id",
        "concat(if(hot, 'a b c ', ''), id DIV 4) AS text",
        rows=4000,
    )
    deduplicated = remove_repeated_passages(docs, 3)
    rows = deduplicated.collect()
    assert len(rows) == 4000 and sum(row.text.startswith("a b c") for row in rows) == 1
    assert_rows(
        remove_repeated_passages(docs.repartition(3), 3, shard_bytes=20_000), rows
    )
    assert_no_skew(deduplicated)


def test_deduplicates_identical_rows(spark):
    docs = table(
        spark,
        "if(hot, 7, id) AS doc_id",
        "if(hot OR id = 10, 'same', string(id)) AS text",
        rows=40,
    )
    assert_rows(
        drop_near_duplicates(docs), [(0, "0"), (7, "same"), (20, "20"), (30, "30")]
    )


def test_clustering_avoids_skew_on_hot_id_with_distinct_texts(spark):
    clusters = cluster_near_duplicates(
        table(spark, "if(hot, 7, id) AS doc_id", "string(id) AS text", rows=4000)
    )
    assert clusters.count() == 4000
    assert_no_skew(clusters)


def test_clustering_avoids_skew_on_hot_text(spark):
    assert_no_skew(
        cluster_near_duplicates(
            table(
                spark, "xxhash64(id) AS doc_id", "if(hot, 'same', string(id)) AS text"
            )
        )
    )


def test_embedding_deduplication_avoids_skew_on_hot_vector(spark):
    vectors = table(
        spark,
        "xxhash64(id) AS vec_id",
        "if(hot, array(1D, 0D), array(0D, id % 7)) AS embedding",
    )
    # A skewed join is split by upstream map task, so this small input must not be coalesced into one partition first.
    with configured(spark, LARGE_DATA_CONF):
        assert_no_skew(find_embedding_duplicates(vectors))


def test_secret_scan_avoids_skew_on_hot_blob(spark, output_dir):
    # This is a fake credential for testing.
    docs = table(
        spark,
        "xxhash64(id) AS doc_id",
        "if(hot, 'password = madeUp123', 'clean') AS text",
    )
    assert_no_skew(scan_secrets(docs, output_dir))


def test_language_prior_avoids_skew_on_hot_source(spark):
    docs = table(
        spark,
        "xxhash64(id) AS doc_id",
        "'zug kuh' AS text",
        "'de' AS lang",
        "if(hot, 'a', 'b') AS source",
    )
    assert_no_skew(
        identify_languages(docs, fit_language_model(docs), address_col="source")
    )
