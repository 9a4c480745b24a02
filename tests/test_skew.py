"""Tests that skewed join keys are distributed across tasks without changing the result."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from metrolens.catalog import JOBS
from metrolens.definitions import get_sql_definition
from metrolens.operators.frequency import FrequencySketch, SketchedFrame
from metrolens.operators.geography import (
    NATION_GEO_ID,
    is_nation,
    join_national,
    deduplicate_metro_list,
    restrict_to_metros,
)
from metrolens.operators.panel import build_trends
from metrolens.operators.skew import join_skewed
from metrolens.sources.feeds import Feeds
from metrolens.sources.permits import parse_permit_lines
from tests.building import PERMIT_HEADERS, permit_line
from tests.comparing import assert_matches_sql, assert_rows
from tests.settings import get_max_partition_share


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("rows_per_task", [1, 50, 10_000])
def test_salted_join_matches_unsalted_join(spark, how, rows_per_task):
    left_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("cold", 3), ("alone", 4), (None, 5)],
        "key string, a int",
    )
    skewed_rows = [("hot", None)] * 150 + [
        ("hot", 7),
        ("cold", 8),
        (None, 9),
        ("other", 10),
    ]
    right_df = spark.createDataFrame(skewed_rows, "key string, b int")
    unsalted_df = left_df.join(right_df, "key", how)
    salted_df = join_skewed(left_df, right_df, ["key"], how, rows_per_task)
    assert salted_df.columns == unsalted_df.columns
    assert_rows(salted_df, unsalted_df.collect())


def test_left_join_distributes_right_side_duplicates_across_partitions(spark):
    left_df = spark.range(10).selectExpr("id AS key")
    duplicates_df = spark.range(20_000).selectExpr("id DIV 19990 AS key", "7 AS value")
    assert get_max_partition_share(left_df.join(duplicates_df, "key", "left")) > 0.9
    assert (
        get_max_partition_share(
            join_skewed(left_df, duplicates_df, ["key"], "left", rows_per_task=200)
        )
        < 0.3
    )


@pytest.mark.parametrize("value", ["7", "id"])
def test_hot_key_is_split_by_join_output_size(spark, value):
    left_df, right_df = (
        spark.range(3000).selectExpr("id DIV 3000 AS key", f"{value} AS {name}")
        for name in "ab"
    )
    joined_df = join_skewed(left_df, right_df, ["key"], "inner")
    checksum_exprs = ("count(*)", "sum(hash(a, b))")
    assert (
        joined_df.selectExpr(*checksum_exprs).first()
        == left_df.join(right_df, "key").selectExpr(*checksum_exprs).first()
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) >= 4 and max(partition_sizes) <= 0.45 * sum(
        partition_sizes
    )


def test_metro_list_join_distributes_skewed_metro_across_partitions(spark):
    metros_df = deduplicate_metro_list(
        spark.range(10).selectExpr("string(id) AS geo_id", "'Name' AS geo_name")
    )
    skewed_df = spark.range(20_000, numPartitions=8).selectExpr(
        "string(id DIV 19990) AS geo_id", "xxhash64(id) AS value"
    )
    joined_df = restrict_to_metros(skewed_df, metros_df, take_name=True)
    assert get_max_partition_share(joined_df.filter("value != length(geo_name)")) < 0.3


def test_large_permit_file_is_parsed_by_multiple_tasks(spark):
    record_col = F.format_string(permit_line("201401", "%d", "Town", 1, 2, 3, 4), "id")
    text_col = F.coalesce(
        F.get(F.lit(PERMIT_HEADERS), F.col("id").cast("int")), record_col
    )
    path_col = F.when(F.col("id") < 19_990, "ma1401c.txt").otherwise("ma1402c.txt")
    lines_df = (
        spark.range(20_000, numPartitions=8)
        .select(path_col, "id", text_col)
        .toDF("file_path", "line_no", "line_text")
    )
    assert get_max_partition_share(parse_permit_lines(lines_df)) < 0.3


@pytest.mark.parametrize(
    "job", ["stream_price_vs_nation", "stream_unemployment_alerts"]
)
def test_streams_match_sql_when_crosswalk_is_too_large_to_broadcast(
    spark, messy_dir, monkeypatch, job
):
    monkeypatch.setattr("metrolens.streaming.running.MAX_BROADCAST_BYTES", 0)
    assert_matches_sql(JOBS[job](spark, messy_dir), get_sql_definition(job), messy_dir)


def test_national_join_distributes_month_skewed_on_both_sides(spark):
    geo_id_col = (
        F.when(F.col("id") % 2 == 0, NATION_GEO_ID).otherwise("a").alias("geo_id")
    )
    skewed_df = spark.range(6000, numPartitions=1).select(
        geo_id_col, F.lit(1).alias("month"), "id"
    )
    df = skewed_df.union(
        spark.createDataFrame(
            [("a", 2, 1), (NATION_GEO_ID, 2, 2), ("b", 3, 3), (NATION_GEO_ID, None, 4)]
        )
    )
    joined_df = join_national(df, {"id": "national_id"})
    checksum_exprs = ("count(*)", "sum(hash(month, id, national_id))")
    expected_df = df.filter(~is_nation()).join(
        df.filter(is_nation()).selectExpr("month", "id AS national_id"), "month"
    )
    assert (
        joined_df.selectExpr(*checksum_exprs).first()
        == expected_df.selectExpr(*checksum_exprs).first()
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 9_000_001
        and len(partition_sizes) >= 4
        and max(partition_sizes) <= 0.45 * sum(partition_sizes)
    )


def test_merged_sketch_bounds_every_key_frequency(spark):
    rng = random.Random(1)
    samples = [[int(rng.paretovariate(0.7)) for _ in range(300)] for _ in range(3)]
    dfs = [
        spark.createDataFrame([(key,) for key in [*sample, None, None]], "key long")
        for sample in samples
    ]
    first, second, third = map(FrequencySketch.of, dfs, [["key"]] * 3, (1, 4, 2))
    merged_sketch = first.merge(second).merge(third)
    bounds = {
        key: (lower, upper) for key, lower, upper in merged_sketch.counts.collect()
    }
    exact_counts = Counter(key for sample in samples for key in sample)
    assert (
        merged_sketch.slack == 7
        and bounds[1] == (exact_counts[1], exact_counts[1])
        and len(bounds) < len(exact_counts) / 2
    )
    assert all(
        bounds.get(key, (0, 7))[0] <= count <= bounds.get(key, (0, 7))[1]
        for key, count in exact_counts.items()
    )


def test_left_join_handles_hot_keys_missing_from_right_sketch(spark):
    left_df = spark.range(4000).selectExpr("id % 2 AS key", "id AS a")
    right_df = spark.createDataFrame([(0, 1), (0, 2), (0, 2)], "key long, b long")
    joined_df = join_skewed(
        left_df,
        SketchedFrame.of(right_df, ["key"], slack=4),
        ["key"],
        "left",
        rows_per_task=100,
    )
    assert_rows(joined_df, left_df.join(right_df, "key", "left").collect())
    assert get_max_partition_share(joined_df) < 0.3


def test_housing_row_sketch_matches_unpivoted_cell_sketch(spark, messy_dir):
    feeds = Feeds(spark, messy_dir)
    expected_counts = FrequencySketch.of(
        feeds.cells("home_value", 2014), ["geo_id", "month"]
    ).counts.collect()
    assert expected_counts
    assert_rows(feeds.sketched_cells().sketch.counts, expected_counts)
