"""Test the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest

from metrolens.catalog import JOBS
from metrolens.plans.reports import market
from metrolens.runtime import materialize
from metrolens.sources.feeds import Feeds
from metrolens.sources.permits import infer_file_layouts
from tests.settings import configured


@pytest.fixture
def plan(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan with automatic broadcast joins disabled."""

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "5000",
    }
    with configured(spark, settings | {"spark.sql.debug.maxToStringFields": "500"}):
        yield explain


@pytest.fixture
def feeds(spark, small_dir):
    return Feeds(spark, small_dir)


@pytest.mark.parametrize(
    "job",
    [
        "trends_with_sales",
        "coverage_counts",
        "housing_growth",
        "top_submarkets",
        "growth_drivers",
    ],
)
def test_plan_has_no_python_udfs_cross_joins_or_unpartitioned_windows(
    spark, small_dir, plan, job
):
    plan_text = plan(JOBS[job](spark, small_dir))
    assert not re.search("Python|Cartesian|NestedLoop", plan_text)
    assert not re.search(r"Window .*\n.*Sort .*\n.*SinglePartition", plan_text)


def test_broadcast_hints_apply_only_to_calendar_sized_or_size_checked_tables(
    feeds, plan
):
    plan_text = plan(feeds.trends(feeds.monthly_permits())) + plan(feeds.unemployment())
    join_keys = re.findall(r"BroadcastHashJoin \[(.*?)\]", plan_text)
    assert join_keys and all(
        re.fullmatch(r"year#\d+, month_number#\d+|file_path#\d+", keys)
        for keys in join_keys
    )


def test_month_columns_before_first_year_are_pruned(feeds, plan):
    plan_text = plan(feeds.housing())
    assert "m2014_01_31" in plan_text and "m2013_12_31" not in plan_text
    assert "StringContains(file_name,Metro_)" in plan_text


def test_current_sales_prunes_columns_and_partially_aggregates_before_single_shuffle(
    feeds, plan
):
    plan_text = plan(feeds.current_sales("inventory"))
    (read_schema,) = re.findall(r"ReadSchema: struct<(row_id.*?)>", plan_text)
    assert re.findall(r"(\w+):", read_schema) == [
        "row_id",
        "table_id",
        "period_begin",
        "inventory",
        "loaded_at",
    ]
    assert (
        len(
            re.findall(r"Exchange hashpartitioning\(geo_id.*\n.*partial_max", plan_text)
        )
        == 1
    )


def test_loaded_at_filter_is_pushed_down(feeds, plan):
    recent_df = feeds.dated_sales().filter("loaded_at >= DATE '2020-01-01'")
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(loaded_at", plan(recent_df)
    )


def test_only_header_lines_are_shuffled_per_permit_file(feeds, plan):
    assert re.search(
        r"WindowGroupLimit .* 2, Partial",
        plan(infer_file_layouts(feeds.table("permit_lines"))),
    )


def test_labor_lines_are_split_once(feeds, plan):
    assert plan(feeds.rate_records()).count("split(line_text") == 1


def test_market_id_filter_is_pushed_down_to_sales_scan(feeds, plan):
    mapping = feeds.crosswalk().filter("feed = 'sales'").first()
    (pushed_ids,) = re.findall(
        r"PushedFilters: \[.*?In\(table_id, \[(.*?)\]",
        plan(feeds.market_sales([mapping.new_id])),
    )
    assert {mapping.old_id, mapping.new_id, "1400"} <= set(pushed_ids.split(","))


@pytest.mark.parametrize(
    ("job", "most_scans"),
    [
        ("median_price_comparison", {"sales_export": 1}),
        ("market_changes", {"sales_export": 1}),
        ("single_metro_report", {"sales_export": 1, "permit_lines": 2}),
        ("home_values_with_unemployment", {"labor_lines": 1}),
        ("home_values_with_permits", {"permit_lines": 2}),
    ],
)
def test_large_tables_have_no_redundant_scans(
    spark, small_dir, monkeypatch, job, most_scans
):
    rows_read = {name: spark.sparkContext.accumulator(0) for name in most_scans}
    original_table = Feeds.table
    row_counts = {
        name: Feeds(spark, small_dir).table(name).count() for name in most_scans
    }

    def with_row_counter(name, df):
        def count_rows(batches, accumulator=rows_read[name]):
            for batch in batches:
                accumulator.add(len(batch))
                yield batch

        return df.mapInArrow(count_rows, df.schema)

    instrumented = {
        name: with_row_counter(name, Feeds(spark, small_dir).table(name))
        for name in most_scans
    }
    monkeypatch.setattr(
        Feeds,
        "table",
        lambda self, name: (
            instrumented[name] if name in instrumented else original_table(self, name)
        ),
    )
    JOBS[job](spark, small_dir).collect()
    assert {
        name: rows_read[name].value / row_counts[name] for name in most_scans
    } == most_scans


def test_snapshot_selection_materializes_only_key_columns_once(
    spark, small_dir, monkeypatch
):
    materialized_columns = []
    monkeypatch.setattr(
        market,
        "materialize",
        lambda df: materialized_columns.append(df.columns) or materialize(df),
    )
    assert JOBS["snapshot_choices"](spark, small_dir).count() > 0
    assert materialized_columns == [["row_id", "geo_id", "month"]]
