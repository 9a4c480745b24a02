"""Test that incremental loads produce the same rows when reordered, replayed or interrupted."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from metrolens.definitions import get_sql_definition
from metrolens.plans.incremental.permits import PermitLoader, permits_incremental_load
from metrolens.plans.incremental.sales import CurrentSales, sales_upsert
from metrolens.sinks.incremental import BatchedTable, MergedTable
from metrolens.sinks.outputs import Outputs
from metrolens.sources.feeds import Feeds
from tests.building import (
    PERMIT_HEADERS,
    file_lines,
    month,
    with_row_ids,
    permit_line,
    sales_row,
    write_feeds,
)
from tests.comparing import assert_matches_sql, assert_rows
from tests.stopping import stopped


def add_new_rows(stored, arrived):
    return stored.unionByName(arrived).distinct()


def test_merge_rewrites_only_affected_partitions(spark, output_dir):
    df = spark.createDataFrame(
        [("a", 2019), ("b", 2020), ("c", 2020)], "key string, year int"
    )
    table = MergedTable(spark, output_dir, df.schema, "year")
    assert table.read().isEmpty()
    table.merge(df.filter("key < 'c'"), add_new_rows)
    original_files = set(Path(output_dir, "year=2019").iterdir())
    table.merge(df.filter("key = 'c'"), add_new_rows)
    assert set(Path(output_dir, "year=2019").iterdir()) == original_files
    assert_rows(spark.read.parquet(output_dir), df.collect())


def test_corrupt_partition_is_restored_after_interrupted_merge(spark, output_dir):
    df = spark.createDataFrame([("a", 2020), ("b", 2020)], "key string, year int")
    table = MergedTable(spark, output_dir, df.schema, "year")
    table.merge(df.filter("key = 'a'"), add_new_rows)
    with stopped(MergedTable, "_publish"):
        table.merge(df.filter("key = 'b'"), add_new_rows)
    for file in Path(output_dir, "year=2020").glob("part-*"):
        file.write_bytes(b"")
    assert_rows(MergedTable(spark, output_dir, df.schema, "year").read(), df.collect())


@pytest.fixture
def deliveries_dir(tmp_path):
    rows = [
        sales_row(
            "a",
            month(2019, 1),
            1,
            inventory=7,
            loaded_at=dt.datetime(2019, 12, 31, 23, 59),
        ),
        sales_row("b", month(2018, 1), 2, loaded_at=dt.datetime(2020, 4, 1)),
        sales_row("b", month(2018, 1), 3, loaded_at=dt.datetime(2020, 3, 31, 23, 59)),
        sales_row(
            "a", month(2019, 1), 4, inventory=8, loaded_at=dt.datetime(2020, 1, 1)
        ),
        sales_row("a", month(2019, 1), 5, loaded_at=dt.datetime(2020, 1, 1)),
        sales_row("a", "never", 6, loaded_at=dt.datetime(2020, 1, 1)),
    ]
    return write_feeds(tmp_path, sales_export=with_row_ids(rows))


def test_interrupted_upsert_can_be_retried(spark, deliveries_dir, output_dir):
    with stopped(MergedTable, "_publish", call=2):
        sales_upsert(spark, deliveries_dir, output_dir)
    current_sales = sales_upsert(spark, deliveries_dir, output_dir)
    assert_rows(
        current_sales.select("geo_id", "median_sale_price", "inventory"),
        [("a", 5, None), ("b", 2, None)],
    )
    assert_rows(
        Outputs(spark, output_dir).findings.scan_table("undated_sales", ["row_id"]),
        [(6,)],
    )


def test_merge_handles_duplicate_and_out_of_order_records(
    spark, deliveries_dir, output_dir
):
    feeds = Feeds(spark, deliveries_dir)
    table = CurrentSales(feeds, Outputs(spark, output_dir))
    for row_ids in ["2, 5", "1, 3", "4, 3"]:
        table.merge(feeds.sales().filter(f"row_id IN ({row_ids})"))
    assert_matches_sql(table.read(), get_sql_definition("sales_upsert"), deliveries_dir)


@pytest.fixture
def late_file_dir(tmp_path):
    """Write permit data where February 2018 arrives a year late, blocking March, and a second January file follows."""
    arrival_years = {
        "a/ma1801c.txt": 2018,
        "a/ma1802c.txt": 2019,
        "a/ma1803c.txt": 2018,
        "b/ma1801c.txt": 2020,
    }
    lines = [*PERMIT_HEADERS, permit_line("201801", "1", "Town", 1, 2, 3, 4)]
    rows = [
        row
        for path, year in arrival_years.items()
        for row in file_lines(path, lines, dt.datetime(year, 6, 1))
    ]
    return write_feeds(tmp_path, permit_lines=rows + file_lines("a/ma1805c.txt", lines))


LOADED_FILES = [
    ("a/ma1801c.txt", 1),
    ("a/ma1802c.txt", 2),
    ("a/ma1803c.txt", 2),
    ("b/ma1801c.txt", 3),
]


@pytest.mark.parametrize("write", [3, 4], ids=["after the claim", "after the rows"])
def test_deferred_months_load_exactly_once_across_restart(
    spark, late_file_dir, output_dir, write
):
    with stopped(BatchedTable, "write_batch", call=write, after=True):
        permits_incremental_load(spark, late_file_dir, output_dir)
    assert_rows(
        permits_incremental_load(spark, late_file_dir, output_dir).select(
            "file_path", "load_run"
        ),
        LOADED_FILES,
    )


def test_loader_resumes_incomplete_run_and_is_idempotent(
    spark, late_file_dir, output_dir
):
    loader = PermitLoader(Feeds(spark, late_file_dir), Outputs(spark, output_dir))
    loader.run(landed_before=dt.date(2019, 1, 1))
    with stopped(PermitLoader, "_load"):
        loader.run(landed_before=dt.date(2020, 1, 1))
    for run_number in (None, 2, None):
        loader.run(run_number)
    assert_rows(loader.read().select("file_path", "load_run"), LOADED_FILES)


def test_interrupted_initial_merge_is_discarded(spark, output_dir):
    df = spark.createDataFrame([("a", 2019), ("b", 2020)], "key string, year int")
    table = MergedTable(spark, output_dir, df.schema, "year")
    with stopped(MergedTable, "_write", after=True):
        table.merge(df.filter("key = 'a'"), add_new_rows)
    assert not table.exists() and table.read().isEmpty()
    table.merge(df.filter("key = 'b'"), add_new_rows)
    assert_rows(table.read(), [("b", 2020)])
