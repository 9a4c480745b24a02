"""Streams end with the batch result, wherever batches are cut and however often they are stopped."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from metrolens.definitions import get_sql_definition
from metrolens.sinks.incremental import AppendedTable, BatchedTable, MergedTable
from metrolens.sinks.outputs import Outputs
from metrolens.sinks.stores import ParquetStore
from metrolens.streaming.labor import stream_unemployment_alerts
from metrolens.streaming.permits import stream_permit_totals
from metrolens.streaming.sales import (
    stream_arrival_monitor,
    stream_market_snapshot,
    stream_price_vs_nation,
    stream_sales_dedup,
)
from tests.building import (
    PERMIT_HEADERS,
    file_lines,
    labor_line,
    month,
    with_row_ids,
    permit_line,
    sales_row,
    write_feeds,
    write_table,
)
from tests.comparing import assert_matches_sql, assert_rows
from tests.messy_feeds import generate_messy_tables
from tests.settings import configured
from tests.stopping import stopped


def write_input_file(data_dir: str, table: str, rows: list) -> None:
    """Land one more file in the table's folder."""
    folder = Path(data_dir, f"{table}.parquet")
    number = len(list(folder.glob("*.parquet")))
    write_table(folder / f"{number}.parquet", table, rows)
    os.utime(folder / f"{number}.parquet", (1_600_000_000 + number,) * 2)


def split_into_thirds(rows: list) -> list[list]:
    size = len(rows) // 3 + 1
    return [rows[start : start + size] for start in range(0, len(rows), size)]


def shuffled(rows: list) -> list[list]:
    return split_into_thirds(Random(0).sample(rows, len(rows)))


def by_arrival(rows: list) -> list[list]:
    return split_into_thirds(sorted(rows, key=lambda row: row["loaded_at"]))


@pytest.mark.parametrize(
    ("job", "table", "cut", "write"),
    [
        (stream_sales_dedup, "sales_export", shuffled, (AppendedTable, "append")),
        (stream_market_snapshot, "sales_export", shuffled, (AppendedTable, "append")),
        (
            stream_price_vs_nation,
            "sales_export",
            shuffled,
            (BatchedTable, "write_batch"),
        ),
        (
            stream_arrival_monitor,
            "sales_export",
            by_arrival,
            (ParquetStore, "overwrite_table"),
        ),
        (stream_unemployment_alerts, "labor_lines", shuffled, (MergedTable, "merge")),
        (stream_permit_totals, "permit_lines", shuffled, (MergedTable, "merge")),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_a_batch_that_was_stored_but_not_committed_counts_once(
    spark, tmp_path, output_dir, job, table, cut, write
):
    tables = generate_messy_tables()
    data_dir = write_feeds(tmp_path, **(tables | {table: None}))
    first, second, third = cut(tables[table])
    write_input_file(data_dir, table, first)
    write_input_file(data_dir, table, second)
    with stopped(*write, call=2, after=True):
        job(spark, data_dir, output_dir, files_per_batch=1)
    write_input_file(data_dir, table, third)
    assert_matches_sql(
        job(spark, data_dir, output_dir, files_per_batch=1),
        get_sql_definition(job.__name__),
        data_dir,
    )


def test_a_row_that_arrives_out_of_order_is_paired_once(spark, tmp_path, output_dir):
    data_dir = write_feeds(tmp_path, sales_export=None)
    start = dt.datetime(2020, 2, 1)
    arrivals = [("1400", 0), ("a", 400), ("b", 10), ("c", 7), ("1400", 4)]
    rows = with_row_ids(
        sales_row(code, month(2020, 1), 1, loaded_at=start + dt.timedelta(days))
        for code, days in arrivals
    )
    for delivery in (rows[:3], rows[3:4], rows[4:]):
        write_input_file(data_dir, "sales_export", delivery)
        pairs = stream_price_vs_nation(spark, data_dir, output_dir)
    assert_rows(
        pairs.select("row_id", "national_row_id"), [(3, 1), (4, 1), (3, 5), (4, 5)]
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (stream_market_snapshot, "market_snapshot"),
        (stream_sales_dedup, "distinct_sales"),
    ],
)
def test_a_small_batch_leaves_stored_files_alone_until_they_are_compacted(
    spark, tmp_path, output_dir, job, table
):
    data_dir = write_feeds(tmp_path, sales_export=None)
    folder = Path(output_dir, "tables", table)
    rows = with_row_ids(
        sales_row(str(number % 500), month(2020, 1), number) for number in range(572)
    )

    def files_after(delivery):
        write_input_file(data_dir, "sales_export", delivery)
        assert_matches_sql(
            job(spark, data_dir, output_dir, max_appends=2),
            get_sql_definition(job.__name__),
            data_dir,
        )
        return set(folder.rglob("*.parquet"))

    first = files_after(rows[:500])
    second = files_after(rows[500:536])
    assert (
        first < second and spark.read.parquet(*map(str, second - first)).count() == 36
    )
    assert len(files_after(rows[536:])) == len(first)


def test_resends_are_looked_for_only_in_the_months_of_a_batch(
    spark, tmp_path, output_dir
):
    data_dir = write_feeds(tmp_path, sales_export=None)
    rows = with_row_ids(
        sales_row("a", month(2020, number), price)
        for number, price in [(1, 1), (2, 2), (2, 2), (2, 3)]
    )
    write_input_file(data_dir, "sales_export", rows[:2])
    stream_sales_dedup(spark, data_dir, output_dir)
    for file in Path(output_dir, "tables", "distinct_sales", "month=2020-01-01").glob(
        "*.parquet"
    ):
        file.write_text("damaged on purpose, so that reading it would fail")
    write_input_file(data_dir, "sales_export", rows[2:])
    february = stream_sales_dedup(spark, data_dir, output_dir).filter(
        F.col("month") == month(2020, 2)
    )
    assert_rows(february.select("median_sale_price"), [(2,), (3,)])


def test_a_stream_resumes_after_its_crosswalk_outgrows_a_broadcast(
    spark, tmp_path, output_dir, monkeypatch
):
    tables = generate_messy_tables()
    data_dir = write_feeds(tmp_path, **(tables | {"labor_lines": None}))
    first, second, third = shuffled(tables["labor_lines"])
    write_input_file(data_dir, "labor_lines", first)
    stream_unemployment_alerts(spark, data_dir, output_dir)
    monkeypatch.setattr("metrolens.streaming.running.MAX_BROADCAST_BYTES", 0)
    write_input_file(data_dir, "labor_lines", second + third)
    alerts = stream_unemployment_alerts(spark, data_dir, output_dir)
    assert_matches_sql(
        alerts, get_sql_definition("stream_unemployment_alerts"), data_dir
    )


def test_days_between_partners_have_24_hours_across_a_clock_change(spark, tmp_path):
    start = dt.datetime(2020, 2, 20)
    limit = dt.timedelta(days=45)
    arrivals = [start + limit, start + limit + dt.timedelta(seconds=1), start - limit]
    rows = [sales_row("1400", month(2020, 1), 9, loaded_at=start)]
    rows += [
        sales_row("a", month(2020, 1), 1, loaded_at=arrival) for arrival in arrivals
    ]
    with configured(spark, {"spark.sql.session.timeZone": "America/Chicago"}):
        pairs = stream_price_vs_nation(
            spark, write_feeds(tmp_path, sales_export=with_row_ids(rows))
        )
    assert_rows(pairs.select("row_id"), [(2,), (4,)])


def test_a_revision_withdraws_an_alert_and_a_stale_line_does_not_restore_it(
    spark, tmp_path, output_dir
):
    data_dir = write_feeds(tmp_path, metro_list=[("10000", None)], labor_lines=None)

    def alerts_after(path, *rates):
        write_input_file(
            data_dir,
            "labor_lines",
            file_lines(path, [labor_line("10000", month(y, 4), r) for y, r in rates]),
        )
        return stream_unemployment_alerts(spark, data_dir, output_dir)

    assert_rows(
        alerts_after("b.txt", (2019, 2.1), (2020, 4.1)),
        [("10000", month(2020, 4), 4.1, 2.1)],
    )
    assert alerts_after("c.txt", (2019, 2.2)).isEmpty()
    assert alerts_after("a.txt", (2019, 1.0)).isEmpty()
    assert_rows(
        Outputs(spark, output_dir).tables.scan_table("unemployment_alerts", ["active"]),
        [(False,)],
    )


def test_a_permit_file_that_is_delivered_again_counts_once(spark, tmp_path):
    data_dir = write_feeds(tmp_path, permit_lines=None)
    lines = file_lines(
        "ma2001c.txt",
        [*PERMIT_HEADERS, permit_line("202001", "1", "Town", 1, 2, 3, "")],
    )
    write_input_file(data_dir, "permit_lines", lines)
    write_input_file(data_dir, "permit_lines", lines)
    totals = stream_permit_totals(spark, data_dir, files_per_batch=1)
    assert_rows(totals, [("1", 2020, 1, month(2020, 1), 1, 2, 3, None)])


@pytest.mark.parametrize("partitions", [None, 3])
def test_state_is_not_split_as_finely_as_batch_shuffles(
    spark, messy_dir, output_dir, partitions
):
    with configured(spark, {"spark.sql.shuffle.partitions": "5000"}):
        stream_arrival_monitor(
            spark, messy_dir, output_dir, state_partitions=partitions
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
    stores = Path(
        Outputs(spark, output_dir).progress_path("sales_arrivals"), "state", "0"
    ).glob("[0-9]*")
    assert len(list(stores)) == (partitions or spark.sparkContext.defaultParallelism)
