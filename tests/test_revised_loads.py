"""Tests that incremental jobs and streams match a full reload after files are revised. The files are synthetic."""

from __future__ import annotations

import datetime as dt
from functools import partial
from pathlib import Path

import pytest

from metrolens import filesystem
from metrolens.plans.incremental.permits import PermitLoader, permits_incremental_load
from metrolens.plans.incremental.sales import sales_upsert
from metrolens.plans.incremental.trends import trends_incremental_refresh
from metrolens.plans.landing.refetch import downloads_refetch_sync
from metrolens.runtime import run_concurrently
from metrolens.sinks.derived import DerivedTable
from metrolens.sinks.outputs import Outputs
from metrolens.sources.feeds import Feeds
from metrolens.sources.tables import generation_marker, table_path
from metrolens.streaming.labor import stream_unemployment_alerts
from metrolens.streaming.permits import stream_permit_totals
from metrolens.streaming.sales import (
    stream_market_snapshot,
    stream_price_vs_nation,
    stream_sales_dedup,
)
from tests.building import (
    PERMIT_HEADERS,
    file_lines,
    write_raw_files,
    permit_line,
    write_feeds,
)
from tests.comparing import assert_rows
from tests.stopping import stopped
from tests.test_refetch import REFETCHED_FILES, INITIAL_FILES

load_permits = partial(permits_incremental_load, earlier_runs=())
# Maps each permit file to its arrival day and single-family unit count.
LANDED_FILES = {"ma1801c.txt": (1, 10), "ma1802c.txt": (1, 20), "ma1803c.txt": (1, 30)}


@pytest.fixture
def load(spark, tmp_path_factory, output_dir):
    """Provide a function that loads a feed of only the given files and returns the stored units and load runs."""

    def load_files(files):
        rows = []
        for path, (arrival_day, units) in files.items():
            lines = [
                *PERMIT_HEADERS,
                permit_line("201801", "1", "Town", units, 0, 0, 0),
            ]
            rows += file_lines(path, lines, dt.datetime(2020, 6, arrival_day))
        load_permits(
            spark,
            write_feeds(tmp_path_factory.mktemp("feeds"), permit_lines=rows),
            output_dir,
        )
        return Outputs(spark, output_dir).tables.scan_table(
            "permits_loaded", ["permit_1unit", "load_run"]
        )

    return load_files


def test_removed_permit_month_defers_later_months_and_preserves_other_runs(
    load, output_dir
):
    load(LANDED_FILES)
    files = LANDED_FILES | {"ma1901c.txt": (2, 40)}
    load(files)
    second_run_dir = Path(output_dir, "tables", "permits_loaded", "load_run=2")
    second_run_files = set(second_run_dir.iterdir())
    assert_rows(
        load(
            {
                path: file_spec
                for path, file_spec in files.items()
                if path != "ma1802c.txt"
            }
        ),
        [(10, 1), (40, 2)],
    )
    assert_rows(load(files), [(10, 1), (20, 4), (30, 4), (40, 2)])
    assert set(second_run_dir.iterdir()) == second_run_files


@pytest.mark.parametrize(
    "stop",
    [(filesystem, "move", 2), (PermitLoader, "_load")],
    ids=["mid-swap", "before loading"],
)
def test_revised_permit_file_replaces_its_rows_after_restart(load, stop):
    load(LANDED_FILES)
    revised_files = LANDED_FILES | {"ma1802c.txt": (2, 21)}
    with stopped(*stop):
        load(revised_files)
    assert_rows(load(revised_files), [(10, 1), (21, 2), (30, 1)])


def test_permits_are_reloaded_only_when_permit_crosswalk_mappings_change(
    spark, tmp_path_factory, output_dir
):
    def load_with_crosswalk(*mappings):
        lines = [*PERMIT_HEADERS, permit_line("201801", "10000", "Town", 10, 0, 0, 0)]
        tables = {
            "permit_lines": file_lines("ma1801c.txt", lines, dt.datetime(2020, 6, 1)),
            "geo_crosswalk": [
                {"old_id": "10000", "feed": feed, "new_id": new_id}
                for feed, new_id in mappings
            ],
        }
        loaded_df = load_permits(
            spark, write_feeds(tmp_path_factory.mktemp("feeds"), **tables), output_dir
        )
        return loaded_df.select("geo_id", "load_run")

    assert_rows(load_with_crosswalk(("permits", "20000")), [("20000", 1)])
    assert_rows(
        load_with_crosswalk(
            ("labor", "40000"), ("permits", "20000"), ("permits", "20000")
        ),
        [("20000", 1)],
    )
    with stopped(PermitLoader, "_load"):
        load_with_crosswalk(("permits", "30000"))
    assert_rows(load_with_crosswalk(("permits", "30000")), [("30000", 3)])
    assert_rows(load_with_crosswalk(("labor", "40000")), [("10000", 5)])


def test_refetched_changes_propagate_to_all_incremental_jobs(
    spark, tmp_path, output_dir
):
    def sync_files(files):
        downloads_refetch_sync(
            spark, write_raw_files(tmp_path / "raw", files), store_dir
        )

    def run_incremental_jobs():
        jobs = load_permits, sales_upsert, trends_incremental_refresh
        run_concurrently(
            spark, *[partial(job, spark, store_dir, output_dir) for job in jobs]
        )

    def read_output_table(name, *columns):
        return Outputs(spark, output_dir).tables.scan_table(name, columns)

    store_dir = str(tmp_path / "store")
    sync_files(
        INITIAL_FILES
        | {"sales_a.csv": [*INITIAL_FILES["sales_a.csv"], "10000,1/1/19,$5K,metro"]}
    )
    run_incremental_jobs()
    sync_files(REFETCHED_FILES)
    with stopped(DerivedTable, "publish"):
        sales_upsert(spark, store_dir, output_dir)
    assert_rows(
        read_output_table("current_sales", "median_sale_price"),
        [(9000,), (1000,), (5000,)],
    )
    run_incremental_jobs()
    assert_rows(
        read_output_table("permits_loaded", "permit_1unit", "load_run"), [(2, 1)]
    )
    assert_rows(
        read_output_table("current_sales", "median_sale_price"), [(9000,), (2000,)]
    )
    trends_df = read_output_table(
        "refreshed_trends", "home_value", "unemployment_rate", "permit_1unit"
    )
    assert_rows(
        trends_df,
        [(100.0, 3.0, None), (95.0, 3.0, None), (101.0, 6.0, 2), (101.0, 6.0, 2)],
    )


def test_streams_restate_rows_after_crosswalk_revision(spark, tmp_path, output_dir):
    store_dir = str(tmp_path / "store")
    sales_streams = stream_market_snapshot, stream_price_vs_nation, stream_sales_dedup
    streams = stream_permit_totals, stream_unemployment_alerts, *sales_streams
    write_raw_files(
        tmp_path / "raw",
        INITIAL_FILES
        | {"metro_list.csv": ["Geo_ID,Geo_Name", "20000,Beta", "30000,Gamma"]},
    )
    for new_id in ("20000", "30000"):
        crosswalk_lines = [
            "Old_ID,Feed,New_ID",
            *[f"10000,{feed},{new_id}" for feed in ("labor", "permits", "sales")],
        ]
        downloads_refetch_sync(
            spark,
            write_raw_files(tmp_path / "raw", {"geo_crosswalk.csv": crosswalk_lines}),
            store_dir,
        )
        for result_df in run_concurrently(
            spark,
            *[partial(stream, spark, store_dir, output_dir) for stream in streams],
        ):
            assert_rows(
                result_df.select("geo_id").filter("geo_id != '99999'"), [(new_id,)]
            )


def test_publish_fails_if_source_generation_changes_during_run(
    spark, tmp_path, output_dir
):
    table = DerivedTable(
        Feeds(spark, str(tmp_path)),
        Outputs(spark, output_dir),
        "totals",
        "metro_list",
        "labor_lines",
    )
    filesystem.set_marker(
        spark, generation_marker(table_path(str(tmp_path), "labor_lines"), 1)
    )
    with pytest.raises(RuntimeError, match="run again"):
        table.publish()
