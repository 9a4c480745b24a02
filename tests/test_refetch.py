"""Tests for syncing a directory of refetched files. The files are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import datetime as dt

import pytest
from metrolens.plans.landing.refetch import (
    downloads_refetch_sync,
    sales_download_load,
    trends_change_report,
)
from metrolens.sources.downloads import file_type
from metrolens.sources.feeds import Feeds
from tests import plain_reading
from tests.building import (
    PERMIT_HEADERS,
    file_lines,
    labor_line,
    month,
    permit_line,
    write_feeds,
)
from tests.comparing import assert_rows

JANUARY, FEBRUARY = month(2020, 1), month(2020, 2)
LABOR_HEADER = "series_id\tyear\tperiod\tvalue\tfootnote_codes"
SALES_HEADER = "Table Id,Period Begin,Median Sale Price"
OLD_RATES = [
    labor_line("10000", month(2019, 1), 2.0),
    labor_line("10000", JANUARY, 5.0),
]
NEW_RATES = [
    labor_line("10000", day, rate)
    for day, rate in [(JANUARY, 3.0), (FEBRUARY, 6.0), (month(2019, 2), 1.0)]
]
INITIAL_FILES = {
    "metro_list.csv": ["Geo_ID,Geo_Name", "10000,Alpha"],
    "region_lookup.csv": ["RegionID,Geo_ID", "1,10000"],
    "a [1]/Metro_zhvi.csv": [
        "RegionID,RegionName,2020-01-31,2020-02-29",
        "1,Alpha,100,101",
        "1,Alpha,90,1,234",
    ],
    "Metro_ZORI.csv": ["RegionID,RegionName,2020-01", "1,Alpha,7"],
    "metro_series.txt": [LABOR_HEADER, *OLD_RATES, "cut"],
    "UNRATE.csv": ["date,rate", "2020-01-01,3.5"],
    "ma2001c.txt": [
        *PERMIT_HEADERS,
        permit_line("202001", "10000", "Alpha", 1, "", "", ""),
    ],
    "ma2002c.txt": [
        *PERMIT_HEADERS,
        permit_line("202002", "10000", "Alpha", 2, "", "", ""),
    ],
    "sales_a.csv": [
        f"{SALES_HEADER},Region Type",
        "1400,1/1/20,$9K",
        "10000,1/1/20,$1K,metro",
    ],
    "notes.txt": ["not read"],
}
REFETCHED_FILES = {
    "metro_list.csv": INITIAL_FILES["metro_list.csv"],
    "a [1]/Metro_zhvi.csv": [
        "RegionID,RegionName,2020-01-31,2020-02-29",
        "1,Renamed,100,101",
        "1,Alpha,95,101",
    ],
    "Metro_ZORI.csv": [],
    "metro_series.txt": [LABOR_HEADER, *NEW_RATES],
    "ma2001c.txt": [],
    "sales_a.csv": [
        f"{SALES_HEADER},Region Type",
        "1400,1/1/20,$9K",
        "10000,1/1/20,$2K,metro",
    ],
}


def test_archive_sync_matches_reference_implementation(spark, small_dir):
    snapshot_times = dt.datetime(1, 1, 2), dt.datetime(2020, 11, 1), dt.datetime.max
    snapshots = [
        plain_reading.read_archive_snapshot(small_dir, as_of)
        for as_of in snapshot_times
    ]
    contents_by_run = [
        {},
        *[
            {path: [text for _, text in lines] for path, lines in snapshot.items()}
            for snapshot in snapshots
        ],
    ]
    expected = []
    for path, lines in snapshots[-1].items():
        expected_type = plain_reading.get_file_type(path)
        load_runs = [
            run
            for run in (1, 2, 3)
            if expected_type != "other"
            and contents_by_run[run].get(path) != contents_by_run[run - 1].get(path)
        ]
        expected.append(
            (
                path,
                expected_type,
                len(load_runs),
                max(load_runs, default=None),
                *plain_reading.account(expected_type, lines),
            )
        )
    audit_df = downloads_refetch_sync(spark, small_dir)
    assert [dtype for _, dtype in audit_df.dtypes] == [
        "string",
        "string",
        "int",
        "int",
        "bigint",
        "bigint",
        "double",
    ]
    assert_rows(audit_df, expected)


def test_sales_download_load_matches_reference_implementation(spark, sample_dir):
    expected = [
        (
            path,
            position,
            status,
            None if status == "ok" else raw_text,
            *plain_reading.parse_sales_values(record),
        )
        for path, lines in plain_reading.read_archive_snapshot(
            sample_dir, dt.datetime.max, first_state=False
        ).items()
        if plain_reading.get_file_type(path) == "sales"
        for position, status, raw_text, record in plain_reading.parse_csv_rows(
            lines, multiline=True
        )
    ]
    assert {row[2] for row in expected} == {"ok", "bad_quotes", "surplus_fields"}
    assert_rows(sales_download_load(spark, sample_dir), expected)


def test_change_report_lists_added_restated_and_removed_values(
    spark, tmp_path, output_dir
):
    refetched_at = dt.datetime(2020, 10, 5)
    initial_files = {
        path: lines for path, lines in INITIAL_FILES.items() if "sales" not in path
    }
    refetched_files = {
        f"downloads/{path}": lines or [None]
        for path, lines in REFETCHED_FILES.items()
        if "sales" not in path
    }
    data_dir = write_feeds(
        tmp_path,
        download_lines=[
            row
            for path, lines in initial_files.items()
            for row in file_lines(path, lines)
        ],
        fetch_lines=[
            row
            for path, lines in refetched_files.items()
            for row in file_lines(path, lines, refetched_at)
        ],
    )
    expected = [
        ("10000", JANUARY, "home_value", "restated", None, 95.0),
        ("10000", JANUARY, "average_rent", "removed", 7.0, None),
        ("10000", JANUARY, "unemployment_rate", "restated", 5.0, 3.0),
        ("10000", JANUARY, "permit_1unit", "removed", 1.0, None),
        ("10000", FEBRUARY, "home_value", "added", None, 101.0),
        ("10000", FEBRUARY, "unemployment_rate", "added", None, 6.0),
        ("10000", FEBRUARY, "permit_1unit", "added", None, 2.0),
    ]
    for _ in range(2):
        assert_rows(trends_change_report(spark, data_dir, output_dir), expected)
