"""Tests for ingesting batches of raw downloads, checked against hand-computed results."""

from __future__ import annotations

from pathlib import Path

import pytest

from metrolens import filesystem
from metrolens.plans.landing.pulls import (
    downloads_incremental_ingest,
    housing_all_metrics,
)
from metrolens.sources.feeds import Feeds
from tests.building import write_raw_files, month
from tests.comparing import assert_rows
from tests.pulls import DOWNLOADED_FILES
from tests.stopping import stopped

JANUARY = month(2014, 1)
FEBRUARY = month(2014, 2)
ALPHA = 'Alpha, "A"\\'
EXPECTED_FILE_AUDIT = [
    ("july/Metro_zhvi.csv", "housing", 1, 3, 6, 2, 2),
    ("july/Metro_ZORI.csv", "housing", 1, 3, 3, 0, 0),
    ("july/metro_list.csv", "metro_list", 1, 4, 0, 0, 0),
    ("july/region_lookup.csv", "region_lookup", 1, 5, 0, 0, 0),
    ("july/geo_crosswalk.csv", "geo_crosswalk", 1, 3, 0, 0, 0),
    ("july/notes.txt", "other", 1, 0, 0, 0, 0),
    ("august/Metro_zhvi.csv", "housing", 2, 1, 1, 0, 0),
    ("august/Metro_stock.csv", "housing", 2, 1, 2, 0, 0),
    ("august/metro_series_update.txt", "labor", 2, 2, 0, 2, 1),
    ("late/Metro_header_only.csv", "housing", 3, 0, 0, 0, 0),
    ("late/Metro_price_cut.csv", "housing", 3, 0, 0, 1, 0),
    ("late/metro_list.csv", "metro_list", 3, 0, 0, 0, 0),
]
EMPTY_FILE_AUDIT_ROW = ("Metro_empty.csv", "housing", 1, 0, 0, 0, 0)


@pytest.mark.parametrize(("step", "call"), [("move", 11), ("create_whole", 2)])
def test_ingest_is_idempotent_across_interruptions_and_reruns(
    spark, messy_dir, output_dir, step, call
):
    with stopped(filesystem, step, call):
        downloads_incremental_ingest(spark, messy_dir, output_dir)
    files_before_retry = set(Path(output_dir, "housing_downloads.parquet").iterdir())
    for _ in range(2):
        assert_rows(
            downloads_incremental_ingest(spark, messy_dir, output_dir),
            EXPECTED_FILE_AUDIT,
        )
    assert files_before_retry < set(
        Path(output_dir, "housing_downloads.parquet").iterdir()
    )


def test_ingests_raw_files_into_tables_for_downstream_jobs(spark, tmp_path, output_dir):
    raw_dir = write_raw_files(
        tmp_path / "pulls", DOWNLOADED_FILES | {"Metro_empty.csv": []}
    )
    expected = [*EXPECTED_FILE_AUDIT, EMPTY_FILE_AUDIT_ROW]
    audit_df = downloads_incremental_ingest(spark, raw_dir, output_dir, earlier_runs=())
    assert_rows(
        audit_df.drop("load_run"),
        [(path, file_type, *counts) for path, file_type, _, *counts in expected],
    )
    assert (
        housing_all_metrics(spark, raw_dir).filter("metric = 'Metro_empty.csv'").count()
        == 3
    )
    feeds = Feeds(spark, output_dir)
    zhvi_path = "july/Metro_zhvi.csv"
    labor_path = "august/metro_series_update.txt"
    expected_rejects = [
        (zhvi_path, 5, "too_many_fields"),
        (zhvi_path, 6, "bad_quoting"),
        ("late/Metro_price_cut.csv", 2, "bad_header"),
    ]
    expected_rejects += [
        (labor_path, 4, "no_labor_record"),
        (labor_path, 5, "no_labor_record"),
    ]
    assert_rows(
        feeds.table("rejected_download_lines").drop("line_text", "file_type"),
        expected_rejects,
    )
    bad_values_df = feeds.table("bad_download_values").select(
        "file_path", "line_no", "raw_text"
    )
    assert_rows(
        bad_values_df,
        [(zhvi_path, 4, "n/a"), (zhvi_path, 4, "1,234"), (labor_path, 3, "4.6\tP")],
    )
    assert_rows(feeds.current_rates(), [("10000", JANUARY, 4.5)])
    assert_rows(
        feeds.housing().filter("metro_stock > 0"),
        [("10000", FEBRUARY, "Alpha", 101.0, None, None, 55.0)],
    )


def test_returns_all_metrics_for_each_anchor_row(spark, messy_dir):
    def build_expected_rows(anchor_row, **values_by_metric):
        metrics = [
            "home_value",
            "average_rent",
            "price_cut_share",
            "Metro_stock.csv",
            "Metro_header_only.csv",
        ]
        return [
            (*anchor_row, metric, value)
            for metric in metrics
            for value in values_by_metric.get(metric, [None])
        ]

    expected = [
        *build_expected_rows(
            ("10000", JANUARY, ALPHA), home_value=[100.0], average_rent=[7.5, 8.0]
        ),
        *build_expected_rows(
            ("10000", FEBRUARY, "Alpha"),
            home_value=[101.0],
            **{"Metro_stock.csv": [55.0]},
        ),
        *build_expected_rows(("20000", JANUARY, "Beta")),
    ]
    assert_rows(housing_all_metrics(spark, messy_dir), expected)
