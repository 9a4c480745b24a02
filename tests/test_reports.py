"""Tests for the market report, checked against hand-computed results."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from metrolens.plans.reports.export import market_report_export, single_metro_report
from metrolens.plans.reports.market import market_changes, median_price_comparison
from metrolens.plans.reports.permits import permits_annual
from metrolens.plans.reports.profile import demographic_profile
from metrolens.sinks.outputs import Outputs
from tests.building import (
    PERMIT_HEADERS,
    file_lines,
    month,
    with_row_ids,
    permit_line,
    sales_row,
    write_feeds,
)
from tests.comparing import assert_rows

DATASETS = [
    "demographics",
    "marketchanges",
    "mediansales",
    "monthsofsupply",
    "buildingpermits",
]


def test_demographic_profile_is_formatted_for_display(spark, tmp_path):
    attributes = {
        "totpop_cy": 2500,
        "owner_cy": 550,
        "renter_cy": 365,
        "vacant_cy": 85,
        "tothu_cy": 1000,
    }
    attributes |= {"popgrw10cy": 1.9, "unemprt_cy": 13.2, "medhinc_cy": 65432.0}
    data_dir = write_feeds(
        tmp_path,
        metro_list=[("1", None), ("2", None)],
        geo_attributes=[
            attributes | {"std_geography_id": "1"},
            attributes | {"std_geography_id": "2", "tothu_cy": 0},
        ],
        rate_multipliers=[
            ("1", "US.CBSA", 0.62),
            ("1", "US.CBSA", 0.9),
            ("1", "OTHER", 0.1),
        ],
    )
    expected = [
        ("1", None, 2500, 1000, "55.0%", "36.5%", "8.5%", "1.9%", "8.1%", "$65,432"),
        ("2", None, 2500, 0, None, None, None, "1.9%", None, "$65,432"),
    ]
    assert_rows(demographic_profile(spark, data_dir), expected)
    assert_rows(demographic_profile(spark, data_dir, geo_ids=["2"]), expected[1:])


def test_snapshot_uses_row_offsets_and_keeps_all_rows_of_selected_months(
    spark, tmp_path
):
    rows = [
        sales_row("gap", month(2019, m), 1, median_dom_mom="3")
        for m in range(5, 19)
        if m != 13
    ]
    rows += [sales_row("short", month(2020, 6), 1, median_dom_mom="3")]
    rows += [
        sales_row("resent", month(2020, m), 1, median_dom_mom="3")
        for m in [4, *[5] * 40, 6]
    ]
    snapshot_df = market_changes(
        spark, write_feeds(tmp_path, sales_export=with_row_ids(rows))
    )
    counts_df = snapshot_df.groupBy("geo_id", "month", "periods_back").agg(
        F.count("*"), F.count("median_dom_mom")
    )
    expected = [
        ("gap", month(2020, 6), 0, 1, 1),
        ("gap", month(2020, 5), 1, 1, 0),
        ("gap", month(2019, 5), 12, 1, 0),
        ("short", month(2020, 6), 0, 1, 1),
        ("resent", month(2020, 6), 0, 1, 1),
        ("resent", month(2020, 5), 1, 40, 0),
    ]
    assert_rows(counts_df, expected)


def test_price_comparison_uses_earliest_name_and_only_shared_months(spark, tmp_path):
    rows = [
        sales_row("19124", month(2020, 2), "$265.5K", parent_metro_region="Later"),
        sales_row("19124", month(2020, 1), "$1K", parent_metro_region="Earliest"),
        sales_row("other", month(2020, 2), "$2K"),
        sales_row("1400", "2/1/20", "$1,250K"),
        sales_row("1400", "3/1/20", "$9K"),
    ]
    data_dir = write_feeds(
        tmp_path,
        sales_export=with_row_ids(rows),
        geo_crosswalk=[("19124", "sales", "19100")],
    )
    comparison_df = median_price_comparison(spark, data_dir, geo_ids=["19100"])
    assert_rows(
        comparison_df, [("19100", "Earliest", month(2020, 2), 265_500, 1_250_000)]
    )


def test_year_to_date_totals_stop_at_first_missing_month(spark, tmp_path, output_dir):
    files = {
        "ma2019a.txt": permit_line("201999", "31100", "Closed", 90, 9, 9, 9),
        "ma2020a.txt": permit_line("202099", "31100", "Too early", 1, 1, 1, 1),
        "ma2001c.txt": permit_line("202001", "31100", "First", 10, "", 1, 0),
        "ma2002c.txt": permit_line("202002", "31100", "Second", 5, "x", "", 0),
        "ma2004c.txt": permit_line("202004", "31100", "After the gap", 7, 7, 7, 7),
    }
    lines = [
        row
        for name, line in files.items()
        for row in file_lines(name, [*PERMIT_HEADERS, line])
    ]
    data_dir = write_feeds(
        tmp_path, permit_lines=lines, geo_crosswalk=[("31100", "permits", "31080")]
    )
    annual_totals = [
        (2019, month(2019, 1), "Closed", 90, 9, 9, 9),
        (2020, month(2020, 1), "First", 15, None, 1, 0),
    ]
    assert_rows(
        permits_annual(spark, data_dir, output_dir),
        [("31100", *totals) for totals in annual_totals],
    )
    assert_rows(
        permits_annual(spark, data_dir, canonical_ids=True),
        [("31080", *totals) for totals in annual_totals],
    )
    unused_counts_df = (
        Outputs(spark, output_dir)
        .findings.scan_table("unused_report_periods")
        .groupBy("grain", "status")
        .count()
    )
    assert_rows(
        unused_counts_df,
        [
            ("annual", "missing", 16),
            ("monthly", "missing", 9),
            ("monthly", "after_gap", 1),
        ],
    )


@pytest.fixture(scope="module")
def exported(spark, messy_dir, tmp_path_factory):
    outputs = Outputs(spark, str(tmp_path_factory.mktemp("report")))
    outputs.write_report("mediansales", spark.range(3), "csv")
    market_report_export(spark, messy_dir, outputs.root)
    return outputs.reports


@pytest.mark.parametrize("dataset", ["marketchanges", "mediansales", "monthsofsupply"])
def test_sales_reports_are_sorted_by_metro_then_descending_month(exported, dataset):
    files = sorted(Path(exported.path(dataset)).glob("part-*"))
    sort_keys = [
        (row["geo_id"], -row["month"].toordinal())
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_single_metro_report_matches_filtered_full_report(
    spark, messy_dir, exported, output_dir
):
    single_metro_report(
        spark, messy_dir, output_dir, geo_id="00100", file_format="parquet"
    )
    for dataset in DATASETS:
        expected = exported.scan_table(dataset).filter("geo_id = '00100'").collect()
        assert expected
        assert_rows(Outputs(spark, output_dir).reports.scan_table(dataset), expected)


def test_unlisted_metro_produces_empty_datasets(spark, messy_dir, output_dir):
    assert single_metro_report(spark, messy_dir, output_dir, geo_id="70000").isEmpty()
    assert {path.name for path in Path(output_dir, "reports").iterdir()} == {
        *DATASETS,
        "_releases",
    }
