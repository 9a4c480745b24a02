"""Test jobs on one small set of synthetic feeds against hand-calculated rows."""

from __future__ import annotations

import pytest

from metrolens.catalog import JOBS
from tests.building import (
    PERMIT_HEADERS,
    download,
    file_lines,
    labor_line,
    month,
    with_row_ids,
    permit_line,
    sales_row,
    write_feeds,
)
from tests.comparing import assert_rows

A = "10000"
JAN, FEB, MAR, APR, MAY, DEC, NEXT_JAN = (
    month(2014, number) for number in (1, 2, 3, 4, 5, 12, 13)
)
_PERMITS = {
    "ma2014a.txt": [
        permit_line("2014", A, "Alpha", 10, 0, "x", 10),
        permit_line("2014", "Z", "Old", 1, 2, "", 4),
    ],
    "ma1401c.txt": ["cut short", permit_line("201401", "", "Nowhere", 1, 1, 1, 1)],
}
_RATES = [
    ("70000", JAN, 4.0),
    (A, JAN, 4.5),
    (A, MAR, "-"),
    (A, APR, 5.0),
    ("20000", month(2011, 1), 1.0),
]
_PRICES = {JAN: 100, FEB: 110, MAR: 1000, APR: 120, MAY: 130}
FEEDS = {
    "metro_list": [
        (A, "Alpha Metropolitan Statistical Area"),
        ("B", "Beta"),
        ("99999", "Nation"),
    ],
    "region_lookup": [("a", A), ("b", "B"), ("us", "99999")],
    "geo_crosswalk": [
        ("70000", "labor", A),
        ("Z", "history", "Y"),
        ("Y", "history", A),
    ],
    "geo_attributes": [
        {
            "std_geography_id": A,
            "medhinc_cy": 100.0,
            "tspop13_cy": 1900,
            "tspop14_cy": 2000,
        },
        {"std_geography_id": "B", "medhinc_cy": 60.0},
    ],
    "home_values_wide": [
        download("a", "Alpha", {JAN: 240.0, FEB: 300.0, NEXT_JAN: 360.0}),
        download("b", "Beta", {JAN: 120.0}),
        download("us", "Nation", {JAN: 180.0}),
    ],
    "rents_wide": [download(region, None, {JAN: 1.0}) for region in ("a", "b", "us")],
    "labor_lines": file_lines("labor.txt", [labor_line(*rate) for rate in _RATES]),
    "national_rate_lines": [(1, "date,rate"), (2, "2010-01-01,0.125")],
    "permit_lines": [
        row
        for path, lines in _PERMITS.items()
        for row in file_lines(path, [*PERMIT_HEADERS, *lines])
    ],
    "sales_export": with_row_ids(
        [
            sales_row(
                A,
                day,
                price,
                months_of_supply=1.015,
                parent_metro_region=f"Name {day.month}",
            )
            for day, price in _PRICES.items()
        ]
        + [
            sales_row("1400", FEB, 5, months_of_supply=supply)
            for supply in (0.125, None)
        ]
    ),
}
_NULL_VALUES = [None] * 6
EXPECTED = {
    "unemployment_monthly": [
        *[
            (A, day, "Alpha", rate)
            for day, rate in [(JAN, 4.0), (JAN, 4.5), (MAR, None), (APR, 5.0)]
        ],
        ("99999", month(2010, 1), "Nation", 0.12),
    ],
    "supply_comparison": [
        (A, "Name 1", FEB, 1.01, 0.12),
        (A, "Name 1", FEB, 1.01, None),
    ],
    "permit_records": [
        ("ma2014a.txt", 3, "annual", 2014, None, "ok", A, "Alpha", 10, 0, None, 10),
        ("ma2014a.txt", 4, "annual", 2014, None, "ok", "Z", "Old", 1, 2, None, 4),
        ("ma1401c.txt", 3, "monthly", 2014, 1, "wrong_width", *_NULL_VALUES),
        ("ma1401c.txt", 4, "monthly", 2014, 1, "no_area", *_NULL_VALUES),
    ],
    "duplicate_keys": [
        ("unemployment_monthly", A, JAN, 2, True),
        ("sales_monthly", "99999", FEB, 2, False),
    ],
    "series_gaps": [
        ("home_value", A, MAR, DEC, 10),
        ("unemployment_rate", A, FEB, MAR, 2),
    ],
    "sale_price_outliers": [(A, MAR, 1000, 115.0, 4)],
    "housing_growth": [
        ("home_value", A, JAN, 240.0, None, None, 100.0),
        ("home_value", A, FEB, 300.0, 1.25, None, 125.0),
        ("home_value", A, NEXT_JAN, 360.0, None, 1.5, 150.0),
        ("home_value", "B", JAN, 120.0, None, None, 100.0),
        ("home_value", "99999", JAN, 180.0, None, None, 100.0),
        *[
            ("average_rent", geo_id, JAN, 1.0, None, None, 100.0)
            for geo_id in (A, "B", "99999")
        ],
    ],
    "price_to_rent": [(A, JAN, 20.0, 2, 15.0), ("B", JAN, 10.0, 1, 15.0)],
    "affordability_ranking": [(A, NEXT_JAN, 3.6, None, 2), ("B", JAN, 2.0, 0.2, 1)],
    "permits_per_capita": [(A, 2014, 20, 2000, 10.0, 5.0)],
    "permit_history_restated": [(A, 2014, 2, 11, 2, None, 14)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("by_hand"), **FEEDS)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(spark, data_dir, job):
    assert_rows(JOBS[job](spark, data_dir), EXPECTED[job])
