"""Test analysis and data quality jobs on small synthetic inputs against hand-calculated results."""

from __future__ import annotations

import datetime as dt

import pytest

from metrolens.catalog import JOBS
from metrolens.sinks.outputs import Outputs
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

JAN, FEB, MAR, APR, MAY, JUN = (month(2014, number) for number in range(1, 7))
A = "10000"
B = "20000"
UNLISTED = "30000"
NATION = "99999"
EARLIER = dt.datetime(2020, 1, 1)
PEOPLE = 2**31 - 1


@pytest.fixture(scope="module")
def panel(spark, tmp_path_factory):
    """Return a job runner whose feeds yield four trend rows for A in January, one for A in April and one for B in January."""
    permits = [
        permit_line("201401", code, "A", *counts)
        for code, counts in [(A, (1, 2, "", "")), ("19999", (7,) * 4)]
    ]
    rates = [
        (A, JAN, 4.0),
        ("70000", JAN, 6.0),
        (A, APR, "-"),
        (B, JAN, 3.0),
        (UNLISTED, JAN, 1.0),
    ]
    crosswalk_rows = [
        ("70000", "labor", A),
        ("60000", "labor", "70000"),
        ("19999", "permits", A),
    ]
    data_dir = write_feeds(
        tmp_path_factory.mktemp("panel"),
        metro_list=[
            (A, "A"),
            (A, "A again"),
            (B, "B"),
            ("40000", "Only listed"),
            (None, "No id"),
        ],
        region_lookup=[("a", A), ("a", A), ("b", B), ("c", UNLISTED), ("d", None)],
        geo_crosswalk=[*crosswalk_rows, ("1", "history", A)],
        home_values_wide=[
            download("a", "A", {JAN: 100.0, APR: 200.5}),
            download("b", "B" * 51, {JAN: None}),
            *[
                download(region, "Other", {JAN: 1.0})
                for region in ("c", "d", "d", None)
            ],
            download("e", "County", {JAN: 1.0}, file_name="County_zhvi.csv"),
        ],
        rents_wide=[download("a", "A", {JAN: 2.0**31})],
        labor_lines=file_lines(
            "a.txt",
            [labor_line(*rate) for rate in [*rates, ("50000", month(2011, 1), 1.0)]],
        ),
        national_rate_lines=[(1, "2014-01-01,5.0")],
        permit_lines=file_lines("ma1401c.txt", [*PERMIT_HEADERS, *permits]),
        geo_attributes=[
            {"std_geography_id": code, "tspop14_cy": PEOPLE}
            for code in (A, "40000", "102001")
        ],
        sales_export=with_row_ids(
            [
                sales_row(A, JAN, 9, inventory=3),
                sales_row(A, JAN, 8, loaded_at=EARLIER),
                sales_row(B, FEB, 7),
            ]
        ),
    )
    return lambda job: JOBS[job](spark, data_dir)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: JOBS[job](spark, write_feeds(tmp_path, **tables))


def make_region_sale(code, day, price, region_type="county", **overrides):
    return sales_row(
        code,
        day,
        price,
        region_type=region_type,
        parent_metro_code=A,
        region_name=code.upper(),
        **overrides,
    )


def test_sales_and_population_joins_preserve_trend_row_count(panel):
    enriched_df = panel("trends_with_sales").select(
        "geo_id", "month", "median_sale_price", "inventory", "population"
    )
    assert_rows(
        enriched_df,
        [(A, JAN, 9, 3, PEOPLE)] * 4
        + [(A, APR, None, None, PEOPLE), (B, JAN, None, None, None)],
    )


def test_period_rollup_weights_months_equally(panel):
    expected = [
        (A, "quarter", JAN, 1, 100.0, 2.0**31, 5.0, 28),
        (A, "quarter", APR, 1, 200.5, None, None, None),
        *[(A, grain, JAN, 2, 150.25, 2.0**31, 5.0, 28) for grain in ("year", "all")],
        *[
            (B, grain, JAN, 1, None, None, 3.0, None)
            for grain in ("quarter", "year", "all")
        ],
    ]
    assert_rows(panel("trends_period_rollup"), expected)


def test_reports_each_unmatched_id_once_per_finding(panel):
    expected = [
        ("housing_unmapped", "d"),
        ("housing_unlisted", UNLISTED),
        *[("unemployment_unlisted", code) for code in (UNLISTED, NATION)],
        ("trends_without_population", B),
        *[("population_without_trends", code) for code in ("40000", NATION)],
    ]
    assert_rows(panel("unmatched_metros"), expected)


def test_coverage_counts_distinct_metros(panel):
    expected = [
        ("housing_vs_list", 2, 3, 2, True),
        ("unemployment_vs_list", 2, 3, 2, True),
        ("trends_vs_population", 2, 3, 1, True),
        ("trends_vs_permits", 2, 1, 1, True),
    ]
    assert_rows(panel("coverage_counts"), expected)


def test_crosswalk_audit_uses_raw_source_codes(panel):
    expected = [
        ("labor", "70000", A, 1, 2, True, False),
        ("labor", "60000", "70000", 0, 1, False, True),
        ("permits", "19999", A, 1, 1, True, False),
    ]
    assert_rows(panel("crosswalk_audit"), expected)


def test_state_unemployment_rate_uses_latest_counts(run):
    counts = [
        (A, 99, "04"),
        (A, 10, "04"),
        (A, 100, "06"),
        (B, 10, "04"),
        (B, 900, "06"),
        (B, 900, "06"),
    ]
    counts += [
        (UNLISTED, 5, "04"),
        (UNLISTED, 0, "06"),
        ("40000", 5, "04"),
        ("40000", "-", "04"),
        ("40000", 9, "06"),
    ]
    lines = file_lines(
        "a.txt",
        [labor_line(code, JAN, value, measure) for code, value, measure in counts],
    )
    assert_rows(
        run("state_unemployment", labor_lines=lines),
        [("48", JAN, 2, 20.0, 1000.0, 2.0)],
    )


def test_unemployment_spell_ends_on_equal_or_missing_rate_and_uses_earliest_peak(run):
    rates = zip(
        [JAN, FEB, MAR, APR, MAY, JUN], [6.0, 6.0, 5.0, 7.0, 9.0, 5.001], strict=True
    )
    national_lines = enumerate(
        [
            "2014-01-01,9",
            *[f"{day},5" for day in (JAN, FEB, MAR, APR, JUN)],
            "2014-05-01,.",
        ]
    )
    lines = file_lines(
        "a.txt",
        [labor_line(code, day, rate) for day, rate in rates for code in (A, UNLISTED)],
    )
    spells_df = run(
        "unemployment_spells",
        metro_list=[(A, "A")],
        labor_lines=lines,
        national_rate_lines=national_lines,
    )
    assert_rows(
        spells_df,
        [
            (A, JAN, FEB, 2, 6.0, JAN),
            (A, APR, APR, 1, 7.0, APR),
            (A, JUN, JUN, 1, 5.001, JUN),
        ],
    )


def test_tied_markets_share_heat_rank(run):
    metrics = [
        ("a", 1, 30, 0.1),
        ("b", 1, 20, 0.2),
        ("c", 3, 40, 0.2),
        ("d", 1, 1, 0.0),
        ("d", 1, float("nan"), 0.0),
    ]
    rows = [
        sales_row(
            code, JAN, 1, months_of_supply=supply, median_dom=dom, price_drops=drops
        )
        for code, supply, dom, drops in metrics
    ]
    ranks_df = run("market_heat_ranking", sales_export=with_row_ids(rows))
    assert_rows(
        ranks_df,
        [("a", JAN, 1, 2, 1, 1), ("b", JAN, 1, 1, 2, 1), ("c", JAN, 3, 3, 2, 3)],
    )


def test_submarkets_roll_up_by_region_type(run):
    rows = [
        make_region_sale("a", JAN, 999, inventory=50),
        make_region_sale("a", JAN, 100, inventory=1, new_listings=3),
    ]
    rows += [
        make_region_sale("b", JAN, 201, new_listings=1),
        make_region_sale("c", JAN, 0, new_listings=6),
        make_region_sale("d", JAN, None, "place"),
    ]
    expected = [
        (A, "county", JAN, 3, 1, 10.0, 150.5, 125.25),
        (A, "place", JAN, 1, None, None, None, None),
    ]
    assert_rows(run("submarket_rollup", sales_export=with_row_ids(rows)), expected)


def test_tied_prices_share_percentile_and_missing_metro_price_gives_null_ratio(run):
    rows = [
        sales_row(A, JAN, 200),
        sales_row(A, FEB, 0),
        make_region_sale("a", FEB, 5),
        make_region_sale("z", JAN, 0),
    ]
    rows += [
        make_region_sale(code, JAN, price)
        for code, price in zip("abcd", [100, 300, 300, 400], strict=True)
    ]
    premiums_df = run("submarket_price_premium", sales_export=with_row_ids(rows)).drop(
        "metro_id", "region_type", "price"
    )
    january_rows = [
        (code, JAN, 200, *metrics)
        for code, *metrics in [("a", 0.5, 0.0), ("b", 1.5, 0.25), ("c", 1.5, 0.25)]
    ]
    assert_rows(
        premiums_df,
        [*january_rows, ("d", JAN, 200, 2.0, 0.75), ("a", FEB, None, None, 0.0)],
    )


def test_top_five_submarkets_by_price_growth_break_ties_by_id(run):
    prices = dict(zip("gfedcba", [20, 20, 30, 20, 20, 20, 5], strict=True))
    rows = [make_region_sale(code, month(2013, 1), 10) for code in prices] + [
        make_region_sale(code, JAN, price) for code, price in prices.items()
    ]
    rows += [
        make_region_sale("new", JAN, 99),
        make_region_sale("free", month(2013, 1), 0),
        make_region_sale("free", JAN, 99),
    ]
    expected = [(A, JAN, 1, "e", "E", 30, 3.0)]
    expected += [
        (A, JAN, rank, code, code.upper(), 20, 2.0)
        for rank, code in enumerate("bcdf", 2)
    ]
    assert_rows(run("top_submarkets", sales_export=with_row_ids(rows)), expected)


def test_multiplier_refresh_upserts_into_output_table(spark, tmp_path, output_dir):
    existing_rows = [
        (A, "US.CBSA", 3.0),
        (A, "US.CBSA", 2.0),
        (UNLISTED, "US.CBSA", 1.5),
        (A, "US.County", 9.0),
        (B, None, 8.0),
    ]
    rates = [
        (A, JAN, 1.0),
        (A, FEB, 6.0),
        (A, MAR, "-"),
        (B, JAN, 2.0),
        (UNLISTED, JAN, 2.0),
    ]
    estimates = {A: 4, B: 4, UNLISTED: 0}
    data_dir = write_feeds(
        tmp_path,
        rate_multipliers=existing_rows,
        labor_lines=file_lines("a.txt", [labor_line(*rate) for rate in rates]),
        geo_attributes=[
            {"std_geography_id": code, "unemprt_cy": rate}
            for code, rate in estimates.items()
        ],
    )
    changes_df = JOBS["unemployment_multiplier_refresh"](spark, data_dir, output_dir)
    assert_rows(
        changes_df,
        [
            (A, 2.0, 1.5, "updated"),
            (B, None, 0.5, "inserted"),
            (UNLISTED, 1.5, 1.5, "kept"),
        ],
    )
    merged_rows = [(A, "US.CBSA", 1.5), (B, "US.CBSA", 0.5), *existing_rows[2:]]
    assert_rows(
        Outputs(spark, output_dir).tables.scan_table("rate_multipliers"), merged_rows
    )
