"""Test the warehouse build from raw downloads against manually calculated results."""

from __future__ import annotations

import json
import uuid

import pytest
from metrolens.periods import Periods
from metrolens.plans.landing.ingest import ingest_landed_files
from metrolens.plans.landing.typed import labor_observations
from metrolens.plans.trends.panels import housing_monthly
from metrolens.plans.trends.views import latest_scorecard
from metrolens.schemas import INPUT_SCHEMAS
from metrolens.sinks.outputs import Outputs
from tests.building import PERMIT_HEADERS, download, month, permit_line, write_feeds
from tests.comparing import assert_rows

JANUARY, FEBRUARY = month(2014, 1), month(2014, 2)
_VARIABLES = [name.upper() for name in INPUT_SCHEMAS["geo_attributes"].names[2:20]]

# Synthetic source files. Beta's labor series and Gamma's permits use geo codes that need remapping.
DOWNLOADS = {
    "housing/Metro_zhvi.csv": [
        "RegionID,SizeRank,RegionName,RegionType,StateName,2013-12-31,2014-01-31,2014-02-28",
        '501,1,"Alpha, TX",Msa,TX,149000,150000,151000',
        '502,2,"Beta, MA",Msa,MA,339000,340000,',
        '503,3,"Gamma, OH",Msa,OH,99000,100000,101000',
    ],
    "housing/Metro_ZORI.csv": [
        "RegionID,RegionName,2014-01,2014-02,2014-03",
        '501,"Alpha, TX",1200,1210,1220',
    ],
    "housing/County_zhvi.csv": ["RegionID,RegionName,2014-01-31", "501,Elsewhere,1"],
    "metro_list/metros.csv": [
        "Geo_ID,Geo_Name",
        "26420,Alpha Metropolitan Statistical Area",
        "14460,Beta Metropolitan Statistical Area",
        "99999,United States",
    ],
    "region_lookup/lookup.csv": [
        "Geo_ID,Region_ID",
        "26420,501",
        "14460,502",
        "19430,503",
    ],
    "labor/metro.txt": [
        "series_id\tyear\tperiod\tvalue\tfootnote_codes",
        "LAUMT482642000000003  \t2014\tM01\t   5.5\t",
        "LAUMT482642000000003  \t2014\tM02\t     -\tN",
        "LAUMT482642000000003  \t2014\tM13\t   5.0\t",
        "LAUMT482642000000004  \t2014\tM01\t170000\t",
        "LASMT482642000000003  \t2014\tM01\t   5.3\t",
        "LAUMT257165000000003  \t2014\tM02\t   5.8",
        "LAUMT2571650",
    ],
    "national_rate/rate.csv": [
        "A preamble",
        "",
        "observation_date,RATE",
        "2014-01-01 00:00:00,6.6",
    ],
    "permits/ma1401c.txt": [
        *PERMIT_HEADERS,
        "",
        permit_line("201401", "26420", "Alpha TX       ", 100, 10, 7, 50),
        permit_line("201401", "19380", "Gamma OH       ", 20, 2, 0, 6),
        "201401,cut short",
    ],
    "permits/ma1403c.txt": [
        *PERMIT_HEADERS,
        permit_line("201403", "26420", "Alpha TX", 1, 1, 1, 1),
    ],
    "demographics/variables.csv": [
        ",".join(["OBJECTID", "StdGeographyID", "StdGeographyName", *_VARIABLES]),
        "1,26420,Alpha" + ",1000" * len(_VARIABLES),
        "2,102001,Nation" + ",9000" * len(_VARIABLES),
    ],
}

EXPECTED_TRENDS = [
    ("26420", JANUARY, "Alpha, TX", 150000.0, 1200.0, None, 5.5, 100, 10, 7, 50),
    (
        "26420",
        FEBRUARY,
        "Alpha, TX",
        151000.0,
        1210.0,
        None,
        None,
        None,
        None,
        None,
        None,
    ),
    ("14460", FEBRUARY, "Beta, MA", None, None, None, 5.8, None, None, None, None),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("landing")
    tables_dir = str(tmp_path_factory.mktemp("tables"))
    for name, lines in DOWNLOADS.items():
        (landing_dir / name).parent.mkdir(exist_ok=True)
        (landing_dir / name).write_text("\r\n".join(lines), encoding="utf-8")
    counts = dict(ingest_landed_files(spark, str(landing_dir), tables_dir).collect())
    assert (
        counts["housing_downloads"],
        counts["labor_lines"],
        counts["geo_crosswalk"],
    ) == (4, 8, 37)
    return tables_dir


def test_malformed_labor_lines_are_quarantined_with_a_warning(
    spark, data_dir, output_dir, caplog
):
    assert labor_observations(spark, data_dir, output_dir).count() == 6
    assert_rows(
        Outputs(spark, output_dir).findings.scan_table("stray_labor_lines"),
        [("metro.txt", 8, "LAUMT2571650")],
    )
    assert "stray_labor_lines: 1 rows" in caplog.text


def test_scorecard_handles_missing_rent_data(spark, tmp_path):
    tables = {
        "home_values_wide": [download("r", "A", {JANUARY: 5.0})],
        "rents_wide": None,
        "price_cuts_wide": None,
    }
    data_dir = write_feeds(
        tmp_path, metro_list=[("1", "A")], region_lookup=[("r", "1")], **tables
    )
    assert_rows(
        latest_scorecard(spark, data_dir).select(
            "geo_id", "home_value", "average_rent"
        ),
        [("1", 5.0, None)],
    )


def test_housing_start_year_is_configurable(spark, data_dir):
    assert (
        housing_monthly(spark, data_dir, periods=Periods(housing_from=2013)).count()
        == 6
    )
