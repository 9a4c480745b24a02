"""Test ingestion of successive batches, using synthetic files with some deliberately malformed values."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from metrolens.catalog import JOBS_BY_TOPIC
from metrolens.periods import Periods
from metrolens.plans.landing.ingest import ingest_landed_files
from metrolens.plans.landing.typed import housing_metrics_long
from metrolens.runtime import run_concurrently
from metrolens.schemas import INPUT_SCHEMAS
from metrolens.sinks.landing import LandedTables
from metrolens.sinks.outputs import Outputs
from metrolens.sources.feeds import Feeds
from metrolens.streaming.permits import stream_permit_totals
from tests.building import (
    PERMIT_HEADERS,
    labor_line,
    write_raw_files,
    month,
    permit_line,
    write_feeds,
)
from tests.comparing import assert_rows
from tests.settings import configured

JANUARY, FEBRUARY = month(2020, 1), month(2020, 2)
DIMENSION_FILES = {
    "metro_list/metros.csv": ["Geo_ID,Geo_Name", "10000,Alpha"],
    "region_lookup/lookup.csv": ["Region_ID,Geo_ID", "1,10000"],
}


def make_export_lines(*rows: tuple) -> list[str]:
    populated_columns = [
        "table_id",
        "period_begin",
        "median_sale_price",
        "inventory",
        "loaded_at",
        "region_type",
    ]
    columns = populated_columns + [
        name
        for name in INPUT_SCHEMAS["sales_export"].names[1:]
        if name not in populated_columns
    ]
    return [
        ",".join(columns),
        *[",".join(map(str, [*row, "2020-03-01T00:00:00", "metro"])) for row in rows],
    ]


def test_streams_resumed_after_second_ingest_match_fresh_run(
    spark, tmp_path, output_dir
):
    first_batch = {
        "sales/z.csv": make_export_lines(
            ("1400", JANUARY, "$9K", 1), ("10000", JANUARY, "$1K", 1)
        ),
        "labor/a.txt": [labor_line("10000", month(2019, 1), 2.0)],
        "permits/ma2001c.txt": [
            *PERMIT_HEADERS,
            permit_line("202001", "10000", "Alpha", 1, 2, 3, 4),
        ],
    }
    second_batch = {
        "sales/a.csv": make_export_lines(
            ("10000", FEBRUARY, "$2K", '"1,234"'), ("10000", JANUARY, "$3K", 1)
        ),
        "labor/b.txt": [
            "value\tperiod\tyear\tseries_id",
            "5.0\tM01\t2020\tLAUMT481000000000003",
        ],
        "permits/ma2002c.txt": [
            *PERMIT_HEADERS,
            permit_line("202002", "10000", "Alpha", 1, 1, 1, 1),
        ],
    }
    landing_dir = tmp_path / "landing"
    data_dir = str(tmp_path / "data")
    jobs = JOBS_BY_TOPIC["streaming"]
    for batch in (DIMENSION_FILES | first_batch, second_batch):
        ingest_landed_files(spark, write_raw_files(landing_dir, batch), data_dir)
        resumed_results = run_concurrently(
            spark, *[partial(job, spark, data_dir, output_dir) for job in jobs]
        )
    fresh_results = run_concurrently(
        spark, *[partial(job, spark, data_dir) for job in jobs]
    )
    for resumed_df, fresh_df in zip(resumed_results, fresh_results, strict=True):
        assert not fresh_df.isEmpty()
        assert_rows(resumed_df, fresh_df.collect())
    findings = Outputs(spark, data_dir).findings
    assert_rows(
        findings.scan_table("failed_casts"), [("sales", "a.csv", "inventory", "1,234")]
    )

    counts = ingest_landed_files(
        spark, write_raw_files(landing_dir, {"labor/a.txt": ["edited"]}), data_dir
    )
    assert {("sales_export", 4), ("labor_lines", 3), ("permit_lines", 6)} <= set(
        counts.collect()
    )
    assert_rows(
        findings.scan_table("rejected_lines"),
        [("a.txt", 1, "no_labor_record", "edited", "labor")],
    )
    assert_rows(
        findings.scan_table("failed_casts"), [("sales", "a.csv", "inventory", "1,234")]
    )
    assert_rows(
        Feeds(spark, data_dir).sales().select("row_id", "price"),
        enumerate([9000, 1000, 2000, 3000], 1),
    )


def test_ingest_refuses_to_append_to_untracked_table(spark, tmp_path):
    with pytest.raises(FileExistsError, match="labor_lines"):
        ingest_landed_files(
            spark,
            write_raw_files(tmp_path / "landing", {"labor/a.txt": ["a"]}),
            write_feeds(tmp_path / "data"),
        )


def test_housing_files_keep_own_months_and_extra_metrics_propagate_to_panel(
    spark, tmp_path, output_dir
):
    raw_files = {
        "housing/Metro_zhvi_old.csv": [
            "RegionID,RegionName,2013-12-31,2020-01-31",
            "1,Alpha,n/a,100",
        ],
        "housing/Metro_zhvi_new.csv": ["RegionID,RegionName,2020-02-29", "1,Alpha,101"],
        "housing/Metro_invt_fs.csv": ["RegionName,RegionID,2020-02", "Alpha,1,7"],
        "labor/a.txt": [labor_line("10000", FEBRUARY, 2.0)],
        "national_rate/rate.csv": ["2020-02-01,3"],
        "permits/ma2001c.txt": PERMIT_HEADERS,
    }
    ingest_landed_files(
        spark,
        write_raw_files(tmp_path / "landing", DIMENSION_FILES | raw_files),
        output_dir,
    )
    home_values = [
        ("home_value", month(2013, 12), None),
        ("home_value", JANUARY, 100.0),
        ("home_value", FEBRUARY, 101.0),
    ]
    long_df = housing_metrics_long(spark, output_dir)
    feeds = Feeds(spark, output_dir)
    assert_rows(
        long_df.select("metric", "month", "amount"),
        [*home_values, ("value", FEBRUARY, 7.0)],
    )
    assert_rows(
        feeds.housing().select("home_value", "metro_invt_fs"),
        [(100.0, None), (101.0, 7.0)],
    )
    assert_rows(
        feeds.trends().select("metro_invt_fs", "unemployment_rate"), [(7.0, 2.0)]
    )
    failed_casts = Outputs(spark, output_dir).findings.scan_table("failed_casts")
    assert_rows(failed_casts, [("housing", "Metro_zhvi_old.csv", "2013-12-01", "n/a")])


def test_permit_file_split_across_part_files_is_fully_counted(
    spark, tmp_path, output_dir
):
    lines = [
        *PERMIT_HEADERS,
        *[permit_line("202001", "10000", "Alpha", 1, 0, 0, 2)] * 3000,
    ]
    with configured(spark, {"spark.sql.files.maxRecordsPerFile": "1200"}):
        ingest_landed_files(
            spark,
            write_raw_files(tmp_path / "landing", {"permits/ma2001c.txt": lines}),
            output_dir,
        )
    assert len(list(Path(output_dir, "permit_lines.parquet").rglob("*.parquet"))) > 1
    for files_per_batch in (None, 1):
        totals = stream_permit_totals(
            spark, output_dir, files_per_batch=files_per_batch
        )
        assert_rows(totals, [("10000", 2020, 3000, JANUARY, 3000, 0, 0, 6000)])


def test_permit_reads_prune_partitions_by_grain_and_year(spark, tmp_path, output_dir):
    lines = [*PERMIT_HEADERS, permit_line("202001", "10000", "Alpha", 1, 2, 3, 4)]
    file_names = [
        "ma2001c.txt",
        "ma1901c.txt",
        "ma2019a.txt",
        "ma2020a.txt",
        "notes.txt",
    ]
    ingest_landed_files(
        spark,
        write_raw_files(
            tmp_path / "landing", {f"permits/{name}": lines for name in file_names}
        ),
        output_dir,
    )
    assert Feeds(spark, output_dir).table("permit_lines").count() == 15
    for pruned_partition in (
        "monthly/file_year=2019",
        "annual/file_year=2020",
        "other/file_year=0",
    ):
        (file,) = Path(
            output_dir, f"permit_lines.parquet/file_grain={pruned_partition}"
        ).glob("*.parquet")
        file.write_text("damaged on purpose, so that opening it fails")
    files = Feeds(spark, output_dir).permit_files(
        monthly=range(2020, 2021), annual=range(2019, 2020)
    )
    assert_rows(files.select("grain", "year"), [("monthly", 2020), ("annual", 2019)])


def test_unpartitioned_permit_table_stays_unpartitioned(
    spark, tmp_path, output_dir, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(LandedTables, "is_flat", lambda self, name: True)
        ingest_landed_files(
            spark,
            write_raw_files(
                tmp_path / "landing", {"permits/ma2001c.txt": PERMIT_HEADERS}
            ),
            output_dir,
        )
    ingest_landed_files(
        spark,
        write_raw_files(tmp_path / "landing", {"permits/ma2002c.txt": PERMIT_HEADERS}),
        output_dir,
    )
    assert_rows(
        Feeds(spark, output_dir).permit_files(range(2020, 2021)).select("month_number"),
        [(1,), (2,)],
    )


def test_population_years_derive_from_open_year_or_explicit_mapping(
    spark, tmp_path, output_dir
):
    columns = [*INPUT_SCHEMAS["geo_attributes"].names, "tspop20_cy"]
    periods = Periods(open_year=2021)
    record = {
        "std_geography_id": "10000",
        "tspop19_cy": "19",
        "tspop20_cy": "20",
        "totpop_cy": "21",
    }
    raw_files = {
        "demographics/all.csv": [
            ",".join(columns),
            ",".join(record.get(name, "") for name in columns),
        ]
    }
    ingest_landed_files(
        spark,
        write_raw_files(tmp_path / "landing", DIMENSION_FILES | raw_files),
        output_dir,
        periods=periods,
    )
    recent_df = (
        Feeds(spark, output_dir, periods).population().filter(F.col("year") > 2018)
    )
    assert_rows(
        recent_df.select("year", "population"), [(2019, 19), (2020, 20), (2021, 21)]
    )
    mapped_df = Feeds(
        spark, output_dir, Periods(population_variables={"totpop_cy": 1999})
    ).population()
    assert_rows(mapped_df, [("10000", 1999, None, 21)])


def test_feed_table_is_empty_until_first_file_arrives(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    data_dir = str(tmp_path / "data")
    (landing_dir / "permits").mkdir(parents=True)
    assert (
        dict(ingest_landed_files(spark, str(landing_dir), data_dir).collect())[
            "permit_lines"
        ]
        == 0
    )
    assert Feeds(spark, data_dir).monthly_permits().collect() == []

    raw_files = {
        "permits/ma2001c.txt": [
            *PERMIT_HEADERS,
            permit_line("202001", "10000", "Alpha", 1, 2, 3, 4),
        ]
    }
    ingest_landed_files(spark, write_raw_files(landing_dir, raw_files), data_dir)
    assert_rows(
        Feeds(spark, data_dir).monthly_permits(),
        [("10000", JANUARY, "Alpha", 1, 2, 3, 4)],
    )
