"""Monthly housing and unemployment panels that are joined to build the trends table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from metrolens.operators.checks import coverage_gaps
from metrolens.operators.geography import translate_region_ids
from metrolens.periods import DEFAULT_PERIODS, Periods
from metrolens.runtime import run_concurrently
from metrolens.sinks.outputs import Outputs
from metrolens.sources.feeds import Feeds
from metrolens.sources.housing import pack_metro_series
from metrolens.sources.labor import labor_records, filter_short_lines


def report_housing_coverage(feeds: Feeds, outputs: Outputs) -> None:
    """Record a finding for metros that appear in the metro list or the home-value download, but not both."""
    downloaded_metros = translate_region_ids(
        pack_metro_series(feeds.download("home_value")), feeds.region_lookup()
    )
    gaps = coverage_gaps(
        {"metro_list": feeds.table("metro_list"), "downloads": downloaded_metros}
    )
    outputs.record_finding("housing_coverage_gaps", gaps)


def report_short_labor_lines(feeds: Feeds, outputs: Outputs) -> None:
    """Record a finding for labor lines that were padded because their last field was missing."""
    padded_records = labor_records(filter_short_lines(feeds.table("labor_lines")))
    outputs.record_finding(
        "short_labor_lines", padded_records.select("file_path", "line_no", "series_id")
    )


def housing_monthly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Return home value, rent and price-cut share for each listed metro and month.

    Every home-value cell produces a row, even if it is empty. Metros missing from the metro list
    or the download are recorded as a finding.
    """
    feeds = Feeds(spark, data_dir, periods)
    panel, _ = run_concurrently(
        spark,
        feeds.housing,
        partial(report_housing_coverage, feeds, Outputs(spark, output_dir)),
    )
    return panel


def unemployment_monthly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Return unadjusted monthly unemployment rates for the listed metros and the nation.

    Duplicates and revisions are kept. Lines missing their last field are included and recorded as a finding.
    """
    feeds = Feeds(spark, data_dir, periods)
    report_short_labor_lines(feeds, Outputs(spark, output_dir))
    return feeds.unemployment()
