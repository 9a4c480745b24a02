"""Annual building permit report."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from metrolens.operators.geography import filter_geographies, remap_geo_ids
from metrolens.periods import DEFAULT_PERIODS, Periods
from metrolens.runtime import run_concurrently
from metrolens.sinks.outputs import Outputs
from metrolens.sources import permits
from metrolens.sources.feeds import Feeds


def permits_annual(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    periods: Periods = DEFAULT_PERIODS,
    geo_ids: Collection[str] | None = None,
    canonical_ids: bool = False,
) -> DataFrame:
    """Write the ``buildingpermits`` report: permitted units per metro and year.

    Closed years come from annual files. The open year sums its monthly files up to the first missing
    month, or all of them if ``stop_at_missing_month`` is disabled. Source area codes are remapped only if
    ``canonical_ids`` is set. Missing files and rejected lines are recorded as findings.
    """
    feeds = Feeds(spark, data_dir, periods)
    outputs = Outputs(spark, output_dir)
    years = periods.permit_report_years
    stop_at_gap = periods.stop_at_missing_month
    parsed, files = feeds.staged_permits(**years)
    annual_totals = permits.annual_permits(parsed, files, stop_at_gap)
    if canonical_ids:
        annual_totals = remap_geo_ids(annual_totals, feeds.crosswalk(), "permits")
    unused_periods = permits.delivery_calendar(
        files, **years, stop_at_gap=stop_at_gap
    ).filter("status != 'used'")
    report, _, _ = run_concurrently(
        spark,
        partial(
            outputs.write_report,
            "buildingpermits",
            filter_geographies(annual_totals, geo_ids),
        ),
        partial(
            outputs.record_finding,
            "rejected_report_permit_lines",
            permits.rejected(parsed),
        ),
        partial(outputs.record_finding, "unused_report_periods", unused_periods),
    )
    return report
