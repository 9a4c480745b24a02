"""Coverage checks: metros unmatched between feeds, gaps in monthly series and missing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrolens.functions.dates import month_index
from metrolens.operators.checks import coverage_gaps, reconcile_counts
from metrolens.operators.geography import (
    distinct_region_pairs,
    restrict_to_metros,
    translate_region_ids,
    unmatched_keys,
)
from metrolens.operators.panel import METRO_MONTH, build_geo_lookup, filter_min_year
from metrolens.operators.rows import union_labelled
from metrolens.operators.series import find_gaps
from metrolens.periods import DEFAULT_PERIODS, Periods
from metrolens.runtime import materialize
from metrolens.sources import housing, labor, permits
from metrolens.sources.feeds import Feeds


def unmatched_metros(
    spark: SparkSession, data_dir: str, *, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return the regions and metros dropped by the trends build, with the reason in ``finding``.

    Covers housing regions with no lookup entry, housing and labor metros missing from the metro list,
    and metros present in only one of the trends and population tables.
    """
    feeds = Feeds(spark, data_dir, periods)
    regions = housing.pack_metro_series(feeds.download("home_value"))
    metro_list = feeds.table("metro_list")
    recent_rates = filter_min_year(feeds.rate_records(), periods.labor_from)
    rates = materialize(
        labor.union_national(recent_rates, feeds.national_observations()).select(
            *METRO_MONTH
        )
    )
    unmatched = {
        "housing_unmapped": unmatched_keys(
            regions, distinct_region_pairs(feeds.region_lookup()), "region_id"
        ),
        "housing_unlisted": unmatched_keys(
            translate_region_ids(regions, feeds.region_lookup()), metro_list
        ),
        "unemployment_unlisted": unmatched_keys(rates, metro_list),
    }
    trends = build_geo_lookup(feeds.listed_cells(), rates)
    population = feeds.metro_attributes(with_nation=True)
    gaps = coverage_gaps({"trends": trends, "population": population}).select(
        F.when(F.col("missing_from") == "population", "trends_without_population")
        .otherwise("population_without_trends")
        .alias("finding"),
        F.col("geo_id").alias("area_id"),
    )
    return union_labelled(
        {name: ids.toDF("area_id") for name, ids in unmatched.items()}, "finding"
    ).unionByName(gaps)


def coverage_counts(
    spark: SparkSession, data_dir: str, *, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Reconcile metro counts between stages of the trends build that should match."""
    feeds = Feeds(spark, data_dir, periods)
    unemployment = materialize(feeds.unemployment().select(*METRO_MONTH))
    stages = {
        "list": feeds.table("metro_list"),
        "housing": feeds.listed_cells(),
        "unemployment": unemployment,
        "trends": build_geo_lookup(feeds.listed_cells(), unemployment),
        "population": feeds.metro_attributes(with_nation=True),
        "permits": feeds.monthly_permits(),
    }
    pairs = [
        ("housing", "list"),
        ("unemployment", "list"),
        ("trends", "population"),
        ("trends", "permits"),
    ]
    return reconcile_counts(
        stages, {f"{left}_vs_{right}": (left, right) for left, right in pairs}
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing months within each metro's housing and unemployment series."""
    feeds = Feeds(spark, data_dir)
    observed = {
        metric: feeds.cells(metric)
        .filter(F.col("amount").isNotNull())
        .select(*METRO_MONTH)
        .distinct()
        for metric in feeds.downloads()
    }
    observed["unemployment_rate"] = feeds.current_rates().select(*METRO_MONTH)
    return find_gaps(union_labelled(observed, "metric"), ["metric", "geo_id"])


def permit_file_calendar(
    spark: SparkSession, data_dir: str, *, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return file, record and rejected-line counts for every expected permit period.

    ``status`` is ``missing`` if there is no file, ``after_gap`` if an earlier month of the year is missing
    (which excludes the month from the permits table), and ``used`` otherwise.
    """
    feeds = Feeds(spark, data_dir, periods)
    years_by_grain = {
        "monthly": periods.monthly_permit_years,
        "annual": periods.closed_years,
    }
    is_valid = F.col("status") == "ok"
    parsed, files = feeds.read_permits(**years_by_grain)
    line_counts = parsed.groupBy("grain", permits.period_start()).agg(
        F.count_if(is_valid).alias("record_count"),
        F.count_if(~is_valid).alias("rejected_count"),
    )
    return (
        permits.delivery_calendar(
            files, **years_by_grain, stop_at_gap=periods.stop_at_missing_month
        )
        .join(line_counts, ["grain", "period_start"], "left")
        .select(
            "grain",
            "period_start",
            "file_count",
            "record_count",
            "rejected_count",
            "status",
        )
        .fillna(0)
    )


def feed_freshness(
    spark: SparkSession, data_dir: str, *, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Count listed metros by feed and last observed month, with the lag behind the feed's latest month.

    Unlike a gap within a series, a series that stops updating leaves stale values in the reports.
    """
    feeds = Feeds(spark, data_dir, periods)
    observed = {
        metric: feeds.cells(metric).filter(F.col("amount").isNotNull())
        for metric in feeds.downloads()
    }
    observed |= {
        "unemployment_rate": feeds.current_rates(),
        "permits": feeds.monthly_permits(),
        "sales": feeds.dated_sales(),
    }
    months = union_labelled(
        {name: df.select(*METRO_MONTH) for name, df in observed.items()}, "feed"
    ).dropna()
    last_months = months.groupBy("feed", "geo_id").agg(
        F.max("month").alias("last_month")
    )
    last_month_index = month_index(F.col("last_month"))
    return (
        restrict_to_metros(last_months, feeds.metros())
        .groupBy("feed", "last_month")
        .agg(F.count("*").alias("metros"))
        .withColumn(
            "months_behind",
            F.max(last_month_index).over(Window.partitionBy("feed")) - last_month_index,
        )
    )
