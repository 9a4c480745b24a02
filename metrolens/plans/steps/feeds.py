"""Intermediate steps that transform each feed from raw rows to metro-month records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.operators.geography import (
    remap_geo_ids,
    restrict_to_metros,
    translate_region_ids,
)
from metrolens.operators.panel import METRO_MONTH, filter_min_year
from metrolens.operators.rows import project_columns, union_batches
from metrolens.sources import demographics, housing, labor, permits
from metrolens.sources.feeds import Feeds

_LINE_KEY = ("file_path", "line_no")


def _drop_month_columns(download: DataFrame, *extra_cols: str) -> DataFrame:
    return project_columns(
        download,
        drop=[*housing.month_columns(download.columns), "month", "amount", *extra_cols],
    )


def download_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the regions from all housing downloads, filling missing columns with null."""
    return union_batches(
        _drop_month_columns(download)
        for download in Feeds(spark, data_dir).downloads().values()
    )


def home_value_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the identifier columns of the home-value downloads, excluding optional columns."""
    return _drop_month_columns(
        Feeds(spark, data_dir).download("home_value"),
        "size_rank",
        "region_type",
        "state_name",
    )


def download_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each housing download's metric from its file name."""
    files = (
        download_regions(spark, data_dir)
        .groupBy("file_name")
        .agg(F.count("*").alias("regions"))
    )
    return housing.name_metric_by_file(files)


def home_value_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the metro home-value downloads to one row per region and month."""
    series = housing.pack_metro_series(Feeds(spark, data_dir).download("home_value"))
    return housing.unpivot_months(series.select("region_id", "month", "amount"))


def mapped_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metro home-value rows that match the region lookup, with their metro IDs."""
    feeds = Feeds(spark, data_dir)
    mapped = translate_region_ids(
        housing.pack_metro_series(feeds.download("home_value")), feeds.region_lookup()
    )
    return mapped.select("region_id", "region_name", "geo_id")


def listed_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter mapped regions to listed metros, with names from both the download and the metro list."""
    listed = restrict_to_metros(
        mapped_regions(spark, data_dir), Feeds(spark, data_dir).metros(), take_name=True
    )
    return listed.select("region_id", "region_name", "geo_id", "geo_name")


def repaired_labor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labor records that were padded because their last field was missing."""
    repaired = Feeds(spark, data_dir).labor_records().filter("repaired")
    return repaired.select(*_LINE_KEY, "series_id", "amount", "footnotes")


def unadjusted_rate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unadjusted unemployment rate records, including annual averages."""
    rates = labor.filter_labor_series(Feeds(spark, data_dir).labor_records())
    return rates.select(*_LINE_KEY, "series_id", "year", "period", "amount")


def canonical_labor_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labor area code with its record count and canonical metro ID."""
    feeds = Feeds(spark, data_dir)
    area_counts = (
        feeds.labor_records().groupBy("area_code").agg(F.count("*").alias("records"))
    )
    return remap_geo_ids(area_counts, feeds.crosswalk(), "labor", source="area_code")


def recent_metro_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly unemployment rates for the configured years, including unlisted metros."""
    feeds = Feeds(spark, data_dir)
    return filter_min_year(feeds.rate_records(), feeds.periods.labor_from).select(
        *METRO_MONTH, "amount"
    )


def metro_and_national_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union recent metro unemployment rates with national rates, before filtering to listed metros."""
    return labor.union_national(
        recent_metro_rates(spark, data_dir),
        Feeds(spark, data_dir).national_observations(),
    )


def report_permit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the annual permit report's input files: annual for closed years, monthly for the open year."""
    feeds = Feeds(spark, data_dir)
    return feeds.permit_files(**feeds.periods.permit_report_years)


def usable_permit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the monthly permit files up to the first missing month of each year."""
    files = Feeds(spark, data_dir).permit_files(monthly=permits.ALL_YEARS)
    return permits.filter_contiguous_months(files, files)


def reported_permit_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the four unit counts from each valid permit record."""
    parsed = Feeds(spark, data_dir).parsed_permits(permits.ALL_YEARS, permits.ALL_YEARS)
    return permits.keep_reported_units(permits.filter_valid_records(parsed), *_LINE_KEY)


def all_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual population for every geography, before filtering to listed metros."""
    feeds = Feeds(spark, data_dir)
    return demographics.unpivot_years(
        feeds.attributes(), feeds.periods.population_years
    )
