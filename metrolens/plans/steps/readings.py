"""Parsing diagnostics: each distinct raw value in a feed, with its parsed value and row count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.functions import dates, text
from metrolens.operators.geography import fill_national_name
from metrolens.sources import labor, permits
from metrolens.sources.feeds import Feeds


def _count_and_parse_values(
    df: DataFrame, raw_cols: list[str], **parse_exprs: Column
) -> DataFrame:
    return (
        df.groupBy(*raw_cols)
        .agg(F.count("*").alias("row_count"))
        .withColumns(parse_exprs)
    )


def series_area_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the area code from each distinct labor series ID."""
    records = Feeds(spark, data_dir).labor_records()
    return _count_and_parse_values(
        records, ["series_id"], area_code=labor.series_geo_id(F.col("series_id"))
    )


def labor_value_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct string in the labor value field as both a count and a number."""
    value = F.col("value")
    raw_values = (
        Feeds(spark, data_dir)
        .table("labor_lines")
        .select(F.get(F.split("line_text", "\t"), 3).alias("value"))
    )
    return _count_and_parse_values(
        raw_values,
        ["value"],
        as_count=text.parse_count(value),
        as_number=text.parse_number(value),
    )


def labor_period_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct year and period code in the labor files into a month."""
    records = Feeds(spark, data_dir).labor_records()
    return _count_and_parse_values(
        records,
        ["year", "period"],
        month=dates.month_from_period(F.col("year"), F.col("period")),
    )


def permit_date_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct survey date in the monthly permit files into a month, using the file's year."""
    records = permits.filter_valid_records(
        Feeds(spark, data_dir).parsed_permits(monthly=permits.ALL_YEARS)
    )
    month = dates.month_from_survey(F.col("survey_date"), F.col("year"))
    return _count_and_parse_values(records, ["year", "survey_date"], month=month)


def permit_year_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the year start date used to chart each annual permit file's records."""
    records = permits.filter_valid_records(
        Feeds(spark, data_dir).parsed_permits(annual=permits.ALL_YEARS)
    )
    return _count_and_parse_values(
        records, ["file_path", "year"], year_start=dates.year_start(F.col("year"))
    )


def iso_period_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the month from sales periods in ISO format. Other formats require the lenient parser."""
    export = Feeds(spark, data_dir).table("sales_export")
    return _count_and_parse_values(
        export, ["period_begin"], month=dates.month_from_iso(F.col("period_begin"))
    )


def sales_period_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct sales period string into a date."""
    export = Feeds(spark, data_dir).table("sales_export")
    return _count_and_parse_values(
        export,
        ["period_begin"],
        period_date=dates.parse_period_date(F.col("period_begin")),
    )


def price_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct sale price string into a dollar amount."""
    export = Feeds(spark, data_dir).table("sales_export")
    return _count_and_parse_values(
        export,
        ["median_sale_price"],
        price=text.parse_money(F.col("median_sale_price")),
    )


def list_name_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the short name for each distinct name in the metro list."""
    metros = Feeds(spark, data_dir).table("metro_list")
    return _count_and_parse_values(
        metros, ["geo_name"], short_name=text.strip_metro_suffix(F.col("geo_name"))
    )


def sales_name_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct metro names for each sales region, filling in the blank national name."""
    name = fill_national_name(F.col("parent_metro_region"))
    return _count_and_parse_values(
        Feeds(spark, data_dir).sales(),
        ["geo_id", "parent_metro_region"],
        metro_name=name,
    )
