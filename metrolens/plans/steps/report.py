"""Intermediate market report values, before and after rounding and formatting."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.functions import display, numbers
from metrolens.operators.geography import is_nation, join_national
from metrolens.operators.panel import METRO_MONTH
from metrolens.operators.rows import add_constant_columns, union_labelled
from metrolens.plans.reports import market, profile
from metrolens.plans.reports.export import DEFAULT_METRO, build_market_report
from metrolens.schemas import REPORTED_CHANGE_COLUMNS
from metrolens.sinks.outputs import Outputs
from metrolens.sources import demographics, permits
from metrolens.sources.feeds import Feeds


def profile_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every geography's profile variables with descriptive column names."""
    return profile.profile_variables(Feeds(spark, data_dir).attributes())


def listed_profile_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile variables for the listed metros and the nation."""
    return profile.profile_variables(
        Feeds(spark, data_dir).metro_attributes(with_nation=True)
    )


def occupancy_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every geography's owner, renter and vacancy rates as numeric percentages."""
    rates = profile.occupancy_rates(profile_figures(spark, data_dir))
    return rates.select("geo_id", "owner_rate", "renter_rate", "vacancy_rate")


def effective_multipliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single effective multiplier row for each metro."""
    multipliers = demographics.metro_multipliers(
        Feeds(spark, data_dir).table("rate_multipliers")
    )
    return add_constant_columns(multipliers, geo_type=demographics.METRO_LEVEL)


def corrected_unemployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every geography's unrounded unemployment estimate with its multiplier applied."""
    multipliers = Feeds(spark, data_dir).table("rate_multipliers")
    return profile.apply_multiplier(
        profile_figures(spark, data_dir), multipliers
    ).select("geo_id", "unemployment_rate")


def floored_unemployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corrected unemployment estimate and its display value, floored to one decimal place."""
    floored = numbers.floor_to_places(F.col("unemployment_rate"), 1)
    return corrected_unemployment(spark, data_dir).withColumn("shown", floored)


def growth_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return population growth as both a number and a formatted percentage."""
    growth = F.col("population_growth")
    return profile_figures(spark, data_dir).select(
        "geo_id", growth, display.format_percent(growth).alias("shown")
    )


def income_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median household income as both a number and a formatted dollar amount."""
    income = F.col("median_household_income")
    return profile_figures(spark, data_dir).select(
        "geo_id", income, display.format_currency(income).alias("shown")
    )


def _select_sales_measure(
    spark: SparkSession, data_dir: str, measure: str, display_value: Column
) -> DataFrame:
    return (
        Feeds(spark, data_dir)
        .sales()
        .select("row_id", measure, display_value.alias("shown"))
    )


def rounded_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales row's months of supply and its display value, rounded to two decimal places."""
    return _select_sales_measure(
        spark,
        data_dir,
        "months_of_supply",
        numbers.round_half_even(F.col("months_of_supply")),
    )


def price_drop_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales row's year-over-year change in price drops as both a number and a formatted percentage."""
    return _select_sales_measure(
        spark,
        data_dir,
        "price_drops_yoy",
        display.format_signed_change(F.col("price_drops_yoy")),
    )


def market_spans(
    spark: SparkSession,
    data_dir: str,
    *,
    geo_ids: Collection[str] | None = (DEFAULT_METRO,),
) -> DataFrame:
    """Return the available month range and row count for each market in ``geo_ids`` and for the nation."""
    sales = Feeds(spark, data_dir).market_sales(geo_ids)
    return sales.groupBy("geo_id").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count("*").alias("row_count"),
    )


def market_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name used for each market in the national comparisons."""
    return market.market_name(Feeds(spark, data_dir).dated_sales())


def prices_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all dated prices by market, newest first, in the order used for snapshot offsets."""
    return market.sort_recent_first(
        Feeds(spark, data_dir).dated_sales().select(*METRO_MONTH, "row_id", "price")
    )


def _market_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.select_report_columns(Feeds(spark, data_dir).dated_sales()).filter(
        ~is_nation()
    )


def snapshot_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales rows selected for the snapshot, with their period offsets."""
    snapshot = market.snapshot_periods(
        _market_rows(spark, data_dir).select("row_id", *METRO_MONTH)
    )
    return snapshot.select("row_id", *METRO_MONTH, "periods_back", "is_latest")


def latest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change values displayed on each market's latest row."""
    latest_rows = market.format_snapshot(
        market.snapshot_periods(_market_rows(spark, data_dir)).filter("is_latest")
    )
    return latest_rows.select(
        *METRO_MONTH, "price_drops_mom", "price_drops_yoy", *REPORTED_CHANGE_COLUMNS
    )


def national_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each market row to the IDs of the national rows it is compared with."""
    sales = Feeds(spark, data_dir).dated_sales().select("month", "geo_id", "row_id")
    return join_national(sales, {"row_id": "national_row_id"})


def _sum_monthly_permits(feeds: Feeds, years: range | None) -> DataFrame:
    return permits.sum_year_to_date(
        permits.filter_valid_records(feeds.parsed_permits(monthly=years))
    )


def monthly_permit_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum monthly permits by area and year, including months after a gap."""
    return _sum_monthly_permits(Feeds(spark, data_dir), permits.ALL_YEARS)


def provisional_annual_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the annual permit report without stopping at the first missing month."""
    feeds = Feeds(spark, data_dir)
    years = feeds.periods.permit_report_years
    annual_records = permits.filter_valid_records(
        feeds.parsed_permits(annual=years["annual"])
    )
    return permits.union_history_ytd(
        annual_records, _sum_monthly_permits(feeds, years["monthly"])
    )


def spreadsheet_report_sizes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full market report as CSV and return each dataset's row count, read back from the output."""
    written = Outputs(spark, output_dir).write_report_tables(
        build_market_report(Feeds(spark, data_dir)), "csv"
    )
    return union_labelled(
        {name: df.agg(F.count("*").alias("row_count")) for name, df in written.items()},
        "dataset",
    )
