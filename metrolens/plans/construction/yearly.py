"""Yearly permit analyses: per capita rates, supply gap, reporting share and restated history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.functions.numbers import positive_or_null, row_total
from metrolens.operators.chains import resolve_chains
from metrolens.operators.geography import is_nation, remap_geo_ids
from metrolens.operators.rows import explode_variants
from metrolens.operators.series import previous_year_value
from metrolens.periods import DEFAULT_PERIODS, Periods
from metrolens.plans.economy.population import yearly_growth
from metrolens.schemas import PERMIT_COLUMNS
from metrolens.sources.feeds import Feeds
from metrolens.sources.permits import BUILDING_SIZES, filter_valid_records, permit_sums


def permits_per_capita(
    spark: SparkSession, data_dir: str, *, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Compute each metro's yearly permitted units per 1,000 residents, and its net new residents per unit.

    Figures for the open year are not annualized.
    """
    feeds = Feeds(spark, data_dir, periods)
    units = F.col("permit_units")
    population = F.col("population")
    population_changes = feeds.population().withColumn(
        "gained", population - previous_year_value("population")
    )
    return (
        remap_geo_ids(feeds.annual_permits(), feeds.crosswalk(), "permits")
        .groupBy("geo_id", "year")
        .agg(F.sum(row_total(PERMIT_COLUMNS)).alias("permit_units"))
        .join(population_changes.filter(population > 0), ["geo_id", "year"])
        .select(
            "geo_id",
            "year",
            units,
            population,
            (1000.0 * units / population).alias("units_per_1000"),
            F.try_divide("gained", units).alias("new_residents_per_unit"),
        )
    )


def housing_supply_gap(
    spark: SparkSession, data_dir: str, *, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Compute each metro's new households minus its permitted units. A positive value indicates a shortfall.

    Covers the closed years that have both figures. Population change is converted to households using
    the metro's current household size (residents per occupied unit).
    """
    feeds = Feeds(spark, data_dir, periods)
    household_size = positive_or_null(F.col("totpop_cy")) / positive_or_null(
        F.col("owner_cy") + F.col("renter_cy")
    )
    household_sizes = (
        feeds.attributes()
        .select("geo_id", household_size.alias("household_size"))
        .dropna()
    )
    return (
        feeds.canonical_permits(annual=periods.closed_years)
        .groupBy("geo_id", "year")
        .agg(F.sum(row_total(PERMIT_COLUMNS)).alias("units"))
        .join(
            yearly_growth(feeds.population().filter(~is_nation())), ["geo_id", "year"]
        )
        .join(household_sizes, "geo_id")
        .groupBy("geo_id")
        .agg(
            F.count("*").cast("int").alias("years"),
            (F.sum("net_change") / F.max("household_size")).alias("new_households"),
            F.sum("units").alias("permit_units"),
        )
        .withColumn("shortfall", F.col("new_households") - F.col("permit_units"))
    )


def permit_reporting_share(
    spark: SparkSession, data_dir: str, *, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Compute reported units as a share of estimated units, per metro, year and building size.

    All other jobs use the reported counts, so a low share means that they understate construction.
    """
    size_variants = [
        {
            "building_size": F.lit(size),
            "estimated": F.col(f"estimated_{size}"),
            "reported": F.col(f"permit_{size}"),
        }
        for size in BUILDING_SIZES
    ]
    permits = Feeds(spark, data_dir, periods).canonical_permits(
        annual=periods.closed_years
    )
    return (
        explode_variants(permits, ["geo_id", "year"], size_variants)
        .dropna(subset=["estimated", "reported"])
        .groupBy("geo_id", "year", "building_size")
        .agg(
            F.sum("estimated").alias("estimated_units"),
            F.sum("reported").alias("reported_units"),
        )
        .withColumn("reported_share", F.try_divide("reported_units", "estimated_units"))
    )


def permit_history_restated(
    spark: SparkSession, data_dir: str, *, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Restate annual permits under current area codes, so that a renamed metro has one continuous history.

    A code whose rename chain contains a cycle is left as is. Yearly totals are unchanged.
    """
    feeds = Feeds(spark, data_dir, periods)
    by_source_code = filter_valid_records(
        feeds.parsed_permits(annual=periods.closed_years)
    ).groupBy("area_code", "year")
    return (
        by_source_code.agg(*permit_sums())
        .join(
            resolve_chains(feeds.renamings()),
            F.col("area_code") == F.col("old_id"),
            "left",
        )
        .groupBy(F.coalesce("final_id", "area_code").alias("geo_id"), "year")
        .agg(F.count("*").cast("int").alias("source_codes"), *permit_sums())
    )
