"""Demographic profiles of the listed metros."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.functions.display import format_currency, format_percent
from metrolens.functions.numbers import floor_to_places, percent_of
from metrolens.operators.geography import join_national_measure, filter_geographies
from metrolens.operators.rows import label_variables
from metrolens.schemas import HOUSING_TYPE_VARIABLES
from metrolens.sinks.outputs import Outputs
from metrolens.sinks.stores import TableStore, read_stored_inputs
from metrolens.sources.demographics import metro_multipliers, national_attributes
from metrolens.sources.feeds import Feeds

# Source variable codes used in a profile, mapped to descriptive column names.
PROFILE_VARIABLES = {
    "totpop_cy": "total_population",
    "owner_cy": "owned_units",
    "renter_cy": "rented_units",
    "vacant_cy": "vacant_units",
    "tothu_cy": "total_housing_units",
    "popgrw10cy": "population_growth",
    "unemprt_cy": "unemployment_rate",
    "medhinc_cy": "median_household_income",
}
_OCCUPANCY = {
    "owner_rate": "owned_units",
    "renter_rate": "rented_units",
    "vacancy_rate": "vacant_units",
}


def profile_variables(attributes: DataFrame) -> DataFrame:
    """Select each geography's profile variables with descriptive column names."""
    return label_variables(attributes, PROFILE_VARIABLES, ["geo_id", "geo_name"])


def occupancy_rates(variables: DataFrame) -> DataFrame:
    """Add owned, rented and vacant units as percentages of all housing units."""
    total = F.col("total_housing_units")
    return variables.withColumns(
        {rate: percent_of(F.col(units), total) for rate, units in _OCCUPANCY.items()}
    )


def apply_multiplier(variables: DataFrame, multipliers: DataFrame) -> DataFrame:
    """Scale ``unemployment_rate`` by the metro's multiplier. The rate is null if the metro has no multiplier."""
    joined = variables.join(metro_multipliers(multipliers), "geo_id", "left")
    return joined.withColumn(
        "unemployment_rate", F.col("unemployment_rate") * F.col("multiplier")
    ).drop("multiplier")


def format_profiles(attributes: DataFrame, multipliers: DataFrame) -> DataFrame:
    """Build one profile per geography, with rates and income formatted for display."""
    adjusted = apply_multiplier(
        occupancy_rates(profile_variables(attributes)), multipliers
    )
    metrics = adjusted.withColumn(
        "unemployment_rate", floor_to_places(F.col("unemployment_rate"), 1)
    )
    percent_cols = (*_OCCUPANCY, "population_growth", "unemployment_rate")
    return metrics.select(
        "geo_id",
        "geo_name",
        "total_population",
        "total_housing_units",
        *[format_percent(F.col(name)).alias(name) for name in percent_cols],
        format_currency(F.col("median_household_income")).alias(
            "median_household_income"
        ),
    )


def demographic_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    geo_ids: Collection[str] | None = None,
    store: TableStore | None = None,
) -> DataFrame:
    """Write the ``demographics`` report: population, growth, occupancy, unemployment and income per metro.

    ``rate_multipliers`` are read from ``store`` when available.
    """
    feeds = Feeds(spark, data_dir, **read_stored_inputs(store, "rate_multipliers"))
    attributes = filter_geographies(feeds.metro_attributes(), geo_ids)
    profiles = format_profiles(attributes, feeds.table("rate_multipliers"))
    return Outputs(spark, output_dir).write_report("demographics", profiles)


def housing_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listed metro's share of housing units by building type with the national share."""
    feeds = Feeds(spark, data_dir)

    def unpivot_shares(attributes: DataFrame) -> DataFrame:
        labelled = label_variables(attributes, HOUSING_TYPE_VARIABLES, ["geo_id"])
        return labelled.unpivot("geo_id", None, "housing_type", "share_pct")

    metro_shares = unpivot_shares(feeds.metro_attributes())
    national_shares = unpivot_shares(national_attributes(feeds.attributes()))
    joined = join_national_measure(
        metro_shares, national_shares, "housing_type", "share_pct"
    )
    return joined.select("geo_id", "housing_type", "share_pct", "national_share_pct")
