"""Price-to-rent and price-to-income ratios, and home values aggregated by state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.operators.geography import is_nation, translate_region_ids
from metrolens.operators.panel import METRO_MONTH
from metrolens.operators.ranking import rank_metros_with_national, with_rank
from metrolens.operators.series import latest_value
from metrolens.sources.feeds import Feeds
from metrolens.sources.housing import pack_metro_series


def price_to_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of home value to annual rent per metro and month, with its rank and the national ratio.

    Rank 1 is the metro with the lowest ratio that month.
    """
    feeds = Feeds(spark, data_dir)
    ratios = (
        feeds.monthly("home_value")
        .join(feeds.monthly("average_rent"), METRO_MONTH)
        .select(
            *METRO_MONTH,
            (F.col("home_value") / (12 * F.col("average_rent"))).alias("price_to_rent"),
        )
    )
    ranked = rank_metros_with_national(ratios, "month_rank", "month", "price_to_rent")
    return ranked.select(*ratios.columns, "month_rank", "national_price_to_rent")


def affordability_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the listed metros by the ratio of latest home value to household income, most affordable first.

    ``rent_to_income`` is the same month's rent, annualized, as a share of income.
    """
    feeds = Feeds(spark, data_dir)
    income = F.col("medhinc_cy")
    incomes = (
        feeds.metro_attributes()
        .filter(~is_nation() & (income > 0))
        .select("geo_id", income)
    )
    income_ratios = (
        latest_value(feeds.monthly("home_value"), "home_value")
        .withColumnRenamed("home_value_month", "month")
        .join(incomes, "geo_id")
        .join(feeds.monthly("average_rent"), METRO_MONTH, "left")
        .select(
            *METRO_MONTH,
            (F.col("home_value") / income).alias("price_to_income"),
            (12 * F.col("average_rent") / income).alias("rent_to_income"),
        )
    )
    return with_rank(income_ratios, "affordability_rank", [], F.col("price_to_income"))


def weighted_state_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's monthly home value as the mean over its metros, weighted by that year's population."""
    feeds = Feeds(spark, data_dir)
    regions = translate_region_ids(
        pack_metro_series(feeds.download("home_value")), feeds.region_lookup()
    )
    state_lookup = (
        regions.groupBy("geo_id").agg(F.min("state_name").alias("state_name")).dropna()
    )
    weight = F.col("population")
    weights = (
        feeds.population()
        .filter(~is_nation() & (weight > 0))
        .join(state_lookup, "geo_id")
    )
    return (
        feeds.monthly("home_value", min(feeds.periods.population_years.values()))
        .withColumn("year", F.year("month"))
        .join(weights, ["geo_id", "year"])
        .groupBy("state_name", "month")
        .agg(
            F.count("*").alias("metros"),
            F.sum(weight).alias("population"),
            (F.sum(F.col("home_value") * weight) / F.sum(weight)).alias("home_value"),
        )
    )
