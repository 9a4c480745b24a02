"""Analyses of submarkets (counties, places, postal areas and neighborhoods) within their parent metro.

The data can be heavily skewed toward one metro, so these jobs never process all of a metro's submarkets in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.functions.numbers import positive_or_null
from metrolens.operators.panel import METRO_MONTH
from metrolens.operators.ranking import median_from_rank_stats, with_rank_stats
from metrolens.operators.rows import top_n_per_group
from metrolens.operators.series import value_at_month_offset
from metrolens.operators.skew import prepare_skew_lookup
from metrolens.sources.feeds import Feeds
from metrolens.sources.sales import submarket_rows

_HIERARCHY_COLUMNS = ("region_type", "parent_metro_code")
# Different region types overlap geographically, so peer groups are aggregated and ranked within a single type.
_PEER_GROUP_KEYS = ("metro_id", "region_type", "month")


def submarket_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate submarkets by metro, region type and month.

    Returns total inventory and new listings, the exact median price, and the mean price weighted by
    new listings.
    """
    feeds = Feeds(spark, data_dir)
    sales = feeds.current_sales(
        *_HIERARCHY_COLUMNS, "price", "inventory", "new_listings"
    )
    price = F.col("price")
    listings = F.col("new_listings")
    submarkets = submarket_rows(sales, feeds.sales_crosswalk).withColumn(
        "price", positive_or_null(price)
    )
    # Rank rows with null prices separately so they do not affect the median.
    ranked = with_rank_stats(
        submarkets.withColumn("priced", price.isNotNull()),
        [*_PEER_GROUP_KEYS, "priced"],
        price,
    )
    weight = F.when(F.col("priced"), positive_or_null(listings))
    return ranked.groupBy(*_PEER_GROUP_KEYS).agg(
        F.count("*").alias("regions"),
        F.sum("inventory").alias("inventory"),
        F.sum(listings).alias("new_listings"),
        median_from_rank_stats(price).alias("median_price"),
        (F.sum(price * weight) / F.sum(weight)).alias("weighted_price"),
    )


def submarket_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each submarket's price ratio to its metro and the share of its peer group with a lower price."""
    feeds = Feeds(spark, data_dir)
    prices = feeds.current_prices(*_HIERARCHY_COLUMNS)
    metro_prices = prices.selectExpr(
        "geo_id AS metro_id", "month", "price AS metro_price"
    )
    submarkets = submarket_rows(prices, feeds.sales_crosswalk)
    joined = submarkets.join(
        prepare_skew_lookup(metro_prices, "metro_id"), ["metro_id", "month"], "left"
    )
    return with_rank_stats(joined, _PEER_GROUP_KEYS, F.col("price")).select(
        *METRO_MONTH,
        "metro_id",
        "region_type",
        "price",
        "metro_price",
        (F.col("price") / F.col("metro_price")).alias("price_ratio"),
        (F.col("rows_below") / F.col("group_rows")).alias("cheaper_share"),
    )


def top_submarkets(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return the top ``count`` submarkets by year-over-year price growth for each metro and month."""
    feeds = Feeds(spark, data_dir)
    growth = feeds.current_prices(*_HIERARCHY_COLUMNS, "region_name").withColumn(
        "year_ratio", F.col("price") / value_at_month_offset("price", -12)
    )
    candidates = submarket_rows(
        growth.filter(F.col("year_ratio").isNotNull()), feeds.sales_crosswalk
    )
    top_ranked = top_n_per_group(
        candidates, ["metro_id", "month"], [F.desc("year_ratio"), "geo_id"], count
    )
    return top_ranked.select(
        "metro_id", "month", "position", "geo_id", "region_name", "price", "year_ratio"
    )
