"""Market heat rankings and listing seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrolens.functions.numbers import row_total
from metrolens.operators.panel import METRO_MONTH
from metrolens.operators.ranking import with_rank
from metrolens.sources.feeds import Feeds
from metrolens.sources.sales import METRO

_HEAT_RANKS = {
    "months_of_supply": "supply_rank",
    "median_dom": "dom_rank",
    "price_drops": "drops_rank",
}


def market_heat_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank metros within each month from seller's market (1) to buyer's market.

    Supply, days on market and price drops are each ranked in ascending order, and ``heat_rank`` ranks
    the sum of those three ranks.
    """
    sales = Feeds(spark, data_dir).current_sales("region_type", *_HEAT_RANKS)
    metros = sales.filter(F.col("region_type") == METRO).dropna(
        subset=list(_HEAT_RANKS)
    )
    unpivoted = metros.unpivot(METRO_MONTH, list(_HEAT_RANKS), "measure", "reading")
    pivot_exprs = [
        F.max(F.when(F.col("measure") == measure, F.col("rank"))).alias(name)
        for measure, name in _HEAT_RANKS.items()
    ]
    ranks = (
        with_rank(unpivoted, "rank", ["month", "measure"], F.col("reading"))
        .groupBy(*METRO_MONTH)
        .agg(*pivot_exprs)
    )
    return with_rank(ranks, "heat_rank", ["month"], row_total(_HEAT_RANKS.values()))


def listing_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seasonal indexes per market and calendar month: the mean ratio of new listings to the year's monthly mean.

    Only years with listings in all twelve months are included, so each market's indexes sum to 12.
    """
    listings = F.col("new_listings")
    year_window = Window.partitionBy("geo_id", "year")
    return (
        Feeds(spark, data_dir)
        .current_sales("new_listings")
        .filter(listings > 0)
        .select(
            "geo_id",
            F.year("month").alias("year"),
            F.month("month").alias("month_number"),
            listings,
        )
        # Repartition by market so the yearly window and the final aggregation share one shuffle.
        .repartition("geo_id")
        .withColumns(
            {
                "months": F.count("*").over(year_window),
                "relative": listings / F.avg(listings).over(year_window),
            }
        )
        .filter(F.col("months") == 12)
        .groupBy("geo_id", "month_number")
        .agg(
            F.count("*").cast("int").alias("years"),
            F.avg("relative").alias("seasonal_index"),
        )
    )
