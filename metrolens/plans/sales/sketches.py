"""Approximate aggregations over very large groups using fixed-size, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.operators.rows import explode_variants
from metrolens.sources.feeds import Feeds
from metrolens.sources.sales import submarket_rows

PERCENTILES = (10, 25, 50, 75, 90)
_ALL_LABEL = "all"


def _year_text() -> Column:
    return F.lpad(F.year("month").cast("string"), 4, "0")


def _explode_with_rollup(label: Column) -> Column:
    return F.explode(F.array(label, F.lit(_ALL_LABEL)))


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, *, accuracy: int = 1000
) -> DataFrame:
    """Compute approximate sale price percentiles per region type, by year and across all years.

    Each result is an observed price from its group, with a relative rank error of at most ``1 / accuracy``.
    """
    prices = (
        Feeds(spark, data_dir)
        .current_prices("region_type")
        .filter(F.col("region_type").isNotNull())
    )
    quantiles = (
        prices.withColumn("period", _explode_with_rollup(_year_text()))
        .groupBy("region_type", "period")
        .agg(
            F.count("*").alias("price_count"),
            F.percentile_approx(
                "price", [percentile / 100 for percentile in PERCENTILES], accuracy
            ).alias("prices"),
        )
    )
    variants = [
        {
            "percentile": F.lit(percentile),
            "price_count": F.col("price_count"),
            "price": F.get("prices", index),
        }
        for index, percentile in enumerate(PERCENTILES)
    ]
    return explode_variants(quantiles, ["region_type", "period"], variants)


def approx_active_markets(
    spark: SparkSession, data_dir: str, *, precision: int = 14
) -> DataFrame:
    """Estimate the distinct count of submarkets with new listings, per metro and overall, by year and across all years.

    Superseded rows are included. One HyperLogLog sketch is built per metro and year, then merged for the
    rollups. The default ``precision`` gives a standard error below 1%.
    """
    feeds = Feeds(spark, data_dir)
    active_submarkets = submarket_rows(
        feeds.dated_sales().filter(F.col("new_listings") > 0), feeds.sales_crosswalk
    )
    # Hash the IDs first so that the sketch counts empty strings, which it would otherwise skip.
    sketches = active_submarkets.groupBy("metro_id", _year_text().alias("year")).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(F.xxhash64("geo_id"), precision).alias("sketch"),
    )
    return (
        sketches.withColumn(
            "scope", _explode_with_rollup(F.concat(F.lit("metro:"), "metro_id"))
        )
        .withColumn("period", _explode_with_rollup(F.col("year")))
        .groupBy("scope", "period")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_regions"),
        )
    )
