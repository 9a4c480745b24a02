"""Tables derived from the trends panel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.functions.numbers import row_total
from metrolens.operators.geography import is_nation, restrict_to_metros
from metrolens.operators.panel import (
    METRO_MONTH,
    merge_series,
    filter_population_to_panel,
)
from metrolens.operators.rows import explode_variants
from metrolens.operators.series import latest_value
from metrolens.operators.skew import prepare_skew_lookup
from metrolens.periods import DEFAULT_PERIODS, Periods
from metrolens.schemas import PERMIT_COLUMNS
from metrolens.sources.feeds import Feeds


def panel_population(
    spark: SparkSession, data_dir: str, *, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return yearly population for the metros in the trends table, using that table's metro names."""
    feeds = Feeds(spark, data_dir, periods)
    return filter_population_to_panel(feeds.population(), feeds.geo_lookup())


def trends_with_sales(
    spark: SparkSession, data_dir: str, *, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Enrich the trends table with current monthly sales figures and yearly population.

    Both are unique on their join keys, so the row count is unchanged.
    """
    feeds = Feeds(spark, data_dir, periods)
    trends = feeds.trends()
    sales = feeds.current_sales("price", "inventory", "price_drops")
    return (
        merge_series(trends, prepare_skew_lookup(sales, "geo_id"))
        .withColumn("year", F.year("month"))
        .join(feeds.population().drop("geo_name"), ["geo_id", "year"], "left")
        .select(
            *trends.columns,
            F.col("price").alias("median_sale_price"),
            "inventory",
            "price_drops",
            "population",
        )
    )


def trends_period_rollup(
    spark: SparkSession, data_dir: str, *, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Roll up each metro's mean values and total permitted units by quarter, by year and over the full period.

    Months are weighted equally regardless of duplicates in the feeds: each contributes its mean values and
    its maximum permit total. The feeds are aggregated before the join, so duplicates cannot cause fan-out.
    """
    feeds = Feeds(spark, data_dir, periods)

    def average_by_month(
        df: DataFrame, value_column: str, output_column: str
    ) -> DataFrame:
        return df.groupBy(*METRO_MONTH).agg(F.avg(value_column).alias(output_column))

    home_values, rents = (
        average_by_month(
            restrict_to_metros(
                feeds.cells(metric, periods.housing_from), feeds.metros()
            ),
            "amount",
            metric,
        )
        for metric in ("home_value", "average_rent")
    )
    rates = average_by_month(
        feeds.unemployment(), "unemployment_rate", "unemployment_rate"
    )
    permit_total = F.when(
        F.coalesce(*PERMIT_COLUMNS).isNotNull(), row_total(PERMIT_COLUMNS)
    )
    permit_units = (
        feeds.monthly_permits()
        .groupBy(*METRO_MONTH)
        .agg(F.max(permit_total).alias("units"))
    )

    period_starts = {
        "quarter": F.trunc("month", "quarter"),
        "year": F.trunc("month", "year"),
        "all": F.lit(dt.date(periods.housing_from, 1, 1)),
    }
    grains = [
        {"grain": F.lit(grain), "period_start": start}
        for grain, start in period_starts.items()
    ]
    return (
        explode_variants(
            merge_series(home_values.join(rates, METRO_MONTH), rents, permit_units),
            ["*"],
            grains,
        )
        .groupBy("geo_id", "grain", "period_start")
        .agg(
            F.count("*").cast("int").alias("months"),
            *[
                F.avg(name).alias(name)
                for name in ("home_value", "average_rent", "unemployment_rate")
            ],
            F.sum("units").alias("permit_units"),
        )
    )


def latest_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest home value, rent, unemployment rate and sale price for each listed metro.

    The feeds end in different months, so each measure has its own as-of month.
    """
    feeds = Feeds(spark, data_dir)
    measures = {
        "home_value": feeds.monthly("home_value"),
        "average_rent": feeds.monthly("average_rent"),
        "unemployment_rate": feeds.current_rates(),
        "sale_price": feeds.current_prices().withColumnRenamed("price", "sale_price"),
    }
    scorecard = feeds.metros().filter(~is_nation())
    for name, series in measures.items():
        scorecard = scorecard.join(latest_value(series, name), "geo_id", "left")
    return scorecard
