"""Consistency and plausibility checks on feed values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.functions.numbers import array_median, positive_or_null, row_total
from metrolens.functions.text import parse_number
from metrolens.operators.panel import METRO_MONTH
from metrolens.operators.regression import correlation
from metrolens.operators.rows import explode_variants, with_column_evaluated_once
from metrolens.operators.series import value_at_month_offset, month_window
from metrolens.periods import DEFAULT_PERIODS, Periods
from metrolens.schemas import PERMIT_COLUMNS
from metrolens.sources import labor
from metrolens.sources.feeds import Feeds
from metrolens.sources.permits import ANNUAL, MONTHLY

_HORIZONS = {"mom": 1, "yoy": 12}


def sales_change_audit(
    spark: SparkSession, data_dir: str, *, tolerance: float = 1.0
) -> DataFrame:
    """Find stated price changes that differ from recomputed ones by more than ``tolerance`` percentage points.

    The market report copies these changes without recomputing them.
    """
    prices = Feeds(spark, data_dir).current_prices(
        *[f"median_sale_price_{horizon}" for horizon in _HORIZONS]
    )
    prices_with_base = prices.withColumns(
        {
            f"base_{horizon}": value_at_month_offset("price", -lag)
            for horizon, lag in _HORIZONS.items()
        }
    )
    comparisons = []
    for horizon in _HORIZONS:
        base_price = F.col(f"base_{horizon}").cast("double")
        comparisons.append(
            {
                "horizon": F.lit(horizon),
                "stated_pct": parse_number(
                    F.replace(F.col(f"median_sale_price_{horizon}"), F.lit("%"))
                ),
                "computed_pct": (F.col("price") - base_price) * 100 / base_price,
            }
        )
    comparison_df = explode_variants(prices_with_base, METRO_MONTH, comparisons)
    return comparison_df.filter(
        F.abs(F.col("stated_pct") - F.col("computed_pct")) > tolerance
    )


def sale_price_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    reach: int = 6,
    min_neighbours: int = 4,
    factor: float = 2.0,
) -> DataFrame:
    """Find prices more than ``factor`` times above or below their market's rolling median.

    These are mostly data entry errors. The window spans ``reach`` months on each side, excluding the current month.
    """
    price = F.col("price")
    median_price = F.col("typical_price")
    preceding = F.collect_list(price).over(month_window().rangeBetween(-reach, -1))
    following = F.collect_list(price).over(month_window().rangeBetween(1, reach))
    return (
        with_column_evaluated_once(
            Feeds(spark, data_dir).current_prices(),
            "neighbours",
            F.sort_array(F.concat(preceding, following)),
        )
        .select(
            *METRO_MONTH,
            price,
            array_median(F.col("neighbours")).alias("typical_price"),
            F.size("neighbours").alias("neighbour_count"),
        )
        .filter(F.col("neighbour_count") >= min_neighbours)
        .filter((price > median_price * factor) | (price < median_price / factor))
    )


def permits_annual_vs_monthly(
    spark: SparkSession, data_dir: str, *, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Reconcile each metro's annual permit total with its summed monthly totals, for years covered by both grains."""
    years = range(periods.monthly_permits_from, periods.open_year)
    records = Feeds(spark, data_dir, periods).canonical_permits(
        monthly=years, annual=years
    )
    units = row_total(PERMIT_COLUMNS)
    month_bitmask = F.bit_or(F.expr("shiftleft(1, month_number)"))
    totals = records.groupBy("geo_id", "year").agg(
        *[
            F.sum(F.when(F.col("grain") == grain, units)).alias(f"{grain}_units")
            for grain in (ANNUAL, MONTHLY)
        ],
        F.coalesce(F.bit_count(month_bitmask), F.lit(0)).alias("months_present"),
    )
    return totals.withColumn(
        "difference", F.col("annual_units") - F.col("monthly_units")
    )


def labor_rate_audit(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.1
) -> DataFrame:
    """Find unemployment rates more than ``tolerance`` percentage points from the rate implied by the feed's counts.

    This happens when a revision updates the rate but not the counts, or vice versa.
    """
    feeds = Feeds(spark, data_dir)
    measures = {
        "stated_rate": labor.RATE,
        "unemployed": labor.UNEMPLOYED,
        "labor_force": labor.LABOR_FORCE,
    }
    latest_amounts = [
        labor.latest_amount(labor.in_series(code)).alias(name)
        for name, code in measures.items()
    ]
    return (
        labor.monthly_records(feeds.labor_records(), feeds.crosswalk())
        .groupBy(*METRO_MONTH)
        .agg(*latest_amounts)
        .withColumn(
            "computed_rate",
            100 * F.col("unemployed") / positive_or_null(F.col("labor_force")),
        )
        .filter(
            F.round(F.abs(F.col("stated_rate") - F.col("computed_rate")), 6) > tolerance
        )
    )


def home_values_vs_sale_prices(
    spark: SparkSession, data_dir: str, *, min_months: int = 24
) -> DataFrame:
    """Compare each metro's home values and sale prices by median ratio and log-scale correlation.

    The two feeds are mapped to metros through different lookups. A ``typical_ratio`` far from 1 suggests
    that one of the mappings is wrong.
    """
    feeds = Feeds(spark, data_dir)
    return (
        feeds.monthly("home_value")
        .join(feeds.current_prices(), METRO_MONTH)
        .withColumns({"log_value": F.log("home_value"), "log_price": F.log("price")})
        .groupBy("geo_id")
        .agg(
            F.count("*").cast("int").alias("months"),
            F.median(F.col("price") / F.col("home_value")).alias("typical_ratio"),
            correlation("log_value", "log_price").alias("correlation"),
        )
        .filter(F.col("months") >= min_months)
    )
