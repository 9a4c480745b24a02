"""Time series analyses of each metro's home values and rents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrolens.functions.dates import month_index
from metrolens.operators.rows import union_labelled
from metrolens.operators.series import (
    compute_max_drawdown,
    interpolate_gaps,
    value_at_month_offset,
    month_window,
)
from metrolens.periods import DEFAULT_PERIODS, Periods
from metrolens.sources.feeds import Feeds


def housing_growth(
    spark: SparkSession, data_dir: str, *, base_year: int = 2014
) -> DataFrame:
    """Compute month-over-month and year-over-year ratios and an index for home values and rents.

    The index is 100 in January of ``base_year``. A ratio is null if its base month is missing; gaps are never filled.
    """
    feeds = Feeds(spark, data_dir)
    metrics = {
        name: feeds.monthly(name).withColumnRenamed(name, "amount")
        for name in ("home_value", "average_rent")
    }
    series_keys = ["metric", "geo_id"]
    amount = F.col("amount")
    series_window = month_window(series_keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    base_amount = F.max(
        F.when(F.col("month") == dt.date(base_year, 1, 1), amount)
    ).over(series_window)
    return union_labelled(metrics, "metric").withColumns(
        {
            "month_ratio": amount / value_at_month_offset(amount, -1, series_keys),
            "year_ratio": amount / value_at_month_offset(amount, -12, series_keys),
            f"index_{base_year}": 100 * amount / base_amount,
        }
    )


def home_value_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metro's maximum home value drawdown, with its peak, trough and recovery month, if any."""
    return compute_max_drawdown(
        Feeds(spark, data_dir).monthly("home_value"), "home_value"
    )


def rent_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metro's rents, with missing months between observations filled by linear interpolation."""
    return interpolate_gaps(
        Feeds(spark, data_dir).monthly("average_rent"), "average_rent"
    )


def home_value_trend_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Periods = DEFAULT_PERIODS,
    min_months: int = 12,
) -> DataFrame:
    """Fit an exponential trend to each metro's home values and compare the latest value with it.

    The fit is a least-squares regression of log values on elapsed calendar months, so gaps do not
    distort the time axis.
    """
    home_values = Feeds(spark, data_dir).monthly("home_value", periods.housing_from)
    elapsed_months = month_index(F.col("month")) - month_index(
        F.lit(dt.date(periods.housing_from, 1, 1))
    )
    log_value = F.log("home_value")
    fits = home_values.groupBy("geo_id").agg(
        F.count("*").cast("int").alias("months"),
        F.regr_intercept(log_value, elapsed_months).alias("level"),
        F.regr_slope(log_value, elapsed_months).alias("slope"),
        F.max(elapsed_months).alias("latest_elapsed"),
        F.max_by("home_value", "month").alias("latest"),
    )
    intercept, slope = F.col("level"), F.col("slope")
    return fits.filter(F.col("months") >= min_months).select(
        "geo_id",
        "months",
        F.exp(intercept).alias("trend_start_value"),
        F.exp(12 * slope).alias("yearly_growth_ratio"),
        (F.col("latest") / F.exp(intercept + slope * F.col("latest_elapsed"))).alias(
            "latest_to_trend"
        ),
    )
