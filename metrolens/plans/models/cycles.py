"""Seasonal adjustment and business-cycle turning point detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrolens.operators.geography import is_nation
from metrolens.operators.panel import METRO_MONTH, merge_series
from metrolens.operators.series import value_at_month_offset, month_window, with_run_id
from metrolens.periods import DEFAULT_PERIODS, Periods
from metrolens.plans.construction.monthly import monthly_units
from metrolens.sources import labor
from metrolens.sources.feeds import Feeds

# The trend is a centered 2x12 moving average; a few of its 24 slots may be missing.
_TREND_SLOTS, _MIN_TREND_SLOTS = 24, 20
_MIN_COMPLETE_YEARS = 5
# A value at or above this fraction of its previous peak counts as fully recovered.
_NEAR_PEAK_RATIO = 0.99
# Six-month growth below this threshold counts as flat, unless values are rebounding from a trough.
_GROWTH_THRESHOLD = 0.005


def with_seasonal_adjustment(
    df: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Seasonally adjust a positive monthly series by multiplicative decomposition, adding ``output_col``.

    Each calendar month's factor is its median ratio to the centered moving average, so one-off shocks
    stay in the adjusted series without affecting the factors. Incomplete windows retain some seasonality
    and are used only when there are too few complete ones. Factors are normalized to a product of 1 per series.
    """
    log_value = F.col("_log")
    slots = F.col("_slots")
    log_factor = F.col("_season")
    weight = F.col("_share")
    trend_windows = [
        month_window().rangeBetween(-6, 5),
        month_window().rangeBetween(-5, 6),
    ]
    window_aggs = {
        "_slots": sum(F.count(log_value).over(window) for window in trend_windows),
        "_sum": sum(F.sum(log_value).over(window) for window in trend_windows),
    }
    detrended = log_value - F.col("_sum") / slots
    complete = F.when(slots == _TREND_SLOTS, detrended)
    usable = F.when(slots >= _MIN_TREND_SLOTS, detrended)
    metro_window = Window.partitionBy("geo_id")
    season_window = Window.partitionBy("geo_id", F.month("month"))
    has_enough_years = F.count(complete).over(season_window) >= _MIN_COMPLETE_YEARS
    seasonal_median = F.when(
        has_enough_years, F.median(complete).over(season_window)
    ).otherwise(F.median(usable).over(season_window))
    mean_log_factor = F.sum(log_factor * weight).over(metro_window) / F.sum(
        weight
    ).over(metro_window)
    return (
        df.withColumn("_log", F.log(value_col))
        .withColumns(window_aggs)
        .withColumns(
            {
                "_season": F.coalesce(seasonal_median, F.lit(0.0)),
                "_share": 1 / F.count("*").over(season_window),
            }
        )
        .select(
            *df.columns,
            F.exp(log_value - log_factor + mean_log_factor).alias(output_col),
        )
    )


def unemployment_seasonal_adjustment(
    spark: SparkSession, data_dir: str, *, min_months: int = 36
) -> DataFrame:
    """Return seasonally adjusted metro unemployment rates for month-over-month comparison.

    The adjustment uses only unadjusted rates. The official adjusted rate, available for few metros,
    is included as ``published_rate``.
    """
    feeds = Feeds(spark, data_dir)
    series_filters = {
        "unemployment_rate": labor.in_series(),
        "published_rate": labor.in_series(seasonal=labor.ADJUSTED),
    }
    records = feeds.labor_records().filter(F.col("measure_code") == labor.RATE)
    rates = (
        labor.monthly_records(records, feeds.crosswalk())
        .groupBy(*METRO_MONTH)
        .agg(
            *[
                labor.latest_amount(condition).alias(name)
                for name, condition in series_filters.items()
            ]
        )
        .filter(F.col("unemployment_rate") > 0)
        .withColumn("months", F.count("*").over(Window.partitionBy("geo_id")))
        .filter(F.col("months") >= min_months)
        .drop("months")
    )
    return with_seasonal_adjustment(rates, "unemployment_rate", "adjusted_rate")


def _change_direction(current: Column, previous: Column) -> Column:
    """Return 1 for an increase, -1 for a decrease, and 0 for a null input or a rounding-only difference."""
    return F.coalesce(F.signum(F.round(current - previous, 9)).cast("int"), F.lit(0))


def _yoy_direction(value_col: str, window_months: int) -> Column:
    recent, year_ago = (
        F.avg(value_col).over(month_window().rangeBetween(end - window_months + 1, end))
        for end in (0, -12)
    )
    return _change_direction(recent, year_ago)


def classify_market_phases(panel: DataFrame) -> DataFrame:
    """Assign each metro-month a ``phase`` from six-month ``value_growth`` and a four-signal ``momentum`` score.

    Accelerating home values and a year-over-year rise in permits each add 1 to the score; rises in
    unemployment and supply each subtract 1. The last two are lagging indicators, so home-value
    acceleration breaks ties.
    """
    value = F.col("home_value")
    half_year_ago = value_at_month_offset("home_value", -6)
    acceleration = _change_direction(
        value / half_year_ago, half_year_ago / value_at_month_offset("home_value", -12)
    )
    slack = _yoy_direction("unemployment_rate", 3) + _yoy_direction(
        "months_of_supply", 3
    )
    signals = panel.select(
        *METRO_MONTH,
        (value / half_year_ago - 1).alias("value_growth"),
        (acceleration + _yoy_direction("units", 6) - slack).alias("momentum"),
        acceleration.alias("acceleration"),
        (value >= _NEAR_PEAK_RATIO * F.max(value).over(month_window())).alias(
            "at_peak"
        ),
    )
    is_rebounding = ~F.col("at_peak") & (F.col("acceleration") > 0)
    phase = (
        F.when(F.col("value_growth") < 0, "decline")
        .when((F.col("value_growth") < _GROWTH_THRESHOLD) & ~is_rebounding, "cooling")
        .when(F.coalesce(F.nullifzero("momentum"), "acceleration") < 0, "cooling")
        .when(F.col("at_peak"), "boom")
        .otherwise("recovery")
    )
    return (
        signals.filter(F.col("value_growth").isNotNull())
        .withColumn("phase", phase)
        .drop("acceleration", "at_peak")
    )


def find_turning_points(phases: DataFrame, min_months: int) -> DataFrame:
    """Return the first month of each new phase, ignoring runs shorter than ``min_months`` consecutive months."""
    runs = (
        with_run_id(phases, ["geo_id", "phase"])
        .groupBy("geo_id", "phase", "run_id")
        .agg(
            F.count("*").alias("months"),
            F.min("month").alias("month"),
            *[
                F.min_by(name, "month").alias(name)
                for name in ("value_growth", "momentum")
            ],
        )
    )
    return (
        runs.filter(F.col("months") >= min_months)
        .withColumn("previous_phase", F.lag("phase").over(month_window()))
        .filter(F.col("phase") != F.col("previous_phase"))
        .select(*METRO_MONTH, "previous_phase", "phase", "value_growth", "momentum")
    )


def market_turning_points(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Periods = DEFAULT_PERIODS,
    min_months: int = 4,
) -> DataFrame:
    """Return the months in which a metro transitioned between boom, cooling, decline and recovery.

    A market is in *decline* if home values fell over six months. Otherwise it is *cooling* if values are flat
    or the net momentum of values, permits, unemployment and supply is negative. All others are growing: in
    *recovery* below their previous peak and in a *boom* at it. Missing signals are ignored, and a new phase
    must last at least ``min_months``.
    """
    feeds = Feeds(spark, data_dir, periods)
    signals = [
        monthly_units(feeds.monthly_permits()),
        feeds.current_rates(),
        feeds.current_sales("months_of_supply"),
    ]
    panel = merge_series(feeds.monthly("home_value").filter(~is_nation()), *signals)
    return find_turning_points(classify_market_phases(panel), min_months)
