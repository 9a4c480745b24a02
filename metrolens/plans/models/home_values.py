"""Home-value growth correlations, driver regression and forecasting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.functions.dates import month_index
from metrolens.functions.numbers import clamp
from metrolens.operators.geography import is_nation
from metrolens.operators.panel import METRO_MONTH
from metrolens.operators.regression import correlation, fit_least_squares
from metrolens.operators.rows import explode_variants
from metrolens.operators.series import (
    value_at_month_offset,
    previous_year_value,
    month_window,
)
from metrolens.periods import DEFAULT_PERIODS, Periods
from metrolens.plans.construction.yearly import permits_per_capita
from metrolens.plans.economy.population import yearly_growth
from metrolens.runtime import materialize
from metrolens.sources.feeds import Feeds

LEADS = (0, 3, 6, 12)

# The weight of a monthly change decays by this factor per month of age.
_DECAY_FACTOR = 0.8
# Monthly changes are clamped to this magnitude; larger ones are series breaks, not growth.
_MAX_CHANGE = 0.02
# Shrinkage weight of the pooled growth across metros. A metro with no history uses only the pooled growth.
_COMMON_WEIGHT = 0.25
# Fraction of the trend carried over from one forecast month to the next.
_DAMPING = 0.98


def permit_price_lead_lag(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Periods = DEFAULT_PERIODS,
    min_pairs: int = 24,
) -> DataFrame:
    """Correlate each metro's single-family permits with year-over-year home-value growth ``LEADS`` months later."""
    feeds = Feeds(spark, data_dir, periods)
    permits = (
        feeds.monthly_permits()
        .groupBy(*METRO_MONTH)
        .agg(F.sum("permit_1unit").alias("permits"))
    )
    leads = [
        {"lead_months": F.lit(lead), "month": F.add_months("month", lead)}
        for lead in LEADS
    ]
    growth = feeds.monthly("home_value", periods.monthly_permits_from - 1).select(
        *METRO_MONTH,
        (F.col("home_value") / value_at_month_offset("home_value", -12)).alias(
            "growth"
        ),
    )
    return (
        explode_variants(permits.dropna(), ["geo_id", "permits"], leads)
        .join(growth.dropna(), METRO_MONTH)
        .groupBy("geo_id", "lead_months")
        .agg(
            F.count("*").cast("int").alias("pairs"),
            correlation("permits", "growth").alias("correlation"),
        )
        .filter(F.col("pairs") >= min_pairs)
    )


def growth_drivers(
    spark: SparkSession, data_dir: str, *, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Regress home-value growth on three candidate drivers, pooling all metros and closed years.

    Home-value growth (December to December) and population growth are in log percent, unemployment is
    the annual mean rate, and construction is permitted units per 1,000 residents.
    """
    feeds = Feeds(spark, data_dir, periods)
    join_keys = ["geo_id", "year"]
    year = F.year("month").alias("year")
    december_values = feeds.monthly("home_value", periods.housing_from - 1).filter(
        F.month("month") == 12
    )
    outcomes = december_values.select("geo_id", year, "home_value").withColumn(
        "outcome", 100 * F.log(F.col("home_value") / previous_year_value("home_value"))
    )
    features = {
        "population_growth": yearly_growth(feeds.population()).select(
            *join_keys, 100 * F.log("growth_ratio")
        ),
        "unemployment": feeds.current_rates()
        .groupBy("geo_id", year)
        .agg(F.avg("unemployment_rate")),
        "construction": permits_per_capita(spark, data_dir, periods=periods).select(
            *join_keys, "units_per_1000"
        ),
    }
    training_df = outcomes.filter(
        ~is_nation()
        & F.col("outcome").isNotNull()
        & (F.col("year") < periods.open_year)
    )
    for name, feature_df in features.items():
        training_df = training_df.join(feature_df.toDF(*join_keys, name), join_keys)

    coefficients = {"intercept": F.col("intercept")} | {
        name: F.col("slopes")[i] for i, name in enumerate(features)
    }
    rows = [
        {"term": F.lit(name), "coefficient": value}
        for name, value in coefficients.items()
    ]
    fit = explode_variants(
        fit_least_squares(training_df, "outcome", list(features)),
        ["cases", "r_squared"],
        rows,
    )
    return fit.select("term", "coefficient", "cases", "r_squared")


def home_value_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    origin: dt.date = dt.date(2019, 6, 1),
    horizon: int = 12,
) -> DataFrame:
    """Return forecast and actual home values per metro for the ``horizon`` months after ``origin``.

    The forecast is a damped trend. Its slope is an exponentially weighted mean of the metro's monthly log
    changes up to the origin, shrunk toward the pooled mean of all metros. Shorter histories are shrunk more.
    """
    origin = origin.replace(day=1)
    home_values = Feeds(spark, data_dir).monthly("home_value")
    age = month_index(F.lit(origin)) - month_index(F.col("month"))
    log_value = F.log("home_value")
    change = (log_value - F.lag(log_value).over(month_window())) / (
        F.lag(age).over(month_window()) - age
    )
    weight = F.when(F.col("change").isNotNull(), F.pow(F.lit(_DECAY_FACTOR), age))
    metro_stats = materialize(
        home_values.filter(age >= 0)
        .withColumn("change", change)
        .groupBy("geo_id")
        .agg(
            F.max(F.when(age == 0, F.col("home_value"))).alias("origin_value"),
            F.sum(weight * clamp(F.col("change"), -_MAX_CHANGE, _MAX_CHANGE)).alias(
                "growth"
            ),
            F.sum(weight).alias("weight"),
        )
        .filter(F.col("origin_value").isNotNull())
        .fillna(0, ["growth", "weight"])
    )
    pooled_growth = F.coalesce(
        metro_stats.agg(F.try_divide(F.sum("growth"), F.sum("weight"))).scalar(),
        F.lit(0.0),
    )
    slope = (F.col("growth") + _COMMON_WEIGHT * pooled_growth) / (
        F.col("weight") + _COMMON_WEIGHT
    )
    damped_months = _DAMPING * (1 - F.pow(F.lit(_DAMPING), "ahead")) / (1 - _DAMPING)
    return (
        metro_stats.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .withColumn("month", F.add_months(F.lit(origin), "ahead"))
        .join(home_values, METRO_MONTH, "left")
        .select(
            *METRO_MONTH,
            "origin_value",
            F.col("home_value").alias("actual"),
            (F.col("origin_value") * F.exp(slope * damped_months)).alias("forecast"),
        )
    )
