"""Sale price models: a constant-mix price index and price decline risk."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.functions.numbers import clamp
from metrolens.operators.fixed_effects import estimate_month_effects
from metrolens.operators.geography import is_nation
from metrolens.operators.panel import METRO_MONTH
from metrolens.operators.regression import standardize_columns
from metrolens.operators.series import value_at_month_offset, month_window
from metrolens.runtime import materialize
from metrolens.sources.feeds import Feeds
from metrolens.sources.sales import POSTAL_AREA, submarket_rows

_PRICE_SIGNALS = ("above_trend", "yearly_change", "volatility")
_MARKET_SIGNALS = ("months_of_supply", "price_drops", "median_dom")
_SIGNALS = (*_PRICE_SIGNALS, *_MARKET_SIGNALS)
# Log price changes are clamped to this magnitude; larger ones are mostly data entry errors.
_MAX_PRICE_CHANGE = 0.3


def constant_mix_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metro's monthly price index from its postal areas (first month = 100).

    Each area is compared only with itself, so the index is unaffected when low- or high-priced areas start
    or stop reporting. Months not connected to the first through a chain of shared areas have no index.
    """
    feeds = Feeds(spark, data_dir)
    prices = feeds.current_prices("region_type", "parent_metro_code").filter(
        F.col("region_type") == POSTAL_AREA
    )
    area_prices = submarket_rows(prices, feeds.sales_crosswalk).withColumn(
        "log_price", F.log("price")
    )
    return estimate_month_effects(
        area_prices, "metro_id", "geo_id", "log_price"
    ).select(
        "metro_id",
        "month",
        F.col("members").alias("regions"),
        (100 * F.exp("effect")).alias("price_index"),
    )


def _build_signals(prices: DataFrame) -> DataFrame:
    """Build trailing features and the ``declined`` label (price is lower 12 months later) per market-month."""
    log_price = F.col("log_price")
    window_12m = month_window().rangeBetween(-11, 0)
    window_6m = month_window().rangeBetween(-5, 0)
    signals = prices.withColumn("log_price", F.log("price")).select(
        *METRO_MONTH,
        "price",
        (value_at_month_offset("price", 12) < F.col("price")).alias("declined"),
        (log_price - F.avg(log_price).over(window_12m)).alias("above_trend"),
        (log_price - value_at_month_offset(log_price, -12)).alias("yearly_change"),
        F.stddev(log_price).over(window_12m).alias("volatility"),
        *[F.avg(name).over(window_6m).alias(name) for name in _MARKET_SIGNALS],
    )
    return signals.withColumns(
        {
            name: clamp(F.col(name), -_MAX_PRICE_CHANGE, _MAX_PRICE_CHANGE)
            for name in _PRICE_SIGNALS
        }
    )


def _fit_risk_model(labelled_df: DataFrame) -> Column:
    """Return the fitted decline probability as a column, or a smoothed base rate if either class is absent."""
    row_count, decline_count = labelled_df.agg(
        F.count("*"), F.count_if("declined")
    ).first()
    if decline_count in (0, row_count):
        return F.lit((decline_count + 1) / (row_count + 2))
    training_df = labelled_df.select(
        array_to_vector(F.array(*_SIGNALS)).alias("features"),
        F.col("declined").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(training_df)
    weighted_signals = [
        F.col(name) * float(model.coefficients[i]) for i, name in enumerate(_SIGNALS)
    ]
    return 1 / (1 + F.exp(-sum(weighted_signals, F.lit(model.intercept))))


def price_decline_risk(
    spark: SparkSession, data_dir: str, *, origin: dt.date = dt.date(2019, 6, 1)
) -> DataFrame:
    """Return each market's probability of a lower price one year after ``origin``, with the actual outcome.

    A logistic regression on price movements, supply, price drops and days on market is trained on the
    twelve-month outcomes that were already known at the origin.
    """
    origin_month = F.lit(origin.replace(day=1))
    prices = (
        Feeds(spark, data_dir).current_prices(*_MARKET_SIGNALS).filter(~is_nation())
    )
    history = standardize_columns(
        materialize(_build_signals(prices).filter(F.col("month") <= origin_month)),
        _SIGNALS,
    )
    risk = _fit_risk_model(
        history.filter(
            (F.col("month") <= F.add_months(origin_month, -12))
            & F.col("declined").isNotNull()
        )
    )
    return history.filter(F.col("month") == origin_month).select(
        "geo_id", "price", "declined", risk.alias("risk")
    )
