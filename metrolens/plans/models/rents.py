"""Imputation of rents missing from the rent download."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.functions.dates import month_index
from metrolens.functions.numbers import clamp
from metrolens.operators.geography import (
    distinct_keys,
    is_nation,
    distinct_region_pairs,
)
from metrolens.operators.panel import METRO_MONTH
from metrolens.operators.regression import fit_least_squares, standardize_columns
from metrolens.operators.skew import prepare_skew_lookup
from metrolens.periods import DEFAULT_PERIODS, Periods
from metrolens.runtime import materialize
from metrolens.sources.feeds import Feeds

_TERMS = ("log_value", "years", "income", "size")
_FOLDS = 5
_RIDGE_PENALTY = 1e-3
# Fallback price-to-rent ratio (15 years of rent), used when there is no training data.
_MONTHS_OF_RENT = 15 * 12
# Keeps estimates from extreme inputs within the range of a double.
_MAX_LOG_VALUE = 50.0


def _metros_sharing_a_region(lookup: DataFrame) -> DataFrame:
    pairs = distinct_region_pairs(lookup)
    shared_regions = pairs.groupBy("region_id").count().filter(F.col("count") > 1)
    return distinct_keys(
        pairs.join(
            prepare_skew_lookup(shared_regions, "region_id"), "region_id", "left_semi"
        )
    )


def rent_estimates(
    spark: SparkSession, data_dir: str, *, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return the estimated rent, and the observed rent if any, for every metro-month with a home value.

    Log rent is regressed on log home value, time, income and population. Metros are hashed into folds
    and predictions are out-of-fold, so the error on observed rents reflects the expected error on
    missing ones. Metros that share a housing region have the same rents and are excluded from training.
    """
    feeds = Feeds(spark, data_dir, periods)
    demographics = feeds.attributes().selectExpr(
        "geo_id", "ln(medhinc_cy) AS income", "ln(totpop_cy) AS size"
    )
    panel = materialize(
        feeds.monthly("home_value", periods.housing_from)
        .filter(~is_nation())
        .join(feeds.monthly("average_rent"), METRO_MONTH, "left")
        .join(standardize_columns(demographics, ["income", "size"]), "geo_id", "left")
        .fillna(0, ["income", "size"])
    ).withColumns(
        {
            "log_value": F.log("home_value"),
            "log_rent": F.log("average_rent"),
            "years": month_index(F.col("month")) / 12 - periods.housing_from,
            "fold": F.pmod(F.hash("geo_id"), F.lit(_FOLDS)),
        }
    )
    other_folds = F.array_remove(F.sequence(F.lit(0), F.lit(_FOLDS - 1)), F.col("fold"))
    training_df = (
        panel.filter(F.col("log_rent").isNotNull())
        .join(_metros_sharing_a_region(feeds.region_lookup()), "geo_id", "left_anti")
        .withColumn("fold", F.explode(other_folds))
    )
    models = fit_least_squares(
        training_df, "log_rent", _TERMS, by=["fold"], ridge=_RIDGE_PENALTY
    )
    log_rent = F.col("intercept") + sum(
        F.col("slopes")[i] * F.col(term) for i, term in enumerate(_TERMS)
    )
    estimate = F.coalesce(
        F.exp(clamp(log_rent, -_MAX_LOG_VALUE, _MAX_LOG_VALUE)),
        F.col("home_value") / _MONTHS_OF_RENT,
    )
    return panel.join(F.broadcast(models), "fold", "left").select(
        *METRO_MONTH,
        F.col("average_rent").alias("observed_rent"),
        estimate.alias("estimated_rent"),
    )
