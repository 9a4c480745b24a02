"""Recent permit trends, computed from the monthly files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.functions.numbers import row_total
from metrolens.operators.panel import METRO_MONTH
from metrolens.operators.series import month_window
from metrolens.periods import DEFAULT_PERIODS, Periods
from metrolens.schemas import PERMIT_COLUMNS
from metrolens.sources.feeds import Feeds


def monthly_units(permits: DataFrame) -> DataFrame:
    """Sum permitted ``units`` and ``large_units`` (in buildings with five or more units) per metro and month."""
    dated_permits = permits.filter(F.col("month").isNotNull())
    return dated_permits.groupBy(*METRO_MONTH).agg(
        F.sum(row_total(PERMIT_COLUMNS)).alias("units"),
        F.sum(row_total(["permit_5plus"])).alias("large_units"),
    )


def permits_trailing_year(
    spark: SparkSession, data_dir: str, *, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Compute each metro's permitted units over the trailing 12 calendar months, and the share in large buildings.

    ``months_present`` counts the months in the window that have data.
    """
    trailing_window = month_window().rangeBetween(-11, 0)
    trailing_units = F.sum("units").over(trailing_window)
    return monthly_units(Feeds(spark, data_dir, periods).monthly_permits()).select(
        *METRO_MONTH,
        "units",
        F.count("*").over(trailing_window).cast("int").alias("months_present"),
        trailing_units.alias("trailing_units"),
        F.try_divide(F.sum("large_units").over(trailing_window), trailing_units).alias(
            "share_5plus"
        ),
    )


def permits_ytd_change(
    spark: SparkSession, data_dir: str, *, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Compare each metro's permitted units in the open year with the prior year, using months present in both."""
    prior_year = periods.open_year - 1
    open_year = periods.open_year
    permits = Feeds(
        spark, data_dir, Periods(monthly_permits_from=prior_year, open_year=open_year)
    ).monthly_permits()
    unit_cols = {year: f"units_{year}" for year in (prior_year, open_year)}
    units = row_total(PERMIT_COLUMNS)
    return (
        permits.groupBy("geo_id", F.month("month").alias("month_number"))
        .agg(
            *[
                F.sum(F.when(F.year("month") == year, units)).alias(name)
                for year, name in unit_cols.items()
            ]
        )
        .dropna(subset=list(unit_cols.values()))
        .groupBy("geo_id")
        .agg(
            F.count("*").cast("int").alias("months_compared"),
            *[F.sum(name).alias(name) for name in unit_cols.values()],
        )
        .withColumn(
            "growth_ratio", F.try_divide(unit_cols[open_year], unit_cols[prior_year])
        )
    )
