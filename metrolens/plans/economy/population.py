"""Population growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.operators.ranking import rank_metros_with_national
from metrolens.operators.series import previous_year_value
from metrolens.sources.feeds import Feeds


def yearly_growth(population: DataFrame) -> DataFrame:
    """Compute year-over-year ``net_change`` and ``growth_ratio`` where both years have a positive population."""
    current = F.col("population")
    previous = F.col("before")
    with_previous = (
        population.filter(current > 0)
        .withColumn("before", previous_year_value("population"))
        .filter(previous.isNotNull())
    )
    return with_previous.select(
        "geo_id",
        "year",
        (current - previous).alias("net_change"),
        (current / previous).alias("growth_ratio"),
    )


def population_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the listed metros by yearly population growth, fastest first, and include the national growth ratio."""
    growth = yearly_growth(Feeds(spark, data_dir).population())
    ranked = rank_metros_with_national(
        growth, "growth_rank", "year", "growth_ratio", descending=True
    )
    return ranked.select(*growth.columns, "national_growth_ratio", "growth_rank")
