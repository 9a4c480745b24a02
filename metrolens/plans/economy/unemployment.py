"""Unemployment analyses: national comparison, state rates and multipliers for the demographic estimate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.operators.geography import (
    join_national_measure,
    is_nation,
    restrict_to_metros,
)
from metrolens.operators.panel import METRO_MONTH, filter_min_year
from metrolens.operators.rows import add_constant_columns
from metrolens.operators.series import latest_value, with_run_id
from metrolens.periods import DEFAULT_PERIODS, Periods
from metrolens.sinks.outputs import Outputs
from metrolens.sources import demographics, labor
from metrolens.sources.feeds import Feeds


def unemployment_spells(
    spark: SparkSession, data_dir: str, *, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Find runs of consecutive months in which a listed metro's rate exceeded the national rate, with their peaks.

    A month that lacks either rate ends a run.
    """
    feeds = Feeds(spark, data_dir, periods)
    rate = F.col("unemployment_rate")
    recent_rates = filter_min_year(feeds.current_rates(), periods.labor_from).filter(
        ~is_nation()
    )
    national_rates = (
        feeds.national_observations()
        .groupBy("month")
        .agg(F.max_by("amount", "line_no").alias("rate"))
    )
    with_national = join_national_measure(
        restrict_to_metros(recent_rates, feeds.metros()),
        national_rates,
        "month",
        "rate",
    )
    return (
        with_run_id(with_national.filter(rate > F.col("national_rate")))
        .groupBy("geo_id", "run_id")
        .agg(
            F.min("month").alias("start_month"),
            F.max("month").alias("end_month"),
            F.count("*").cast("int").alias("months"),
            F.max(rate).alias("peak_rate"),
            F.min_by("month", F.struct(-rate, "month")).alias("peak_month"),
        )
        .drop("run_id")
    )


def state_unemployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's monthly unemployment rate from its metros' summed counts rather than a mean of rates.

    A metro is included in a month only if it has both an unemployed count and a positive labor force.
    """
    feeds = Feeds(spark, data_dir)
    is_unemployed = labor.in_series(labor.UNEMPLOYED)
    is_labor_force = labor.in_series(labor.LABOR_FORCE)
    records = labor.monthly_records(
        feeds.labor_records().filter(is_unemployed | is_labor_force), feeds.crosswalk()
    )
    metro_counts = records.groupBy(*METRO_MONTH).agg(
        labor.latest_amount(is_unemployed).alias("unemployed"),
        labor.latest_record(is_labor_force, "amount", "state_code").alias("force"),
    )
    return (
        metro_counts.filter(
            F.col("unemployed").isNotNull() & (F.col("force.amount") > 0)
        )
        .groupBy(F.col("force.state_code").alias("state_code"), "month")
        .agg(
            F.count("*").alias("metros"),
            F.sum("unemployed").alias("unemployed"),
            F.sum("force.amount").alias("labor_force"),
        )
        .withColumn(
            "unemployment_rate", 100 * F.col("unemployed") / F.col("labor_force")
        )
    )


def unemployment_multiplier_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute the multipliers that scale the demographic unemployment estimate to the latest labor rate.

    They are upserted into a stored copy of the multiplier table, which then has one row per metro plus
    all rows of other geography types. Returns the change for each metro: updated, inserted or kept.
    """
    feeds = Feeds(spark, data_dir)
    tables = Outputs(spark, output_dir).tables
    multipliers = feeds.table("rate_multipliers")
    old_multiplier = F.col("old_multiplier")
    new_multiplier = F.col("fresh")
    updates = (
        latest_value(feeds.current_rates(), "unemployment_rate")
        .join(feeds.attributes().filter(F.col("unemprt_cy") > 0), "geo_id")
        .select(
            "geo_id", (F.col("unemployment_rate") / F.col("unemprt_cy")).alias("fresh")
        )
    )
    merged = (
        demographics.metro_multipliers(multipliers)
        .withColumnRenamed("multiplier", "old_multiplier")
        .join(updates, "geo_id", "full")
        .select(
            "geo_id",
            old_multiplier,
            F.coalesce(new_multiplier, old_multiplier).alias("multiplier"),
            F.when(old_multiplier.isNull(), "inserted")
            .when(new_multiplier.isNull(), "kept")
            .otherwise("updated")
            .alias("action"),
        )
    )
    changes = tables.overwrite_table("rate_multiplier_changes", merged)
    metro_rows = changes.select(
        "geo_id", F.col("multiplier").alias("unemployment_multiplier")
    )
    non_metro_rows = multipliers.filter(~demographics.is_metro_multiplier())
    tables.overwrite_table(
        "rate_multipliers",
        non_metro_rows.unionByName(
            add_constant_columns(metro_rows, geo_type=demographics.METRO_LEVEL)
        ),
    )
    return changes
