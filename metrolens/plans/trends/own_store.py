"""Run the staging loads, trends build and profile separately against a store with its own naming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.periods import DEFAULT_PERIODS, Periods
from metrolens.plans.reports.profile import demographic_profile
from metrolens.plans.trends.warehouse import (
    market_trends,
    permits_monthly,
    population_yearly,
)
from metrolens.sinks.outputs import Outputs
from metrolens.sinks.stores import TableStore
from metrolens.sources.feeds import Feeds

_ROW_COUNT_TABLES = {
    "permit_rows": "permits_monthly",
    "population_rows": "population_yearly",
    "trend_rows": "market_trends",
}


def separate_store_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    periods: Periods = DEFAULT_PERIODS,
    store: TableStore | None = None,
) -> DataFrame:
    """Run both loads, the trends build and the profile; return each listed metro's row counts and unemployment rate.

    The four jobs share only the ``store``, so each could be scheduled separately. The trends build reads
    permits, population and the region lookup from the store, and the profile reads its multipliers from it.
    """
    outputs = Outputs(spark, output_dir)
    store = store or outputs.tables
    permits_monthly(spark, data_dir, outputs.root, periods=periods, store=store)
    population_yearly(spark, data_dir, outputs.root, periods=periods, store=store)
    market_trends(
        spark, data_dir, outputs.root, periods=periods, reuse_staging=True, store=store
    )
    profiles = demographic_profile(spark, data_dir, outputs.root, store=store)

    metros = Feeds(spark, data_dir).metros().select("geo_id")
    for count_column, table in _ROW_COUNT_TABLES.items():
        counts = (
            store.scan_table(table, ["geo_id"])
            .groupBy("geo_id")
            .agg(F.count("*").alias(count_column))
        )
        metros = metros.join(counts, "geo_id", "left")
    return metros.fillna(0).join(
        profiles.select("geo_id", "unemployment_rate"), "geo_id", "left"
    )
