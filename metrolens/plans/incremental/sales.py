"""Jobs that maintain the current sales table and its revision history."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.operators.panel import METRO_MONTH
from metrolens.operators.rows import keep_latest
from metrolens.operators.versions import build_version_history
from metrolens.runtime import materialize, run_concurrently
from metrolens.sinks.derived import DerivedTable
from metrolens.sinks.incremental import MergedTable, partition_values
from metrolens.sinks.outputs import Outputs
from metrolens.sources.feeds import Feeds
from metrolens.sources.sales import ARRIVAL_ORDER, has_region_and_month


def _select_measures(sales: DataFrame) -> DataFrame:
    measures = ("price", "months_of_supply", "new_listings", "inventory")
    return sales.filter(has_region_and_month()).select(
        *METRO_MONTH, "row_id", "loaded_at", *measures
    )


def _to_stored_schema(sales: DataFrame) -> DataFrame:
    return (
        _select_measures(sales)
        .withColumnRenamed("price", "median_sale_price")
        .withColumn("year", F.year("month"))
    )


def _upsert_latest(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return keep_latest(stored.unionByName(arrived), METRO_MONTH, ARRIVAL_ORDER)


class CurrentSales(DerivedTable):
    """The stored table ``current_sales``: one row per region and month, partitioned by year."""

    def __init__(self, feeds: Feeds, outputs: Outputs) -> None:
        super().__init__(
            feeds, outputs, "current_sales", "sales_export", "geo_crosswalk"
        )
        self._table = MergedTable(
            feeds.spark, self.path(), _to_stored_schema(feeds.sales()).schema, "year"
        )

    def merge(self, batch: DataFrame) -> None:
        """Upsert typed sales rows. The latest arrival replaces the whole row, so merges are idempotent and order-independent."""
        self._table.merge(_to_stored_schema(batch), _upsert_latest)

    def read(self) -> DataFrame:
        """Return the current sales records."""
        return self._table.read().drop("year")


def sales_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    deliveries_from: dt.date = dt.date(2020, 1, 1),
) -> DataFrame:
    """Upsert sales batches into the current sales table, including late-arriving and revised rows.

    Rows loaded before ``deliveries_from`` form the initial load, and each later calendar quarter is
    one batch. Rows without a region or month are quarantined as a finding. If a revised file has removed
    sales rows or crosswalk mappings, the table is fully rebuilt and then swapped in for the old one.
    """
    feeds = Feeds(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    sales = feeds.sales()
    table = CurrentSales(feeds, outputs)
    is_incremental = F.col("loaded_at") >= F.lit(deliveries_from)
    updates = _select_measures(sales.filter(is_incremental)).withColumn(
        "quarter", F.trunc("loaded_at", "quarter")
    )
    batches, _, _ = run_concurrently(
        spark,
        partial(materialize, updates),
        partial(table.merge, sales.filter(~is_incremental)),
        partial(
            outputs.record_finding,
            "undated_sales",
            sales.filter(~has_region_and_month()).drop("geo_id", "month", "price"),
        ),
    )
    for quarter in sorted(partition_values(batches, "quarter")):
        table.merge(batches.filter(F.col("quarter") == quarter))
    table.publish()
    return table.read()


def sales_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each market's published monthly price and inventory.

    Filter on ``valid_from`` and ``valid_to`` to reproduce a report as of any point in time.
    Redelivering an unchanged row does not create a new version.
    """
    dated_sales = (
        Feeds(spark, data_dir)
        .dated_sales()
        .withColumn("median_sale_price", F.col("price"))
    )
    return build_version_history(
        dated_sales, METRO_MONTH, ["median_sale_price", "inventory"], *ARRIVAL_ORDER
    )


def sales_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the count, size and lag of price revisions since first publication, by month.

    This indicates how reliable the latest month of the market report is.
    """
    arrival_order = F.struct(*ARRIVAL_ORDER)
    priced_sales = Feeds(spark, data_dir).dated_sales().filter(F.col("price") > 0)
    revisions = priced_sales.groupBy(*METRO_MONTH).agg(
        F.abs(
            F.max_by("price", arrival_order) / F.min_by("price", arrival_order) - 1
        ).alias("change"),
        F.datediff(F.max("loaded_at"), F.min("loaded_at")).alias("days"),
    )
    is_revised = F.col("change") > 0
    return revisions.groupBy("month").agg(
        F.count("*").alias("regions"),
        F.count_if(is_revised).alias("revised_regions"),
        F.avg(F.when(is_revised, 100 * F.col("change"))).alias("mean_revision_pct"),
        F.max(F.when(is_revised, F.col("days"))).alias("max_revision_days"),
    )
