"""Sales reports: a snapshot of recent changes and market-to-national comparisons."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrolens.functions.display import format_percent, format_signed_change
from metrolens.functions.numbers import round_half_even
from metrolens.operators.geography import is_nation, join_national
from metrolens.operators.panel import METRO_MONTH
from metrolens.operators.rows import top_n_per_group
from metrolens.operators.skew import prepare_skew_lookup
from metrolens.runtime import materialize
from metrolens.schemas import REPORTED_CHANGE_COLUMNS
from metrolens.sinks.outputs import Outputs
from metrolens.sources.feeds import Feeds

# Row offsets from each market's latest row: the latest, previous and twelfth-previous rows.
SNAPSHOT_OFFSETS = (0, 1, 12)
_ROWS_PER_RUN = 1_000_000


def select_report_columns(sales: DataFrame) -> DataFrame:
    """Drop the columns that no report uses from the typed sales rows."""
    raw_cols = ("table_id", "period_begin", "median_sale_price", "parent_metro_code")
    return sales.drop(*raw_cols, "region_name", "inventory", "loaded_at")


def sort_recent_first(rows: DataFrame) -> DataFrame:
    """Sort sales by market, newest first. The unique final sort key lets Spark split a market across partitions."""
    return rows.orderBy("geo_id", F.desc("month"), F.desc("row_id"))


def market_name(dated: DataFrame) -> DataFrame:
    """Return the metro name from each market's earliest row as ``geo_name``, even if it is null."""
    earliest_name = F.min_by("parent_metro_region", F.struct("month", "row_id"))
    return dated.groupBy("geo_id").agg(earliest_name.alias("geo_name"))


def snapshot_periods(
    dated: DataFrame, offsets: Sequence[int] = SNAPSHOT_OFFSETS
) -> DataFrame:
    """Select all rows for the months found at the given row ``offsets`` from each market's latest row.

    Offsets count rows, not months, so gaps and duplicates shift them. Adds ``periods_back``, the smallest
    offset that falls in the row's month, and ``is_latest``, which is true only for the latest row.

    The input is scanned once. Rows are pruned early if their ``row_id`` bucket contains enough newer rows, which
    reduces the shuffle and spreads a heavily duplicated month over as many tasks as it spans buckets. The remaining
    rows are materialized with every column of ``dated``, so pass only the required columns.
    """
    max_rank = max(offsets) + 1
    offset = F.col("position") - 1
    bucket_window = Window.partitionBy(
        "geo_id", F.expr(f"row_id DIV {_ROWS_PER_RUN}")
    ).orderBy(F.desc("month"))
    candidates = materialize(
        dated.withColumn("rank", F.rank().over(bucket_window))
        .filter(F.col("rank") <= max_rank)
        .drop("rank")
    )
    latest_rows = top_n_per_group(
        candidates.select(*METRO_MONTH, "row_id"),
        ["geo_id"],
        [F.desc("month"), F.desc("row_id")],
        max_rank,
    )
    snapshot_months = (
        latest_rows.filter(offset.isin(*offsets))
        .groupBy(*METRO_MONTH)
        .agg(
            F.min(offset).alias("periods_back"),
            F.max(F.when(offset == 0, F.col("row_id"))).alias("latest_row"),
        )
    )
    snapshot = candidates.join(
        prepare_skew_lookup(snapshot_months, "geo_id"), METRO_MONTH
    )
    return snapshot.withColumn("is_latest", F.expr("row_id <=> latest_row")).drop(
        "latest_row"
    )


def format_snapshot(snapshot: DataFrame) -> DataFrame:
    """Format a snapshot for display. Change values come from the feed and appear only on the latest row."""
    changes = {
        name: format_signed_change(F.col(name))
        for name in ("price_drops_mom", "price_drops_yoy")
    }
    changes |= {name: F.col(name) for name in REPORTED_CHANGE_COLUMNS}
    return snapshot.select(
        "row_id",
        *METRO_MONTH,
        "periods_back",
        "region_type",
        F.col("parent_metro_region").alias("geo_name"),
        F.col("price").alias("median_sale_price"),
        "median_dom",
        *[
            round_half_even(F.col(name)).alias(name)
            for name in ("months_of_supply", "new_listings")
        ],
        format_percent(F.col("price_drops"), from_fraction=True).alias("price_drops"),
        *[
            F.when(F.col("is_latest"), change).alias(name)
            for name, change in changes.items()
        ],
    )


def changes_report(dated: DataFrame) -> DataFrame:
    """Build the snapshot for every market, newest first, excluding national rows."""
    markets = select_report_columns(dated).filter(~is_nation())
    return sort_recent_first(format_snapshot(materialize(snapshot_periods(markets))))


def national_comparison(dated: DataFrame, value: Column) -> DataFrame:
    """Join each market row's ``value`` to that of every national row for the same month, sorted newest first."""
    values = dated.select(*METRO_MONTH, "row_id", value.alias("market_value"))
    name_lookup = prepare_skew_lookup(market_name(dated), "geo_id")
    joined = join_national(values, {"market_value": "national_value"}).join(
        name_lookup, "geo_id"
    )
    return sort_recent_first(joined).select(
        "geo_id", "geo_name", "month", "market_value", "national_value"
    )


def price_report(dated: DataFrame) -> DataFrame:
    """Compare market and national median sale prices."""
    return national_comparison(dated, F.col("price"))


def supply_report(dated: DataFrame) -> DataFrame:
    """Compare market and national months of supply, rounded to two decimal places."""
    return national_comparison(dated, round_half_even(F.col("months_of_supply")))


def _materialize_comparison_input(
    spark: SparkSession, data_dir: str, geo_ids: Collection[str] | None, measure: str
) -> DataFrame:
    """Materialize the comparison columns, since the national join, name lookup and sort each scan them."""
    dated = Feeds(spark, data_dir).market_sales(geo_ids)
    return materialize(
        dated.select(*METRO_MONTH, "row_id", "parent_metro_region", measure)
    )


def market_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    geo_ids: Collection[str] | None = None,
) -> DataFrame:
    """Write the ``marketchanges`` report: each market's latest, previous and twelfth-previous sales period.

    Markets with a short history include only the available periods.
    """
    report = changes_report(Feeds(spark, data_dir).market_sales(geo_ids))
    return Outputs(spark, output_dir).write_report("marketchanges", report)


def median_price_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    geo_ids: Collection[str] | None = None,
) -> DataFrame:
    """Write the ``mediansales`` report: market and national median sale prices by month."""
    report = price_report(
        _materialize_comparison_input(spark, data_dir, geo_ids, "price")
    )
    return Outputs(spark, output_dir).write_report("mediansales", report)


def supply_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    geo_ids: Collection[str] | None = None,
) -> DataFrame:
    """Write the ``monthsofsupply`` report: market and national months of supply by month."""
    report = supply_report(
        _materialize_comparison_input(spark, data_dir, geo_ids, "months_of_supply")
    )
    return Outputs(spark, output_dir).write_report("monthsofsupply", report)
