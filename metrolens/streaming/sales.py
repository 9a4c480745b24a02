"""Streaming jobs for the sales export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metrolens.operators.geography import is_nation
from metrolens.operators.panel import METRO_MONTH
from metrolens.operators.rows import create_empty_df
from metrolens.operators.skew import join_small_skewed
from metrolens.sinks.incremental import AppendedTable, BatchedTable, partition_values
from metrolens.sinks.outputs import Outputs
from metrolens.sources import sales
from metrolens.sources.feeds import Feeds
from metrolens.streaming.running import StreamRun, stream_with_crosswalk

_SNAPSHOT_PRICE_OFFSETS = {"price": 0, "prior_month_price": 1, "prior_year_price": 12}
_SNAPSHOT_BUCKETS = 8
_PAIRS_SCHEMA = "row_id long, national_row_id long, geo_id string, month date, market_value long, national_value long"


def _read_sales_stream(feeds: Feeds, files_per_batch: int | None) -> DataFrame:
    stream_df, crosswalk = stream_with_crosswalk(
        feeds, "sales_export", "row_id", files_per_batch
    )
    return sales.typed_sales(stream_df, crosswalk).filter(sales.has_region_and_month())


def stream_sales_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    max_appends: int = 16,
) -> DataFrame:
    """Append new sales rows to ``distinct_sales``, dropping duplicates and keeping revisions.

    Duplicates can arrive years late, so no watermark could safely evict streaming state. Instead, each batch is
    deduplicated against the stored rows for its months. A month partition is compacted after ``max_appends`` appends.
    """
    feeds = Feeds(spark, data_dir)
    run = StreamRun(
        feeds,
        Outputs(spark, output_dir),
        "distinct_sales",
        "sales_export",
        "geo_crosswalk",
    )
    rows = _read_sales_stream(feeds, files_per_batch).select(
        *METRO_MONTH,
        F.col("price").alias("median_sale_price"),
        "median_dom",
        "months_of_supply",
        "new_listings",
        "price_drops",
        "inventory",
    )
    table = AppendedTable(spark, run.path(), rows.schema, "month")

    def append_batch(batch_df: DataFrame, _: int) -> None:
        table.append_unseen(batch_df)
        table.compact(max_appends)

    run.catch_up(rows.writeStream.foreachBatch(append_batch))
    run.publish()
    return table.read()


def _build_snapshots(rows: DataFrame) -> DataFrame:
    """Build a price snapshot per market, keeping the deduplicated rows needed for future merges in ``recent``.

    The latest month only moves forward, so rows more than a year before it can be dropped.
    """
    latest_month = F.col("latest")

    def price_at(months_back: int) -> Column:
        return F.max(
            F.when(
                F.col("month") == F.add_months(latest_month, -months_back),
                F.col("price"),
            )
        )

    return (
        sales.get_latest_rows(rows, "price")
        .withColumn("latest", F.max("month").over(Window.partitionBy("geo_id")))
        .filter(
            F.col("month")
            >= F.add_months(latest_month, -max(_SNAPSHOT_PRICE_OFFSETS.values()))
        )
        .groupBy("geo_id")
        .agg(
            F.max("month").alias("month"),
            *[
                price_at(months_back).alias(name)
                for name, months_back in _SNAPSHOT_PRICE_OFFSETS.items()
            ],
            F.collect_list(F.struct("month", *sales.ARRIVAL_ORDER, "price")).alias(
                "recent"
            ),
        )
        .withColumn("bucket", F.pmod(F.hash("geo_id"), F.lit(_SNAPSHOT_BUCKETS)))
    )


def _merge_snapshots(versions: DataFrame) -> DataFrame:
    """Merge partial snapshots, which may include duplicates, into one snapshot per market."""
    return _build_snapshots(versions.select("geo_id", F.inline("recent")))


def stream_market_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    max_appends: int = 16,
) -> DataFrame:
    """Update ``market_snapshot`` with each market's latest, prior-month and prior-year prices.

    Late rows correct earlier prices but never move the latest month back. Each batch appends partial snapshots
    for its markets, which are merged on read and compacted after ``max_appends`` appends.
    """
    feeds = Feeds(spark, data_dir)
    run = StreamRun(
        feeds,
        Outputs(spark, output_dir),
        "market_snapshot",
        "sales_export",
        "geo_crosswalk",
    )
    rows = _read_sales_stream(feeds, files_per_batch).select(
        *METRO_MONTH, *sales.ARRIVAL_ORDER, "price"
    )
    table = AppendedTable(spark, run.path(), _build_snapshots(rows).schema, "bucket")

    def append_batch(batch_df: DataFrame, _: int) -> None:
        table.append(_build_snapshots(batch_df))
        table.compact(max_appends, _merge_snapshots)

    run.catch_up(rows.writeStream.foreachBatch(append_batch))
    run.publish()
    return _merge_snapshots(table.read()).select(*METRO_MONTH, *_SNAPSHOT_PRICE_OFFSETS)


def _pairs(rows: DataFrame, national: DataFrame, max_days_apart: int) -> DataFrame:
    """Join metro rows to national rows on month, keeping pairs loaded within ``max_days_apart`` days of each other."""
    lookup = national.selectExpr(
        "row_id AS national_row_id",
        "month",
        "price AS national_value",
        "loaded_at AS known",
    )
    is_in_range = F.abs(F.col("known") - F.col("loaded_at")) <= F.expr(
        f"INTERVAL {max_days_apart:d} DAYS"
    )
    joined = join_small_skewed(rows.filter(~is_nation()), lookup, ["month"]).filter(
        is_in_range
    )
    return joined.selectExpr(
        "row_id",
        "national_row_id",
        *METRO_MONTH,
        "price AS market_value",
        "national_value",
    )


def stream_price_vs_nation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    max_days_apart: int = 45,
) -> DataFrame:
    """Join each metro row to the national rows for its month and append the pairs to ``price_vs_nation``.

    Rows match if their ``loaded_at`` values differ by at most ``max_days_apart`` days. Each batch is joined to the
    stored rows for its months, so late and out-of-order rows still match. A pair is written when its later row arrives.
    """
    feeds = Feeds(spark, data_dir)
    run = StreamRun(
        feeds,
        Outputs(spark, output_dir),
        "price_vs_nation",
        "sales_export",
        "geo_crosswalk",
    )
    stream_df = _read_sales_stream(feeds, files_per_batch)
    rows = stream_df.filter((F.col("region_type") == sales.METRO) | is_nation())
    rows = rows.select(*METRO_MONTH, *sales.ARRIVAL_ORDER, "price")
    prices_table = BatchedTable(spark, run.path("price_rows_received"), rows.schema)
    pairs_table = BatchedTable(spark, run.path(), StructType.fromDDL(_PAIRS_SCHEMA))

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        prices_table.write_batch(
            batch_id, batch_df.hint("rebalance", "month"), partition="month"
        )
        new_rows = prices_table.read_batch(batch_id)
        old_rows = prices_table.read_before(batch_id).filter(
            F.col("month").isin(partition_values(new_rows, "month"))
        )
        new_national, all_national = (
            df.filter(is_nation()) for df in (new_rows, new_rows.unionByName(old_rows))
        )
        pairs = _pairs(new_rows, all_national, max_days_apart).unionByName(
            _pairs(old_rows, new_national, max_days_apart)
        )
        pairs_table.write_batch(batch_id, pairs)

    run.catch_up(rows.writeStream.foreachBatch(join_batch))
    run.publish()
    return pairs_table.read().drop(pairs_table.batch_column)


def stream_arrival_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    late_after_days: int = 60,
    state_partitions: int | None = None,
) -> DataFrame:
    """Update ``sales_arrivals`` with daily counts of received, invalid and late rows.

    Delay is measured from the first day of a row's reporting month. State is only one row per day, so
    no watermark is needed and no rows are dropped.
    """
    feeds = Feeds(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    run = StreamRun(feeds, outputs, "sales_arrivals", "sales_export")
    tables = outputs.tables
    day = F.col("loaded_at").cast("date")
    delay = F.col("delay")
    rows = sales.parse_sales(feeds.stream("sales_export", files_per_batch)).select(
        day.alias("arrival_day"),
        F.when(F.col("table_id").isNotNull(), F.datediff(day, "month")).alias("delay"),
    )
    daily_stats = rows.groupBy("arrival_day").agg(
        F.count("*").alias("row_count"),
        F.count_if(delay.isNull()).alias("undated_rows"),
        F.count_if(delay > late_after_days).alias("late_rows"),
        F.max(delay).alias("max_delay_days"),
    )

    def overwrite_stats(batch_df: DataFrame, _: int) -> None:
        tables.overwrite_table("sales_arrivals", batch_df)

    writer = daily_stats.writeStream.outputMode("complete").foreachBatch(
        overwrite_stats
    )
    run.catch_up_with_state(writer, state_partitions)
    return (
        tables.scan_table("sales_arrivals")
        if tables.has("sales_arrivals")
        else create_empty_df(spark, daily_stats.schema)
    )
