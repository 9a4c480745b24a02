"""Streaming unemployment alerts from the labor feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.operators.panel import METRO_MONTH
from metrolens.operators.rows import explode_variants
from metrolens.operators.skew import SALT
from metrolens.runtime import materialize
from metrolens.sinks.incremental import MergedTable
from metrolens.sinks.outputs import Outputs
from metrolens.sources import labor
from metrolens.sources.feeds import Feeds
from metrolens.streaming.running import (
    StreamRun,
    prepare_stream_join,
    stream_with_crosswalk,
)


def rates_with_prior_year(rates: DataFrame) -> DataFrame:
    """Return the current and prior-year unemployment rates for each metro-month.

    Each record is emitted for its own month and the same month a year later, so a single aggregation computes
    both rates and a revision to either updates the result. Streaming state is one row per metro-month.
    """
    month_variants = [
        {"month": F.col("month"), "own": F.lit(True)},
        {"month": F.add_months("month", 12), "own": F.lit(False)},
    ]
    return (
        explode_variants(
            rates, ["geo_id", "file_path", "line_no", "amount"], month_variants
        )
        .groupBy(*METRO_MONTH)
        .agg(
            labor.latest_amount(F.col("own")).alias("unemployment_rate"),
            labor.latest_amount(~F.col("own")).alias("prior_year_rate"),
        )
    )


def _upsert_alerts(stored: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Upsert active alerts and soft-delete retracted ones by keeping them with ``active`` set to false."""
    retracted = verdicts.filter(~F.col("active")).join(stored, METRO_MONTH, "left_semi")
    unchanged = stored.join(verdicts, METRO_MONTH, "left_anti")
    return unchanged.unionByName(verdicts.filter("active")).unionByName(retracted)


def stream_unemployment_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    min_rise: float = 2.0,
    state_partitions: int | None = None,
) -> DataFrame:
    """Update ``unemployment_alerts`` for listed metros whose rate rose at least ``min_rise`` points year over year.

    Revisions update or retract alerts however late they arrive. State is kept only for metros in ``metro_list``,
    so a metro added later is tracked from that point on. Returns the active alerts.
    """
    feeds = Feeds(spark, data_dir)
    sources = "labor_lines", "geo_crosswalk", "metro_list"
    run = StreamRun(feeds, Outputs(spark, output_dir), "unemployment_alerts", *sources)
    lines, crosswalk = stream_with_crosswalk(
        feeds, "labor_lines", "line_no", files_per_batch
    )
    rates = labor.monthly_records(
        labor.filter_labor_series(labor.labor_records(lines)), crosswalk
    )
    rates, metros = prepare_stream_join(
        feeds, rates, feeds.metros().select("geo_id"), "metro_list", "line_no"
    )
    rates = rates.join(metros, metros.columns).drop(SALT)
    yoy_change = F.round(F.col("unemployment_rate") - F.col("prior_year_rate"), 6)
    alert_updates = rates_with_prior_year(rates).withColumns(
        {
            "active": F.coalesce(yoy_change >= min_rise, F.lit(False)),
            "year": F.year("month"),
        }
    )
    table = MergedTable(spark, run.path(), alert_updates.schema, "year")

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.merge(materialize(batch_df), _upsert_alerts)

    writer = alert_updates.writeStream.outputMode("update").foreachBatch(upsert_batch)
    run.catch_up_with_state(writer, state_partitions)
    run.publish()
    return table.read().filter("active").drop("active", "year")
