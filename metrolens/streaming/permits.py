"""Streaming aggregation of monthly permit files into running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metrolens.operators.rows import keep_latest, add_constant_columns, union_batches
from metrolens.operators.skew import prepare_skew_lookup
from metrolens.runtime import materialize
from metrolens.schemas import PERMIT_COLUMNS
from metrolens.sinks.incremental import BatchedTable, MergedTable, partition_values
from metrolens.sinks.outputs import Outputs
from metrolens.sources import permits
from metrolens.sources.feeds import Feeds
from metrolens.streaming.running import StreamRun

_COUNT_COLUMNS_DDL = ", ".join(f"{name} bigint" for name in PERMIT_COLUMNS)
_TOTALS_SCHEMA = (
    f"geo_id string, year int, records bigint, latest_month date, {_COUNT_COLUMNS_DDL}"
)
_LINES_SCHEMA = "file_path string, line_no bigint, line_text string, period_start date"


def _aggregate_totals(df: DataFrame, *extra_keys: str) -> DataFrame:
    return df.groupBy(*extra_keys, "geo_id", "year").agg(
        F.sum("records").alias("records"),
        F.max("latest_month").alias("latest_month"),
        *permits.permit_sums(),
    )


def _aggregate_file_totals(lines: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Sum permits by file and metro. Each file also gets a null-metro placeholder row in case it has no records."""
    layouts = materialize(permits.infer_file_layouts(lines))
    records = permits.with_canonical_geo_id(
        permits.filter_valid_records(permits.parse_permit_lines(lines, layouts)),
        crosswalk,
    )
    combined = union_batches(
        [
            add_constant_columns(records, records=1),
            layouts.select("file_path", "year", "month_number"),
        ]
    )
    return _aggregate_totals(
        combined.withColumn("latest_month", permits.period_start()), "file_path"
    )


def _latest_file_totals(versions: DataFrame) -> DataFrame:
    latest_batches = prepare_skew_lookup(
        versions.groupBy("file_path").agg(F.max("batch").alias("batch")), "file_path"
    )
    return versions.join(latest_batches, ["file_path", "batch"], "left_semi")


def stream_permit_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update ``permit_totals`` with permitted units per metro and year as monthly files arrive.

    A file's lines may arrive out of order and across batches. All lines are stored, and each file in a batch is
    reparsed from every line received so far, replacing its previous totals. This handles data lines that arrive
    before their headers, counts late files in full and deduplicates redelivered lines.
    """
    feeds = Feeds(spark, data_dir)
    run = StreamRun(
        feeds,
        Outputs(spark, output_dir),
        "permit_totals",
        "permit_lines",
        "geo_crosswalk",
    )
    path, from_ddl = run.path, StructType.fromDDL
    lines_table = BatchedTable(
        spark, path("permit_lines_received"), from_ddl(_LINES_SCHEMA)
    )
    file_totals_table = BatchedTable(
        spark, path("permit_file_sums"), from_ddl(f"file_path string, {_TOTALS_SCHEMA}")
    )
    totals_table = MergedTable(
        spark, path("permit_totals"), from_ddl(_TOTALS_SCHEMA), "year"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_lines = permits.with_file_period(batch_df).select(
            *batch_df.columns, permits.period_start()
        )
        lines_table.write_batch(batch_id, new_lines, partition="period_start")
        affected_files = materialize(
            lines_table.read_batch(batch_id)
            .select("file_path", "period_start")
            .distinct()
        )
        months = partition_values(affected_files, "period_start")
        stored_lines = lines_table.read().filter(F.col("period_start").isin(months))
        lines = stored_lines.join(affected_files, "file_path", "left_semi").select(
            *batch_df.columns
        )
        lines = materialize(keep_latest(lines, ["file_path", "line_no"], ["line_text"]))
        file_totals_table.write_batch(
            batch_id, _aggregate_file_totals(lines, feeds.crosswalk()), partition="year"
        )
        versions = file_totals_table.read().filter(
            F.col("year").isin({month.year for month in months})
        )
        totals_table.merge(
            _aggregate_totals(_latest_file_totals(versions)),
            lambda _, recomputed: recomputed,
        )

    stream_df = feeds.stream("permit_lines", files_per_batch).drop("landed_at")
    monthly_lines = permits.select_period_files(stream_df, monthly=permits.ALL_YEARS)
    run.catch_up(monthly_lines.writeStream.foreachBatch(process_batch))
    run.publish()
    return totals_table.read().filter(F.col("geo_id").isNotNull())
