"""Write a separate market report for every listed metro in a single run."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from metrolens.operators.rows import union_batches
from metrolens.periods import DEFAULT_PERIODS, Periods
from metrolens.plans.reports.export import build_market_report
from metrolens.sinks.layout import Layout
from metrolens.sinks.outputs import Outputs
from metrolens.sinks.stores import TableStore, read_stored_inputs
from metrolens.sources.feeds import Feeds

REPORTS = "metro_reports"
_PERIODS = ("month", "year_start")


def per_metro_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    periods: Periods = DEFAULT_PERIODS,
    store: TableStore | None = None,
) -> DataFrame:
    """Write each listed metro's market report to its own partition and return the written data in long format.

    Each report is one Parquet file containing all five datasets, with sales sorted newest first; load it with
    ``read_metro_report``. Each run overwrites all reports together, removing those of metros no longer listed.
    The result holds numbers in ``amount`` and strings in ``text_value``, with empty strings converted to null.
    """
    feeds = Feeds(
        spark, data_dir, periods, **read_stored_inputs(store, "rate_multipliers")
    )
    report_store = Outputs(spark, output_dir).reports
    return _unpivot_reports(
        report_store.overwrite_table(
            REPORTS, _pack_datasets(build_market_report(feeds)), Layout(by_metro=True)
        )
    )


def read_metro_report(
    spark: SparkSession, output_dir: str, geo_id: str
) -> dict[str, DataFrame]:
    """Read one metro's five datasets, keyed by name (empty if it has no report), without listing other partitions."""
    packed = Outputs(spark, output_dir).reports.scan_metro(REPORTS, geo_id)
    return {
        name: packed.filter(F.col(name).isNotNull()).select("geo_id", f"{name}.*")
        for name in packed.columns[1:]
    }


def _pack_datasets(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Union the datasets into a table with ``geo_id`` and one struct per dataset, null on rows from other datasets."""
    return union_batches(
        df.select("geo_id", F.struct(*df.drop("geo_id").columns).alias(name))
        for name, df in datasets.items()
    )


def _unpivot_reports(packed: DataFrame) -> DataFrame:
    """Unpivot the reports to one row per dataset row and column in a single pass."""

    def build_cell_array(dataset: str) -> Column:
        record = F.col(dataset)
        schema = packed.schema[dataset].dataType
        period = F.coalesce(
            *[record[name] for name in _PERIODS if name in schema.names],
            F.lit(None).cast("date"),
        )

        def build_cell(name: str, is_text: bool) -> Column:
            return F.struct(
                F.lit(dataset).alias("dataset"),
                period.alias("period_start"),
                F.lit(name).alias("column_name"),
                (F.lit(None) if is_text else record[name])
                .cast("double")
                .alias("amount"),
                (F.nullif(record[name], F.lit("")) if is_text else F.lit(None))
                .cast("string")
                .alias("text_value"),
            )

        cells = [
            build_cell(name, schema[name].dataType == StringType())
            for name in schema.names
            if name not in _PERIODS
        ]
        return F.when(record.isNotNull(), F.array(*cells))

    return packed.select(
        "geo_id", F.inline(F.coalesce(*map(build_cell_array, packed.columns[1:])))
    )
