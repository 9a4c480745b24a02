"""Export the full market report for all listed metros or for a single metro."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.operators.geography import (
    NATION_GEO_ID,
    filter_geographies,
    is_nation,
    restrict_to_metros,
)
from metrolens.operators.rows import explode_variants, union_labelled
from metrolens.periods import DEFAULT_PERIODS, Periods
from metrolens.plans.reports.market import (
    changes_report,
    price_report,
    select_report_columns,
    supply_report,
)
from metrolens.plans.reports.profile import format_profiles
from metrolens.runtime import materialize, run_concurrently
from metrolens.schemas import PERMIT_COLUMNS
from metrolens.sinks.outputs import Outputs
from metrolens.sinks.stores import TableStore, read_stored_inputs
from metrolens.sources.feeds import Feeds

DEFAULT_METRO = "26420"


def build_market_report(
    feeds: Feeds, geo_ids: Collection[str] | None = None
) -> dict[str, DataFrame]:
    """Build the five report datasets, keyed by name, for the listed metros, optionally filtered to ``geo_ids``."""
    metros = filter_geographies(feeds.metros().filter(~is_nation()), geo_ids).select(
        "geo_id"
    )
    with_nation = metros.unionByName(
        feeds.spark.range(1).select(F.lit(NATION_GEO_ID).alias("geo_id"))
    )
    # Three datasets reuse the sales rows, which exclude submarkets, so materialize them to parse only once.
    sales, permits = run_concurrently(
        feeds.spark,
        lambda: materialize(
            select_report_columns(
                restrict_to_metros(feeds.market_sales(geo_ids), with_nation)
            )
        ),
        lambda: feeds.annual_permits(geo_ids),
    )
    report_tasks = [
        partial(build_report, sales)
        for build_report in (changes_report, price_report, supply_report)
    ]
    changes, prices, supply = run_concurrently(feeds.spark, *report_tasks)
    attributes = restrict_to_metros(feeds.attributes(), metros)
    return {
        "demographics": format_profiles(attributes, feeds.table("rate_multipliers")),
        "marketchanges": changes,
        "mediansales": prices,
        "monthsofsupply": supply,
        "buildingpermits": restrict_to_metros(permits, metros),
    }


def market_report_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    periods: Periods = DEFAULT_PERIODS,
    file_format: str = "parquet",
    by_metro: bool = False,
    store: TableStore | None = None,
) -> DataFrame:
    """Write the five report datasets for all listed metros and return row counts per metro and dataset.

    Counts are read back from the output files; a metro missing from a feed has a count of 0 for that dataset.
    A rerun overwrites all datasets together. With ``by_metro``, each dataset is partitioned by metro.
    ``rate_multipliers`` are read from ``store`` when available.
    """
    feeds = Feeds(
        spark, data_dir, periods, **read_stored_inputs(store, "rate_multipliers")
    )
    written = Outputs(spark, output_dir).write_report_tables(
        build_market_report(feeds), file_format, by_metro
    )
    sources = {**written, "metro_list": feeds.metros().filter(~is_nation())}
    combined = union_labelled(
        {name: df.select("geo_id") for name, df in sources.items()}, "source"
    )
    counts = combined.groupBy("geo_id").agg(
        *[F.count_if(F.col("source") == name).alias(name) for name in written]
    )
    return counts.unpivot("geo_id", None, "dataset", "row_count")


def single_metro_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    geo_id: str = DEFAULT_METRO,
    periods: Periods = DEFAULT_PERIODS,
    file_format: str = "csv",
    store: TableStore | None = None,
) -> DataFrame:
    """Write the five report datasets for one metro and return its chart series.

    The charts compare price and supply with national values and show permits by building size. An unlisted
    metro produces empty datasets. ``rate_multipliers`` are read from ``store`` when available.
    """
    report = build_market_report(
        Feeds(
            spark, data_dir, periods, **read_stored_inputs(store, "rate_multipliers")
        ),
        [geo_id],
    )
    report["buildingpermits"] = materialize(report["buildingpermits"]).orderBy("year")
    written = Outputs(spark, output_dir).write_report_tables(report, file_format)

    def build_chart_series(
        dataset: str, period_col: str, series_cols: dict[str, str]
    ) -> DataFrame:
        variants = [
            {"series": F.lit(name), "amount": F.col(column).cast("double")}
            for name, column in series_cols.items()
        ]
        points = explode_variants(
            written[dataset], [F.col(period_col).alias("period_start")], variants
        )
        return points.select("series", "period_start", "amount")

    comparison_cols = {"market": "market_value", "nation": "national_value"}
    charts = {
        name: build_chart_series(name, "month", comparison_cols)
        for name in ("mediansales", "monthsofsupply")
    }
    charts["buildingpermits"] = build_chart_series(
        "buildingpermits", "year_start", {name: name for name in PERMIT_COLUMNS}
    )
    return union_labelled(charts, "dataset")
