"""Jobs that parse each raw feed into a typed table, before any filtering by metro or year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.operators.geography import fill_national_name
from metrolens.operators.rows import union_batches
from metrolens.sinks.outputs import Outputs
from metrolens.sources import housing, labor, permits
from metrolens.sources.feeds import Feeds


def stack_downloads(downloads: list[DataFrame]) -> DataFrame:
    """Union and unpivot the metro files in the wide downloads, deriving each metric from its file name."""
    series = housing.name_metric_by_file(
        union_batches(housing.pack_metro_series(download) for download in downloads)
    )
    return housing.unpivot_months(
        series.select("metric", "region_id", "region_name", "month", "amount")
    )


def housing_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every metro download in long format, for all years and without applying lookups.

    Months come from each download's column headers, and the metric from its file name.
    """
    return stack_downloads(list(Feeds(spark, data_dir).downloads().values()))


def labor_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the labor records for all measures and periods, with the series ID parsed into its components.

    A line missing its last field is padded and flagged. Lines that are not records, headers
    or blank are quarantined as a finding.
    """
    feeds = Feeds(spark, data_dir)
    Outputs(spark, output_dir).record_finding(
        "stray_labor_lines", labor.find_malformed_lines(feeds.table("labor_lines"))
    )
    return feeds.labor_records()


def permit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all monthly and annual permit files, using each file's own headers.

    Lines with the wrong field count or no area code are kept, with the corresponding ``status`` and null values.
    """
    parsed = Feeds(spark, data_dir).parsed_permits(
        monthly=permits.ALL_YEARS, annual=permits.ALL_YEARS
    )
    return permits.keep_reported_units(
        parsed,
        "file_path",
        "line_no",
        "grain",
        "year",
        "month_number",
        "status",
        "area_code",
        "area_name",
    )


def monthly_sales_measures(sales: DataFrame) -> DataFrame:
    """Select price, inventory and price drops from typed sales rows, filling in the national region name."""
    return sales.select(
        "row_id",
        "geo_id",
        "month",
        "region_name",
        fill_national_name(F.col("parent_metro_region")).alias("metro_name"),
        F.col("price").alias("median_sale_price"),
        "inventory",
        "price_drops",
    )


def sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row of the sales export with a canonical ID, a month and a price in whole dollars.

    Unparseable values become null; no rows are dropped.
    """
    return monthly_sales_measures(Feeds(spark, data_dir).sales())
