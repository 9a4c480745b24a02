"""Parse the sales export: monthly metrics for the nation, metros and submarkets. Rows are often redelivered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.functions.dates import parse_period_date
from metrolens.functions.numbers import finite
from metrolens.functions.text import parse_money
from metrolens.operators.geography import NATION_GEO_ID, remap_geo_ids
from metrolens.operators.panel import METRO_MONTH
from metrolens.operators.rows import keep_latest, with_column_evaluated_once

# The national ID and region types used by the export.
EXPORT_NATION_ID = "1400"
METRO, POSTAL_AREA = "metro", "zip code"
SUBMARKET_TYPES = ("county", "place", POSTAL_AREA, "neighborhood")

ARRIVAL_ORDER = ("loaded_at", "row_id")

_DOUBLE_COLUMNS = (
    "median_dom",
    "months_of_supply",
    "new_listings",
    "price_drops",
    "price_drops_mom",
    "price_drops_yoy",
)


def sales_month() -> Column:
    """Return ``period_begin`` truncated to the month, or null if it is not a valid date."""
    return F.trunc(parse_period_date(F.col("period_begin")), "month")


def parse_sales(raw_sales: DataFrame) -> DataFrame:
    """Add ``month`` and ``price`` columns and replace NaN with null. Supports streaming DataFrames."""
    return with_column_evaluated_once(raw_sales, "month", sales_month()).withColumns(
        {
            "price": parse_money(F.col("median_sale_price")),
            **{name: finite(F.col(name)) for name in _DOUBLE_COLUMNS},
        }
    )


def typed_sales(raw_sales: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Parse all export rows and add the canonical ``geo_id``.

    IDs are resolved first so that a filter on them can be pushed down ahead of parsing.
    """
    mapped = remap_geo_ids(raw_sales, crosswalk, "sales", source="table_id")
    geo_id = F.when(F.col("table_id") == EXPORT_NATION_ID, NATION_GEO_ID).otherwise(
        F.col("geo_id")
    )
    return parse_sales(mapped.withColumn("geo_id", geo_id))


def has_region_and_month() -> Column:
    """Return a predicate for parsed rows with a non-null ``geo_id`` and ``month``."""
    return F.col("geo_id").isNotNull() & F.col("month").isNotNull()


def get_latest_rows(sales: DataFrame, *columns: str) -> DataFrame:
    """Return the latest-arriving row per region and month, shuffling only the keys, sort columns and ``columns``."""
    return keep_latest(
        sales.select(*METRO_MONTH, *ARRIVAL_ORDER, *columns), METRO_MONTH, ARRIVAL_ORDER
    )


def submarket_rows(sales: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return submarket rows that have a parent metro, with its canonical ID as ``metro_id``."""
    submarkets = sales.filter(
        F.col("region_type").isin(*SUBMARKET_TYPES)
        & F.col("parent_metro_code").isNotNull()
    )
    mapped = remap_geo_ids(
        submarkets, crosswalk, "sales", source="parent_metro_code", target="metro_id"
    )
    return mapped.drop("parent_metro_code")
