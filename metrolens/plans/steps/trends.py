"""Individual join and storage steps of the trends table build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metrolens.operators import panel
from metrolens.operators.checks import reconcile_counts
from metrolens.operators.geography import (
    distinct_geographies,
    distinct_region_pairs,
    unmatched_keys,
)
from metrolens.plans.trends.warehouse import Warehouse
from metrolens.schemas import PERMIT_COLUMNS, WAREHOUSE_SCHEMAS, conform_schema
from metrolens.sinks.outputs import Outputs
from metrolens.sources.feeds import Feeds


def home_values_with_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the listed metros' home values to all rent records for the same month."""
    feeds = Feeds(spark, data_dir)
    rents = feeds.sketched_cells("average_rent")
    return panel.merge_metrics(feeds.sketched_cells(), [rents])


def home_values_with_unemployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the listed metros' home values to unemployment rates, keeping only months present in both."""
    feeds = Feeds(spark, data_dir)
    return panel.join_unemployment(
        feeds.sketched_cells(), feeds.sketched_unemployment()
    )


def home_values_with_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the listed metros' home values to monthly permits, including months with no unemployment rate."""
    feeds = Feeds(spark, data_dir)
    return panel.join_permits(feeds.sketched_cells(), feeds.sketched_permits())


def minimal_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trends table from its two required feeds, filling the rest of its schema with nulls."""
    optional_columns = ["average_rent", "price_cut_share", *PERMIT_COLUMNS]
    return conform_schema(
        home_values_with_unemployment(spark, data_dir),
        WAREHOUSE_SCHEMAS["market_trends"],
        optional_columns,
    )


def permit_metro_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct names used for each metro in the monthly permit files."""
    return distinct_geographies(Feeds(spark, data_dir).monthly_permits())


def lookup_population_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metro lookup with a flag for metros that have population data."""
    feeds = Feeds(spark, data_dir)
    population_flags = feeds.metro_attributes(with_nation=True).selectExpr(
        "geo_id", "true AS has_population"
    )
    return (
        feeds.geo_lookup()
        .join(population_flags, "geo_id", "left")
        .fillna({"has_population": False})
    )


def housing_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly population for metros with home values, using the names from the home-value download."""
    feeds = Feeds(spark, data_dir)
    return panel.filter_population_to_panel(
        feeds.population(), distinct_geographies(feeds.listed_cells())
    )


def metros_without_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed metros that are missing from the trends table."""
    feeds = Feeds(spark, data_dir)
    return unmatched_keys(feeds.table("metro_list"), feeds.geo_lookup())


def dimension_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile metro counts in the manually maintained lookup and multiplier tables against the metro list."""
    feeds = Feeds(spark, data_dir)
    dimension_names = ("region_lookup", "rate_multipliers")
    tables = {name: feeds.table(name) for name in ("metro_list", *dimension_names)}
    return reconcile_counts(
        tables, {f"{name}_vs_list": (name, "metro_list") for name in dimension_names}
    )


def stored_region_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``region_lookup`` with the complete, deduplicated pairs that the build uses."""
    region_pairs = distinct_region_pairs(Feeds(spark, data_dir).region_lookup())
    return Outputs(spark, output_dir).tables.overwrite_table(
        "region_lookup", region_pairs
    )


def stored_population_figures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the population table and read it back without the ``geo_name`` column."""
    warehouse = Warehouse(Feeds(spark, data_dir), Outputs(spark, output_dir))
    warehouse.load_population()
    return warehouse.store.scan_table(
        "population_yearly", ["geo_id", "year", "population"]
    )
