"""Key and code checks: duplicates, column type violations, crosswalks and lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.functions.text import trimmed
from metrolens.operators.chains import resolve_chains
from metrolens.operators.checks import repeated_keys
from metrolens.operators.geography import (
    distinct_geographies,
    distinct_keys,
    distinct_region_pairs,
    unmatched_keys,
)
from metrolens.operators.panel import METRO_MONTH
from metrolens.operators.rows import add_constant_columns, union_batches, union_labelled
from metrolens.operators.skew import prepare_skew_lookup
from metrolens.periods import DEFAULT_PERIODS, Periods
from metrolens.runtime import materialize
from metrolens.schemas import PERMIT_COLUMNS
from metrolens.sources import housing, permits
from metrolens.sources.feeds import Feeds

# SQL type constraints on the warehouse columns: maximum character lengths and signed 32-bit integers.
TEXT_LIMITS = {"geo_id": 10, "geo_name": 50}
INTEGER_COLUMNS = ("home_value", "average_rent", "population", *PERMIT_COLUMNS)


def duplicate_keys(
    spark: SparkSession, data_dir: str, *, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Find duplicate metro-month keys in each feed, which would cause join fan-out.

    ``conflicting`` indicates whether the duplicate rows differ on the feed's main measure.
    """
    feeds = Feeds(spark, data_dir, periods)
    datasets = {
        "housing_monthly": (feeds.housing(), "home_value"),
        "unemployment_monthly": (feeds.unemployment(), "unemployment_rate"),
        "permits_monthly": (feeds.monthly_permits(), "permit_1unit"),
        "sales_monthly": (feeds.sales(), "price"),
    }
    duplicates = {
        name: repeated_keys(df, METRO_MONTH, measure)
        for name, (df, measure) in datasets.items()
    }
    return union_labelled(duplicates, "dataset")


def count_type_violations(df: DataFrame) -> DataFrame:
    """Count the rows that violate the declared column type, per column and metro."""
    rules = {name: F.length(name) > limit for name, limit in TEXT_LIMITS.items()}
    for name in INTEGER_COLUMNS:
        rules[name] = (F.col(name) % 1 != 0) | ~F.col(name).between(-(2**31), 2**31 - 1)
    failed_columns = F.array(
        *[F.when(rules[name], name) for name in df.columns if name in rules]
    )
    return (
        df.select(F.explode(failed_columns).alias("column_name"), "geo_id")
        .filter(F.col("column_name").isNotNull())
        .groupBy("column_name", "geo_id")
        .agg(F.count("*").alias("bad_rows"))
    )


def declared_schema_check(
    spark: SparkSession, data_dir: str, *, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Count the values in the four warehouse tables that a SQL database would truncate, round or reject."""
    feeds = Feeds(spark, data_dir, periods)
    monthly_permits = materialize(feeds.monthly_permits())
    trends = materialize(feeds.trends(loaded_permits=monthly_permits))
    tables = {
        "market_trends": trends,
        "permits_monthly": monthly_permits,
        "population_yearly": feeds.population(),
        "geo_lookup": distinct_geographies(trends),
    }
    return union_labelled(
        {name: count_type_violations(df) for name, df in tables.items()}, "table_name"
    )


def crosswalk_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return old- and new-code row counts and validity flags for each crosswalk mapping.

    Rows under both codes mean that data is merged. A target should be in the metro list and should not be
    ``chained`` (itself remapped), because the crosswalk is applied only once.
    """
    feeds = Feeds(spark, data_dir)
    codes_by_feed = {
        "labor": feeds.labor_records().select("area_code"),
        "permits": permits.filter_valid_records(
            feeds.parsed_permits(permits.ALL_YEARS, permits.ALL_YEARS)
        ).select("area_code"),
        "sales": feeds.table("sales_export").select(
            F.col("table_id").alias("area_code")
        ),
    }
    code_counts = materialize(
        union_labelled(codes_by_feed, "feed").groupBy("feed", "area_code").count()
    )
    mappings = feeds.crosswalk().filter(F.col("feed").isin(*codes_by_feed))
    # Many codes can map to the same target, so deduplicate the targets before joining.
    targets = (
        mappings.select("feed", "new_id")
        .distinct()
        .join(
            code_counts.toDF("feed", "new_id", "new_rows"), ["feed", "new_id"], "left"
        )
        .join(
            mappings.selectExpr("feed", "old_id AS new_id", "true AS chained"),
            ["feed", "new_id"],
            "left",
        )
        .join(
            feeds.metros().selectExpr("geo_id AS new_id", "true AS target_listed"),
            "new_id",
            "left",
        )
    )
    return (
        mappings.join(
            code_counts.toDF("feed", "old_id", "old_rows"), ["feed", "old_id"], "left"
        )
        .join(prepare_skew_lookup(targets, "new_id"), ["feed", "new_id"])
        .select(
            "feed",
            "old_id",
            "new_id",
            "old_rows",
            "new_rows",
            "target_listed",
            "chained",
        )
        .fillna(
            {"old_rows": 0, "new_rows": 0, "target_listed": False, "chained": False}
        )
    )


def retired_code_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each retired area code to its current code, or flag it if its rename chain contains a cycle."""
    return resolve_chains(Feeds(spark, data_dir).renamings())


def _parse_city_state(df: DataFrame, key_col: str, name: Column) -> DataFrame:
    """Extract the first ``city`` and ``state``, lowercased, from names like "Dallas-Fort Worth, TX"."""
    city = trimmed(F.regexp_extract(name, r"\A[^,-]*", 0))
    state = F.substring(trimmed(F.substring_index(name, ",", -1)), 1, 2)
    parseable_df = df.filter(name.contains(",") & (city != "") & (state != ""))
    return parseable_df.select(
        key_col, F.lower(city).alias("city"), F.lower(state).alias("state")
    )


def region_lookup_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest listed metros for each unmapped housing region by matching on first city and state.

    ``candidates`` is the region's match count: 1 is an unambiguous match, and 0 has a null ``geo_id``.
    """
    feeds = Feeds(spark, data_dir)
    mapped = distinct_keys(distinct_region_pairs(feeds.region_lookup()), "region_id")
    regions = housing.pack_metro_series(feeds.download("home_value")).filter(
        F.col("region_id").isNotNull()
    )
    unmapped = (
        regions.select("region_id", "region_name")
        .distinct()
        .join(mapped, "region_id", "left_anti")
    )
    matches = materialize(
        _parse_city_state(unmapped, "region_id", F.col("region_name"))
        .distinct()
        .join(
            _parse_city_state(feeds.metros(), "geo_id", F.col("geo_name")),
            ["city", "state"],
        )
        .select("region_id", "geo_id")
    )
    match_counts = matches.groupBy("region_id").agg(F.count("*").alias("candidates"))
    unmatched = add_constant_columns(
        unmatched_keys(unmapped, match_counts, "region_id"), candidates=0
    )
    return union_batches(
        [
            matches.join(prepare_skew_lookup(match_counts, "region_id"), "region_id"),
            unmatched,
        ]
    )
