"""Map feeds to canonical metro IDs and join metros to national figures.

The metro list, region lookup and crosswalk all grow with the data, so none has a broadcast hint here.
Spark broadcasts them when they are below its size threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.operators.skew import (
    ROWS_PER_TASK,
    SALT,
    prepare_skew_lookup,
    join_small_skewed,
)

NATION_GEO_ID = "99999"
NATION_NAME = "United States"


def is_nation() -> Column:
    """Return a predicate matching rows with the national ``geo_id``."""
    return F.col("geo_id") == NATION_GEO_ID


def fill_national_name(name: Column) -> Column:
    """Replace a null or empty ``name`` with ``NATION_NAME`` on national rows."""
    return F.when(is_nation() & (name.isNull() | (name == "")), NATION_NAME).otherwise(
        name
    )


def deduplicate_metro_list(metro_list: DataFrame) -> DataFrame:
    """Deduplicate the manually maintained metro list by non-null ID, keeping the name that sorts first."""
    valid_metros = metro_list.filter(F.col("geo_id").isNotNull())
    return valid_metros.groupBy("geo_id").agg(F.min("geo_name").alias("geo_name"))


def distinct_region_pairs(lookup: DataFrame) -> DataFrame:
    """Return the distinct pairs of housing region ID and metro ID where neither is null."""
    return lookup.select("region_id", "geo_id").dropna().distinct()


def translate_region_ids(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Map ``region_id`` to ``geo_id``, emitting one row per match. Unmapped regions are dropped."""
    return df.join(distinct_region_pairs(lookup), "region_id")


def remap_geo_ids(
    df: DataFrame,
    crosswalk: DataFrame,
    feed: str,
    source: str = "geo_id",
    target: str = "geo_id",
) -> DataFrame:
    """Set ``target`` to the canonical form of the ID in ``source``.

    IDs that exactly match a crosswalk entry for ``feed`` are replaced once, not transitively; others are unchanged.
    If the inputs were salted with ``salt_join_inputs``, the salt is included in the join key.
    """
    salt_cols = [SALT] if SALT in crosswalk.columns else []
    mappings = crosswalk.filter(F.col("feed") == feed).selectExpr(
        "old_id AS _code", "new_id AS _new_id", *salt_cols
    )
    joined = df.withColumn("_code", F.col(source)).join(
        mappings, ["_code", *salt_cols], "left"
    )
    return joined.withColumn(target, F.coalesce("_new_id", source)).drop(
        "_code", "_new_id", *salt_cols
    )


def restrict_to_metros(
    df: DataFrame, metros: DataFrame, take_name: bool = False
) -> DataFrame:
    """Filter to rows whose ``geo_id`` is in ``metros``, optionally using the ``geo_name`` from ``metros``."""
    lookup = prepare_skew_lookup(metros, "geo_id")
    if take_name:
        return df.drop("geo_name").join(lookup.select("geo_id", "geo_name"), "geo_id")
    return df.join(lookup, "geo_id", "left_semi").select(*df.columns)


def filter_geographies(
    df: DataFrame, geo_ids: Collection[str] | None, with_nation: bool = False
) -> DataFrame:
    """Filter to ``geo_ids``, optionally including national rows. ``None`` disables the filter."""
    if geo_ids is None:
        return df
    return df.filter(
        F.col("geo_id").isin(
            [*geo_ids, NATION_GEO_ID] if with_nation else list(geo_ids)
        )
    )


def distinct_geographies(df: DataFrame) -> DataFrame:
    """Return the distinct ``(geo_id, geo_name)`` pairs. An ID with two names yields two rows."""
    return df.select("geo_id", "geo_name").distinct()


def distinct_keys(df: DataFrame, key: str = "geo_id") -> DataFrame:
    """Return the distinct non-null values of the ``key`` column."""
    return df.select(key).filter(F.col(key).isNotNull()).distinct()


def unmatched_keys(df: DataFrame, other: DataFrame, key: str = "geo_id") -> DataFrame:
    """Return the distinct non-null keys in ``df`` that are missing from ``other``."""
    return distinct_keys(df, key).join(distinct_keys(other, key), key, "left_anti")


def join_national(
    df: DataFrame,
    measures: Mapping[str, str],
    on: str = "month",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Inner join metro rows to the national rows for the same period.

    ``measures`` maps national column names to their aliases. Both sides may have any number of duplicate keys;
    periods with duplicate national rows are split across tasks according to their join output size.
    """
    national = df.filter(is_nation()).select(
        on, *[F.col(name).alias(alias) for name, alias in measures.items()]
    )
    return join_small_skewed(df.filter(~is_nation()), national, [on], rows_per_task)


def join_national_measure(
    metros: DataFrame, national: DataFrame, on: str, measure: str
) -> DataFrame:
    """Left join the national value of ``measure`` as ``national_<measure>``, which is null if there is no match.

    ``on`` must be a calendar period or a fixed label, so the broadcast table (one row per key) stays small.
    """
    national_values = national.groupBy(on).agg(
        F.max(measure).alias(f"national_{measure}")
    )
    return metros.join(F.broadcast(national_values), on, "left")
