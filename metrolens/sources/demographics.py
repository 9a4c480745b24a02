"""Demographic attributes: one wide row of coded variables per geography."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.functions.numbers import finite
from metrolens.operators.geography import NATION_GEO_ID, is_nation, restrict_to_metros
from metrolens.operators.rows import (
    label_variables,
    project_columns,
    add_constant_columns,
)

# The attribute feed's id for the national row, and its label for the metro level.
ATTRIBUTES_NATION_ID = "102001"
METRO_LEVEL = "US.CBSA"


def typed_attributes(attributes: DataFrame) -> DataFrame:
    """Rename the geography columns to ``geo_id`` and ``geo_name``, and replace NaN with null."""
    renamed_df = project_columns(
        attributes,
        rename={"std_geography_id": "geo_id", "std_geography_name": "geo_name"},
    )
    return renamed_df.withColumns(
        {
            name: finite(F.col(name))
            for name, dtype in renamed_df.dtypes
            if dtype == "double"
        }
    )


def national_attributes(attributes: DataFrame) -> DataFrame:
    """Return the national row with its canonical ``geo_id``."""
    return add_constant_columns(
        attributes.filter(F.col("geo_id") == ATTRIBUTES_NATION_ID), geo_id=NATION_GEO_ID
    )


def enrich_geographies(
    metros: DataFrame, attributes: DataFrame, include_nation: bool = False
) -> DataFrame:
    """Return the attributes of ``metros``; ``include_nation`` adds the national row whether or not it is listed."""
    matched_df = restrict_to_metros(attributes, metros)
    if not include_nation:
        return matched_df
    metros_only_df = matched_df.filter(
        ~is_nation() & (F.col("geo_id") != ATTRIBUTES_NATION_ID)
    )
    return metros_only_df.unionByName(national_attributes(attributes))


def unpivot_years(attributes: DataFrame, years: Mapping[str, int]) -> DataFrame:
    """Unpivot to one row per geography and population variable in ``years``, keeping rows with null values."""
    id_cols = ["geo_id", "geo_name"]
    long_df = label_variables(attributes, years, id_cols).unpivot(
        id_cols, None, "year", "population"
    )
    return long_df.select("geo_id", F.col("year").cast("int"), "geo_name", "population")


def is_metro_multiplier() -> Column:
    """Return a null-safe predicate that matches metro-level multiplier rows."""
    return F.col("geo_type").eqNullSafe(METRO_LEVEL)


def metro_multipliers(multipliers: DataFrame) -> DataFrame:
    """Return each metro's ``multiplier`` for the unemployment estimate, taking the minimum if it has several."""
    metro_df = multipliers.filter(is_metro_multiplier()).select(
        "geo_id", finite(F.col("unemployment_multiplier")).alias("multiplier")
    )
    return (
        metro_df.dropna().groupBy("geo_id").agg(F.min("multiplier").alias("multiplier"))
    )
