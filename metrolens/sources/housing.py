"""Transform the housing downloads, which have one file per metric, one row per region and one column per month."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrolens.functions.dates import MONTH_PATTERN
from metrolens.functions.numbers import finite
from metrolens.operators.frequency import FrequencySketch
from metrolens.operators.geography import restrict_to_metros, translate_region_ids
from metrolens.operators.panel import METRO_MONTH
from metrolens.operators.rows import quoted
from metrolens.schemas import require_columns

# Input table for each metric. The first is the base metric, which determines the panel's rows.
METRIC_TABLES = {
    "home_value": "home_values_wide",
    "average_rent": "rents_wide",
    "price_cut_share": "price_cuts_wide",
}
# File name substrings that identify metro-level downloads and the metric they contain.
METRO_FILE_MARKER = "Metro_"
METRIC_FILE_MARKERS = {"zhvi": "home_value", "ZORI": "average_rent"}
UNNAMED_METRIC = "value"
MAX_METRICS = 1000
# The ingest jobs store all metrics in this table, with each row's months and values packed into arrays.
PACKED_TABLE = "housing_downloads"

# Matches a raw (2014-01-31) or normalized (m2014_01_31) month header. The day is ignored.
_MONTH_HEADER_PATTERN = re.compile(rf"m?([0-9]{{4}})[-_]({MONTH_PATTERN})")


def month_columns(
    column_names: Iterable[str], min_year: int = dt.MINYEAR
) -> dict[str, dt.date]:
    """Map each month column from ``min_year`` onward to the first day of its month."""
    matches = {name: _MONTH_HEADER_PATTERN.match(name) for name in column_names}
    return {
        name: dt.date(int(match[1]), int(match[2]), 1)
        for name, match in matches.items()
        if match and int(match[1]) >= min_year
    }


def pack_metro_series(
    metric_df: DataFrame, min_year: int = dt.MINYEAR, *passthrough_columns: str
) -> DataFrame:
    """Select rows from metro files and pack their data from ``min_year`` onward into ``month`` and ``amount`` arrays.

    ``metric_df`` is either wide (one column per month) or already packed. Columns for earlier years are never read.
    """
    dtypes = dict(metric_df.dtypes)
    require_columns(
        dtypes, ["region_id", "region_name", "file_name"], "The housing download"
    )
    if "month" in dtypes:
        months_expr = f"filter(month, day -> year(day) >= {min_year:d})"
        amounts_expr = (
            f"filter(amount, (cell, place) -> year(month[place]) >= {min_year:d})"
        )
    else:
        months = month_columns(dtypes, min_year)
        date_literals = ", ".join(f"DATE '{month}'" for month in months.values())
        value_exprs = ", ".join(
            (
                quoted(name)
                if dtypes[name] == "double"
                else f"try_cast({quoted(name)} AS double)"
            )
            for name in months
        )
        months_expr = f"CAST(array({date_literals}) AS array<date>)"
        amounts_expr = f"CAST(array({value_exprs}) AS array<double>)"
    return metric_df.selectExpr(
        *passthrough_columns,
        "region_id",
        "region_name",
        "file_name",
        (
            "state_name"
            if "state_name" in dtypes
            else "CAST(NULL AS string) AS state_name"
        ),
        f"{months_expr} AS month",
        f"{amounts_expr} AS amount",
    ).filter(F.col("file_name").contains(METRO_FILE_MARKER))


def stored_metric_name(file_name: Column) -> Column:
    """Derive the stored metric name from a known marker in the file name, falling back to the full file name."""
    markers = {**METRIC_FILE_MARKERS, "price_cut": "price_cut_share"}
    return F.coalesce(
        *[
            F.when(file_name.contains(marker), metric)
            for marker, metric in markers.items()
        ],
        file_name,
    )


def metric_names(df: DataFrame) -> list[str]:
    """Return the sorted distinct ``metric`` names. Each adds a panel column, so raise if they exceed ``MAX_METRICS``."""
    names = sorted(
        name for (name,) in df.select("metric").distinct().take(MAX_METRICS + 1)
    )
    if len(names) > MAX_METRICS:
        raise ValueError(
            f"Over {MAX_METRICS} housing metrics, such as {names[0]}; do file names carry dates?"
        )
    return names


def unpivot_months(packed_df: DataFrame) -> DataFrame:
    """Explode each packed row into one row per month, keeping null values and converting NaN to null."""
    id_columns = [name for name in packed_df.columns if name not in ("month", "amount")]
    long_df = packed_df.select(*id_columns, F.inline(F.arrays_zip("month", "amount")))
    return long_df.withColumn("amount", finite(F.col("amount")))


def name_metric_by_file(
    df: DataFrame, markers: Mapping[str, str] = METRIC_FILE_MARKERS
) -> DataFrame:
    """Add a ``metric`` column based on the first of ``markers`` found in ``file_name``. Matching is case-sensitive."""
    cases = [
        F.when(F.col("file_name").contains(marker), metric)
        for marker, metric in markers.items()
    ]
    return df.withColumn("metric", F.coalesce(*cases, F.lit(UNNAMED_METRIC)))


def metro_cells(
    metric_df: DataFrame, lookup: DataFrame, min_year: int = dt.MINYEAR
) -> DataFrame:
    """Unpivot the metro files, emitting each value once for every metro its region maps to."""
    # Join before reshaping, while each region is one row without dates and Spark knows the true size of both sides.
    return unpivot_months(
        pack_metro_series(translate_region_ids(metric_df, lookup), min_year, "geo_id")
    )


def monthly_means(long_df: DataFrame, metric: str) -> DataFrame:
    """Average the positive values per metro-month into the column named by ``metric``, omitting groups with none."""
    return (
        long_df.filter(F.col("amount") > 0)
        .groupBy(*METRO_MONTH)
        .agg(F.avg("amount").alias(metric))
    )


def select_metric_for_metros(
    metric_df: DataFrame,
    metric: str,
    lookup: DataFrame,
    metros: DataFrame,
    min_year: int,
) -> DataFrame:
    """Return the listed metros' values in the column named by ``metric``, with source region names as ``geo_name``."""
    long_df = metro_cells(metric_df, restrict_to_metros(lookup, metros), min_year)
    return long_df.select(
        *METRO_MONTH,
        F.col("region_name").alias("geo_name"),
        F.col("amount").alias(metric),
    )


def cell_sketch(
    metric_df: DataFrame, lookup: DataFrame, min_year: int = dt.MINYEAR
) -> FrequencySketch:
    """Build a frequency sketch of the duplicate metro-month keys in ``metro_cells`` without reading metric values.

    Duplicates require a metro with multiple rows or a repeated month within a row, so only those metros are unpivoted.
    """
    packed_df = pack_metro_series(
        translate_region_ids(metric_df, lookup), min_year, "geo_id"
    )
    row_counts = packed_df.groupBy("geo_id", "month").agg(F.count("*").alias("copies"))
    has_duplicate_months = F.size(F.array_distinct("month")) < F.size("month")
    flagged_df = row_counts.withColumn(
        "repeats",
        (F.sum("copies").over(Window.partitionBy("geo_id")) > 1) | has_duplicate_months,
    )
    exploded_df = flagged_df.filter("repeats").withColumn("month", F.explode("month"))
    return FrequencySketch.of(exploded_df, METRO_MONTH, weight=F.col("copies"))
