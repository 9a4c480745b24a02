"""Calendar-aware operations on monthly time series.

Inputs have at most one row per series and ``month``. The size of a window partition is therefore
bounded by the number of months, regardless of how many raw rows were aggregated into the series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from metrolens.functions.dates import month_index

PER_METRO = ("geo_id",)


def month_window(keys: Sequence[str] = PER_METRO) -> WindowSpec:
    """Return a window over each series, ordered by month. ``rangeBetween`` on it counts months, not rows."""
    return Window.partitionBy(*keys).orderBy(month_index(F.col("month")))


def value_at_month_offset(
    value_col: str | Column, months: int, keys: Sequence[str] = PER_METRO
) -> Column:
    """Return the value exactly ``months`` later (earlier if negative), or null if that month is missing."""
    return F.max(value_col).over(month_window(keys).rangeBetween(months, months))


def previous_year_value(value_col: str) -> Column:
    """Return the previous year's value, or null if it is missing. Expects one row per metro and ``year``."""
    return F.max(value_col).over(
        Window.partitionBy("geo_id").orderBy("year").rangeBetween(-1, -1)
    )


def latest_value(series: DataFrame, value_col: str) -> DataFrame:
    """Return each metro's latest non-null ``value_col``, with its month as ``<value_col>_month``."""
    non_null = series.filter(F.col(value_col).isNotNull())
    return non_null.groupBy("geo_id").agg(
        F.max_by(value_col, "month").alias(value_col),
        F.max("month").alias(f"{value_col}_month"),
    )


def with_run_id(series: DataFrame, keys: Sequence[str] = PER_METRO) -> DataFrame:
    """Add a ``run_id`` that identifies each run of consecutive months in a series (gaps and islands)."""
    return series.withColumn(
        "run_id", month_index(F.col("month")) - F.row_number().over(month_window(keys))
    )


def _months_to_next(keys: Sequence[str]) -> Column:
    index = month_index(F.col("month"))
    return F.lead(index).over(month_window(keys)) - index


def find_gaps(series: DataFrame, keys: Sequence[str] = PER_METRO) -> DataFrame:
    """Return one row per range of missing months between two observations of a series."""
    with_gap_length = series.withColumn("months_missing", _months_to_next(keys) - 1)
    return with_gap_length.filter(F.col("months_missing") > 0).select(
        *keys,
        F.add_months("month", 1).alias("gap_start"),
        F.add_months("month", "months_missing").alias("gap_end"),
        "months_missing",
    )


def interpolate_gaps(
    series: DataFrame, value_col: str, keys: Sequence[str] = PER_METRO
) -> DataFrame:
    """Fill each series' interior gaps by linear interpolation and flag the new rows as ``interpolated``."""
    segments = series.withColumns(
        {
            "_span": F.coalesce(_months_to_next(keys), F.lit(1)),
            "_next": F.lead(value_col).over(month_window(keys)),
        }
    )
    step = F.col("_step")
    start_value = F.col(value_col)
    interpolated_value = start_value + (F.col("_next") - start_value) * step / F.col(
        "_span"
    )
    return segments.withColumn(
        "_step", F.explode(F.sequence(F.lit(0), F.col("_span") - 1))
    ).select(
        *keys,
        F.add_months("month", step).alias("month"),
        F.when(step == 0, start_value).otherwise(interpolated_value).alias(value_col),
        (step > 0).alias("interpolated"),
    )


def compute_max_drawdown(
    series: DataFrame, value_col: str, keys: Sequence[str] = PER_METRO
) -> DataFrame:
    """Compute the maximum drawdown and recovery month of each series. Values must be positive.

    Ties resolve to the earliest month. A series that never declined has ratio 1 and a null recovery month.
    """
    value = F.col(value_col)
    running_window = month_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    peak = F.min(F.struct((-value).alias("negated"), "month")).over(running_window)
    peak_value = -F.col("_peak.negated")
    drawdown = F.struct(
        (value / peak_value).alias("trough_ratio"),
        F.col("month").alias("trough_month"),
        F.col("_peak.month").alias("peak_month"),
        peak_value.alias("peak_value"),
    )
    with_drawdown = series.withColumn("_peak", peak).withColumn(
        "_worst", F.min(drawdown).over(Window.partitionBy(*keys))
    )
    is_recovered = (
        (F.col("trough_ratio") < 1)
        & (F.col("month") > F.col("trough_month"))
        & (value >= F.col("peak_value"))
    )
    return (
        with_drawdown.select(*keys, "month", value_col, "_worst.*")
        .groupBy(*keys, "peak_month", "peak_value", "trough_month", "trough_ratio")
        .agg(F.min(F.when(is_recovered, F.col("month"))).alias("recovery_month"))
    )
