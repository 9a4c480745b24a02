"""Compute exact ranks and medians without forcing a whole group, or a run of ties, into one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrolens.operators.geography import join_national_measure, is_nation
from metrolens.operators.slices import (
    SLICE_ID,
    attach_summaries,
    boundary_rows,
    with_slice_id,
)
from metrolens.runtime import materialize


def with_rank_stats(
    df: DataFrame,
    by: Sequence[str],
    value: Column,
    id_col: str = "geo_id",
    slices: int | None = None,
) -> DataFrame:
    """Add ``rows_below`` (count of rows in the group with a strictly smaller value) and ``group_rows`` (group size).

    If ``by`` is empty, the whole table is one group. Nulls sort first. ``id_col`` distinguishes rows
    within a group, so tied values can be split across tasks.
    """
    group_cols = list(by) or ["_everything"]
    keyed = df.withColumns({"_value": value, "_everything": F.lit(True)})
    slice_window = Window.partitionBy(*group_cols, SLICE_ID)
    local_ranks = materialize(
        with_slice_id(keyed, [*group_cols, "_value", id_col], slices).withColumns(
            {
                "_below": F.rank().over(slice_window.orderBy("_value")) - 1,
                "_rows": F.count("*").over(slice_window),
            }
        )
    )
    with_offsets = attach_summaries(
        local_ranks,
        _offsets(boundary_rows(local_ranks, group_cols), group_cols),
        group_cols,
    )
    global_rows_below = F.when(F.col("_below") == 0, F.col("_below_lowest")).otherwise(
        F.col("_before") + F.col("_below")
    )
    return with_offsets.select(
        *df.columns,
        F.coalesce(global_rows_below, "_below").alias("rows_below"),
        F.coalesce("_total", "_rows").alias("group_rows"),
    )


def _offsets(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """For each group and slice, count the rows in earlier slices, below the slice's minimum, and in the whole group."""
    slice_stats = df.groupBy(*group_cols, SLICE_ID).agg(
        F.count("*").alias("rows"),
        F.min_by("_value", "_below").alias("lowest"),
        F.max("_value").alias("highest"),
        F.max("_below").alias("below_highest"),
    )
    ordered_window = Window.partitionBy(*group_cols).orderBy(SLICE_ID)
    slice_offsets = slice_stats.withColumns(
        {
            "_before": F.sum("rows").over(ordered_window) - F.col("rows"),
            "_total": F.sum("rows").over(Window.partitionBy(*group_cols)),
        }
    )
    # A run of ties can span several slices. It starts in the first slice whose maximum equals the tied value.
    run_start = F.min(F.col("_before") + F.col("below_highest")).over(
        Window.partitionBy(*group_cols, "highest")
    )
    continues_run = (F.col("_before") > 0) & F.lag("highest").over(
        ordered_window
    ).eqNullSafe(F.col("lowest"))
    below_lowest = F.when(
        continues_run, F.lag("run_start").over(ordered_window)
    ).otherwise(F.col("_before"))
    return slice_offsets.withColumn("run_start", run_start).select(
        *group_cols, SLICE_ID, "_before", "_total", below_lowest.alias("_below_lowest")
    )


def with_rank(
    df: DataFrame,
    rank_col: str,
    by: Sequence[str],
    value: Column,
    id_col: str = "geo_id",
) -> DataFrame:
    """Add a 1-based ascending rank as ``rank_col``. Ties share a rank."""
    ranked = with_rank_stats(df, by, value, id_col)
    return ranked.select(
        *df.columns, (F.col("rows_below") + 1).cast("int").alias(rank_col)
    )


def rank_metros_with_national(
    df: DataFrame,
    rank_col: str,
    period_col: str,
    measure: str,
    descending: bool = False,
) -> DataFrame:
    """Rank metros by ``measure`` within each period and add the national value as ``national_<measure>``."""
    # Rank national rows as a separate group to avoid recomputing ``df`` for them.
    value = -F.col(measure) if descending else F.col(measure)
    ranked = with_rank(
        df.withColumn("_national", is_nation()),
        rank_col,
        [period_col, "_national"],
        value,
    ).drop("_national")
    return join_national_measure(
        ranked.filter(~is_nation()), ranked.filter(is_nation()), period_col, measure
    )


def median_from_rank_stats(value: Column) -> Column:
    """Return an aggregate for the exact median of ``value``. Rows must be ranked on it by ``with_rank_stats``."""

    def value_at(position: Column) -> Column:
        return F.max(F.when(F.col("rows_below") <= position, value))

    group_size = F.col("group_rows")
    return (
        value_at(F.shiftright(group_size - 1, 1))
        + value_at(F.shiftright(group_size, 1))
    ) / 2
