"""Build an SCD Type 2 version history from repeated deliveries of a record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrolens.operators.slices import (
    SLICE_ID,
    attach_summaries,
    boundary_rows,
    with_slice_id,
)
from metrolens.runtime import materialize


def build_version_history(
    df: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    time_col: str,
    sequence_col: str,
    num_slices: int | None = None,
) -> DataFrame:
    """Return one row per key and version, with ``valid_from`` and ``valid_to`` (null for the current version).

    Each key's rows are ordered by ``time_col``, then by the unique ``sequence_col``. A row starts a new
    version if its ``tracked_cols`` differ from the previous row under null-safe comparison. Hot keys are
    split across tasks and merged afterwards.
    """
    state = F.struct(*tracked_cols)
    slice_window = Window.partitionBy(*keys, SLICE_ID).orderBy(time_col, sequence_col)
    version_starts = materialize(
        with_slice_id(
            df.select(*keys, time_col, sequence_col, *tracked_cols),
            [*keys, time_col, sequence_col],
            num_slices,
        )
        .withColumn("_unchanged", F.lag(state).over(slice_window).eqNullSafe(state))
        .filter(~F.col("_unchanged"))
        .withColumns(
            {
                "_number": F.row_number().over(slice_window),
                "_until": F.lead(time_col).over(slice_window),
            }
        )
        .drop("_unchanged", sequence_col)
    )
    boundary_summaries = _summarize_slice_boundaries(
        boundary_rows(version_starts, keys), keys, tracked_cols, time_col
    )
    is_continuation = (F.col("_number") == 1) & F.coalesce("_continued", F.lit(False))
    return (
        attach_summaries(version_starts, boundary_summaries, keys)
        .filter(~is_continuation)
        .select(
            *keys,
            (F.col("_number") + F.coalesce("_shift", F.lit(0)))
            .cast("int")
            .alias("version"),
            *tracked_cols,
            F.col(time_col).alias("valid_from"),
            F.coalesce("_until", "_next_from").alias("valid_to"),
        )
    )


def _summarize_slice_boundaries(
    version_starts: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    time_col: str,
) -> DataFrame:
    """Return, per key and slice, whether it continues a version, its version offset and the next version's start."""
    state = F.struct(*tracked_cols)
    summaries = version_starts.groupBy(*keys, SLICE_ID).agg(
        F.count("*").alias("openers"),
        F.min_by(state, "_number").alias("first_state"),
        F.max_by(state, "_number").alias("last_state"),
        F.min(time_col).alias("first_from"),
        F.min("_until").alias("second_from"),
    )
    key_window = Window.partitionBy(*keys).orderBy(SLICE_ID)
    later_slices_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc(SLICE_ID))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = F.col("_continued")
    new_version_count = F.col("openers") - is_continuation.cast("int")
    first_new_version_start = F.when(is_continuation, F.col("second_from")).otherwise(
        F.col("first_from")
    )
    return summaries.withColumn(
        "_continued",
        F.lag("last_state").over(key_window).eqNullSafe(F.col("first_state")),
    ).select(
        *keys,
        SLICE_ID,
        "_continued",
        (F.sum(new_version_count).over(key_window) - F.col("openers")).alias("_shift"),
        F.min(first_new_version_start).over(later_slices_window).alias("_next_from"),
    )
