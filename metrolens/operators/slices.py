"""Ordered window operations on arbitrarily large groups.

A window processes each group in a single task, which fails when a group is a large share of the data.
Instead, rows are range-partitioned by group and sort order into *slices* of similar size. Windows run
per group and slice, and the few groups that span a slice boundary are merged using one summary row
per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_ID = "_slice"


def with_slice_id(
    df: DataFrame, order_by: Sequence[str], num_slices: int | None = None
) -> DataFrame:
    """Range-partition by ``order_by`` and add the partition ID as ``SLICE_ID``.

    Spark chooses the number of slices by default. Range boundaries are sampled and differ between
    evaluations, so materialize the result, or a DataFrame derived from it, before reading it twice.
    """
    partitioned = (
        df.repartitionByRange(num_slices, *order_by)
        if num_slices
        else df.repartitionByRange(*order_by)
    )
    return partitioned.withColumn(SLICE_ID, F.spark_partition_id())


def boundary_rows(sliced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of each slice's first and last group, the only groups that can span slices.

    Aggregating them by ``keys`` and slice yields at most two rows per slice, which is safe to broadcast.
    """
    group_key = F.struct(*keys)
    bounds = sliced.groupBy(SLICE_ID).agg(
        F.min(group_key).alias("_first"), F.max(group_key).alias("_last")
    )
    is_boundary = (group_key == F.col("_first")) | (group_key == F.col("_last"))
    return (
        sliced.join(F.broadcast(bounds), SLICE_ID)
        .filter(is_boundary)
        .drop("_first", "_last")
    )


def attach_summaries(
    sliced: DataFrame, summaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join per-slice summaries of ``boundary_rows``. Non-boundary groups get nulls."""
    join_keys = [*keys, SLICE_ID]
    renamed = summaries.withColumnsRenamed(
        {key: f"_summary_{key}" for key in join_keys}
    )
    join_condition = [
        F.col(key).eqNullSafe(F.col(f"_summary_{key}")) for key in join_keys
    ]
    return sliced.join(F.broadcast(renamed), join_condition, "left").drop(
        *[f"_summary_{key}" for key in join_keys]
    )
