"""Global row numbering without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.llm.support.frames import unique_column_name
from metrolens.runtime import materialize


def with_global_index(
    df: DataFrame, name: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a zero-based row index ordered by ``order_by``. ``df`` is read twice, so it should be materialized.

    Rows are range-partitioned and sorted, and only per-partition statistics are collected. End ``order_by`` with a
    unique column so that ties can also be split across partitions.
    """
    pid_col = unique_column_name(df, "part")
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        ordered.withColumns(
            {pid_col: F.spark_partition_id(), name: F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        indexed.groupBy(pid_col).agg(F.count("*"), F.min(name)).collect()
    )
    starts = accumulate((row_count for _, row_count, _ in partition_stats), initial=0)
    offset_by_pid = {
        pid: start - min_id
        for (pid, _, min_id), start in zip(partition_stats, starts, strict=False)
    }
    offsets = [
        offset_by_pid.get(pid, 0) for pid in range(max(offset_by_pid, default=0) + 1)
    ]
    return indexed.withColumn(
        name,
        F.col(name) + F.from_json(F.lit(str(offsets)), "array<long>")[F.col(pid_col)],
    ).drop(pid_col)
