"""Salting for duplicate ids that would skew a table partitioned by id alone.

Skew is detected by counting only the ids, with null treated as an id. Rows with a skewed id are then deduplicated
map-side before the shuffle, so even a row that makes up a third of the table is shuffled only once per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.llm.support.frames import (
    column,
    get_shuffle_partitions,
    unique_column_name,
)
from metrolens.runtime import broadcast_if_small

MAX_UNSALTED_ROWS = 16
_COPIES_PER_RUN = 256


def with_salt(
    docs: DataFrame, id_col: str, salt_col: str, together: int = MAX_UNSALTED_ROWS
) -> DataFrame:
    """Add ``salt_col`` for partitioning: 0 if at most ``together`` rows share the id, otherwise a per-row hash.

    Duplicate rows are numbered in batches that any task can process. Salts therefore depend only on the rows, not
    on their partitioning, and are stable across task retries.
    """
    count_col, hash_col, batch_col, copy_col = (
        unique_column_name(docs, name) for name in ("copies", "digest", "run", "copy")
    )
    (unskewed, skewed), columns = _split_skewed_ids(
        docs, id_col, together, count_col
    ), list(map(column, docs.columns))
    unskewed = unskewed.withColumn(salt_col, F.lit(0).cast("long"))
    if skewed is None:
        return unskewed
    starts = F.explode(
        F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(_COPIES_PER_RUN))
    )
    batches = skewed.withColumn(
        hash_col, F.xxhash64(F.struct(*columns).cast("string"))
    ).withColumn(batch_col, starts)
    copy_indices = F.explode(
        F.sequence(
            batch_col, F.least(F.col(batch_col) + _COPIES_PER_RUN, count_col) - 1
        )
    )
    numbered = batches.repartition(
        get_shuffle_partitions(docs), hash_col, batch_col
    ).withColumn(copy_col, copy_indices)
    return unskewed.union(numbered.select(*columns, F.xxhash64(hash_col, copy_col)))


def _split_skewed_ids(
    docs: DataFrame, id_col: str, together: int, count_col: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return rows with unskewed ids, and distinct rows with skewed ids counted in ``count_col`` (None if no skew)."""
    join_key = unique_column_name(docs, "key")
    columns = list(map(column, docs.columns))
    keyed = docs.withColumn(join_key, F.xxhash64(column(id_col)))
    skewed_keys = broadcast_if_small(
        keyed.groupBy(join_key)
        .count()
        .filter(F.col("count") > together)
        .select(join_key)
    )
    if skewed_keys.isEmpty():
        return docs, None
    skewed = (
        keyed.join(skewed_keys, join_key, "left_semi")
        .groupBy(*columns)
        .agg(F.count("*").alias(count_col))
    )
    return keyed.join(skewed_keys, join_key, "left_anti").select(*columns), skewed
