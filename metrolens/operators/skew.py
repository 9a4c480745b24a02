"""Joins on skewed data, where a hot key may account for a large share of the rows."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.operators.frequency import FrequencySketch, JoinSide, SketchedFrame
from metrolens.operators.rows import (
    add_constant_columns,
    union_batches,
    with_column_evaluated_once,
)
from metrolens.runtime import (
    broadcast_if_small,
    prepare_join_side_with_count,
    get_shuffle_partitions,
)

ROWS_PER_TASK = 1_000_000
SALT = "_salt"
# Several non-hot keys may share a task, e.g. all the months of a metro in its bucket.
_MAX_KEYS_PER_TASK = 256
_MAX_UNSALTED_MATCHES = 16


def prepare_skew_lookup(df: DataFrame, key: str) -> DataFrame:
    """Prepare an aggregated DataFrame for a join on its grouping keys with a skewed DataFrame.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle, and
    Spark skips the shuffle of a side already partitioned by its keys. This hides that partitioning from the planner.
    """
    return with_column_evaluated_once(df, key, F.col(key))


def salt_join_inputs(
    df: DataFrame, lookup: DataFrame, row_number_col: str, num_salts: int
) -> tuple[DataFrame, DataFrame]:
    """Salt ``df`` and replicate ``lookup`` for each salt value, for a shuffle join whose keys include ``SALT``."""
    replicated = lookup.withColumn(
        SALT, F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return df.withColumn(
        SALT, F.pmod(F.hash(row_number_col), F.lit(num_salts))
    ), replicated.hint("merge")


def join_skewed(
    left: JoinSide,
    right: JoinSide,
    keys: Sequence[str],
    how: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Run an inner or left join, limiting each task's output to roughly ``rows_per_task`` rows per key."""
    return join_all_skewed(left, [(right, how)], keys, rows_per_task)


def join_small_skewed(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Inner join with a lookup that is usually small, with a row or two per key, but may have unbounded duplicates.

    Keys with few matches are joined directly, since no task can then output much more than it read. Only keys
    with more matches are also counted in ``df`` and salted according to their output size.
    """
    keys, lookup = list(keys), broadcast_if_small(lookup)
    hot_keys, hot_key_count = prepare_join_side_with_count(
        FrequencySketch.of(lookup, keys, _MAX_UNSALTED_MATCHES).counts.select(*keys)
    )
    if not hot_key_count:
        return df.join(lookup, keys)
    unsalted = df.join(
        broadcast_if_small(lookup.join(hot_keys, keys, "left_anti")), keys
    )
    left, right = (side.join(hot_keys, keys, "left_semi") for side in (df, lookup))
    return unsalted.unionByName(join_skewed(left, right, keys, "inner", rows_per_task))


def join_all_skewed(
    first: JoinSide,
    others: Sequence[tuple[JoinSide, str]],
    keys: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Chain inner and left joins on the same keys, salting each hot key according to its output size.

    AQE sees only a join's input bytes, and can split neither the right side of a left join nor the later joins of a
    chain. Hot keys are therefore found by multiplying the sides' frequency sketches, and materialized. Each gets a
    salt grid with one axis per side: a row is assigned one salt on its own axis and replicated along the others.
    """
    keys = list(keys)
    sketched = [
        SketchedFrame.of(side, keys) for side in (first, *(side for side, _ in others))
    ]
    sides = [side.rows for side in sketched]
    hot_keys, hot_key_count = prepare_join_side_with_count(
        _find_hot_keys([side.sketch for side in sketched], keys, rows_per_task)
    )

    def chain_joins(dfs: Sequence[DataFrame], on: list[str]) -> DataFrame:
        joined = dfs[0]
        for df, (_, how) in zip(dfs[1:], others, strict=True):
            joined = joined.join(df, on, how)
        return joined

    if not hot_key_count:
        return chain_joins(sides, keys)
    unsalted = chain_joins(
        [side.join(hot_keys, keys, "left_anti") for side in sides], keys
    )
    # Grid cells are tiny before the join, so pin the partition count to stop AQE from coalescing them.
    salted_keys = [*keys, "_lanes", "_cell"]
    num_partitions = get_shuffle_partitions(hot_keys.sparkSession)
    salted_sides = [
        _assign_salt_grid(side.join(hot_keys, keys), axis).repartition(
            num_partitions, *salted_keys
        )
        for axis, side in enumerate(sides)
    ]
    salted = chain_joins(salted_sides, salted_keys)
    copy_counts = [F.col(f"_copies_{axis}") for axis in range(len(sides))]
    # A cell that happens to receive no rows from a salted side must not be treated as an unmatched key.
    is_valid = reduce(
        operator.and_,
        [
            count.isNotNull() | (F.col("_lanes")[axis] == 1)
            for axis, count in enumerate(copy_counts)
        ],
    )
    copy_indices = F.sequence(
        F.lit(1),
        reduce(operator.mul, [F.coalesce(count, F.lit(1)) for count in copy_counts]),
    )
    return unsalted.unionByName(
        salted.filter(is_valid)
        .select("*", F.explode(copy_indices))
        .select(*unsalted.columns)
    )


def _find_hot_keys(
    sketches: Sequence[FrequencySketch], keys: list[str], rows_per_task: int
) -> DataFrame:
    """Return keys that may produce a significant share of a task's output, with per-side salt counts in ``_lanes``.

    A side gets multiple salts only if its sketch guarantees that it contains the key.
    """
    side_counts = union_batches(
        add_constant_columns(sketch.counts, _axis=axis)
        for axis, sketch in enumerate(sketches)
    )

    def get_count_bound(name: str, axis: int, default: int) -> Column:
        return F.coalesce(
            F.max(F.when(F.col("_axis") == axis, F.col(name))), F.lit(default)
        ).cast("double")

    min_counts = F.array(
        *[get_count_bound("least", axis, 1) for axis in range(len(sketches))]
    )
    max_output_rows = reduce(
        operator.mul,
        [
            get_count_bound("most", axis, sketch.slack)
            for axis, sketch in enumerate(sketches)
        ],
    )
    key_bounds = side_counts.groupBy(*keys).agg(
        min_counts.alias("_counts"), max_output_rows.alias("_output")
    )
    # Applying one exponent to all counts gives the most salts to the side with the most rows for the key.
    exponent = F.greatest(
        1 - F.log(F.lit(float(rows_per_task))) / F.log("_output"), F.lit(0)
    )
    salt_counts = F.transform("_counts", lambda count: F.ceil(F.pow(count, exponent)))
    return key_bounds.filter(
        F.col("_output") > rows_per_task / _MAX_KEYS_PER_TASK
    ).select(*keys, salt_counts.alias("_lanes"))


def _assign_salt_grid(df: DataFrame, axis: int) -> DataFrame:
    """Replicate one side's rows to every salt grid ``_cell`` they belong to.

    Duplicate rows are collapsed into one with a copy count, which is distributed round-robin from a salt chosen by
    the row's hash. The salt therefore depends only on the data and is deterministic across task retries.
    """
    num_salts = F.col("_lanes")[axis]
    count = F.col("_count")
    salt_offset = F.col("_turn")

    def count_cells(axis_sizes: Column) -> Column:
        return F.aggregate(
            axis_sizes,
            F.lit(1).cast("long"),
            lambda acc, size: acc * F.greatest(size, F.lit(1)),
        )

    deduplicated = df.groupBy(*df.columns).agg(F.count("*").alias("_count"))
    distributed = deduplicated.withColumn(
        "_turn", F.explode(F.sequence(F.lit(0), F.least(count, num_salts) - 1))
    )
    replicated = distributed.withColumn(
        "_other",
        F.explode(
            F.sequence(F.lit(0), F.floor(count_cells(F.col("_lanes")) / num_salts) - 1)
        ),
    )
    salt = (F.pmod(F.xxhash64(*df.columns), num_salts) + salt_offset) % num_salts
    stride = count_cells(F.slice("_lanes", 1, axis))
    cell_id = (
        F.col("_other") % stride
        + (F.floor(F.col("_other") / stride) * num_salts + salt) * stride
    )
    return replicated.select(
        *df.columns,
        cell_id.alias("_cell"),
        F.ceil((count - salt_offset) / num_salts).alias(f"_copies_{axis}"),
    )
