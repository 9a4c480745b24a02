"""Shuffle a corpus into shards with a two-pass external shuffle.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second applies a Fisher-Yates
shuffle to each bucket. Concatenating the buckets gives a uniformly random permutation of all rows, which is split
into shards of equal row counts. A row with a unique id crosses the network once. Only built-in Spark expressions
are used, and all randomness comes from hashes, so task retries are deterministic.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrolens.llm.support.frames import (
    column,
    let,
    columns_except,
    settle,
    unique_column_name,
)
from metrolens.llm.support.repeats import with_salt

_ROW_OVERHEAD_BYTES = 256
_BUCKETS_PER_GROUP = 4096
# Each further move of an item has probability 1/2 on average, so this limit is never reached in practice.
_MAX_MOVES = 64


def shuffle_into_shards(
    docs: DataFrame,
    shards: int = 8,
    *,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = 32 << 20,
    min_buckets: int = 1024,
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` in it, both 0-based. Shard sizes differ by at most one.

    The order depends only on the rows and arguments, not on partitioning. Rows are hashed by id, which spreads out
    identical texts and large sources. Rows with duplicate or null ids, including exact duplicates, are salted to avoid
    bucket skew and each get their own slot. Null, empty and very long texts need no special handling. Existing
    ``shard`` and ``slot`` columns are replaced and others pass through. Empty input returns no rows.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    key = column(id_col)
    text = column(text_col).cast("string")
    num_rows, text_bytes = docs.agg(F.count("*"), F.sum(F.octet_length(text))).first()
    num_buckets = max(
        min_buckets,
        math.ceil(((text_bytes or 0) + num_rows * _ROW_OVERHEAD_BYTES) / bucket_bytes),
    )
    temp_names = ("turn", "bucket", "step", "places", "position")
    salt_col, bucket_col, row_number_col, permutation_col, position_col = (
        unique_column_name(docs, name) for name in temp_names
    )

    row_hash = F.xxhash64(F.lit(seed), key, salt_col)
    bucketed_df = with_salt(docs, id_col, salt_col, together=1).withColumn(
        bucket_col, F.pmod(row_hash, F.lit(num_buckets))
    )
    offsets_df = settle(
        _with_offsets(bucketed_df.groupBy(bucket_col).count().toDF("bucket", "size"))
    )
    permutation = fisher_yates(F.col("size").cast("int"), F.lit(seed), F.col("bucket"))
    permutations_df = offsets_df.repartition("bucket").select(
        "bucket", F.transform(permutation, lambda position: position + F.col("offset"))
    )
    numbered_df = bucketed_df.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(bucket_col).orderBy(key, salt_col)),
    )
    positioned_df = numbered_df.join(
        permutations_df.toDF(bucket_col, permutation_col).hint("merge"), bucket_col
    )
    positioned_df = positioned_df.withColumn(
        position_col, F.element_at(permutation_col, F.col(row_number_col))
    )

    shard_expr = f"({position_col} * {shards} DIV {max(num_rows, 1)})"
    slot_expr = (
        f"{position_col} - ({shard_expr} * {num_rows} + {shards - 1}) DIV {shards}"
    )
    new_columns = F.expr(shard_expr).cast("int").alias("shard"), F.expr(
        slot_expr
    ).alias("slot")
    return positioned_df.select(*columns_except(docs, "shard", "slot"), *new_columns)


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by shard to a new directory. Each task writes its own buckets, in slot order."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def swap_partner(step: Column, *seeds: Column) -> Column:
    """Return the swap target for this step of the shuffle: a position from 0 to ``step``, inclusive."""
    return F.pmod(F.xxhash64(F.lit("swap"), *seeds, step), step + 1).cast("int")


def fisher_yates(size: Column, *seeds: Column) -> Column:
    """Return the final positions of ``size`` items after swapping each position, from 0 up, with its swap target.

    Spark arrays are immutable, and copying one per swap would take quadratic time, so each item's moves are traced
    instead. Step i moves item i to its swap target. The next step that targets the item's current position moves it
    to that step's position, and so on. Two sorts precompute all of these next steps.
    """
    steps = F.sequence(F.lit(0), size - 1)

    def make_event(position: Column, step: Column, is_target: bool) -> Column:
        return F.struct(
            position.alias("position"),
            step.alias("step"),
            F.lit(is_target).alias("is_draw"),
        )

    def find_next_swaps(events: Column) -> Column:
        """Return the next step targeting each step's own position, followed by the same for each step's swap target."""

        def link_next_step(event: Column, index: Column) -> Column:
            next_event = F.get(events, index + 1)
            next_step = F.when(
                next_event["position"] == event["position"], next_event["step"]
            )
            return F.struct(
                event["is_draw"].alias("is_draw"),
                event["step"].alias("step"),
                next_step.alias("next"),
            )

        return F.sort_array(F.transform(events, link_next_step))["next"]

    def trace_final_position(moves: Column, item: Column) -> Column:
        def assert_final(position: Column) -> Column:
            return F.when(moves[position].isNull(), position).otherwise(
                F.raise_error("an item is still moving")
            )

        iterations = F.array_repeat(F.lit(0), _MAX_MOVES)
        final_position = F.aggregate(
            iterations,
            moves[size + item],
            lambda position, _: F.coalesce(moves[position], position),
            assert_final,
        )
        return F.when(
            moves[size + item].isNull(), swap_partner(item, *seeds)
        ).otherwise(final_position)

    source_events = F.transform(steps, lambda step: make_event(step, step, False))
    target_events = F.transform(
        steps, lambda step: make_event(swap_partner(step, *seeds), step, True)
    )
    all_moves = let(
        F.sort_array(F.concat(source_events, target_events)), find_next_swaps
    )
    return let(
        all_moves,
        lambda moves: F.transform(
            steps, lambda item: trace_final_position(moves, item)
        ),
    )


def _with_offsets(bucket_sizes: DataFrame) -> DataFrame:
    """Add ``offset``, the row count of all preceding buckets, using a two-level prefix sum over bucket groups."""

    def exclusive_prefix_sum(window: Window) -> Column:
        return F.sum("size").over(window) - F.col("size")

    buckets_df = settle(bucket_sizes).withColumn(
        "group", F.expr(f"bucket DIV {_BUCKETS_PER_GROUP}")
    )
    group_sizes_df = buckets_df.groupBy("group").agg(F.sum("size").alias("size"))
    group_offsets_df = group_sizes_df.select(
        "group", exclusive_prefix_sum(Window.orderBy("group")).alias("base")
    )
    offset_in_group = exclusive_prefix_sum(
        Window.partitionBy("group").orderBy("bucket")
    )
    return buckets_df.join(group_offsets_df, "group").select(
        "bucket", "size", (F.col("base") + offset_in_group).alias("offset")
    )
