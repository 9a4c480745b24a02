"""Tiled pairwise comparison within groups, keeping task size bounded regardless of group size."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.llm.support.frames import get_shuffle_partitions


def assign_lane(key_col: str, lane_count_col: str) -> Column:
    """Hash ``key_col`` uniformly into a bucket (lane), taking the bucket count from ``lane_count_col``."""
    return F.pmod(F.xxhash64(F.lit("lane"), key_col), lane_count_col)


def replicate_to_tiles(df: DataFrame, key_col: str) -> DataFrame:
    """Hash each group into lanes and replicate each row to the tiles ``(low, high)`` that include its ``lane``.

    Rows must have ``is_host`` and their group's ``host_lanes`` and ``guest_lanes`` counts. A host row is paired with
    each row of its group in exactly one tile, one in the ``low`` lane and the other in the ``high`` lane. Guest
    (non-host) rows are paired only with host rows.
    """
    is_host = F.col("is_host")
    host_lanes = F.col("host_lanes")
    lane = F.col("lane")
    row_lane = F.when(is_host, assign_lane(key_col, "host_lanes")).otherwise(
        host_lanes + assign_lane(key_col, "guest_lanes")
    )
    paired_lanes = F.sequence(
        F.lit(0),
        F.when(is_host, host_lanes + F.col("guest_lanes")).otherwise(host_lanes) - 1,
    )
    replicated = df.withColumn(
        "met", F.explode(F.when(host_lanes > 0, paired_lanes))
    ).withColumn("lane", row_lane)
    tiles = replicated.withColumns(
        {"low": F.least(lane, "met"), "high": F.greatest(lane, "met")}
    )
    return tiles.drop("met", "is_host", "host_lanes", "guest_lanes")


def apply_per_tile(
    df: DataFrame, keys: list[str], kernel: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``kernel`` to each tile. Tiles are compute-heavy for their size, so partitions are not coalesced."""
    tiles = df.repartition(get_shuffle_partitions(df), *keys).groupBy(*keys)
    return tiles.applyInArrow(lambda tile: kernel(tile), schema)
