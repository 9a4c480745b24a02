"""Resolve chains of renamed IDs to their final values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.runtime import materialize


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow ``old_id -> new_id`` mappings transitively and return each ``old_id``'s ``final_id`` and ``hops``.

    ``edges`` must have one row per ``old_id``. IDs that are on or lead into a cycle are flagged ``cyclic``
    and get nulls in both columns. Pointer doubling resolves a chain of a million renames in twenty joins.
    If an iteration resolves no paths, the remaining ones must be cyclic: any finite path that long would
    have a suffix short enough to resolve in that iteration.
    """
    retired_ids = edges.select(
        F.col("old_id").alias("new_id"), F.lit(True).alias("retired")
    )
    paths = materialize(
        edges.join(retired_ids, "new_id", "left").select(
            "old_id",
            F.col("new_id").alias("reached"),
            F.lit(1).cast("bigint").alias("hops"),
            F.col("retired").isNotNull().alias("open"),
        )
    )
    prev_unresolved_count = None
    unresolved_count = paths.filter("open").count()
    while unresolved_count not in (0, prev_unresolved_count):
        paths = materialize(_double_pointers(paths))
        prev_unresolved_count = unresolved_count
        unresolved_count = paths.filter("open").count()
    is_resolved = ~F.col("open")
    return paths.select(
        "old_id",
        F.when(is_resolved, F.col("reached")).alias("final_id"),
        F.when(is_resolved, F.col("hops")).cast("int").alias("hops"),
        F.col("open").alias("cyclic"),
    )


def _double_pointers(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path that starts at its current endpoint."""
    next_paths = paths.selectExpr(
        "old_id AS via", "reached", "hops AS more_hops", "open"
    )
    extended = (
        paths.filter("open")
        .selectExpr("old_id", "reached AS via", "hops")
        .join(next_paths, "via")
    )
    return paths.filter("NOT open").unionByName(
        extended.selectExpr("old_id", "reached", "hops + more_hops AS hops", "open")
    )
