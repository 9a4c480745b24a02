"""Exact k-nearest-neighbour search for low-dimensional points, without a cross join.

The space is partitioned into cells of a few hundred points. Searching a point's own cell gives an upper
bound on the distance to its true neighbours, so only cells within that radius need to be searched next.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.operators.rows import top_n_per_group, union_batches
from metrolens.runtime import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPLIT_QUANTILES = (0.25, 0.5, 0.75)
_QUERY_BATCH_SIZE = 1024
_ROUNDING_MARGIN = 1 + 1e-9


def nearest_neighbours(
    points: DataFrame, dimensions: int, count: int, cell_size: int = 256
) -> DataFrame:
    """Find the ``count`` nearest neighbours of each row, given a unique ``id`` and a ``point`` array.

    Returns ``id``, ``position``, ``peer_id`` and Euclidean ``distance``. Self-matches are excluded, and ties
    go to the smaller ID.
    """
    points = materialize(points)
    k = count + 1
    # Among duplicate points, only the k smallest IDs can be neighbours, and a single query
    # covers all the duplicates.
    candidates, levels = _partition_into_cells(
        top_n_per_group(points, ["point"], ["id"], k, "copy"),
        dimensions,
        max(cell_size, k),
    )
    queries = candidates.filter(F.col("copy") == 1)
    same_cell_matches = materialize(_search_neighbours(queries, candidates, k))
    kth_distances = same_cell_matches.groupBy("id").agg(
        F.when(F.count("*") == k, F.max("distance")).alias("found_within")
    )
    bounded_queries = queries.join(kth_distances, "id").withColumn(
        "radius", F.coalesce("found_within", "radius")
    )
    cross_cell_matches = _search_neighbours(
        _find_candidate_cells(bounded_queries, levels, dimensions), candidates, k
    )

    nearest = top_n_per_group(
        same_cell_matches.unionByName(cross_cell_matches),
        ["id"],
        ["distance", "peer_id"],
        k,
    )
    by_point = nearest.join(queries, "id").select("point", "peer_id", "distance")
    neighbours = points.join(by_point, "point").filter(F.col("id") != F.col("peer_id"))
    return top_n_per_group(neighbours, ["id"], ["distance", "peer_id"], count).select(
        "id", "position", "peer_id", "distance"
    )


def _euclidean_norm(components: list[Column]) -> Column:
    return F.sqrt(sum(x * x for x in components))


def _partition_into_cells(
    points: DataFrame, dimensions: int, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split oversized cells at the quartiles of their widest axis until none exceeds ``cell_size``.

    A cell's ID is its path of child indices from the root. Returns the points with their ``cell`` and a
    ``radius`` covering its parent, plus one DataFrame of cells and bounding boxes per tree level.
    """
    axes = range(dimensions)
    point = F.col("point")
    low = F.col("low")
    high = F.col("high")
    extents = [high[axis] - low[axis] for axis in axes]
    widest_axis = (
        F.array_position(F.array(*extents), F.array_max(F.array(*extents))).cast("int")
        - 1
    )
    # Points on the upper bound always go to the last child, so a cell splits even with many tied values.
    coord = point[F.col("axis")]
    splits = F.col("cuts")[F.col("axis")]
    child_index = sum(
        ((coord > splits[i]) | (coord == high[F.col("axis")])).cast("int")
        for i in range(len(_SPLIT_QUANTILES))
    )

    pending = points.withColumns({"cell": F.lit(""), "radius": F.lit(float("inf"))})
    leaf_points, levels = [], []
    while True:
        pending = materialize(pending)
        cells = pending.groupBy("cell").agg(
            (F.count("*") > cell_size).alias("crowded"),
            F.array(*[F.min(point[axis]) for axis in axes]).alias("low"),
            F.array(*[F.max(point[axis]) for axis in axes]).alias("high"),
            F.array(
                *[
                    F.percentile_approx(point[axis], list(_SPLIT_QUANTILES), 100)
                    for axis in axes
                ]
            ).alias("cuts"),
        )
        levels.append(materialize(cells.withColumn("axis", widest_axis)))
        joined = pending.join(levels[-1], "cell")
        leaf_points.append(joined.filter(~F.col("crowded")).select(*pending.columns))
        if levels[-1].filter("crowded").isEmpty():
            return materialize(union_batches(leaf_points)), levels
        child_cols = {
            "cell": F.concat("cell", child_index.cast("string")),
            "radius": _euclidean_norm(extents),
        }
        pending = (
            joined.filter("crowded").withColumns(child_cols).select(*pending.columns)
        )


def _find_candidate_cells(
    queries: DataFrame, levels: list[DataFrame], dimensions: int
) -> DataFrame:
    """Pair each query with every leaf cell, other than its own, whose bounding box intersects its search radius."""
    point = F.col("point")
    low = F.col("low")
    high = F.col("high")
    box_distance = _euclidean_norm(
        [
            F.greatest(low[i] - point[i], point[i] - high[i], F.lit(0.0))
            for i in range(dimensions)
        ]
    )
    child_ids = F.explode(
        F.array(
            *[F.concat("cell", F.lit(str(i))) for i in range(len(_SPLIT_QUANTILES) + 1)]
        )
    )
    frontier = queries.select(
        "id", "point", "radius", F.col("cell").alias("home"), F.lit("").alias("cell")
    )
    candidate_cells = [frontier.limit(0)]
    for cells in levels[1:]:
        children = frontier.withColumn("cell", child_ids).join(cells, "cell")
        in_range = materialize(
            children.filter(box_distance <= F.col("radius") * _ROUNDING_MARGIN).drop(
                "low", "high", "cuts"
            )
        )
        candidate_cells.append(
            in_range.filter(~F.col("crowded") & (F.col("cell") != F.col("home")))
        )
        frontier = in_range.filter("crowded").select(*frontier.columns)
    return union_batches(candidate_cells)


def _search_neighbours(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return up to ``k`` nearest candidates per query, limited to its assigned cell and search radius."""
    aliased_queries = queries.selectExpr(
        "cell AS visited", "id AS visitor", "point AS origin", "radius AS reach"
    )
    candidates_by_cell = candidates.select("cell", "id", "point").groupBy("cell")
    return (
        aliased_queries.groupBy("visited")
        .cogroup(candidates_by_cell)
        .applyInArrow(
            lambda left, right: _search_cell(left, right, k),
            "id string, peer_id string, distance double",
        )
    )


def _to_coordinate_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _search_cell(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    candidates = candidates.sort_by("id")
    candidate_coords = _to_coordinate_matrix(candidates["point"])
    results = [
        pa.schema(
            {"id": pa.string(), "peer_id": pa.string(), "distance": pa.float64()}
        ).empty_table()
    ]
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        query_coords = _to_coordinate_matrix(batch["origin"])
        distances = np.sqrt(
            sum(
                np.subtract.outer(a, b) ** 2
                for a, b in zip(query_coords.T, candidate_coords.T, strict=True)
            )
        )
        nearest = np.argsort(distances, axis=1, kind="stable")[:, :k]
        nearest_distances = np.take_along_axis(distances, nearest, axis=1)
        in_range = (
            nearest_distances <= batch["reach"].to_numpy()[:, None] * _ROUNDING_MARGIN
        )
        columns = [
            batch["visitor"].take(np.nonzero(in_range)[0]),
            candidates["id"].take(nearest[in_range]),
            nearest_distances[in_range],
        ]
        results.append(pa.table(columns, schema=results[0].schema))
    return pa.concat_tables(results)
