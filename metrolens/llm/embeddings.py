"""Exact near-duplicate detection for embeddings using a pigeonhole-based subspace similarity join.

Unit vectors with cosine similarity of at least t are within a squared distance of 2 - 2t. A random rotation spreads
that distance evenly, and the coordinates are then split into blocks. In at least one block, the two vectors must be
within that block's proportional share of the distance. Each block is range-joined independently, and a candidate pair
is verified by exact cosine similarity in the first block that matches it. Tasks return counts and a spanning forest
instead of pairs, which keeps large clusters of near-duplicates cheap.

Each block is partitioned into cells by splitting its leading coordinates at the corpus mean. A vector is assigned to
its home cell (as a "host") and replicated to higher-numbered cells within the search radius (as a "guest"). Oversized
cells are split into tiles. Cell partitioning only helps when the radius is small. If it would compare more pairs than
an all-pairs join, as with unstructured vectors at a threshold of 0.9, all blocks share one set of tiles and each vector
is shuffled once per tile. The strategy is chosen from the distribution of a bounded sample, not from the row count,
and does not affect the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.llm.support.arrays import as_lists, as_matrix
from metrolens.llm.support.components import (
    connected_components,
    merge_labels,
    with_component,
)
from metrolens.llm.support.frames import (
    select_finite_vectors,
    let,
    deterministic_rand,
    settle,
    with_kernel_columns,
)
from metrolens.llm.support.tiles import apply_per_tile, replicate_to_tiles
from metrolens.operators.skew import prepare_skew_lookup

BLOCK_DIMS = 16
SAMPLE_ROWS = 512
_DEPTH, _ALL_BLOCKS = 8, -1
# Rotated coordinates are quantized to multiples of 1 / _QUANTIZATION_SCALE. Their squared distances are then
# exact in single precision, so all tasks agree on which block matches a pair first.
_QUANTIZATION_SCALE = 1024
_ROWS_PER_BATCH = 64


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.9,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    lane_rows: int = 32_768,
    seed: int = 0,
) -> DataFrame:
    """Match vectors with cosine similarity of at least ``threshold`` and group them into connected components.

    Returns one row per id: ``vec_id``, ``n_links`` (the number of direct matches), ``component_id`` (the smallest
    id in the component) and ``kept`` (whether the row has that id). Similarity is computed in double precision.
    Each task holds about ``2 * lane_rows`` vectors.

    Null, empty and zero vectors, and those with null or non-finite elements, never match. Shorter vectors are
    zero-padded, and identical vectors match each other. Null ids are dropped, and duplicate ids are deduplicated
    by keeping the greatest vector. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must lie between -1 and 1")
    digest = F.struct(
        *[F.xxhash64(F.lit(salt), "vector").alias(salt) for salt in ("upper", "lower")]
    )
    is_nonzero = F.exists("vector", lambda x: x != 0)
    hashed_df = settle(
        select_finite_vectors(vectors, id_col, vector_col).withColumn(
            "digest", F.when(is_nonzero, digest)
        )
    )
    valid_df = hashed_df.filter("digest IS NOT NULL")
    agg_exprs = (
        F.min("vec_id").alias("point_id"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    )
    points_df = settle(valid_df.groupBy("digest").agg(*agg_exprs))

    matches_df = settle(
        _run_range_joins(points_df.drop("digest"), threshold, lane_rows, seed)
    )
    link_counts_df = matches_df.groupBy("point_id").agg(F.sum("links").alias("links"))
    components_df = with_component(
        points_df.drop("vector"),
        connected_components(matches_df.select("point_id", "root_id")),
    )
    lookup_df = components_df.join(link_counts_df, "point_id", "left").selectExpr(
        "digest", "coalesce(links, 0) + copies - 1 AS n_links", "component_id"
    )
    joined_df = valid_df.join(
        prepare_skew_lookup(lookup_df, "digest"), "digest"
    ).select("vec_id", "n_links", "component_id")
    invalid_df = hashed_df.filter("digest IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return joined_df.unionByName(invalid_df).withColumn(
        "kept", F.col("vec_id") == F.col("component_id")
    )


class Subspaces:
    """A seeded rotation into coordinate blocks, each partitioned into ``2 ** depth`` cells around ``mean``."""

    def __init__(
        self, mean: np.ndarray, threshold: float, depth: int, seed: int
    ) -> None:
        self.width = max(BLOCK_DIMS, 1 << (len(mean) - 1).bit_length())
        self.threshold, self._depth = threshold, depth
        self._signs = np.random.default_rng(seed).choice([-1.0, 1.0], self.width)
        block_sq_radius = (2 - 2 * threshold) * BLOCK_DIMS / self.width
        # Quantization moves two vectors apart by at most one step per coordinate.
        self.budget = (
            math.ceil(
                (
                    _QUANTIZATION_SCALE * math.sqrt(block_sq_radius)
                    + math.sqrt(BLOCK_DIMS)
                )
                ** 2
            )
            + 1
        )
        self._centre = self.blocks(np.pad(mean, (0, self.width - len(mean)))[None])

    def directions(
        self, vectors: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Rescale the vectors by powers of two so squaring cannot overflow, and return them with their L2 norms."""
        matrix = as_matrix(vectors, self.width)
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        return matrix, np.sqrt(np.square(matrix).sum(axis=1))

    def blocks(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Apply a randomized Walsh-Hadamard transform and quantize into a (block, vector, dimension) array."""
        rotated = np.ascontiguousarray((unit_vectors * self._signs).T)
        for level in range(self.width.bit_length() - 1):
            halves = rotated.reshape(1 << level, 2, -1)
            halves[:, 0], halves[:, 1] = (
                halves[:, 0] + halves[:, 1],
                halves[:, 0] - halves[:, 1],
            )
        quantized = np.rint(
            rotated * (_QUANTIZATION_SCALE / math.sqrt(self.width))
        ).astype(np.float32)
        return quantized.reshape(-1, BLOCK_DIMS, len(unit_vectors)).transpose(0, 2, 1)

    def visits(self, vectors: pa.Array) -> dict[str, pa.Array]:
        """Return each vector's host and guest cell assignments across all blocks."""
        if not self._depth:
            return {
                "visits": pa.array(
                    [[{"block": _ALL_BLOCKS, "cell": 0, "is_host": True}]]
                    * len(vectors)
                )
            }
        matrix, norms = self.directions(vectors)
        offsets = (self.blocks(matrix / norms[:, None]) - self._centre).transpose(
            1, 0, 2
        )
        num_blocks = offsets.shape[1]
        offsets = offsets.reshape(-1, BLOCK_DIMS)
        home_cells = (offsets[:, : self._depth] > 0) @ (1 << np.arange(self._depth))
        source_idx = np.arange(len(home_cells))
        cells = home_cells
        sq_dists = np.zeros(len(home_cells))
        for axis in range(self._depth):
            neighbor_sq_dists = sq_dists + np.square(offsets[source_idx, axis])
            in_range = neighbor_sq_dists <= self.budget
            source_idx = np.append(source_idx, source_idx[in_range])
            sq_dists = np.append(sq_dists, neighbor_sq_dists[in_range])
            cells = np.append(cells, cells[in_range] ^ (1 << axis))
        order = np.argsort(source_idx, kind="stable")
        order = order[cells[order] >= home_cells[source_idx[order]]]
        source_idx = source_idx[order]
        cells = cells[order]
        assignments = pa.StructArray.from_arrays(
            [source_idx % num_blocks, cells, cells == home_cells[source_idx]],
            ["block", "cell", "is_host"],
        )
        return {"visits": as_lists(assignments, np.bincount(source_idx // num_blocks))}


def fit_subspaces(
    mean: np.ndarray, sample: pa.Array, threshold: float, seed: int
) -> Subspaces:
    """Build subspaces, enabling cell partitioning only if it compares fewer sample pairs than an all-pairs join."""
    partitioned = Subspaces(mean, threshold, _DEPTH, seed)
    if len(sample):
        blocks, cells, is_host = (
            field.to_numpy(False)
            for field in partitioned.visits(sample)["visits"].values.flatten()
        )
        host_counts, total_counts = (
            np.bincount(blocks << _DEPTH | cells, weights)
            for weights in (is_host, None)
        )
        if host_counts @ (2 * total_counts - host_counts - 1) < len(sample) * (
            len(sample) - 1
        ):
            return partitioned
    return Subspaces(mean, threshold, 0, seed)


def _run_range_joins(
    points_df: DataFrame, threshold: float, lane_rows: int, seed: int
) -> DataFrame:
    """Return ``links`` (match count, including duplicates) and spanning tree ``root_id`` per tile and matched point."""
    sample = (
        points_df.orderBy(deterministic_rand("point_id"))
        .limit(SAMPLE_ROWS)
        .select("vector")
        .toArrow()["vector"]
    )
    subspaces = fit_subspaces(
        _mean_direction(points_df), sample.combine_chunks(), threshold, seed
    )
    schema = "visits array<struct<block: long, cell: long, is_host: boolean>>"
    assigned_df = settle(
        with_kernel_columns(
            points_df, F.col("vector"), lambda: subspaces.visits, schema
        )
    )
    exploded_df = assigned_df.select(*points_df.columns, F.inline("visits"))
    # Small enough to broadcast: at most 2 ** _DEPTH rows per block.
    lane_counts_df = exploded_df.groupBy("block", "cell").agg(
        F.ceil(F.count_if("is_host") / lane_rows).alias("host_lanes"),
        F.ceil(F.count_if(~F.col("is_host")) / lane_rows).alias("guest_lanes"),
    )
    return apply_per_tile(
        replicate_to_tiles(
            exploded_df.join(F.broadcast(lane_counts_df), ["block", "cell"]), "point_id"
        ),
        ["block", "cell", "low", "high"],
        lambda tile: _join_tile(tile, subspaces),
        "point_id long, links long, root_id long",
    )


def _mean_direction(points_df: DataFrame) -> np.ndarray:
    l2_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    unit_vector = let(l2_norm, lambda norm: F.transform("vector", lambda x: x / norm))
    means_df = (
        points_df.select(F.posexplode(unit_vector)).groupBy("pos").agg(F.avg("col"))
    )
    return np.array([mean for _, mean in sorted(means_df.collect())])


def _join_tile(rows: pa.Table, subspaces: Subspaces) -> pa.Table:
    """Run the range join for the tile's block, or for each block in turn if all blocks share the tile."""
    (vectors, norms), block = (
        subspaces.directions(rows["vector"]),
        rows["block"][0].as_py(),
    )
    coords = subspaces.blocks(vectors / norms[:, None])
    blocks = range(len(coords)) if block == _ALL_BLOCKS else [block]
    return pa.concat_tables(
        _Tile(rows, subspaces, vectors, norms, coords[: i + 1]).summary()
        for i in blocks
    )


class _Tile:
    """One or two lanes (sub-partitions) of a cell, each sorted by the block's last coordinate for a sweep-line join.

    The join runs on the last block in ``coords``.
    """

    def __init__(
        self,
        rows: pa.Table,
        subspaces: Subspaces,
        vectors: np.ndarray,
        norms: np.ndarray,
        coords: np.ndarray,
    ) -> None:
        self._space = subspaces
        self._block = len(coords) - 1
        lanes = rows["lane"].to_numpy()
        order = np.lexsort((coords[-1, :, -1], lanes))
        self._vectors = vectors[order]
        self._lengths = norms[order]
        coords = coords[:, order]
        lanes = lanes[order]
        self._ids = rows["point_id"].to_numpy()[order]
        self._copies = rows["copies"].to_numpy()[order]
        self._sweep = coords[-1, :, -1].copy()
        # Augment the coordinates so the dot product of a left and a right vector is their squared distance.
        sq_norms = np.square(coords).sum(axis=2, keepdims=True)
        self._left = np.ascontiguousarray(
            np.concatenate([coords, sq_norms, np.ones_like(sq_norms)], axis=2)
        )
        self._right = (
            np.concatenate([-2 * coords, np.ones_like(sq_norms), sq_norms], axis=2)
            .transpose(0, 2, 1)
            .copy()
        )
        self._low_end = np.searchsorted(lanes, rows["low"][0].as_py(), side="right")
        self._high_start = np.searchsorted(lanes, rows["high"][0].as_py())

    def summary(self) -> pa.Table:
        link_counts = np.zeros(len(self._ids), np.int64)
        labels = np.arange(len(self._ids))
        for rows, candidates, pair_mask in self._links():
            link_counts[rows] += pair_mask @ self._copies[candidates]
            link_counts[candidates] += pair_mask.T @ self._copies[rows]
            left, right = np.nonzero(
                pair_mask & (labels[rows, None] != labels[candidates])
            )
            merge_labels(labels, rows[left], candidates[right])
        return pa.table(
            {"point_id": self._ids, "links": link_counts, "root_id": self._ids[labels]}
        ).filter(link_counts > 0)

    def _links(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (row indices, candidate indices, match mask), excluding pairs found by earlier blocks."""
        radius = np.float32(math.sqrt(self._space.budget) + 1)
        sort_keys = self._sweep
        for start in range(0, self._low_end, _ROWS_PER_BATCH):
            rows = np.arange(start, min(start + _ROWS_PER_BATCH, self._low_end))
            bounds = np.searchsorted(
                sort_keys[self._high_start :],
                [sort_keys[start] - radius, sort_keys[rows[-1]] + radius],
            )
            lo, hi = np.maximum(self._high_start + bounds, start)
            candidates, pair_mask = _drop_unpaired_candidates(
                np.arange(lo, hi), self._near(self._block, rows, slice(lo, hi))
            )
            candidates, pair_mask = _drop_unpaired_candidates(
                candidates, self._verified(rows, candidates, pair_mask)
            )
            for block in range(self._block):
                if len(candidates):
                    candidates, pair_mask = _drop_unpaired_candidates(
                        candidates, pair_mask & ~self._near(block, rows, candidates)
                    )
            if len(candidates):
                yield rows, candidates, pair_mask

    def _verified(
        self, rows: np.ndarray, candidates: np.ndarray, pair_mask: np.ndarray
    ) -> np.ndarray:
        """Keep pairs with ``left < right`` that meet the threshold. Dense batches use one matrix multiplication."""
        pair_idx = np.divmod(np.flatnonzero(pair_mask), max(len(candidates), 1))
        left = rows[pair_idx[0]]
        right = candidates[pair_idx[1]]
        if len(left) > 2 * len(candidates):
            dot_products = (self._vectors[rows] @ self._vectors[candidates].T)[pair_idx]
        else:
            dot_products = np.einsum(
                "ij,ij->i", self._vectors[left], self._vectors[right]
            )
        similarities = dot_products / (self._lengths[left] * self._lengths[right])
        pair_mask[pair_idx] = (similarities >= self._space.threshold) & (left < right)
        return pair_mask

    def _near(
        self, block: int, rows: np.ndarray, candidates: np.ndarray | slice
    ) -> np.ndarray:
        return (
            self._left[block][rows] @ self._right[block][:, candidates]
            <= self._space.budget
        )


def _drop_unpaired_candidates(
    candidates: np.ndarray, pair_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop candidates that are not in any pair, along with their mask columns."""
    paired_idx = np.flatnonzero(pair_mask.any(axis=0))
    return candidates[paired_idx], pair_mask.take(paired_idx, axis=1)
